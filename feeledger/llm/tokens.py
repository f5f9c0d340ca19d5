"""Byte-level BPE vocabularies kept as rank files, as tasks use them."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_file(name: str, path: str | None = None) -> bytes:
    """A vocabulary file: ``path``, or ``name`` in the folder TOKENIZER_DIR.
    Read where the job is started; tasks receive its bytes."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file, made once in each worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

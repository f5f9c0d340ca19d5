"""Token alignment against sets of shared end offsets, on texts made up for the test."""

from __future__ import annotations

import bisect
import collections
import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from feeledger.llm import common, token_alignment as ta
from feeledger.llm.tokens import RANK_FILE, encoding, read_file

TEXTS = [(1, "The quick brown fox isn't here,  is it?"), (2, None), (3, ""), (4, "   \n\t "), (5, "one\n\n  two\t three \n"), (6, "é漢字 \U0001f600\U0001f468‍\U0001f469 ñandú 12345.678"),
         (7, "a ▁ b"), (8, "<|endoftext|> and <s> are plain text"), (None, "The quick brown fox"), (9, "copy of a copy"), (9, "copy of a copy"), (10, "".join(random.Random(3).choices("abcXYZ0189", k=30_000))),
         (11, "\x1c\x85\xa0 odd white space \x00 null"), (12, "aaaa" * 2000), (13, "!?" * 900 + " end"),
         (14, "ends with a space "), (15, "ends with two  "), (16, " "), (17, "a "), (18, "line end \n"), (19, "▁ ")]


@pytest.fixture(scope="module")
def files():
    return read_file(RANK_FILE), read_file(ta.PIECE_FILE)


def by_sets(rows, files):
    """Every document's row, from the set of offsets where both sides end."""
    first, second = encoding(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    spelled = lambda k: bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
    docs, held = [], collections.Counter()
    for doc_id, text in rows:
        a, b = (first.encode_ordinary(" " + text), second.encode(text)) if text else ([], [])
        bytes_a, bytes_b = list(map(first.decode_single_token_bytes, a)), list(map(spelled, b))
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            docs.append((doc_id, 0, 0, 0, collections.Counter(), ""))
            continue
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))).tolist(), np.cumsum(list(map(len, bytes_b))).tolist()
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [([], []) for _ in cuts]
        for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
            for token, end in zip(ids, ends):
                groups[bisect.bisect_left(cuts, end)][side].append(token)
        links = collections.Counter((x, y) for left, right in groups for x in left for y in right)
        held.update(links.keys())
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        docs.append((doc_id, len(a), len(b), len(cuts), links, hashlib.sha256(written.encode()).hexdigest()))
    most = collections.Counter()
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    return [(doc_id, n_a, n_b, groups, links.total(), sum(n for pair, n in links.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in links.items()), digest)
            for doc_id, n_a, n_b, groups, links, digest in docs]


def test_documents_match_shared_offsets(spark, files):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in TEXTS], "doc_id long, text string, pair string, block int").repartition(3)
    found = [tuple(row) for row in ta.align_tokens(docs, *files).collect()]
    order = lambda row: (row[0] or 0, row[1:])
    assert sorted(found, key=order) == sorted(by_sets(TEXTS, files), key=order)


def test_files_hold_few_blocks(spark, files, monkeypatch):
    sizes, batch_rows = [], "spark.sql.execution.arrow.maxRecordsPerBatch"

    def stored(df, label, **options):
        made = common.stored(df, label, **options)
        if label == "linked-blocks":
            sizes.extend(row["count"] for row in made.groupBy(F.input_file_name()).count().collect())
        return made

    monkeypatch.setattr(ta, "stored", stored)
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(30)], "doc_id long, text string").coalesce(1)
    usual = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, 1)  # a block ends with its batch
    try:
        assert ta.align_tokens(docs, *files).count() == sum(sizes) == 30
    finally:
        spark.conf.set(batch_rows, usual)
    assert max(sizes) <= ta.FILE_BLOCKS


def test_groups_give_the_tokens_back(spark, files):
    docs = spark.createDataFrame(TEXTS[:1], "doc_id long, text string")
    row = ta.token_groups(docs, *files).first()
    assert (sum(row.a_sizes), sum(row.b_sizes), len(row.a_sizes)) == (len(row.a), len(row.b), len(row.b_sizes))
    assert encoding(files[0]).decode(row.a) == " " + TEXTS[0][1]


def test_empty_table(spark, files):
    assert ta.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_runs_and_irregular_groups():
    rng = random.Random(5)
    for _ in range(300):
        ends = np.arange(1, rng.randrange(2, 120))
        a, b = (np.array([e for e in ends if e == ends[-1] or rng.random() < rng.choice([0.3, 0.95])]) for _ in range(2))
        sizes = ta.group_sizes(a, b)
        cuts = np.intersect1d(a, b)
        assert [np.diff(np.searchsorted(side, cuts), prepend=-1).tolist() for side in (a, b)] == [size.tolist() for size in sizes]


def test_large_groups_count_distinct_ids(monkeypatch):
    a, b = np.array([1, 2, 1, 7]), np.array([3, 3, 4, 9, 9])
    block = ta.Aligned(a, b, np.array([4]), np.array([5]), np.array([3, 1]), np.array([3, 2]))
    usual = [part.tolist() for part in block.links(10)]
    monkeypatch.setattr(ta, "LARGE_GROUP", 1)
    assert [part.tolist() for part in block.links(10)] == usual == [[0] * 5, [13, 14, 23, 24, 79], [4, 2, 2, 1, 2]]

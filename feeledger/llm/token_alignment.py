"""Align the tokens of two tokenizers over the same texts.

Both encode a text with one space before it.  Byte offsets where a token of each
ends cut the text into groups, and every pair of tokens within a group is a link.
How many documents hold a pair linked tells which token of the second vocabulary
stands for a token of the first.

The end offsets are compared run by run: as long as both sides end together the
comparison jumps ahead in doubling steps at the same index shift; where they part,
the group is closed token by token and the shift changes.

A text that is null or empty, or that the tokens do not give back byte for byte
(one that contains the character ``▁``, say), has no tokens: its numbers are 0 and
its text of groups is empty.  Rows with the same or no ``doc_id`` are documents of
their own, and other columns are left out.  Very long texts are encoded whole, word
by word; one that is longer than a block is a block by itself.  An empty table gives
no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.common import Numbered, documents, gathered, lists, stored
from feeledger.llm.tokens import RANK_FILE, encoding, read_file

PIECE_FILE = "piece_bpe_32k.model"
#: No token of either vocabulary reaches from a word into the space after it.  A single
#: space that ends the text stays with the last word: alone, it would be an empty text
#: to the second vocabulary, which gives no token for it.
WORD_EDGE = re.compile(r"(?<=\S)(?= )(?! \Z)")
#: Texts are aligned in blocks of about so many characters.
BLOCK_CHARS = 2_000_000
#: A Parquet reader holds thousands of rows of a file at once, and a block is a row of
#: several megabytes, so a file gets only so many.
FILE_BLOCKS = 8
#: Words and tokens that a worker remembers before it starts anew.
REMEMBERED_WORDS, REMEMBERED_TOKENS = 200_000, 4_000_000
#: Groups with more links than this are counted by their distinct ids.
LARGE_GROUP = 4096

NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = ("doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, groups_sha256 array<string>, "
          "held array<int>, link array<int>, times array<bigint>, pair array<bigint>, n_documents array<int>")
RESULT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def irregular_groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups that are not one token to one, as rows ``(first a, end a, first b,
    end b)`` of token numbers, from the end offsets of two token sequences that end
    together."""
    size, i, j, found = 8, 0, 0, []
    # Slices of the raw offsets compare at once, whatever their length.
    raw_a, raw_b = a.astype(np.int64).tobytes(), b.astype(np.int64).tobytes()
    ends_a, ends_b = memoryview(raw_a).cast("q"), memoryview(raw_b).cast("q")
    last = len(raw_a)
    while i < last:
        step = size
        while i < last and raw_a[i:i + step] == raw_b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        if i >= last:
            break
        while step > size:
            step //= 2
            if raw_a[i:i + step] == raw_b[j:j + step]:
                i, j = i + step, j + step
        first_a, first_b = k, m = i // size, j // size
        end_a, end_b = ends_a[k], ends_b[m]
        while end_a != end_b:
            if end_a < end_b:
                k += 1
                end_a = ends_a[k]
            else:
                m += 1
                end_b = ends_b[m]
        found.append((first_a, k + 1, first_b, m + 1))
        i, j = (k + 1) * size, (m + 1) * size
    return np.array(found, np.int64).reshape(-1, 4)


def group_sizes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each side in every group, from the end offsets."""
    odd = irregular_groups(a, b)
    closes = []
    for n, first, end in ((len(a), odd[:, 0], odd[:, 1]), (len(b), odd[:, 2], odd[:, 3])):
        last = np.ones(n, bool)
        last[gathered(first, end - first - 1)] = False
        closes.append(np.diff(np.flatnonzero(last), prepend=-1))
    return closes[0], closes[1]


class Side:
    """One vocabulary: the ids and byte lengths of every word seen so far."""

    def __init__(self, encode, token_bytes: list[bytes]):
        self.encode, self.token_bytes = encode, token_bytes
        self.lengths = np.array(list(map(len, token_bytes)), np.int64)
        self.forget()

    def forget(self) -> None:
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> np.ndarray:
        """Add words; returns which of them their tokens give back."""
        found = self.encode(words)
        self.counts = np.concatenate((self.counts, np.fromiter(map(len, found), np.int64, len(found))))
        self.ids = np.concatenate((self.ids, np.array([k for ids in found for k in ids], np.int32)))
        self.starts = np.cumsum(self.counts) - self.counts
        spell = self.token_bytes.__getitem__
        return np.array([b"".join(map(spell, ids)) == word.encode() for ids, word in zip(found, words)], bool)

    def tokens(self, words: np.ndarray) -> np.ndarray:
        return self.ids[gathered(self.starts[words], self.counts[words])]


class Aligner:
    """Encodes and aligns blocks of texts, remembering the words it has seen."""

    def __init__(self, ranks: bytes, model: bytes):
        first, second = encoding(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = [bytes([int(piece[3:5], 16)]) if second.is_byte(k) else piece.replace("▁", " ").encode()
                   for k, piece in enumerate(map(second.id_to_piece, range(second.get_piece_size())))]
        self.a = Side(lambda words: list(map(first.encode_ordinary, words)), [first.decode_single_token_bytes(k) for k in range(first.n_vocab)])
        # The second vocabulary adds the space before a word by itself.
        self.b = Side(lambda words: second.encode([word[1:] for word in words], num_threads=1), spelled)
        self.numbers, self.exact = Numbered(), np.zeros(0, bool)
        texts = lambda side, inner, last: [f"{k}{mark}" for k in range(len(side.token_bytes)) for mark in (inner, last)]
        self.written = texts(self.a, ",", "|") + texts(self.b, ",", ";")

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts and how many each text has: none if it has no
        tokens."""
        if len(self.numbers) > REMEMBERED_WORDS or len(self.a.ids) + len(self.b.ids) > REMEMBERED_TOKENS:
            self.numbers, self.exact = Numbered(), np.zeros(0, bool)
            self.a.forget(), self.b.forget()
        split = [WORD_EDGE.split(" " + text) if text else [] for text in texts]
        parts = [np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)) for words in split]
        if len(self.numbers) > len(self.exact):
            new = list(self.numbers)[len(self.exact):]
            self.exact = np.concatenate((self.exact, self.a.learn(new) & self.b.learn(new)))
        parts = [part if self.exact[part].all() else part[:0] for part in parts]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64), np.array(list(map(len, parts)), np.int64)

    def align(self, texts: list[str | None]) -> Aligned:
        words, per_text = self.words(texts)
        owner = np.repeat(np.arange(len(texts)), per_text)
        a, b = self.a.tokens(words), self.b.tokens(words)
        n_a, n_b = (np.bincount(owner, weights=side.counts[words], minlength=len(texts)).astype(np.int64) for side in (self.a, self.b))
        sizes = group_sizes(np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]))
        return Aligned(a, b, n_a, n_b, *sizes)

    def group_texts(self, block: Aligned) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        codes = np.zeros(len(block.a) + len(block.b), np.int64)
        before_b, through_a = np.cumsum(block.b_sizes) - block.b_sizes, np.cumsum(block.a_sizes)
        for ids, sizes, moved, first in ((block.a, block.a_sizes, before_b, 0), (block.b, block.b_sizes, through_a, 2 * len(self.a.token_bytes))):
            code = first + 2 * ids.astype(np.int64)
            code[np.cumsum(sizes) - 1] += 1
            codes[np.arange(len(ids)) + np.repeat(moved, sizes)] = code
        written, ends = self.written.__getitem__, np.cumsum(block.n_a + block.n_b).tolist()
        return ["".join(map(written, codes[start:end].tolist()))[:-1] for start, end in zip([0, *ends], ends)]


class Aligned:
    """Token ids of several texts one after another, the number of tokens of each
    text, and the sizes of the groups."""

    def __init__(self, a, b, n_a, n_b, a_sizes, b_sizes):
        self.a, self.b, self.n_a, self.n_b, self.a_sizes, self.b_sizes = a, b, n_a, n_b, a_sizes, b_sizes
        self.text_of = np.searchsorted(np.cumsum(n_a), np.cumsum(a_sizes))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value of every group over each text."""
        total = np.zeros(len(self.n_a), np.int64)
        np.add.at(total, self.text_of, values)
        return total

    def links(self, vocabulary_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair (``a * vocabulary_b + b``) and number of its links, for every
        distinct pair of each text."""
        sizes = self.a_sizes * self.b_sizes
        starts_a, starts_b = np.cumsum(self.a_sizes) - self.a_sizes, np.cumsum(self.b_sizes) - self.b_sizes
        small = np.flatnonzero(sizes <= LARGE_GROUP)
        group = np.repeat(small, sizes[small])
        place = gathered(np.zeros(len(small), np.int64), sizes[small])
        of_b = self.b_sizes[group]
        pair = self.a[starts_a[group] + place // of_b].astype(np.int64) * vocabulary_b + self.b[starts_b[group] + place % of_b]
        text, times = self.text_of[group], np.ones(len(group), np.int64)
        for g in np.flatnonzero(sizes > LARGE_GROUP).tolist():
            ids_a, times_a = np.unique(self.a[starts_a[g]:starts_a[g] + self.a_sizes[g]], return_counts=True)
            ids_b, times_b = np.unique(self.b[starts_b[g]:starts_b[g] + self.b_sizes[g]], return_counts=True)
            pair = np.concatenate((pair, (ids_a.astype(np.int64)[:, None] * vocabulary_b + ids_b).ravel()))
            times = np.concatenate((times, np.outer(times_a, times_b).ravel()))
            text = np.concatenate((text, np.full(len(ids_a) * len(ids_b), self.text_of[g])))
        order = np.lexsort((pair, text)) if len(self.n_a) > 1 << 20 else np.argsort((text << 40) + pair, kind="stable")
        text, pair, times = text[order], pair[order], times[order]
        first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])))) if len(text) else np.zeros(0, np.int64)
        return text[first], pair[first], np.add.reduceat(times, first) if len(first) else times


@lru_cache(maxsize=1)
def aligner_of(ranks: bytes, model: bytes) -> Aligner:
    """An aligner that later tasks of the same worker go on using."""
    return Aligner(ranks, model)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of the rows in blocks of bounded length."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        start = chars = 0
        for end, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars >= BLOCK_CHARS or end == len(texts):
                yield batch.column("doc_id")[start:end], texts[start:end]
                start, chars = end, 0


def token_groups(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``doc_id``, the ids ``a`` and ``b`` of both vocabularies, and the number of
    tokens of each in every group (``a_sizes``, ``b_sizes``)."""
    files = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def grouped(batches):
        aligner = aligner_of(*files.value)
        for ids, texts in blocks(batches):
            block = aligner.align(texts)
            groups = block.per_text(np.ones(len(block.a_sizes), np.int64))
            yield pa.RecordBatch.from_arrays([ids, lists(block.n_a, block.a, pa.int32()), lists(block.n_b, block.b, pa.int32()),
                                              lists(groups, block.a_sizes, pa.int32()), lists(groups, block.b_sizes, pa.int32())],
                                             ["doc_id", "a", "b", "a_sizes", "b_sizes"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(grouped, "doc_id bigint, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>")


def linked_blocks(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """One row per block of texts: the numbers of each text, and its links as
    places in the block's list of distinct pairs."""
    files = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def linked(batches):
        aligner = aligner_of(*files.value)
        one = lambda values, kind: lists(np.array([len(values)]), values, kind)
        for ids, texts in blocks(batches):
            block = aligner.align(texts)
            text, pair, times = block.links(len(aligner.b.token_bytes))
            distinct, place = np.unique(pair, return_inverse=True)
            digests = [hashlib.sha256(written.encode()).hexdigest() if written else "" for written in aligner.group_texts(block)]
            numbers = [block.n_a, block.n_b, block.per_text(np.ones(len(block.a_sizes), np.int64)), block.per_text(block.a_sizes * block.b_sizes)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *[one(n, pa.int64()) for n in numbers], one(digests, pa.string()),
                 one(np.bincount(text, minlength=len(texts)), pa.int32()), one(place, pa.int32()), one(times, pa.int64()),
                 one(distinct, pa.int64()), one(np.bincount(place, minlength=len(distinct)), pa.int32())],
                ["doc_id", *NUMBERS, "groups_sha256", "held", "link", "times", "pair", "n_documents"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(linked, BLOCKS)
    return rows.withColumn("block", F.monotonically_increasing_id())


def pair_counts(held: DataFrame, vocabulary_b: int) -> DataFrame:
    """``pair``, the number of documents that hold it linked, and whether no other
    pair of the same first token has more."""
    counts = stored(held.groupBy("pair").agg(F.sum("n_documents").alias("count")), "pair-counts")
    first = F.floor(F.col("pair") / F.lit(vocabulary_b)).alias("a")
    # One row per token of the first vocabulary, which is small enough to send to all.
    most = counts.groupBy(first).agg(F.max("count").alias("most"))
    return counts.withColumn("a", first).join(F.broadcast(most), "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers per text from the links of a block and the counts of its pairs."""
    for batch in batches:
        for row in range(len(batch)):
            flat = {name: batch.column(name)[row].values for name in batch.schema.names if name not in ("block", "pair", "n_documents")}
            count, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if flat["answers"] is not None:
                place, count, best = (flat["answers"].field(name).to_numpy(zero_copy_only=False) for name in ("place", "count", "best"))
                order = np.argsort(place)
                count, best = count[order], best[order].astype(np.int64)
            link, times = flat["link"].to_numpy(), flat["times"].to_numpy()
            text = np.repeat(np.arange(len(flat["held"])), flat["held"].to_numpy())
            sums = []
            for value in (best, count):
                total = np.zeros(len(flat["held"]), np.int64)
                np.add.at(total, text, value[link] * times)
                sums.append(pa.array(total))
            yield pa.RecordBatch.from_arrays([flat["doc_id"], *[flat[n] for n in NUMBERS], *sums, flat["groups_sha256"]],
                                             ["doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Per document: tokens, groups and links, how many links are their first
    token's most frequent, the summed document counts of all links, and the SHA-256
    of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Pairs are looked up once per block of texts, so a pair that every document holds
    is one row per block and no key of the join is larger than another."""
    made = stored(linked_blocks(docs, ranks, model), "linked-blocks", maxRecordsPerFile=FILE_BLOCKS)
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    held = made.select("block", F.posexplode(F.arrays_zip("pair", "n_documents")).alias("place", "p")).select("block", "place", "p.pair", "p.n_documents")
    counts = pair_counts(held, size_b)
    answers = held.join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "count", "best")).alias("answers"))
    return made.drop("pair", "n_documents").join(answers, "block", "left").mapInArrow(_summed, RESULT)


def aligned_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """The corpus aligned between byte-level tokens and pieces."""
    return align_tokens(documents(spark, tables_dir), read_file(RANK_FILE, ranks), read_file(PIECE_FILE, model))

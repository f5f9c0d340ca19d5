"""Language-model scores by prediction by partial matching over bytes.

The model predicts each byte from the four before it.  A context predicts a
symbol by its count and keeps a share for symbols it has not seen (one for each
distinct symbol seen: escape method C).  After an escape the next shorter
context predicts, without the symbols that the longer ones have ruled out.

The trie of contexts is learned from all training documents and grows with
them, so no task holds it whole:

1. Documents are dealt into blocks of bounded size.  Each block counts its
   distinct five-byte strings and words.
2. Each shard receives what all blocks know of some contexts (by their last two
   bytes) or of some words, and answers each block with the code lengths or the
   counts it needs.
3. Each block sums the answers for its documents.

Text is scored with A-Z in lower case and one end mark.  Null and empty texts
have only the end mark.  A row counts as often as it occurs; rows with a null
id are training rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.common import Numbered, documents as read_documents, find, merged, runs, stored, utf8

ORDER = 4
#: Never occurs in UTF-8: stands before the first byte and after the last.
EDGE = b"\xff"
BLOCK_BYTES = 14 * 2**20
#: Bytes whose contexts are sorted at once.
CHUNK_BYTES = 2**20

NOTES = "kind string, shard int, block int, keys binary, counts binary"
ANSWERS = "kind string, block int, keys binary, answers binary, distinct long, total long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_sum double, score double, n_bytes long"


def held_out(doc_id) -> F.Column:
    """One document in seven is scored without having been learned from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("null")).cast("binary")), F.lit(7)) == 2


def chunks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first document, five-byte strings and their documents (counted from
    the first) of each chunk.  A string ends at each byte and at the end mark."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK_BYTES):
            size += len(texts[last]) + ORDER + 1
            last += 1
        data = np.frombuffer(b"".join(EDGE * ORDER + text + EDGE for text in texts[first:last]), np.uint8).astype(np.uint64)
        lengths = np.fromiter((len(text) + ORDER + 1 for text in texts[first:last]), np.int64, last - first)
        grams = data.copy()
        for back in range(1, ORDER + 1):
            grams[back:] |= data[:-back] << np.uint64(8 * back)
        inner = np.ones(len(data), bool)
        inner[((np.cumsum(lengths) - lengths)[:, None] + np.arange(ORDER)).ravel()] = False
        yield first, grams[inner], np.repeat(np.arange(last - first, dtype=np.uint64), lengths - ORDER)
        first = last


def gram_counts(texts: list[bytes], learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct five-byte strings in order and how often learned texts have them."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, grams, owner in chunks(texts):
        marked = np.sort(grams << np.uint64(1) | learned[first + owner.astype(np.int64)].astype(np.uint64))
        starts, lengths = runs(marked)
        keys.append(marked[starts] >> np.uint64(1))
        counts.append(lengths * (marked[starts] & np.uint64(1)).astype(np.int64))
    return merged(np.concatenate(keys), np.concatenate(counts))


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word and end of each text its number, the words of each text,
    and the hash of each number."""
    numbers = Numbered({b"": 0})
    parts = [np.fromiter(map(numbers.__getitem__, [*text.split(), b""]), np.int32) for text in texts]
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts)), keys


def gram_shards(grams: np.ndarray, shards: int) -> np.ndarray:
    """All contexts with the same last two bytes belong to one shard."""
    last = (grams >> np.uint64(8)) & np.uint64(0xFFFF)
    return ((last * np.uint64(0x9E3779B1)) % np.uint64(2**32) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def word_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def block_texts(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
    return [utf8(x).lower() for x in table["text"].to_pylist()], ~table["held_out"].to_numpy()


def context_totals(keys: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each context of sorted keys: its total, its distinct symbols, and the
    shorter context's total over the same symbols."""
    contexts = keys >> np.uint64(8)
    starts, distinct = runs(contexts)
    if not len(starts):
        return contexts, counts, distinct, shorter
    return contexts[starts], np.add.reduceat(counts, starts), distinct, np.add.reduceat(shorter, starts)


def log_costs(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each key after the four before it.

    ``keys`` are distinct, in order, and hold every learned string with the
    same last two context bytes; ``pairs`` counts symbols after one byte."""
    single = pairs.sum(0)
    levels = {}
    known, known_counts = keys[counts > 0], counts[counts > 0]
    for order in range(ORDER, 1, -1):
        levels[order] = (known, known_counts)
        known, known_counts = merged(known & np.uint64((1 << 8 * order) - 1), known_counts)
    result, going = np.zeros(len(keys)), np.ones(len(keys), bool)
    ruled_out, ruled_distinct = np.zeros(len(keys)), np.zeros(len(keys))

    def step(total, distinct, count, next_out):
        nonlocal going, ruled_out, ruled_distinct
        left, fresh = total - ruled_out, distinct - ruled_distinct
        space = np.maximum(left + fresh, 1)
        hit = going & (count > 0)
        result[hit] += np.log10(count[hit] / space[hit])
        going = going & ~hit
        escaped = going & (fresh > 0)
        result[escaped] += np.log10(fresh[escaped] / space[escaped])
        ruled_out, ruled_distinct = next_out, distinct

    for order in range(ORDER, 1, -1):
        level, level_counts = levels[order]
        if order > 2:
            at, _ = find(levels[order - 1][0], level & np.uint64((1 << 8 * order) - 1))
            shorter = levels[order - 1][1][at] if len(level) else level_counts
        else:
            shorter = pairs[(level >> np.uint64(8)) & np.uint64(255), level & np.uint64(255)]
        contexts, totals, distinct, out = context_totals(level, level_counts, shorter)
        own = keys & np.uint64((1 << 8 * (order + 1)) - 1)
        place, there = find(contexts, own >> np.uint64(8))
        gram, seen = find(level, own)
        take = lambda values, where, mask: np.where(mask, values[where], 0) if len(values) else np.zeros(len(keys))
        step(take(totals, place, there), take(distinct, place, there), take(level_counts, gram, seen), take(out, place, there))
    before, symbol = (keys >> np.uint64(8)) & np.uint64(255), keys & np.uint64(255)
    step(pairs.sum(1)[before], (pairs > 0).sum(1)[before], pairs[before, symbol], ((pairs > 0) @ single)[before])
    step(np.full(len(keys), single.sum()), np.full(len(keys), (single > 0).sum()), single[symbol], np.zeros(len(keys)))
    result[going] -= np.log10(256 - (single > 0).sum())
    return result


def note_blocks(dealt: DataFrame, shards: int) -> DataFrame:
    """What each block has counted, cut by the shard that answers it."""

    def count(key: tuple, table: pa.Table) -> pa.Table:
        texts, learned = block_texts(table)
        rows = []

        def cut(kind, keys, counts, shard):
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(shards + 1))
            for k, (start, end) in enumerate(zip(edges, edges[1:])):
                if end > start:
                    part = order[start:end]
                    rows.append((kind, k, key[0].as_py(), keys[part].tobytes(), counts[part].astype(np.int64).tobytes()))

        words, lengths, keys = word_numbers(texts)
        counts = np.bincount(words[np.repeat(learned, lengths)], minlength=len(keys))
        keys, counts = merged(keys, counts)
        cut("word", keys, counts, word_shards(keys, shards))
        grams, counts = gram_counts(texts, learned)
        cut("gram", grams, counts, gram_shards(grams, shards))
        return pa.Table.from_arrays([pa.array(column) for column in zip(*rows)], ["kind", "shard", "block", "keys", "counts"]).cast(
            pa.schema([("kind", pa.string()), ("shard", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return dealt.groupBy("block").applyInArrow(count, NOTES)


def pair_counts(notes: DataFrame) -> np.ndarray:
    """Learned counts of each byte after each other byte: at most 65,536 rows."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                pair, count = merged(np.frombuffer(keys, np.uint64) & np.uint64(0xFFFF), np.frombuffer(counts, np.int64))
                yield pd.DataFrame({"pair": pair[count > 0].astype(np.int32), "n": count[count > 0]})

    rows = notes.where("kind = 'gram'").mapInPandas(pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(65536, np.int64)
    table[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return table.reshape(256, 256)


def answer_shards(notes: DataFrame, pairs: np.ndarray) -> DataFrame:
    """For each block: code lengths of its strings, and counts of its words in
    the order of their hashes."""

    def answer(notes: pd.DataFrame) -> pd.DataFrame:
        kind = notes["kind"].iloc[0]
        own = [np.frombuffer(keys, np.uint64) for keys in notes["keys"]]
        keys, counts = merged(np.concatenate(own), np.concatenate([np.frombuffer(x, np.int64) for x in notes["counts"]]))
        values = counts if kind == "word" else log_costs(keys, counts, pairs)
        return pd.DataFrame({
            "kind": kind, "block": notes["block"], "keys": notes["keys"] if kind == "gram" else [x[:1].tobytes() for x in own],
            "answers": [values[np.searchsorted(keys, x)].astype(np.float64 if kind == "gram" else np.int64).tobytes() for x in own],
            "distinct": [int((counts > 0).sum())] + [0] * (len(own) - 1), "total": [int(counts.sum())] + [0] * (len(own) - 1)})

    return notes.groupBy("kind", "shard").applyInPandas(answer, ANSWERS)


def score_blocks(dealt: DataFrame, answers: DataFrame) -> DataFrame:
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, learned = block_texts(table)
        parts = sorted(((k, np.frombuffer(keys, np.uint64), values) for k, keys, values in zip(*(answers[c].to_pylist() for c in ("kind", "keys", "answers")))), key=lambda part: (part[0], int(part[1][0])))
        words, lengths, keys = word_numbers(texts)
        known = np.concatenate([np.frombuffer(values, np.int64) for kind, _, values in parts if kind == "word"])
        counts = known[np.searchsorted(merged(keys, np.zeros(len(keys), np.int64))[0], keys)]
        starts = np.cumsum(lengths) - lengths
        grams = np.concatenate([keys for kind, keys, _ in parts if kind == "gram"])
        costs = np.concatenate([np.frombuffer(values, np.float64) for kind, _, values in parts if kind == "gram"])
        order = np.argsort(grams)
        grams, costs = grams[order], costs[order]
        scores = np.zeros(len(texts))
        for first, strings, owner in chunks(texts):
            marked = np.sort(strings << np.uint64(24) | owner)
            at, run = runs(marked >> np.uint64(24))
            cost = np.repeat(costs[np.searchsorted(grams, marked[at] >> np.uint64(24))], run)
            sums = np.bincount((marked & np.uint64(2**24 - 1)).astype(np.int64), weights=cost)
            scores[first:first + len(sums)] += sums
        return pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "held_out": ~learned, "n_tokens": lengths,
                         "n_known": np.add.reduceat((counts > 0)[words].astype(np.int64), starts),
                         "base_sum": np.add.reduceat(np.log10(counts + 1.0)[words], starts), "score": scores,
                         "n_bytes": np.fromiter(map(len, texts), np.int64, len(texts))})

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: its log10 probability under the byte model
    (``score``) and under single words with add-one smoothing (``base_score``)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"), F.col("doc_id").cast("long").alias("doc_id"),
                        "text", held_out(F.col("doc_id")).alias("held_out"))
    notes = stored(note_blocks(dealt, shards=int(12 + blocks // 8)), "block-counts")
    answers = stored(answer_shards(notes, pair_counts(notes)), "block-answers")
    total, distinct = answers.where("kind = 'word'").agg(F.sum("total"), F.sum("distinct")).first()
    base = F.col("base_sum") - F.col("n_tokens") * F.log10(F.lit(float((total or 0) + (distinct or 0) + 1)))
    return score_blocks(dealt, answers.select("kind", "block", "keys", "answers")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total or 0)).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
        "n_bytes")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a byte model learned from the corpus predicts each document."""
    return score_documents(read_documents(spark, tables_dir))

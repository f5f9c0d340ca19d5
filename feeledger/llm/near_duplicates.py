"""Near duplicates: a similarity join of texts as sets of five-word shingles.

Two texts are linked if the Jaccard similarity of their sets is at least 0.8.

1. A sketch of :data:`HASHES` min-hash values stands for each distinct text; two
   texts share each value with a probability equal to their similarity.
2. Chosen paths: each run splits the texts on a sampled value.  Buckets too large
   for a task are split again, on two values each time, so that a similar pair
   stays together in one of the two.  Small ones are compared by brute force on
   the sketches.  Runs repeat until a pair at the threshold is missed with less
   than the accepted probability, even if its buckets are split again.
3. Texts that hang together by these comparisons form a candidate group.  Each
   text is sent once to its group, where all pairs are compared exactly, on
   whole texts.  Groups too large for a task are compared in pairs of blocks.

No pair is ever written: tasks return the number of links of each text and one
link to a member of its group.  Exact copies are joined once and counted.

Texts of fewer than five words are one shingle.  Texts without words (null,
empty) have no links and stand alone, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.common import Numbered, documents as read_documents, gathered, lists, runs, stored, utf8
from feeledger.llm.components import components

SHINGLE = 5
SIMILARITY = 0.8
#: So many that texts which share a template, half of their shingles, stay apart.
HASHES = 192
#: Chance that a pair at the threshold is split in every run, when buckets are
#: split up to so many times more.
MISSED, SPLITS = 1e-4, 3
#: Sketches that agree in fewer values are not compared exactly: at the
#: threshold, four standard deviations below the mean.
AGREE = int(HASHES * SIMILARITY - 4 * math.sqrt(HASHES * SIMILARITY * (1 - SIMILARITY)))
#: Texts that a task compares by their sketches with all others at once, and that a task takes.
BRUTE_TEXTS, BUCKET_TEXTS = 256, 10_000
#: Values in which texts of a bucket must agree to be near copies that one of them can stand for.
COPY_VALUES = 16
#: Size of a block of texts that are compared exactly.
BLOCK_TEXTS, BLOCK_CHARS = 1500, 12_000_000

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ODD = (np.random.default_rng(5).integers(1, 2**32, HASHES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)

SKETCHES = "doc_id long, text_key long, n_chars int, sketch binary, buckets array<long>"
LINKS = "a long, b long"
CHECKED = "text_key long, links long, root long"


def grown(df: DataFrame) -> DataFrame:
    """One side of a join of tables that both grow with the corpus: merged at
    every size, so that the plan that is tried is the plan that runs at scale."""
    return df.hint("merge")


def runs_needed(similarity: float = SIMILARITY, missed: float = MISSED, splits: int = SPLITS) -> int:
    """Runs after which a pair has met with the wanted certainty: in each it shares
    the first value, then one of two at every further split."""
    met = similarity * (1 - (1 - similarity) ** 2) ** splits
    return math.ceil(math.log(missed) / math.log(1 - met))


class Shingles:
    """Hashes of the shingles of texts; each word is hashed once."""

    def __init__(self):
        self.words, self.hashes = Numbered(), np.zeros(0, np.uint64)

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Flat shingle hashes, and their number for each text."""
        if len(self.words) > 400_000:
            self.__init__()
        parts = [np.fromiter(map(self.words.__getitem__, utf8(text).split()), np.int32) for text in texts]
        if new := list(self.words)[len(self.hashes):]:
            self.hashes = np.concatenate((self.hashes, np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new))))
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        words = np.concatenate([*parts, np.zeros(SHINGLE, np.int32)])
        codes = self.hashes[words] if len(self.hashes) else np.zeros(len(words), np.uint64)
        count = np.where(lengths > 0, np.maximum(lengths - SHINGLE + 1, 1), 0)
        first = gathered(np.cumsum(lengths) - lengths, count)
        size = np.repeat(np.minimum(lengths, SHINGLE), count)
        value = np.zeros(len(first), np.uint64)
        for k in range(SHINGLE):
            value = np.where(k < size, (value ^ codes[first + k]) * MULTIPLIER, value)
            value ^= value >> np.uint64(32)
        return value, count


def mix(*parts) -> np.ndarray:
    """A 64-bit hash of whole numbers."""
    value = np.uint64(0x51ED270B)
    with np.errstate(over="ignore"):
        for part in parts:
            value = (value ^ np.asarray(part).astype(np.uint64)) * MULTIPLIER
            value = value ^ (value >> np.uint64(31))
    return value


def sketch_texts(docs: DataFrame, missed: float = MISSED) -> DataFrame:
    """The sketch of each row's text and its bucket in each run."""
    places = np.random.default_rng(7).permutation(HASHES)[:runs_needed(missed=missed)].tolist()

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                values, count = shingles.of(part["text"].to_pylist())
                worded = np.flatnonzero(count)
                if not len(worded):
                    continue
                begin, short = (np.cumsum(count) - count)[worded], (values >> np.uint64(16)).astype(np.uint32)
                least = np.empty((len(worded), HASHES), np.uint32)
                for k in range(HASHES):
                    mixed = short * ODD[k]
                    least[:, k] = np.minimum.reduceat(mixed ^ (mixed >> np.uint32(15)), begin)
                buckets = np.column_stack([mix(place, least[:, place]) for place in places])
                low = np.ascontiguousarray((least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8))
                kept = part.take(pa.array(worded))
                yield pa.RecordBatch.from_arrays(
                    [kept["doc_id"], kept["text_key"], kept["n_chars"], pa.array([row.tobytes() for row in low], pa.binary()),
                     lists(np.full(len(worded), len(places)), buckets.view(np.int64).ravel(), pa.int64())], ["doc_id", "text_key", "n_chars", "sketch", "buckets"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.length("text").alias("n_chars"), "text")
    return keyed.where("text is not null").mapInArrow(sketches, SKETCHES)


def groups_of(near: np.ndarray) -> np.ndarray:
    """The smallest member of each row's group in a symmetric matrix of links."""
    root = np.full(len(near), -1)
    for seed in range(len(near)):
        if root[seed] < 0:
            root[seed], front = seed, np.array([seed])
            while len(front):
                reached = near[front].any(0) & (root < 0)
                front = np.flatnonzero(reached)
                root[front] = seed
    return root


def agreeing(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which sketches (rows) agree with which others (columns)."""
    agree, columns = np.zeros((len(some), len(others)), np.uint8), np.ascontiguousarray(others.T)
    for k in range(HASHES):
        agree += some[:, k, None] == columns[k]
    return agree >= AGREE


def link_similar(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all texts of a bucket whose sketches agree.

    Large groups of near copies are followed first, from a few seeds: whoever is
    reached is compared only with those that are not.  The rest is compared in
    blocks, each with all that come after it."""
    rest, ends, roots = np.arange(len(sketches)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _ in range(16 if len(rest) > BRUTE_TEXTS else 0):
        seed, front, rest = rest[:1], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = agreeing(sketches[front[:BRUTE_TEXTS]], sketches[rest]).any(0)
            ends.append(rest[near])
            roots.append(np.repeat(seed, near.sum()))
            front, rest = np.concatenate((front[BRUTE_TEXTS:], rest[near])), rest[~near]
    while len(rest):
        block, near = rest[:BRUTE_TEXTS], agreeing(sketches[rest[:BRUTE_TEXTS]], sketches[rest])
        reach = near.astype(np.float32)
        later = np.flatnonzero(near[:, len(block):].any(0)) + len(block)
        ends += [block, rest[later]]  # texts of the block that reach the same text belong together
        roots += [block[groups_of(reach @ reach.T > 0)], block[near[:, later].argmax(0)]]
        rest = rest[len(block):]
    one, two = np.concatenate(ends), np.concatenate(roots)
    return one[one != two], two[one != two]


def candidate_links(texts: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Links that connect all texts whose sketches met in a bucket and agree.
    Texts with equal sketches are linked at once, and one of them goes on."""
    first = texts.groupBy("sketch").agg(F.min("text_key").alias("first"), F.any_value("buckets").alias("buckets"))
    found = texts.join(grown(first), "sketch").where("text_key != first").select(F.col("text_key").alias("a"), F.col("first").alias("b"))
    open_rows = first.select(F.explode("buckets").alias("bucket"), F.col("first").alias("text_key"), "sketch")

    def compare(table: pa.Table) -> pa.Table:
        keys, buckets = table["text_key"].to_numpy(), table["bucket"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
        order = np.argsort(buckets, kind="stable")
        starts, lengths = runs(buckets[order])
        links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        pairs = lengths == 2
        one, two = order[starts[pairs]], order[starts[pairs] + 1]
        close = (sketches[one] == sketches[two]).sum(1) >= AGREE
        links.append((one[close], two[close]))
        for start, length in zip(starts[lengths > 2].tolist(), lengths[lengths > 2].tolist()):
            bucket = order[start:start + length]
            links.append(tuple(bucket[side] for side in link_similar(sketches[bucket])))
        ends = np.column_stack([np.concatenate(side) for side in zip(*links)])
        pairs = np.unique(np.sort(keys[ends], axis=1), axis=0) if len(ends) else keys[ends]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    level = 0
    while True:
        sizes = stored(open_rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
        total, largest = sizes.agg(F.sum("size"), F.max("size")).first()
        sized = open_rows.join(grown(sizes), "bucket")
        tasks = 1 + (total or 0) // bucket_texts
        small = sized.where(F.col("size") <= bucket_texts).withColumn("task", F.pmod(F.xxhash64("bucket"), F.lit(tasks)))
        found = found.unionByName(small.select("task", "bucket", "text_key", "sketch").groupBy("task").applyInArrow(compare, LINKS))
        if (largest or 0) <= bucket_texts:
            return found
        level += 1
        # Near copies would stay together at every split while their rows multiply.
        # Those that share a stretch of the sketch, and a third of the rest in stretches
        # of eight, are linked, and one of them goes on.
        place = lambda salt, size: F.pmod(F.xxhash64("bucket", F.lit(level), F.lit(salt)), F.lit(size)).cast("int")
        large = sized.where(F.col("size") > bucket_texts).select(
            "bucket", "text_key", "sketch", F.col("sketch").substr(place(0, HASHES - COPY_VALUES) + 1, F.lit(COPY_VALUES)).alias("stretch"))
        ones = large.groupBy("bucket", "stretch").agg(F.min("text_key").alias("first"), F.min_by("sketch", "text_key").alias("other"))
        alike = sum((F.col("sketch").substr(k, 8) == F.col("other").substr(k, 8)).cast("int") for k in range(1, HASHES, 8))
        large = stored(large.join(grown(ones), ["bucket", "stretch"]).select(
            "bucket", "text_key", "sketch", "first", ((F.col("text_key") != F.col("first")) & (alike >= HASHES // 24)).alias("copy")), "bucket-copies")
        found = found.unionByName(large.where("copy").select(F.col("text_key").alias("a"), F.col("first").alias("b")))
        values = [F.xxhash64("bucket", at, F.col("sketch").substr(at + 1, F.lit(1))) for at in (place(1, HASHES), place(2, HASHES))]
        open_rows = stored(large.where("not copy").select(F.explode(F.array_distinct(F.array(*values))).alias("bucket"), "text_key", "sketch"), "bucket-split")


def common_shingles(values: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Number of shingles that each two of ``size`` texts share, given distinct
    (shingle, text) pairs.  Shingles with the same owners count together."""
    order = np.argsort(values, kind="stable")
    starts, lengths = runs(values[order])
    owner = owner[order]
    marks = np.random.default_rng(3).integers(1, 2**63, size, dtype=np.uint64)
    pattern = np.add.reduceat(marks[owner], starts)
    kept = np.flatnonzero(lengths > 1)
    kept = kept[np.argsort(pattern[kept], kind="stable")]
    first, times = runs(pattern[kept])
    shared = np.zeros((size, size), np.float32)
    for k in range(0, len(first), 2048):
        one = kept[first[k:k + 2048]]
        holds = np.zeros((len(one), size), np.float32)
        holds[np.repeat(np.arange(len(one)), lengths[one]), owner[gathered(starts[one], lengths[one])]] = 1
        shared += holds.T @ (holds * times[k:k + 2048, None].astype(np.float32))
    return shared


def check_groups(table: pa.Table) -> pa.Table:
    """Exact links within each group of a task; in a pair of different blocks,
    only links from one block to the other."""
    table = table.take(pa.array(np.unique(np.rec.fromarrays([table["root"].to_numpy(), table["text_key"].to_numpy()]), return_index=True)[1]))
    root, keys, copies, block = (table[c].to_numpy() for c in ("root", "text_key", "copies", "block"))
    values, count = Shingles().of(table["text"].to_pylist())
    owner = np.repeat(np.arange(len(keys), dtype=np.uint64), count)
    sets = np.sort(owner << np.uint64(40) | values >> np.uint64(24))
    sets = sets[runs(sets)[0]]
    owner = (sets >> np.uint64(40)).astype(np.int64)
    values, count = sets & np.uint64(2**40 - 1), np.bincount(owner, minlength=len(keys))
    edges = np.concatenate(([0], np.cumsum(count)))
    across = bool(table["across"][0].as_py())
    links, roots = np.zeros(len(keys), np.int64), keys.copy()
    for start, length in zip(*(x.tolist() for x in runs(root))):
        span, own = slice(start, start + length), slice(edges[start], edges[start + length])
        if not length > 1:
            continue
        shared = common_shingles(values[own], owner[own] - start, length)
        near = shared >= SIMILARITY * (count[span, None] + count[None, span] - shared) - 1e-3
        np.fill_diagonal(near, False)
        if across:
            near &= block[span, None] != block[None, span]
        links[span] = near @ copies[span]
        roots[span] = keys[start + groups_of(near)]
    return pa.table({"text_key": keys, "links": links, "root": roots})


def exact_links(docs: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The number of links of each text in a candidate group, and links that
    connect those that belong together."""
    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()).join(
        grown(texts.select(F.col("text_key").alias("node"), "first_doc", "copies", "n_chars")), "node")
    sizes = members.groupBy("root").agg(F.count("*").alias("size"), F.sum("n_chars").alias("chars"))
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK_TEXTS), F.ceil(F.col("chars") / BLOCK_CHARS)).cast("int")
    sizes = stored(sizes.select("root", blocks.alias("blocks"), "chars"), "group-sizes")
    tasks = 1 + (sizes.where("blocks = 1").agg(F.sum("chars")).first()[0] or 0) // BLOCK_CHARS
    placed = members.join(grown(sizes.drop("chars")), "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = stored(placed.select(F.xxhash64("first_doc", "node").alias("row_key"), "node", "root", "copies", "blocks", "block"), "group-members")
    rows = docs.select(F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"), "text").join(grown(members), "row_key")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = rows.select("*", other).select(
        F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(tasks))).alias("task"), F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), F.col("node").alias("text_key"), "root", "copies", "block", (F.col("block") != F.col("other")).alias("across"), "text")
    # within a pair of blocks every row says "across"; a block with itself never does
    return dealt.groupBy("task", "low", "high", "across").applyInArrow(check_groups, CHECKED)


def classify(docs: DataFrame, missed: float = MISSED) -> tuple[DataFrame, DataFrame]:
    """The rows that have words (doc_id, text_key), and for each distinct text
    its root, the first document of its class, and its number of links."""
    sketches = stored(sketch_texts(docs, missed), "sketches")
    texts = stored(sketches.groupBy("text_key").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.any_value("n_chars").alias("n_chars"),
                                                    F.any_value("sketch").alias("sketch"), F.any_value("buckets").alias("buckets")), "texts")
    checked = stored(exact_links(docs, texts, components(candidate_links(texts))), "exact-links")
    roots = components(checked.where("text_key != root").select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("text_key").agg(F.sum("links").alias("links"))
    classes = texts.select("text_key", "first_doc", "copies").join(grown(links), "text_key", "left").join(grown(roots.withColumnRenamed("node", "text_key")), "text_key", "left").select(
        "text_key", "first_doc", F.coalesce("root", "text_key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("doc_id", "text_key"), stored(classes, "classes")


def find_duplicates(docs: DataFrame) -> DataFrame:
    """For each row ``doc_id``, ``class_id`` (the smallest id among the texts
    that hang together by links) and ``n_links``, the other rows whose text is
    a near or exact copy of its own."""
    rows, classes = classify(docs)
    first = classes.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    named = classes.join(grown(first), "root").select("text_key", "class_id", "n_links")
    alone = docs.where(F.coalesce(F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")), F.lit(0)) == 0)
    return rows.join(grown(named), "text_key").select("doc_id", "class_id", "n_links").unionByName(
        alone.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("doc_id").cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each class, the one with the smallest id, with all columns;
    texts without words all stay."""
    _, classes = classify(docs)
    kept = stored(classes.groupBy("root").agg(F.min(F.struct("first_doc", "text_key")).alias("kept")).select(
        F.xxhash64("kept.first_doc", "kept.text_key").alias("kept_row")), "kept-rows")
    row_key = F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text"))
    worded = F.coalesce(F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")), F.lit(0)) > 0
    rows = docs.where(worded).select(row_key.alias("kept_row"), F.struct("*").alias("row"))
    chosen_rows = rows.join(grown(kept), "kept_row").dropDuplicates(["kept_row"]).select("row.*")
    return chosen_rows.unionByName(docs.where(~worded))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus are near or exact copies of others."""
    return find_duplicates(read_documents(spark, tables_dir))

"""Nearest vectors by cosine, in blocks of an int8 matrix product.

Vectors are scaled to length 1 and rounded to whole numbers from -127 to 127.  The
product of a tile of queries and a tile of candidates is then exact, and what rounding
took off each vector bounds how far it may be from the true cosine.  Pairs that could
still be among a query's nearest are computed again from the original vectors in double
precision and kept in one heap for each query.

Candidates are dealt over groups, every query visits each group once, and the best of
all groups are merged.  No pair of vectors is a row of its own.

Vectors that are null or empty, are all zero, or hold a null or non-finite number take
no part, nor do those without ``vec_id``.  Vectors of different lengths are never
compared.  If a ``vec_id`` occurs on several rows, only the one whose vector sorts first
counts.  Ties go to the smaller ``vec_id``; a query with fewer candidates than asked for
has fewer rows.  Other columns are left out, and an empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.llm.common import runs

NEAREST = 5
#: Numbers in one group of candidates: at most, and at least if there are cores for more groups.
LARGEST_GROUP, SMALLEST_GROUP = 32_000_000, 1_000_000
#: Queries and candidates of one tile.
TILE_QUERIES, TILE_CANDIDATES = 512, 8192
#: Longest stretch whose product of whole numbers is exact in single precision.
EXACT_LENGTH = 2**24 // 127**2
#: More than single precision can take off a cosine after the exact product.
SLACK = 1e-5
FOUND = "query_id bigint, vec_id bigint, score double"


def unit_scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, each divided by a power of two so that no
    square is too large or too small.  This changes no cosine."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])


class Vectors:
    """Ids, original vectors, and their int8 form with its error."""

    def __init__(self, ids: np.ndarray, original: np.ndarray):
        self.ids, self.original = ids, original
        self.codes = np.empty(original.shape, np.int8)
        self.scales, self.errors, self.sizes = (np.empty(len(ids), np.float32) for _ in range(3))
        for start in range(0, len(ids), TILE_CANDIDATES):
            part = slice(start, start + TILE_CANDIDATES)
            unit = unit_scaled(original[part])
            unit /= np.sqrt((unit * unit).sum(axis=1))[:, None]
            scale = np.abs(unit).max(axis=1) / 127
            codes = np.rint(unit / scale[:, None])
            rounded = codes * scale[:, None]
            self.codes[part], self.scales[part] = codes, scale
            self.errors[part] = np.sqrt(((unit - rounded) ** 2).sum(axis=1))
            self.sizes[part] = np.sqrt((rounded * rounded).sum(axis=1))

    def __getitem__(self, part: slice) -> Vectors:
        cut = object.__new__(Vectors)
        for name, values in vars(self).items():
            setattr(cut, name, values[part])
        return cut


def product(queries: Vectors, candidates: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Rounded cosines of all pairs of two tiles, and how far off each may be."""
    rounded = 0
    for start in range(0, queries.codes.shape[1], EXACT_LENGTH):
        part = slice(start, start + EXACT_LENGTH)
        rounded = rounded + queries.codes[:, part].astype(np.float32) @ candidates.codes[:, part].astype(np.float32).T
    rounded *= queries.scales[:, None]
    rounded *= candidates.scales
    return rounded, queries.sizes[:, None] * candidates.errors + (queries.errors + SLACK)[:, None]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision.  Equal rows give equal values."""
    a, b = unit_scaled(a), unit_scaled(b)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


class Search:
    """The nearest candidates so far of a tile of queries."""

    def __init__(self, queries: Vectors, n: int):
        self.queries, self.n = queries, n
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.least = np.full(len(queries.ids), -np.inf)

    def visit(self, candidates: Vectors) -> None:
        rounded, error = product(self.queries, candidates)
        at = np.minimum(np.searchsorted(candidates.ids, self.queries.ids), len(candidates.ids) - 1)
        own = np.flatnonzero(candidates.ids[at] == self.queries.ids)
        rounded[own, at[own]] = -np.inf
        least = self.least
        if np.isneginf(least).any() and len(candidates.ids) > self.n:
            # So many candidates are at least this near, whichever they are.
            least = np.maximum(least, np.partition(rounded - error, -self.n, axis=1)[:, -self.n])
        query, candidate = np.nonzero((rounded + error >= least[:, None]) & (rounded > -np.inf))
        for start in range(0, len(query), TILE_CANDIDATES):
            q, c = query[start:start + TILE_CANDIDATES], candidate[start:start + TILE_CANDIDATES]
            scores = cosines(self.queries.original[q], candidates.original[c])
            for place, score, vec_id in zip(q.tolist(), scores.tolist(), candidates.ids[c].tolist()):
                heap = self.heaps[place]
                if len(heap) < self.n:
                    heapq.heappush(heap, (score, -vec_id))
                elif (score, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec_id))
        self.least = np.array([heap[0][0] if len(heap) == self.n else -np.inf for heap in self.heaps])


def first_copies(vectors: np.ndarray, n: int) -> np.ndarray:
    """Which rows have fewer than ``n`` equal rows before them."""
    bits = vectors.view(np.uint32).reshape(len(vectors), -1)
    factors = np.random.default_rng(0).integers(1, 2**63, bits.shape[1], np.uint64) | np.uint64(1)
    digests = np.zeros(len(vectors), np.uint64)
    for column, factor in zip(bits.T, factors):
        digests += column * factor
    order = np.argsort(digests, kind="stable")
    near = np.flatnonzero(digests[order][1:] == digests[order][:-1])
    same = near[(vectors[order[near]] == vectors[order[near + 1]]).all(axis=1)] + 1
    starts, lengths = runs(same - np.arange(len(same)))
    before = np.arange(len(same)) - np.repeat(starts, lengths) + 1
    kept = np.ones(len(vectors), bool)
    kept[order[same[before >= n]]] = False
    return kept


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Group, whether these are queries, ids and vectors of equal length, in the order
    of the rows; of rows with the same id the first."""
    last = None
    for batch in batches:
        group, asked, ids = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("group", "asked", "vec_id"))
        column = batch.column("embedding")
        offsets, values = column.offsets.to_numpy().astype(np.int64), column.values.to_numpy()
        lengths = np.diff(offsets)
        new = np.concatenate(([(group[0], asked[0], ids[0]) != last], (ids[1:] != ids[:-1]) | (asked[1:] != asked[:-1]) | (group[1:] != group[:-1])))
        last = group[-1], asked[-1], ids[-1]
        for start, size in zip(*map(np.ndarray.tolist, runs(2 * group.astype(np.int64) + asked))):
            rows = np.arange(start, start + size)[new[start:start + size]]
            for length in np.unique(lengths[rows]).tolist():
                at = rows[lengths[rows] == length]
                yield group[start], asked[start], ids[at], values[offsets[at][:, None] + np.arange(length)]


def search_groups(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The nearest ``n`` in each group: its candidates come first, then the queries."""
    current, waiting, tiles = None, {}, {}
    for group, asked, ids, vectors in _parts(batches):
        if group != current:
            current, waiting, tiles = group, {}, {}
        length = vectors.shape[1]
        if not asked:
            waiting.setdefault(length, []).append((ids, vectors))
            continue
        if length in waiting:
            all_ids, all_vectors = map(np.concatenate, zip(*waiting.pop(length)))
            # Of equal vectors only the smallest ids can be among the nearest, and a
            # query may itself be one of them.
            kept = first_copies(all_vectors, n + 1)
            tiles[length] = Vectors(all_ids[kept], all_vectors[kept])
        if length not in tiles:
            continue
        queries, candidates = Vectors(ids, vectors), tiles[length]
        for start in range(0, len(ids), TILE_QUERIES):
            search = Search(queries[start:start + TILE_QUERIES], n)
            for first in range(0, len(candidates.ids), TILE_CANDIDATES):
                search.visit(candidates[first:first + TILE_CANDIDATES])
            found = [(query, -negative, score) for query, heap in zip(search.queries.ids.tolist(), search.heaps) for score, negative in heap]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors with an id and a direction."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, n: int = NEAREST) -> DataFrame:
    """The ``n`` vectors nearest to each query: ``query_id, rank, vec_id, score``.  Both
    tables have ``vec_id`` and ``embedding``; a query is no candidate of its own."""
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    numbers = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0
    groups = max(-(-numbers // LARGEST_GROUP), min(spark.sparkContext.defaultParallelism, -(-numbers // SMALLEST_GROUP)), 1)
    candidates = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), F.lit(False).alias("asked"), "vec_id", "embedding")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("asked"), "vec_id", "embedding")
    rows = candidates.unionByName(asked).repartitionById(groups, F.col("group")).sortWithinPartitions("group", "asked", "vec_id", "embedding")
    found = rows.mapInArrow(lambda batches: search_groups(batches, n), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The nearest vectors of each vector whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))

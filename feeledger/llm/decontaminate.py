"""Benchmark decontamination: find documents that hold benchmark items, also
where a question was given other numbers, names or units.

Both sides are turned into templates: numbers, names (capitalised words within a
sentence) and units after a number become placeholders, and neighbouring ones
become one, so that 'New York' can stand for 'Paris'.  A second form takes
capitalised words that open a sentence for names too; a match in either form
counts.  Windows of :data:`WINDOW` template words are hashed and joined.  The
windows of one item that match at about the same offset must cover enough of the
item, and one value behind the placeholders must stay one value.

The document side first drops windows that no item can have, by a bitmap of
fixed size; the join then compares the full hashes.

Items shorter than a window are one window of their own length, for which
documents are searched as well.  Windows with fewer than :data:`MIN_LITERAL`
ordinary words say too little as templates; items that only have such windows are
found by their exact words.  Items of fewer than :data:`MIN_LITERAL` words stand in
many texts that have nothing to do with the question; they are not searched for, and
:func:`too_short` lists them.  Windows that many items share, such as those of a common
instruction, do not count unless an item has no others.  Null and empty texts match
nothing.  Repeated rows
are reported each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.llm.common import Numbered, documents as read_documents, gathered, lists, stored

WINDOW = 8
MIN_LITERAL = 4
#: Share of an item's windows that a document must hold.
MIN_COVERAGE = 0.5
BITMAP_BITS = 2**25
#: A window that more items share does not tell them apart.
COMMON_ITEMS = 50

NUMBER_WORDS = frozenset("two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split())
UNITS = frozenset("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
                  "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons "
                  "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
                  "dollar dollars cent cents euro euros percent degrees mph kmh".split())
NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*(%|st|nd|rd|th)?")

LITERAL, NUMERIC, NAME_LIKE, UNIT_LIKE = range(4)
#: Template codes of placeholders for numbers, names and units.
PLACEHOLDERS = np.array([0, 11, 12, 13], np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Which words are placeholders: names within sentences, also those that open one, none.
INNER_NAMES, ALL_NAMES, EXACT = range(3)
TEMPLATE_FORMS = (INNER_NAMES, ALL_NAMES)

HITS = "doc_id long, text_key long, form int, size int, place int, word int, window long, slots array<array<long>>"
LEAKS = "doc_id long, text_key long, item_id long, coverage double, first_word int, values_changed boolean"


class Words(NamedTuple):
    """The words of several texts, one after another."""

    surface: np.ndarray
    kind: np.ndarray
    opening: np.ndarray
    text: np.ndarray
    starts: np.ndarray


class Units(NamedTuple):
    """Template words: each is one word or a run of placeholders."""

    codes: np.ndarray
    slot: np.ndarray
    first: np.ndarray
    width: np.ndarray
    text: np.ndarray
    place: np.ndarray
    count: np.ndarray


def describe(word: str) -> tuple[int, int, bool]:
    """Hash of the word without case and outer punctuation, what it may stand
    for, and whether a sentence ends with it."""
    bare = word.strip(".,;:!?\"'()[]{}«»“”‘’…")
    low = bare.lower()
    kind = (NUMERIC if NUMBER.fullmatch(bare) or low in NUMBER_WORDS else UNIT_LIKE if low in UNITS
            else NAME_LIKE if bare[:1].isupper() and not bare.isupper() else LITERAL)
    return xxhash.xxh3_64_intdigest(low), kind, word.rstrip("\"')]}»”’")[-1:] in (".", "!", "?", ":")


class Templates:
    """Template codes of texts; what a word is like is looked up once."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbered()
        self.hashes, self.kinds, self.ends = np.zeros(0, np.uint64), np.zeros(0, np.int8), np.zeros(0, bool)

    def words(self, texts: list[str | None]) -> Words:
        if len(self.numbers) > 500_000:
            self.forget()
        parts = [np.fromiter(map(self.numbers.__getitem__, (text or "").split()), np.int32) for text in texts]
        new = list(self.numbers)[len(self.hashes):]
        if new:
            hashes, kinds, ends = zip(*map(describe, new))
            self.hashes = np.concatenate((self.hashes, np.array(hashes, np.uint64)))
            self.kinds = np.concatenate((self.kinds, np.array(kinds, np.int8)))
            self.ends = np.concatenate((self.ends, np.array(ends, bool)))
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        words = np.concatenate([np.zeros(0, np.int32), *parts])
        starts = np.cumsum(lengths) - lengths
        opening = np.concatenate(([True], self.ends[words]))[:len(words)]
        opening[starts[lengths > 0]] = True
        return Words(self.hashes[words], self.kinds[words], opening, np.repeat(np.arange(len(parts)), lengths), starts)


def template(words: Words, form: int) -> Units:
    surface, kind, opening, text, starts = words
    before = lambda marks: np.concatenate(([False], marks))[:len(marks)]
    slot = np.zeros(len(surface), bool)
    if form != EXACT:
        name = kind == NAME_LIKE
        slot = (kind == NUMERIC) | (name if form == ALL_NAMES else name & ~opening) | (kind == UNIT_LIKE) & before(kind == NUMERIC)
    first = np.flatnonzero(~(slot & before(slot) & ~opening))
    text = text[first]
    count = np.bincount(text, minlength=len(starts))
    return Units(np.where(slot[first], PLACEHOLDERS[kind[first]], surface[first]), slot[first], first, np.diff(np.append(first, len(surface))), text,
                 np.arange(len(first)) - (np.cumsum(count) - count)[text], count)


def windows(units: Units, form: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first unit of each window of ``size`` units that says enough, and its hash."""
    total = len(units.codes)
    codes, value = np.concatenate((units.codes, np.zeros(size, np.uint64))), np.full(total, 64 * form + size, np.uint64)
    for k in range(size):
        value = (value + codes[k:k + total]) * MULTIPLIER ^ (value >> np.uint64(29))
    literal = np.concatenate(([0], np.cumsum(~units.slot), np.full(size, np.count_nonzero(~units.slot))))
    said = literal[size:size + total] - literal[:total]
    at = np.flatnonzero((units.place + size <= units.count[units.text]) & ((said >= MIN_LITERAL) | (form == EXACT)))
    return at, value[at]


def window_rows(batch: pa.RecordBatch, words: Words, units: Units, form: int, size: int, at: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    """The chosen windows with the values behind their placeholders."""
    text, inside = units.text[at], gathered(at, np.full(len(at), size))
    marked = units.slot[inside]
    filled = np.bincount(np.repeat(np.arange(len(at)), size)[marked], minlength=len(at))
    slots, width = units.first[inside[marked]], units.width[inside[marked]]
    values = lists(width, words.surface[gathered(slots, width)].view(np.int64), pa.int64())
    every = lambda number: pa.array(np.full(len(at), number, np.int32))
    return pa.RecordBatch.from_arrays([
        batch["doc_id"].take(pa.array(text)), batch["text_key"].take(pa.array(text)), every(form), every(size), pa.array(units.place[at].astype(np.int32)),
        pa.array((units.first[at] - words.starts[text]).astype(np.int32)), pa.array(value.view(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(filled))).astype(np.int32)), values)],
        ["doc_id", "text_key", "form", "size", "place", "word", "window", "slots"])


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Hashed windows of benchmark items (doc_id, text_key, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for part in batches:
            words = templates.words(part["text"].to_pylist())
            told = np.zeros(len(part), bool)
            for form in (*TEMPLATE_FORMS, EXACT):
                units = template(words, form)
                sizes = np.where((form == EXACT) & (units.count < MIN_LITERAL), 0, np.minimum(units.count, window))
                for size in np.unique(sizes[sizes > 0]).tolist():
                    at, value = windows(units, form, size)
                    own = (sizes[units.text[at]] == size) & ~(told[units.text[at]] & (form == EXACT))
                    at, value = at[own], value[own]
                    told[units.text[at]] = True
                    yield window_rows(part, words, units, form, size, at, value)

    return items.mapInArrow(hashed, HITS)


def document_windows(docs: DataFrame, kinds: list[tuple[int, int]], bitmap: np.ndarray) -> DataFrame:
    """Hashed windows of ``docs`` (doc_id, text_key, text) in the given forms and
    sizes whose bit is set."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, bits = Templates(), shared.value
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                words = templates.words(part["text"].to_pylist())
                for form in sorted({form for form, _ in kinds}):
                    units = template(words, form)
                    for size in (size for other, size in kinds if other == form):
                        at, value = windows(units, form, size)
                        keys = value % np.uint64(BITMAP_BITS)
                        set_bits = np.flatnonzero(bits[keys >> np.uint64(3)] >> (keys & np.uint64(7)).astype(np.uint8) & 1)
                        yield window_rows(part, words, units, form, size, at[set_bits], value[set_bits])

    return docs.mapInArrow(hits, HITS)


def item_bitmap(windows: DataFrame) -> np.ndarray:
    """One bit per window hash; at most BITMAP_BITS / 64 rows reach the driver."""
    bit = F.pmod(F.col("window"), F.lit(BITMAP_BITS))
    rows = windows.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("lane")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits")).toPandas()
    lanes = np.zeros(BITMAP_BITS // 64, np.int64)
    lanes[rows["lane"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return lanes.view(np.uint8)


def joined_values(known: dict, windows: Iterable[dict]) -> dict | None:
    """The document's value for each value of the item, or None if one has two.
    Runs of equally many words are compared word by word."""
    values = dict(known)
    for window in windows:
        for old, new in zip(window["item_slots"], window["slots"]):
            for a, b in zip(old, new) if len(old) == len(new) else [(tuple(old), tuple(new))]:
                if values.setdefault(a, b) != b:
                    return None
    return values


def best_match(found: list[dict], needed: float, reach: int) -> tuple[int, int, bool] | None:
    """The most windows of an item that match at one offset or up to ``reach``
    beside it, the word where the item starts, and whether values were changed."""
    offsets, best = {}, None
    for window in found:
        offsets.setdefault(window["place"] - window["item_place"], {})[window["item_place"]] = window
    for start in sorted(offsets):
        near = [at for step in range(reach + 1) for at in dict.fromkeys((start - step, start + step)) if at in offsets]
        if sum(len(offsets[at]) for at in near) < needed:
            continue
        values, covered = joined_values({}, offsets[start].values()), dict(offsets[start])
        if values is None:
            continue
        for at in near[1:]:
            new = {place: window for place, window in offsets[at].items() if place not in covered}
            if (more := joined_values(values, new.values())) is not None:
                values, covered = more, covered | new
        if len(covered) >= needed and (best is None or len(covered) > best[0]):
            first = covered[min(covered)]
            best = len(covered), first["word"] - first["item_word"], any(a != b for a, b in values.items())
    return best


def distinctive(items: DataFrame) -> DataFrame:
    """The windows that few items share; all windows of items that have none."""
    shared = items.groupBy("window").agg(F.count_distinct("text_key").alias("n_items"))
    rarest = F.min("n_items").over(Window.partitionBy("doc_id", "text_key", "form"))
    return items.join(shared, "window").withColumn("rarest", rarest).where((F.col("n_items") <= COMMON_ITEMS) | (F.col("rarest") > COMMON_ITEMS)).select(items.columns)


def too_short(benchmark: DataFrame) -> DataFrame:
    """Items (item_id, text) with too few words to be searched for."""
    return benchmark.where(F.size(F.filter(F.split("text", r"\s+"), lambda word: word != "")) < MIN_LITERAL)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold an item of ``benchmark`` (item_id, text): the share
    of the item found, and whether its values were changed."""
    keyed = lambda df, key: df.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").where("text is not null")
    items = stored(distinctive(stored(item_windows(keyed(benchmark, "item_id"), window), "item-windows")), "benchmark-windows")
    kinds = sorted((row.form, row.size) for row in items.select("form", "size").distinct().collect())
    sizes = items.groupBy("doc_id", "text_key", "form").agg(F.count_distinct("place").alias("item_windows"))
    known = items.join(sizes, ["doc_id", "text_key", "form"]).select(
        F.col("doc_id").alias("item_id"), F.col("text_key").alias("item_key"), F.col("place").alias("item_place"), F.col("word").alias("item_word"), "window",
        F.col("slots").alias("item_slots"), "item_windows")
    found = document_windows(keyed(docs, "doc_id"), kinds, item_bitmap(items)).join(known, "window")
    groups = found.groupBy("doc_id", "text_key", "item_id", "item_key", "form").agg(
        F.first("item_windows").alias("item_windows"), F.collect_list(F.struct("place", "word", "item_place", "item_word", "item_slots", "slots")).alias("found"))
    likely = groups.where(F.size(F.array_distinct("found.item_place")) >= min_coverage * F.col("item_windows"))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                if best := best_match(row["found"], min_coverage * row["item_windows"], window):
                    rows.append((row["doc_id"], row["text_key"], row["item_id"], best[0] / row["item_windows"], *best[1:]))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 ["doc_id", "text_key", "item_id", "coverage", "first_word", "values_changed"])

    return likely.mapInArrow(matches, LEAKS).groupBy("doc_id", "text_key", "item_id").agg(
        F.max("coverage").alias("coverage"), F.min("first_word").alias("first_word"), F.min("values_changed").alias("values_changed"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    leaks = stored(find_leaks(docs, benchmark).select(F.col("text_key").alias("leaked")).distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leaked"], "left_anti")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the corpus that hold benchmark items."""
    return find_leaks(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir)).drop("text_key")

"""Quality rules: counts over each whole text, two fixed limits, and an
isolation forest that finds documents whose counts are unlike the rest.

An isolation forest cuts the space of rule statistics at random; rows that end
up alone after few cuts are unusual.  The forest is fitted on a bounded random
sample (:data:`TREES` trees of :data:`TREE_ROWS` rows), as the method asks; the
score above which a document is rejected is the one with the fewest wrong verdicts
on all labelled documents, good and bad.  :func:`held_out_shares` tells how well
that works on labels that were not used.

Words are runs of characters other than ASCII white space.  A null or empty
text has no words and fails the limits.  Every row is judged by its own text,
so repeated rows and null ids get the same verdict as any other.
"""

from __future__ import annotations

from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feeledger.llm.common import documents as read_documents, stored, utf8

TREES = 100
TREE_ROWS = 256
#: Scores are compared in steps of 1 / SCORE_STEPS.
SCORE_STEPS = 2000

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
SYMBOL_BYTES = SYMBOLS.encode()
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_separators", "n_symbol_words", "n_doubled"]
COUNTS_TYPE = StructType([StructField(name, LongType()) for name in COUNTS])


class Forest(NamedTuple):
    """Per tree and node (children of node i are 2i+1 and 2i+2): the feature
    to compare, the cut, and for leaves (feature -1) the path length."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    usual: float


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered, total = 0, 0
    for at, one in enumerate(windows):
        if found[one] > 1:
            total += at + window - max(covered, at)
            covered = at + window
    return total


def symbol_words(words: list[bytes]) -> tuple[int, int]:
    """Words of symbols alone, as between the entries of a menu, and all words
    that begin or end with a symbol."""
    return sum(not word.strip(SYMBOL_BYTES) for word in words), sum(word.strip(SYMBOL_BYTES) != word for word in words)


def count_rules(text: str | None) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for one text."""
    text = text or ""
    raw = utf8(text)
    words = raw.split()
    seen, n_lines, n_dup = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            n_lines += 1
            n_dup += line in seen
            seen.add(line)
    n_symbols = sum(map(text.count, SYMBOLS))
    return (len(words), len(text) - sum(map(text.count, SPACES)), n_symbols, n_dup,
            repeated_words(words), n_lines, len(raw) - len(raw.translate(None, UPPER)), text.count("!") + text.count("?"),
            *(symbol_words(words) if n_symbols else (0, 0)), sum(map(eq, words, words[1:])))


def features(counts: pd.DataFrame) -> np.ndarray:
    """Shares that do not depend on a text's length, one row per document."""
    c = counts[COUNTS].to_numpy(np.float64)
    words, chars, symbols, dup_lines, repeats, lines, upper, marks, separators, symbol_words, doubled = c.T
    of = lambda part, whole: part / np.maximum(whole, 1)
    return np.column_stack([of(chars, words), of(symbols, chars), of(dup_lines, lines), of(repeats, words),
                            of(upper, chars), of(marks, words), of(separators, words), of(symbol_words, words), of(doubled, words)])


def usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length in a random search tree over n rows."""
    n = np.maximum(np.asarray(n, np.float64), 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, 0.0)


def grow(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    """A forest over sampled feature rows."""
    rng = np.random.default_rng(seed)
    size = min(tree_rows, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    nodes = 2 ** (depth + 1) - 1
    feature, cut, path = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        open_nodes = [(0, 0, rows[rng.permutation(len(rows))[:size]])]
        while open_nodes:
            node, level, part = open_nodes.pop()
            low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
            splits = np.flatnonzero(high > low)
            if level == depth or not len(splits):
                path[tree, node] = level + float(usual_path(len(part)))
                continue
            k = rng.choice(splits)
            feature[tree, node], cut[tree, node] = k, rng.uniform(low[k], high[k])
            right = part[:, k] >= cut[tree, node]
            open_nodes += [(2 * node + 1, level + 1, part[~right]), (2 * node + 2, level + 1, part[right])]
    return Forest(feature, cut, path, max(float(usual_path(size)), 1.0))


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1; near 1 for rows that few cuts isolate."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for feature, cut, path in zip(forest.feature, forest.cut, forest.path):
        node = np.zeros(len(rows), np.int64)
        while (inner := feature[node] >= 0).any():
            right = rows[every, np.maximum(feature[node], 0)] >= cut[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        total += path[node]
    return 2.0 ** (-total / len(forest.feature) / forest.usual)


@F.pandas_udf(COUNTS_TYPE)
def rule_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_rules(text) for text in texts], columns=COUNTS)


def base_failed(n_words, n_repeat_words):
    """The two fixed limits, for columns and for numbers."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the rule counts of every row."""
    return docs.select("doc_id", rule_counts("text").alias("counts")).select("doc_id", "counts.*")


def scorer(forest: Forest):
    """A column function from rule counts to the anomaly score."""

    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(anomaly(forest, features(counts)))

    return score


def fit(counts: DataFrame, labels: DataFrame, sample_rows: int = TREES * TREE_ROWS) -> Forest:
    """A forest over about ``sample_rows`` random rows of the counts table.
    Documents labelled bad are left out, or many of one kind would look usual."""
    total = counts.count()
    share = min(1.0, sample_rows / max(total, 1))
    rows = counts.where(F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(1_000_003)) < share * 1_000_003)
    usual = rows.join(labels.where("quality = 0").select("doc_id"), "doc_id", "left_anti")
    return grow(features(usual.select(*COUNTS).toPandas()))


def label_steps(scored: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """How many labelled good and bad documents that pass the fixed limits have
    each score, in steps, from the lowest."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    return scored.where(~F.col("base_failed")).join(known, "doc_id").groupBy(F.ceil(F.col("score") * SCORE_STEPS).alias("step")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).toPandas().sort_values("step")


def calibrate(scored: DataFrame, labels: DataFrame) -> float:
    """The score whose excess rejects documents with the fewest wrong verdicts:
    good ones rejected and bad ones kept.  Infinite without good labels."""
    steps = label_steps(scored, labels)
    if not steps["good"].sum():
        return float("inf")
    wrong = steps["good"].sum() - steps["good"].cumsum() + steps["bad"].cumsum()
    return float(steps["step"][wrong == wrong.min()].iloc[-1]) / SCORE_STEPS


def learn_from(counts: DataFrame, labels: DataFrame) -> tuple[DataFrame, Forest, float]:
    """The counts with their scores, the forest, and the score above which a
    document is rejected."""
    forest = fit(counts, labels)
    scored = counts.withColumns({"score": scorer(forest)(F.struct(*COUNTS)),
                                 "base_failed": base_failed(F.col("n_words"), F.col("n_repeat_words"))})
    return scored, forest, calibrate(scored, labels)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Forest, float]:
    """The same for the counts of every document."""
    return learn_from(stored(with_counts(docs), "rule-counts"), labels)


def held_out_shares(docs: DataFrame, labels: DataFrame, parts: int = 5) -> tuple[float, float]:
    """The share of bad documents that the forest rejects and of good ones that
    it loses, among those that pass the fixed limits.  Each part of the labels is
    judged by a forest and a limit learned from the other parts."""
    counts, part, found = stored(with_counts(docs), "rule-counts"), F.pmod(F.xxhash64("doc_id"), F.lit(parts)), []
    for k in range(parts):
        scored, _, limit = learn_from(counts, labels.where(part != k))
        steps = label_steps(scored, labels.where(part == k))
        over = steps["step"] > limit * SCORE_STEPS
        found.append([steps["bad"][over].sum(), steps["bad"].sum(), steps["good"][over].sum(), steps["good"].sum()])
    caught, bad, lost, good = np.sum(found, axis=0)
    return float(caught / max(bad, 1)), float(lost / max(good, 1))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, score and whether it is kept."""
    scored, _, limit = learn(docs, labels)
    return scored.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("score") <= limit)).alias("kept"), "score")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that the rules keep, with all their columns.  The second look
    at each text saves moving the texts to a table of verdicts."""
    _, forest, limit = learn(docs, labels)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        counts = pd.DataFrame([count_rules(text) for text in texts], columns=COUNTS)
        failed = base_failed(counts["n_words"], counts["n_repeat_words"])
        return ~failed & (anomaly(forest, features(counts)) <= limit)

    return docs.where(good("text"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus are fit for training, and why not."""
    return judge(read_documents(spark, tables_dir), read_labels(spark, tables_dir))

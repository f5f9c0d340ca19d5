"""URL filters: host and path rules first, then a list of blocked URLs.

The blocked list can be as long as the page table, so it is not sent to every
task.  A blocked Bloom filter of bounded size is: each canonical URL sets eight
bits within one block of 64 bytes.  URLs that miss a bit are surely not listed;
the rest are joined with the list itself, which removes the false positives.
A filter too small for its list only lets more URLs through to the join.

A null URL, or one without ``://``, has an empty host and path; no rule fits it
and it is allowed.  Repeated rows all get the same verdict.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm.common import stored

LANES = 8
BITS_PER_URL = 16
MAX_FILTER_BYTES = 16 * 2**20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only track visitors.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)="


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def longest_rule(rules: list[Rule], host: Column, path: Column, field: str) -> Column:
    """``field`` of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        chosen = F.when(fits(rule, host, path), F.lit(getattr(rule, field))).otherwise(chosen)
    return chosen


def canonical(url: Column) -> Column:
    """One spelling for URLs that lead to the same page: no scheme, ``www.``,
    default port, fragment, closing slash or tracking parameter, and the other
    parameters in order."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda part: (part != "") & ~part.rlike(TRACKING)))
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lane_bit(key: Column, lane: int) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 6 * lane), F.lit(64)).cast("int")


def bloom_filter(listed: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> np.ndarray:
    """Blocks of eight 64-bit words over the column ``listed_url``, built as an
    aggregate; at most ``max_bytes`` reach the driver."""
    urls = listed.count()
    blocks = int(max(1, min(max_bytes // (8 * LANES), -(-urls * BITS_PER_URL // (64 * LANES)))))
    keys = listed.select(F.xxhash64("listed_url").alias("key"), F.pmod(F.xxhash64("listed_url", F.lit(1)), F.lit(blocks)).alias("block"))
    rows = keys.groupBy("block").agg(*(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _lane_bit(F.col("key"), lane))).alias(f"lane{lane}") for lane in range(LANES))).toPandas()
    table = np.zeros((blocks, LANES), np.int64)
    table[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.int64)
    return table.view(np.uint64)


def may_hold(table: np.ndarray, keys: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """False for keys that were surely not put into the filter."""
    keys, found = keys.astype(np.int64).view(np.uint64), np.ones(len(keys), bool)
    for lane in range(LANES):
        bit = (keys >> np.uint64(6 * lane)) & np.uint64(63)
        found &= (table[blocks, lane] >> bit) & np.uint64(1) == 1
    return found


def filter_urls(pages: DataFrame, blocked: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``page_id``, host, path, the rule that fits and the verdict of each row
    of ``pages``.  ``blocked`` has the listed addresses in its column ``url``."""
    listed = stored(blocked.where("url is not null").select(canonical(F.col("url")).alias("listed_url")).where("listed_url != ''").distinct(), "blocked-urls")
    table = pages.sparkSession.sparkContext.broadcast(bloom_filter(listed))

    @F.pandas_udf("boolean")
    def possibly_listed(keys: pd.Series, places: pd.Series) -> pd.Series:
        blocks = np.mod(places.to_numpy(np.int64), len(table.value))
        return pd.Series(may_hold(table.value, keys.to_numpy(np.int64), blocks))

    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), longest_rule(rules, host, path, "text").alias("rule"),
                          longest_rule(rules, host, path, "verdict").alias("ruled"), canonical(F.col("url")).alias("canonical_url"))
    judged = judged.withColumn("possible", F.coalesce(possibly_listed(F.xxhash64("canonical_url"), F.xxhash64("canonical_url", F.lit(1))), F.lit(False)))
    hits = judged.where("possible").join(listed.withColumn("listed", F.lit(True)), F.col("canonical_url") == F.col("listed_url"), "left")
    every = judged.where("not possible").withColumn("listed", F.lit(False)).unionByName(hits.drop("listed_url"))
    by_list = F.when(F.coalesce("listed", F.lit(False)), "block").otherwise("allow")
    return every.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_list).alias("verdict"), "canonical_url",
                        F.coalesce("listed", F.lit(False)).alias("listed"))

"""Vector search against all cosines, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from feeledger.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, rank string"


def all_cosines(vectors: dict, queries: list, n: int) -> set:
    found = set()
    for query in queries:
        x = np.array(vectors[query], np.float32).astype(float)
        scores = []
        for vec_id, other in vectors.items():
            if vec_id != query and len(other) == len(x):
                y = np.array(other, np.float32).astype(float)
                scores.append((-round(float((x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum())), 12), vec_id))
        found |= {(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(scores)[:n], 1)}
    return found


def rows(found) -> set:
    return {(r.query_id, r["rank"], r.vec_id, round(r.score, 12)) for r in found.collect()}


@pytest.mark.parametrize("group_numbers", [1_000_000, 400])
def test_nearest_match_all_cosines(spark, monkeypatch, group_numbers):
    monkeypatch.setattr(nv, "LARGEST_GROUP", group_numbers)
    rng = np.random.default_rng(4)
    vectors = {k: rng.normal(size=12).tolist() for k in range(300)}
    vectors |= {k: vectors[3] for k in range(300, 340)}  # many copies, whose ties go to the smaller id
    vectors |= {400: [1e-30] * 12, 401: [3e30] * 12, 402: [1.0, 2.0], 403: [2.0, 4.1], 404: [5.0]}
    odd = [(500, None), (501, []), (502, [0.0] * 12), (503, [1.0] * 11 + [None]), (504, [float("nan")] * 12), (505, [float("inf")] * 12), (None, [1.0] * 12), (7, [9.0] * 12)]
    vectors[7] = [-9.0] * 12  # the first of two rows with this id
    table = spark.createDataFrame([(k, v, "clash") for k, v in [*vectors.items(), *odd]], SCHEMA).repartition(5)
    queries = [0, 3, 7, 310, 400, 401, 402, 404]
    asked = table.where(table.vec_id.isin([*queries, 500, 502, 504]))
    assert rows(nv.nearest(table, asked, 5)) == all_cosines(vectors, queries, 5)


def test_error_bounds_hold():
    rng = np.random.default_rng(6)
    for length in (1, 3, 64, 2500):
        a, b = (nv.Vectors(np.arange(40), rng.normal(size=(40, length)) ** 3) for _ in range(2))
        rounded, error = nv.product(a, b)
        true = np.array([[nv.cosines(x[None], y[None])[0] for y in b.original] for x in a.original])
        assert (np.abs(true - rounded) <= error).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nv.nearest(none, none).count() == 0

"""The bit-sliced search against scores that numpy computes one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from twinledger.llm.vector_search import top_k_products

SCHEMA = "vec_id long, embedding array<float>, score long, lane string"


def _expected(rows, queries, k):
    def number(vector):
        fits = vector is not None and all(x is not None and math.isfinite(x) and abs(256 * x) < 2**24 for x in vector)
        return np.pad(np.floor(256 * np.array(vector, float)).astype(int), (0, 9 - len(vector))) if fits else None

    known = [(r[0], number(r[1])) for r in rows if r[0] is not None and number(r[1]) is not None]
    out = []
    for query_id, vector in [(r[0], number(r[1])) for r in queries if r[0] is not None and number(r[1]) is not None]:
        scored = sorted((-int(v @ vector), i) for i, v in known if i != query_id)[:k]
        out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "group"), [(32_768, 256), (70, 7)])
def test_search_is_exact_with_ties_odd_vectors_and_repeated_rows(spark, block, group):
    draw = np.random.default_rng(1)
    vectors = [[float(x) for x in draw.integers(-3, 3, 9) / 4] for _ in range(400)]  # few values, so scores tie
    vectors += [None, [], [None] * 9, [math.nan] * 9, [math.inf] + [0.0] * 8, [1e30] * 9, [60_000.0] * 9, [1.0], [0.0] * 9]
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors)] + [(None, [1.0] * 9, 1, "x")]
    rows += rows[:30]
    queries = rows[::17]
    made = [spark.createDataFrame(x, SCHEMA).repartition(4) for x in (rows, queries)]
    assert sorted(map(tuple, top_k_products(*made, k=6, block_rows=block, group_queries=group).collect())) == _expected(rows, queries, 6)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(1, [0.5]), (2, [-0.5]), (3, [0.25])], "vec_id long, embedding array<float>")
    got = sorted(map(tuple, top_k_products(table, table.where("vec_id = 1")).collect()))
    assert got == [(1, 1, 3, 128 * 64), (1, 2, 2, -128 * 128)]
    empty = table.where("vec_id < 0")
    assert top_k_products(empty, table).count() == top_k_products(table, empty).count() == 0
    assert top_k_products(table.where("vec_id = 1"), table.where("vec_id = 1")).count() == 0

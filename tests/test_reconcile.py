"""Reconciliation: the gold result and summary against reference SQL, edge rows and the skew-safe join."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, rows_of, table_sets
from twinledger.operators.joins import SkewPolicy, full_outer_join
from twinledger.operators.reconcile import ORDERS_VS_PAYMENTS, reconcile
from twinledger.operators.summary import summarize
from twinledger.plans import feeds, layer_jobs, layers

RESULT_COLUMNS = [
    "order_id", "erp_order_date", "gateway_transaction_date", "customer_id", "erp_amount", "gateway_amount",
    "amount_difference", "erp_currency", "gateway_currency", "erp_status", "gateway_status", "exists_in_erp",
    "exists_in_gateway", "erp_payment_method", "gateway_payment_method", "reconciliation_status",
]


@pytest.mark.parametrize("which", table_sets("sf0.01", "odd"))
def test_gold_matches_reference_sql(spark, data_root, which):
    folder = str(data_root / which)
    result = layer_jobs.gold_result_frame(spark, folder)
    assert result.columns == RESULT_COLUMNS + ["ingestion_date"]
    names, expected = duck(folder, layer_jobs.RECON_ORDER_RESULT_SQL)
    assert names == RESULT_COLUMNS
    assert_same_rows(rows_of(result, RESULT_COLUMNS), expected)


def test_summary_matches_reference_sql(spark, sf01):
    got = rows_of(layers.gold_summary(layer_jobs.gold_result_frame(spark, sf01)))
    names, expected = duck(sf01, layer_jobs.RECONCILIATION_SUMMARY_SQL)
    assert_same_rows(got, expected)
    total, matched, divergent, *_ = got[0][:3] + got[0][3:]
    assert sum(got[0][3:7]) + matched == total and divergent == total - matched


def test_summary_of_empty_input(spark):
    empty = spark.createDataFrame([], "reconciliation_status string")
    row = summarize(empty).collect()[0]
    assert row.total_orders == 0
    assert all(row[c] is None for c in summarize(empty).columns[1:])


def _orders(spark, rows):
    raw = spark.createDataFrame(
        [(k, "2026-01-05", "C1", a, "BRL", "PIX", s, "f.csv", datetime(2026, 1, 6, tzinfo=timezone.utc)) for k, a, s in rows],
        feeds.RAW_ORDERS_DDL,
    )
    return layers.silver_orders(layers.bronze_orders(raw, None))


def _payments(spark, rows):
    raw = spark.createDataFrame(
        [(f"T{i}", k, "2026-01-05 12:00:00", a, "BRL", "PIX", s, "g.csv", datetime(2026, 1, 6, tzinfo=timezone.utc))
         for i, (k, a, s) in enumerate(rows)],
        feeds.RAW_TRANSACTIONS_DDL,
    )
    return layers.silver_transactions(layers.bronze_transactions(raw, None))


EDGE_CASES = [
    # (erp row or None, gateway row or None, expected outcome); rows are (key, amount, status)
    (("E1", "100.01", "PAID"), ("E1", "100.00", "APPROVED"), "MATCHED"),
    (("E2", "100.00", "PAID"), ("E2", "100.01", "APPROVED"), "MATCHED"),
    (("E3", "100.00", "PAID"), ("E3", "100.02", "APPROVED"), "AMOUNT_MISMATCH"),
    (("E4", "10.00", "PAID"), ("E4", "9.00", "PENDING"), "AMOUNT_MISMATCH"),
    (("E5", "10.00", "PAID"), ("E5", "n/a", "APPROVED"), "MATCHED"),
    (("E6", None, "PAID"), ("E6", "10.00", "PENDING"), "STATUS_MISMATCH"),
    (("E7", "10.00", None), ("E7", "10.00", "APPROVED"), "MATCHED"),
    (("E8", "10.00", "PENDING"), ("E8", "10.00", "pending"), "MATCHED"),
    (("E9", "10.00", "PAID"), ("E9", "10.00", " approved"), "STATUS_MISMATCH"),
    (("E10", "10.00", "APPROVED"), ("E10", "10.00", "APPROVED"), "STATUS_MISMATCH"),
    (("E11", "99999999.99", "PAID"), ("E11", "-1.00", "APPROVED"), "AMOUNT_MISMATCH"),
    (("  ", "10.00", "PAID"), (" ", "10.00", "APPROVED"), "MATCHED"),
]


@pytest.mark.parametrize(
    "skew", [None, SkewPolicy(hot_rows=1, hot_pairs=1, pairs_per_task=1, rows_per_task=1, sample_fraction=1.0)]
)
def test_edge_rows(spark, skew):
    from dataclasses import replace

    spec = replace(ORDERS_VS_PAYMENTS, skew=skew)
    orders = _orders(spark, [e for e, _, _ in EDGE_CASES] + [(None, "10.00", "PAID")])
    pays = _payments(spark, [g for _, g, _ in EDGE_CASES] + [(None, "10.00", "APPROVED")])
    got = {(r.order_id, r.reconciliation_status, r.exists_in_erp, r.exists_in_gateway, r.amount_difference)
           for r in reconcile(orders, pays, spec).collect()}
    for e, g, outcome in EDGE_CASES:
        key = e[0].strip(" ").upper()
        assert any(k == key and o == outcome for k, o, *_ in got), (key, outcome, got)
    # A NULL key never pairs: both NULL-key rows are MISSING_IN_ERP with both flags false.
    null_rows = [r for r in got if r[0] is None]
    assert sorted(null_rows) == [(None, "MISSING_IN_ERP", False, False, None)] or len(null_rows) == 1
    assert (None, "MISSING_IN_ERP", False, False, None) in got
    # The overflowing difference is NULL but the row is still an amount mismatch.
    assert ("E11", "AMOUNT_MISMATCH", True, True, None) in got


def test_split_payments_multiply_rows(spark):
    orders = _orders(spark, [("S1", "100.00", "PAID")])
    pays = _payments(spark, [("S1", "60.00", "APPROVED"), ("S1", "40.00", "APPROVED")])
    out = reconcile(orders, pays).collect()
    assert [r.reconciliation_status for r in out] == ["AMOUNT_MISMATCH"] * 2


def _pairs(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_skew_safe_join_equals_plain_join(spark):
    # Hot key 'H' on both sides, 'L' heavy on the left only, NULL keys on both sides.
    left = spark.createDataFrame(
        [("H", i) for i in range(40)] + [("L", i) for i in range(30)] + [(None, i) for i in range(5)] + [("A", 1), ("B", 2)],
        "lk string, lv int",
    )
    right = spark.createDataFrame(
        [("H", i) for i in range(7)] + [(None, i) for i in range(3)] + [("A", 9), ("C", 3), ("R", 1)] + [("R", 2)] * 20,
        "rk string, rv int",
    )
    tiny = SkewPolicy(
        hot_rows=10, hot_pairs=50, pairs_per_task=40, rows_per_task=8, null_salts=4, sample_fraction=1.0
    )
    got = full_outer_join(left, right, "lk", "rk", tiny)
    plain = full_outer_join(left, right, "lk", "rk", None)
    assert _pairs(got) == _pairs(plain)
    assert got.count() == 40 * 7 + 30 + 5 + 1 + 1 + 3 + 1 + 21
    # The hot keys were really split: 'H' on the left, 'L' and 'R' on their heavy side.
    from twinledger.operators.joins import hot_keys

    hot = {r._hk: (r._height, r._width) for r in hot_keys(left, "lk", right, "rk", tiny).collect()}
    assert set(hot) == {"H", "L", "R"} and hot["H"][0] > hot["H"][1] and hot["R"] == (1, 3)
    # A sampled count finds the same heavy keys on larger input and still gives the same pairs.
    big_left = left.unionByName(spark.createDataFrame([("H", i) for i in range(2000)], "lk string, lv int"))
    sampled = SkewPolicy(hot_rows=500, hot_pairs=5000, pairs_per_task=2000, rows_per_task=200, sample_fraction=0.2)
    assert _pairs(full_outer_join(big_left, right, "lk", "rk", sampled)) == _pairs(
        full_outer_join(big_left, right, "lk", "rk", None)
    )


def test_key_heavy_on_both_sides_is_cut_into_a_grid(spark):
    from twinledger.operators.joins import hot_keys

    policy = SkewPolicy(hot_rows=50, hot_pairs=500, pairs_per_task=100, rows_per_task=50, sample_fraction=1.0)
    cells = []
    for n in (100, 200):
        # Half of the rows are equal, so that a hash of their content alone would not spread them.
        left = spark.createDataFrame([("H", i % (n // 2)) for i in range(n)], "lk string, lv int").repartition(8)
        right = spark.createDataFrame([("H", 7)] * n + [("X", 1)], "rk string, rv int").repartition(8)
        grid = hot_keys(left, "lk", right, "rk", policy).first()
        assert grid._height > 1 and grid._width > 1
        cells.append(grid._height * grid._width)
        got = full_outer_join(left, right, "lk", "rk", policy)
        assert _pairs(got) == _pairs(full_outer_join(left, right, "lk", "rk", None))
    assert cells[1] >= 3 * cells[0]


def test_gold_plan_shuffles_only_on_the_key(spark, sf01):
    plan = layer_jobs.gold_result_frame(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Coalesce 1" not in plan


def test_cleaners(spark):
    from twinledger.functions import parse_date, parse_local_timestamp, parse_money

    df = spark.createDataFrame(
        [("2031-02-03", "2031-02-03 10:15:00", "1.005"), ("2031/02/03", "2031-02-03T10:15:00Z", " 7.5 "),
         ("20310203", "2031-02-03", "1e2"), ("2031-02-30", "2031-02-03 10:15:00.123", "1,50"),
         ("03/02/2031", "2031-02-03T10:15:00-03:00", "1_000"), ("2031-2-3", None, "99999999.995")],
        "d string, t string, m string",
    )
    rows = df.select(parse_date("d").alias("d"), F.unix_seconds(parse_local_timestamp("t")).alias("t"),
                     parse_money("m").alias("m")).collect()
    assert [r.d for r in rows] == [date(2031, 2, 3)] * 3 + [None] * 3
    utc = int(datetime(2031, 2, 3, 13, 15, tzinfo=timezone.utc).timestamp())
    assert [r.t for r in rows] == [utc, utc, None, None, None, None]
    assert [r.m for r in rows] == [Decimal("1.01"), Decimal("7.50"), Decimal("100.00"), None, None, None]


def test_hot_keys_are_read_from_storage_on_both_sides(spark):
    left = spark.range(500).select(F.lit("hot").alias("l_k"), "id")
    right = spark.range(40).select(F.lit("hot").alias("r_k"), F.col("id").alias("other"))
    policy = SkewPolicy(hot_rows=100, hot_pairs=1_000, pairs_per_task=500, rows_per_task=50, sample_fraction=1.0)
    plan = full_outer_join(left, right, "l_k", "r_k", policy)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD [_hk") == 2 and "Aggregate" not in plan
    # Without a hot key the plan has no grid.
    plain = full_outer_join(left, right, "l_k", "r_k", SkewPolicy(sample_fraction=1.0))
    assert "_hk" not in plain._jdf.queryExecution().optimizedPlan().toString() and plain.count() == 20_000

"""Streams that stop and go on when more files have arrived. All rows are made up for the tests."""

from __future__ import annotations

import re
import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from twinledger.plans import feeds, layer_jobs, layers
from twinledger.streaming import running_summary


def _order(key, amount="10.00", status="PAID", landed=1):
    return (key, "20260101", "C00000001", amount, "BRL", "PIX", status, f"erp_orders_{landed}.csv", datetime(2026, 1, landed))


def _payment(number, key, at, amount="10.00", landed=1):
    return (f"T{number:012d}", key, at, amount, "BRL", "PIX", "APPROVED", f"gateway_{landed}.csv", datetime(2026, 1, landed))


def _arrive(spark, folder, rows, ddl):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(folder)


def test_running_summary_counts_values_and_rows_without_a_key(spark, tmp_dir):
    deliveries = [
        ([_order("O1"), _order("O1"), _order(None), _order("O2", "20.00")], [_payment(1, "O1", "20260101120000"), _payment(2, None, "20260101120000")]),
        ([_order("O1", status="PENDING"), _order("O3", "n/a")], [_payment(3, "O2", "20260101120000", "21.00"), _payment(4, "O9", "20260101120000")]),
        ([_order(None), _order("O9")], [_payment(5, "O1", "20260101120000")] * 3),
    ]
    for orders, payments in deliveries:
        _arrive(spark, f"{tmp_dir}/erp_orders.parquet", orders, feeds.RAW_ORDERS_DDL)
        _arrive(spark, f"{tmp_dir}/gateway_transactions.parquet", payments, feeds.RAW_TRANSACTIONS_DDL)
        got = running_summary.running_outcome_counts(
            spark, f"{tmp_dir}/erp_orders.parquet", f"{tmp_dir}/gateway_transactions.parquet", f"{tmp_dir}/state", f"{tmp_dir}/checkpoint"
        )
        expected = layers.gold_summary(layer_jobs.gold_result_frame(spark, tmp_dir))
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]

"""Checked publishing and erasure of customers from stored layers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from twinledger.plans import erasure, feeds, layers, publishing, runs


def test_layers_are_published_together_or_not_at_all(spark, sf001, tmp_dir, monkeypatch):
    with pytest.raises(LookupError, match="no run"):
        publishing.read_published(spark, tmp_dir, "silver_erp_orders")
    report = publishing.checked_publish(spark, sf001, tmp_dir).collect()
    assert [r.layer for r in report] == list(runs.LAYERS) and all(r.passed and r.expected == r.actual > 0 for r in report)
    first = publishing.published_run(spark, tmp_dir)
    views = spark.table("recon__calc__recon_order_result").inputFiles()
    with monkeypatch.context() as patch:
        good = layers.gold_result
        patch.setattr(layers, "gold_result", lambda *sides: good(*sides).where("reconciliation_status <> 'MISSING_IN_ERP'"))
        report = {r.layer: r.passed for r in publishing.checked_publish(spark, sf001, tmp_dir).collect()}
    assert [name for name, passed in report.items() if not passed] == ["gold_recon_order_result"]
    assert publishing.published_run(spark, tmp_dir) == first
    assert spark.table("recon__calc__recon_order_result").inputFiles() == views
    publishing.checked_publish(spark, sf001, tmp_dir)
    assert publishing.published_run(spark, tmp_dir) != first


def test_empty_feeds_pass_the_checks(spark, tmp_dir):
    for feed, ddl in ((feeds.ORDERS, feeds.RAW_ORDERS_DDL), (feeds.TRANSACTIONS, feeds.RAW_TRANSACTIONS_DDL)):
        spark.createDataFrame([], ddl).write.parquet(f"{tmp_dir}/{feed}.parquet")
    report = publishing.checked_publish(spark, tmp_dir, f"{tmp_dir}/out").collect()
    assert all(r.passed and r.expected == 0 for r in report)


def test_no_spelling_of_a_forgotten_customer_stays(spark, odd_folder, tmp_dir):
    runs.run_all(spark, odd_folder, tmp_dir)
    names = ("bronze_erp_orders", "silver_erp_orders", "gold_recon_order_result")
    before = {name: spark.read.parquet(f"{tmp_dir}/{name}").collect() for name in names}
    numbers = [r.n for r in feeds.raw_orders(spark, odd_folder).select(erasure.bare_number("customer_id").alias("n")).where("n LIKE '%7'").distinct().collect()]
    requests = spark.createDataFrame([(f" {n.lower()}\t",) for n in numbers[1:]] + [(f"{numbers[0]}\u00a0",), (None,), (" ",)], "customer string")
    paths = {name: f"{tmp_dir}/{name}" for name in names}
    report = {r.layer: r for r in erasure.forget_customers(spark, paths, requests).collect()}
    for name in names:
        after = spark.read.parquet(paths[name])
        gone = F.col("customer_id").isNull() | ~erasure.bare_number("customer_id").isin(numbers)
        assert after.count() == len(before[name]) == report[name].rows and after.where(~gone).count() == 0
        kept = [tuple(None if c == "customer_id" and r[c] and r[c].strip(" \t\u00a0").upper() in numbers else r[c] for c in after.columns) for r in before[name]]
        assert_same_rows(rows_of(after), kept)
        lost = sum(r.customer_id is not None for r in before[name]) - after.where("customer_id IS NOT NULL").count()
        assert report[name].erased_rows == lost > 0
    assert sorted(f for f in os.listdir(tmp_dir) if not f.startswith(".")) == sorted(runs.LAYERS)  # no copy is left
    assert {r.erased_rows for r in erasure.forget_customers(spark, paths, requests).collect()} == {0}
    # Building the later layers again from the stored first one brings no number back.
    assert layers.silver_orders(spark.read.parquet(paths["bronze_erp_orders"])).where(erasure.bare_number("customer_id").isin(numbers)).count() == 0

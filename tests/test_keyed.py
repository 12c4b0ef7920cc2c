"""The table cut by key hash: merges rewrite touched parts only and survive a stop."""

from __future__ import annotations

from datetime import datetime

import pytest

from helpers import rows_of
from twinledger.operators import joins
from twinledger.plans import feeds, layer_jobs, runs
from twinledger.sources import store
from twinledger.sources.keyed import KeyedTable


def _rows(spark, *pairs):
    return spark.createDataFrame(pairs, "k string, v int")


def _content(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_a_merge_leaves_the_files_of_other_parts(spark, tmp_dir):
    table = KeyedTable(spark, tmp_dir, "k", parts=16)
    assert table.read() is None and table.merged().count() == 0
    table.write(_rows(spark, *((f"k{i}", i) for i in range(100)), (None, 1)))
    before = table.files()
    table.replace(_rows(spark, ("k7", 0)).select("k"), _rows(spark, ("k7", 70), ("k7", 71)))
    changed = [part for part, paths in table.files().items() if paths != before[part]]
    assert len(changed) == 1
    assert _content(table) == sorted([*((f"k{i}", i) for i in range(100) if i != 7), ("k7", 70), ("k7", 71), (None, 1)], key=repr)
    # Rows without a key are added, unless NULL is among the keys.
    table.replace(_rows(spark).select("k"), _rows(spark, (None, 2)))
    assert [v for k, v in _content(table) if k is None] == [1, 2]
    table.replace(_rows(spark, (None, 0)).select("k"), _rows(spark, (None, 3)))
    assert [v for k, v in _content(table) if k is None] == [3]
    table.replace(table.read().select("k"), _rows(spark))
    assert table.read().columns == ["k", "v"] and _content(table) == []


def test_a_stopped_merge_changes_nothing(spark, tmp_dir, monkeypatch):
    table = KeyedTable(spark, tmp_dir, "k")
    table.write(_rows(spark, ("a", 1), ("b", 2)))
    batch = spark.createDataFrame([("file",)], "batch string")
    with monkeypatch.context() as patch:
        patch.setattr(store, "touch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            table.replace(_rows(spark, ("a", 0)).select("k"), _rows(spark, ("a", 9)), batch)
    assert _content(table) == [("a", 1), ("b", 2)] and table.merged().count() == 0
    table.replace(_rows(spark, ("a", 0)).select("k"), _rows(spark, ("a", 9)), batch)
    assert _content(table) == [("a", 9), ("b", 2)] and table.merged().count() == 1


ORDERS = [("O1", "20260101", "C1", "10.00", "BRL", "PIX", "PAID"), ("O2", "20260101", "C1", "20.00", "BRL", "PIX", "PAID"),
          ("O3", "20260101", "C1", "30.00", "BRL", "PIX", "PAID"), (None, "20260101", "C1", "1.00", "BRL", "PIX", "PAID")]
PAYMENTS = [("T1", "O1", "20260102120000", "10.00", "BRL", "PIX", "APPROVED"), ("T2", "O2", "20260102120000", "20.00", "BRL", "PIX", "APPROVED"),
            ("T3", None, "20260102120000", "5.00", "BRL", "PIX", "APPROVED"), ("T4", "O4", "20260102120000", "5.00", "BRL", "PIX", "APPROVED")]


def _raw(spark, rows, ddl, name, day=2):
    return spark.createDataFrame([(*row, name, datetime(2026, 1, day)) for row in rows], ddl)


def _gold(orders, transactions):
    result = layer_jobs.layers.gold_result(
        layer_jobs.layers.silver_orders(layer_jobs.layers.bronze_orders(orders, None)),
        layer_jobs.layers.silver_transactions(layer_jobs.layers.bronze_transactions(transactions, None)),
    )
    return sorted(rows_of(result.drop("ingestion_date")), key=repr)


@pytest.mark.parametrize("stopped_at", [None, "silver", "bronze"])
def test_replacing_a_file_touches_its_keys_only(spark, tmp_dir, monkeypatch, stopped_at):
    orders = _raw(spark, ORDERS, feeds.RAW_ORDERS_DDL, "o.csv")
    first, second = (_raw(spark, rows, feeds.RAW_TRANSACTIONS_DDL, name) for rows, name in ((PAYMENTS[1:], "A.csv"), ([PAYMENTS[0], PAYMENTS[2]], "a.csv")))
    stored = runs.StoredFeeds(spark, tmp_dir)
    stored.store(orders, first.union(second))
    before = stored.result.files()
    corrected = _raw(spark, [(*PAYMENTS[1][:3], "21.00", *PAYMENTS[1][4:]), ("T9", "O3", *PAYMENTS[0][2:])], feeds.RAW_TRANSACTIONS_DDL, "A.csv")
    if stopped_at:
        with monkeypatch.context() as patch:
            patch.setattr(getattr(stored, stopped_at), "replace", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError, match="stopped"):
                stored.replace_file("A.csv", corrected)
    got = stored.replace_file("A.csv", corrected)
    assert sorted(rows_of(got.drop("ingestion_date")), key=repr) == _gold(orders, second.union(corrected))
    assert len(stored.silver.read().collect()) == 4
    # O1 is in neither version of the file: its stored row is the old one.
    untouched = [part for part, paths in stored.result.files().items() if paths and paths == before[part]]
    assert len(untouched) == 1 and spark.read.parquet(*before[untouched[0]]).first().order_id == "O1"
    latest = stored.result.files()
    stored.replace_file("A.csv", corrected)
    stored.replace_file("other.csv", corrected.limit(0))
    assert stored.result.files() == latest


def test_files_that_land_later_on_a_merged_day_are_merged_too(spark, tmp_dir):
    def deliver(*rows, name):
        _raw(spark, rows, feeds.RAW_TRANSACTIONS_DDL, name).write.mode("append").parquet(f"{tmp_dir}/gateway_transactions.parquet")
        return runs.incremental_upsert(spark, tmp_dir, f"{tmp_dir}/result")

    orders = _raw(spark, ORDERS, feeds.RAW_ORDERS_DDL, "o.csv")
    orders.write.parquet(f"{tmp_dir}/erp_orders.parquet")
    deliver(*PAYMENTS[:1], name="a.csv")
    got = deliver(*PAYMENTS[1:], name="b.csv")
    everything = spark.read.parquet(f"{tmp_dir}/gateway_transactions.parquet")
    assert sorted(rows_of(got.drop("ingestion_date")), key=repr) == _gold(orders, everything)


def test_few_keys_leave_the_other_side_where_it_is(spark):
    rows = spark.range(10).withColumnRenamed("id", "k")
    keys = spark.range(3).withColumnRenamed("id", "k").checkpoint()
    for most, shuffled in ((3, False), (2, True)):
        found = rows.join(joins.broadcast_if_few(keys, most), "k", "left_anti")
        assert found.count() == 7 and ("ResolvedHint" not in found._jdf.queryExecution().analyzed().toString()) == shuffled

"""Layered, dated and incremental runs: restart safety, partitions, ledgers and merges."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, rows_of
from twinledger.plans import layer_jobs, report_jobs, runs
from twinledger.sources import store


def _gold_rows(df):
    return sorted(rows_of(df.drop("ingestion_date", "run_date")), key=repr)


def test_run_all_then_resume_after_a_stop(spark, sf001, tmp_dir):
    root = f"{tmp_dir}/layers"
    summary = runs.run_all(spark, sf001, root)
    assert summary.count() == 1
    expected = {n: spark.read.parquet(f"{root}/{n}").drop("ingestion_date").collect() for n in runs.LAYERS}
    # Nothing is stale after a whole run.
    assert runs.stale_stages(spark, sf001, root) == []
    # A stop mid-write of silver orders leaves it without its commit marker.
    fs_path = f"{root}/silver_erp_orders/_SUCCESS"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(fs_path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, False)
    assert runs.stale_stages(spark, sf001, root)[0] == "silver_erp_orders"
    report = {r.layer: (r.rows, r.complete) for r in runs.resume(spark, sf001, root).collect()}
    assert set(report) == set(runs.LAYERS) and all(c for _, c in report.values())
    for n in runs.LAYERS:
        got = spark.read.parquet(f"{root}/{n}").drop("ingestion_date").collect()
        assert sorted(map(repr, got)) == sorted(map(repr, expected[n])), n
        assert report[n][0] == len(got)


def test_as_of_partitions(spark, sf001, tmp_dir):
    target = f"{tmp_dir}/by_date"
    first = runs.reconcile_as_of(spark, sf001, target, date(2026, 2, 15))
    n1 = first.count()
    runs.reconcile_as_of(spark, sf001, target, date(2026, 3, 1))
    again = runs.reconcile_as_of(spark, sf001, target, date(2026, 2, 15))
    assert again.count() == n1
    assert spark.read.parquet(target).select("run_date").distinct().count() == 2
    late = runs.reconcile_as_of(spark, sf001, target, date(2027, 1, 1))
    assert _gold_rows(late) == _gold_rows(layer_jobs.gold_result_frame(spark, sf001))


def test_incremental_upsert_equals_gold(spark, sf001, tmp_dir):
    root = f"{tmp_dir}/inc"
    runs.incremental_upsert(spark, sf001, root, upto=date(2026, 2, 10))
    out = runs.incremental_upsert(spark, sf001, root)
    assert _gold_rows(out) == _gold_rows(layer_jobs.gold_result_frame(spark, sf001))
    table = store.VersionedTable(spark, root)
    before = table.latest()
    runs.incremental_upsert(spark, sf001, root)
    assert table.latest() == before  # reapplying changes nothing


def test_current_orders_merge(spark, odd_folder, tmp_dir):
    folder = odd_folder
    table, aside = runs.merge_current_orders(spark, folder, f"{tmp_dir}/cur")
    expected = report_jobs.erp_orders_latest_frame(spark, folder)
    cols = ["order_id", "landed_at", "first_landed_at", "versions"]
    assert sorted(rows_of(table, cols)) == sorted(rows_of(expected, cols))
    again, _ = runs.merge_current_orders(spark, folder, f"{tmp_dir}/cur")
    assert again.count() == table.count()
    assert aside.where("order_id IS NOT NULL AND order_id <> ''").count() == 0


def test_history_merge_in_two_steps(spark, odd_folder, tmp_dir):
    folder = odd_folder
    files = sorted(r.file_name for r in spark.read.parquet(f"{folder}/erp_orders.parquet").select("file_name").distinct().collect())
    first = runs.merge_history(spark, folder, f"{tmp_dir}/h1", only_files=files[: len(files) // 2])
    closed_before = first.where("NOT is_current").count()
    whole = runs.merge_history(spark, folder, f"{tmp_dir}/h1")
    assert whole.where("NOT is_current").count() >= closed_before
    names, expected = duck(folder, report_jobs.VERSION_HISTORY_SQL)
    assert_same_rows(rows_of(whole.select(*names)), expected)
    assert whole.groupBy("order_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")).where("c <> 1").count() == 0


def test_history_merge_stopped_before_its_commit_leaves_no_rows(spark, odd_folder, tmp_dir, monkeypatch):
    root = f"{tmp_dir}/h2"
    files = sorted(r.file_name for r in spark.read.parquet(f"{odd_folder}/erp_orders.parquet").select("file_name").distinct().collect())
    third = len(files) // 3
    runs.merge_history(spark, odd_folder, root, only_files=files[:third])
    with monkeypatch.context() as patch:
        patch.setattr(store, "touch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            runs.merge_history(spark, odd_folder, root, only_files=files[: 2 * third])
    whole = runs.merge_history(spark, odd_folder, root)  # more files have arrived since
    names, expected = duck(odd_folder, report_jobs.VERSION_HISTORY_SQL)
    assert_same_rows(rows_of(whole.select(*names)), expected)


@pytest.mark.parametrize("finished", [1, 2, 4])
def test_a_second_run_stopped_after_any_stage_leaves_one_run(spark, sf001, tmp_dir, monkeypatch, finished):
    runs.run_all(spark, sf001, tmp_dir, datetime(2026, 4, 1))
    with monkeypatch.context() as patch:
        patch.setattr(runs, "stages", lambda stages=runs.stages()[:finished]: stages)
        runs.run_all(spark, sf001, tmp_dir, datetime(2026, 4, 2))
    assert runs.stale_stages(spark, sf001, tmp_dir) == list(runs.LAYERS[finished:])
    runs.resume(spark, sf001, tmp_dir, datetime(2026, 4, 3))
    for layer in runs.LAYERS[:-1]:
        stamps = spark.read.parquet(f"{tmp_dir}/{layer}").select("ingestion_date").distinct().collect()
        assert [r.ingestion_date for r in stamps] == [datetime(2026, 4, 2)], layer


def test_outcome_changes_between_two_dates(spark, odd_folder, tmp_dir):
    dates = date(2026, 2, 1), date(2026, 3, 1)
    before, after = (runs.as_of_result(spark, odd_folder, day) for day in dates)
    got = {r.order_id: (r.outcomes_before, r.outcomes_after) for r in runs.outcome_changes(before, after).collect()}
    outcomes = [{}, {}]
    for found, result in zip(outcomes, (before, after), strict=True):
        for r in result.where("order_id IS NOT NULL").select("order_id", "reconciliation_status").distinct().collect():
            found.setdefault(r.order_id, []).append(r.reconciliation_status)
    pairs = {key: tuple(sorted(found[key]) if key in found else None for found in outcomes) for key in outcomes[0] | outcomes[1]}
    assert got == {key: pair for key, pair in pairs.items() if pair[0] != pair[1]} and got

"""Physical plans: column pruning at the scan, pushed filters, no Python evaluation, no needless shuffles."""

from __future__ import annotations

from datetime import date

import pytest

from twinledger.plans import layer_jobs, layers, report_jobs, runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    return [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]


def test_silver_is_one_stage_without_python(spark, sf01):
    o, t = layer_jobs.gold_frames(spark, sf01)
    for df in (o, t):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan


def test_summary_prunes_columns(spark, sf01):
    summary = layers.gold_summary(layer_jobs.gold_result_frame(spark, sf01))
    scans = " ".join(_read_schemas(summary))
    assert "order_status" in scans and "expected_amount" in scans
    # Columns the summary never needs are not read.
    assert "customer_id" not in scans and "payment_method" not in scans and "order_date" not in scans


def test_as_of_filter_reaches_the_scan(spark, sf01):
    df = runs.as_of_result(spark, sf01, date(2026, 2, 15))
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(landed_at), LessThan(landed_at" in text


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.recon_customer_exposure,
        report_jobs.gateway_transactions_dedup,
        report_jobs.file_control_report,
        report_jobs.payment_lag_profile,
        report_jobs.duplicate_charge_detection,
    ],
)
def test_reports_stay_in_the_jvm(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_gold_joins_once(spark, sf01):
    plan = _plan(layer_jobs.gold_result_frame(spark, sf01))
    assert plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

"""Stored and incremental runs as jobs of (spark, folder); state lives in the shared storage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from twinledger.operators.tables import publish
from twinledger.plans import publishing, runs
from twinledger.settings import job_dir

EXECUTION_DATE = date(2026, 2, 15)
COMPARE_BEFORE = date(2026, 2, 1)
COMPARE_AFTER = date(2026, 3, 1)


def recon_run_all(spark: SparkSession, folder: str) -> DataFrame:
    """Land, clean, reconcile and summarise, storing every layer in order; returns the summary row."""
    return runs.run_all(spark, folder, job_dir(spark, "recon_run_all", folder))


def recon_rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the layered run from wherever it stopped; one row per stored layer."""
    return runs.resume(spark, folder, job_dir(spark, "recon_layers", folder))


def recon_by_execution_date(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile as of the execution date and store only that date's partition."""
    target = job_dir(spark, "recon_by_execution_date", folder)
    return runs.reconcile_as_of(spark, folder, target, EXECUTION_DATE)


def recon_outcome_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order keys whose outcomes differ between two execution dates."""
    target = job_dir(spark, "recon_by_execution_date", folder)
    before = runs.reconcile_as_of(spark, folder, target, COMPARE_BEFORE)
    after = runs.reconcile_as_of(spark, folder, target, COMPARE_AFTER)
    return runs.outcome_changes(before, after)


def recon_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each day's deliveries into the stored result, recomputing only touched keys."""
    out = runs.incremental_upsert(spark, folder, job_dir(spark, "recon_incremental_upsert", folder))
    publish(out, "recon_order_result", "out", "recon")
    return out


def erp_orders_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge ERP deliveries into the current-orders table holding each order's latest version."""
    table, _ = runs.merge_current_orders(spark, folder, job_dir(spark, "erp_orders_latest_upsert", folder))
    return table


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity history of each order's versions, merged without rewriting closed versions."""
    return runs.merge_history(spark, folder, job_dir(spark, "order_version_history", folder)).select(
        "order_id", "valid_from", "valid_to", "is_current", "rows_in_version", "order_status", "expected_amount",
        "conflicting",
    )


def recon_checked_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run all layers out of sight, compare their row counts, and publish them together if all agree."""
    return publishing.checked_publish(spark, folder, job_dir(spark, "recon_checked_publish", folder))

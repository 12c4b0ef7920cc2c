"""Report jobs compared with their reference SQL on the scaled tables and on the odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck, rows_of, table_sets
from twinledger.plans import layer_jobs
from twinledger.plans import report_jobs as rj

CASES = {
    "gateway_transactions_dedup": (rj.gateway_transactions_dedup, rj.GATEWAY_DEDUP_SQL),
    "gateway_retry_attempts": (rj.gateway_retry_attempts, rj.RETRY_ATTEMPTS_SQL),
    "gateway_daily_totals": (rj.gateway_daily_totals, rj.DAILY_TOTALS_SQL),
    "duplicate_charge_detection": (rj.duplicate_charge_detection, rj.DUPLICATE_CHARGES_SQL),
    "refunds_and_chargebacks": (rj.refunds_and_chargebacks, rj.REFUNDS_SQL),
    "erp_status_transitions": (rj.erp_status_transitions, rj.STATUS_TRANSITIONS_SQL),
    "order_version_history": (rj.order_version_history_frame, rj.VERSION_HISTORY_SQL),
    "file_control_report": (rj.file_control_report, rj.FILE_CONTROL_SQL),
    "feed_quality_profile": (rj.feed_quality_profile, rj.FEED_PROFILE_SQL),
    "late_arrivals_report": (rj.late_arrivals_report, rj.LATE_ARRIVALS_SQL),
    "recon_summary_by_day": (rj.recon_summary_by_day, rj.SUMMARY_BY_DAY_SQL),
    "recon_summary_by_method": (rj.recon_summary_by_method, rj.SUMMARY_BY_METHOD_SQL),
    "recon_amount_at_stake": (rj.recon_amount_at_stake, rj.AMOUNT_AT_STAKE_SQL),
    "recon_customer_exposure": (rj.recon_customer_exposure, rj.CUSTOMER_EXPOSURE_SQL),
    "recon_open_item_aging": (rj.recon_open_item_aging, rj.OPEN_ITEM_AGING_SQL),
    "recon_duplicate_keys_report": (rj.recon_duplicate_keys_report, rj.DUPLICATE_KEYS_SQL),
    "key_typo_candidates": (rj.key_typo_candidates, rj.KEY_TYPO_SQL),
    "payment_lag_profile": (rj.payment_lag_profile, rj.PAYMENT_LAG_SQL),
    "recon_split_payments": (rj.recon_split_payments, rj.SPLIT_PAYMENTS_SQL),
    "quarantine_invalid_erp_orders": (rj.quarantine_invalid_erp_orders, rj.QUARANTINE_ORDERS_SQL),
    "quarantine_invalid_gateway_transactions": (
        rj.quarantine_invalid_gateway_transactions,
        rj.QUARANTINE_TRANSACTIONS_SQL,
    ),
}


@pytest.mark.parametrize("which", table_sets("odd", "sf0.01"))
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, which, name):
    job, sql = CASES[name]
    folder = str(data_root / which)
    got = job(spark, folder)
    names, expected = duck(folder, sql)
    assert got.columns == names
    assert_same_rows(rows_of(got), expected)


def test_divergences_are_the_non_matched_rows(spark, sf01):
    div = rj.recon_divergences(spark, sf01)
    summary = layer_jobs.gold_reconciliation_summary(spark, sf01).collect()[0]
    assert div.count() == summary.divergent_count
    assert div.where("reconciliation_status = 'MATCHED'").count() == 0


def test_extra_rules_only_refine_matched_rows(spark, sf01):
    gold = layer_jobs.gold_result_frame(spark, sf01)
    extra = rj.recon_extra_rules(spark, sf01)
    cols = [c for c in gold.columns if c not in ("reconciliation_status", "ingestion_date")]
    g = gold.groupBy(*cols, "reconciliation_status").count()
    e = extra.groupBy(*cols, "reconciliation_status").count()
    assert gold.count() == extra.count()
    changed = e.subtract(g)
    assert changed.where(
        "reconciliation_status NOT IN ('PAYMENT_METHOD_MISMATCH', 'CURRENCY_MISMATCH')"
    ).count() == 0
    assert changed.count() > 0


def test_strict_nulls_flags(spark, odd_folder):
    strict = rj.recon_strict_nulls(spark, odd_folder)
    assert strict.where("NOT exists_in_erp AND NOT exists_in_gateway").count() == 0
    # An unpaired ERP row with a NULL key is missing in the gateway, not in the ERP.
    assert strict.where("order_id IS NULL AND exists_in_erp AND reconciliation_status = 'MISSING_IN_GATEWAY'").count() > 0


def test_strict_nulls_match_reference_sql(spark, odd_folder):
    names, expected = duck(odd_folder, rj.STRICT_NULLS_SQL)
    assert_same_rows(rows_of(rj.recon_strict_nulls(spark, odd_folder), names), expected)


def test_deduplication_shuffles_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = rj.gateway_transactions_dedup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")

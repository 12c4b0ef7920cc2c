"""Report jobs over the raw feeds kept under ``folder``; each returns a lazy DataFrame.

These jobs read the raw tables, clean them as the silver layer does, and apply
one operator. Nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.clean import local_date, normalize_key, parse_date, parse_local_timestamp, parse_money
from twinledger.operators import exposure, payments, quality, versions
from twinledger.operators.reconcile import ORDERS_VS_PAYMENTS_EXTRA, ORDERS_VS_PAYMENTS_STRICT
from twinledger.operators.summary import summarize_by
from twinledger.plans import feeds, layer_jobs, layers
from twinledger.plans.layer_jobs import store_and_publish, gold_frames, gold_result_frame

AGING_AS_OF = date(2026, 4, 30)


def orders_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return layers.orders_with_lineage(feeds.raw_orders(spark, folder))


def transactions_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return layers.transactions_with_lineage(feeds.raw_transactions(spark, folder))


def deduplicated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.dedup_transactions(transactions_lineage(spark, folder))


# --- gateway side -----------------------------------------------------------------------------


def gateway_transactions_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse repeated and re-delivered gateway lines to one row per transaction."""
    return deduplicated_transactions(spark, folder)


def gateway_retry_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order with declined attempts: attempts, declines, first payment, declines before it."""
    return payments.retry_attempts(deduplicated_transactions(spark, folder))


def gateway_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gateway totals by currency and status, each transaction counted once."""
    return payments.daily_totals(deduplicated_transactions(spark, folder))


def duplicate_charge_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Orders charged twice: two approved transactions of equal amount within ten minutes."""
    return payments.duplicate_charges(deduplicated_transactions(spark, folder))


def refunds_and_chargebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments were reversed, with paid and reversed totals and the ERP's statuses."""
    return payments.reversals(deduplicated_transactions(spark, folder), orders_lineage(spark, folder))


def recon_split_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order row against the total of its approved payments."""
    return payments.split_payment_recon(orders_lineage(spark, folder), deduplicated_transactions(spark, folder))


# --- ERP side ---------------------------------------------------------------------------------


def keyed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders_lineage(spark, folder).where(versions.keyed())


def erp_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders counted by their first and last delivered status, where the two differ."""
    return versions.status_transitions(keyed_orders(spark, folder))


def order_version_history_frame(spark: SparkSession, folder: str) -> DataFrame:
    return versions.version_history(keyed_orders(spark, folder))


def erp_orders_latest_frame(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_orders(keyed_orders(spark, folder))


# --- feed quality -----------------------------------------------------------------------------


def file_control_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file of either feed: rows, repeated lines, missing keys, unreadable amounts and dates."""
    o_raw = feeds.raw_orders(spark, folder)
    o = o_raw.select(
        *quality.text_as_sent(feeds.ORDER_COLUMNS),
        F.col("file_name"),
        F.col("landed_at"),
    )
    o = o.select(
        "*",
        normalize_key("order_id").alias("_key"),
        parse_money("expected_amount").alias("_amount"),
        parse_date("order_date").alias("_date"),
    )
    t_raw = feeds.raw_transactions(spark, folder)
    t = t_raw.select(*quality.text_as_sent(feeds.TRANSACTION_COLUMNS), F.col("file_name"), F.col("landed_at"))
    t = t.select(
        "*",
        normalize_key("order_id").alias("_key"),
        parse_money("paid_amount").alias("_amount"),
        parse_local_timestamp("transaction_date").alias("_date"),
    )
    return quality.file_controls(
        o, "erp", feeds.ORDER_COLUMNS, "_key", "expected_amount", "_amount", "order_date", "_date"
    ).unionByName(
        quality.file_controls(
            t, "gateway", feeds.TRANSACTION_COLUMNS, "_key", "paid_amount", "_amount", "transaction_date", "_date"
        )
    )


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed column: missing, blank, padded, lower-case and distinct values."""
    return quality.column_profile(feeds.raw_orders(spark, folder), feeds.ORDERS, feeds.ORDER_COLUMNS).unionByName(
        quality.column_profile(feeds.raw_transactions(spark, folder), feeds.TRANSACTIONS, feeds.TRANSACTION_COLUMNS)
    )


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feed and number of days between business date and landing."""
    o = orders_lineage(spark, folder)
    t = transactions_lineage(spark, folder)
    return quality.days_late(o, "erp", F.col("order_date")).unionByName(
        quality.days_late(t, "gateway", local_date("transaction_date"))
    )


def _quarantine_orders(spark: SparkSession, folder: str):
    raw = feeds.raw_orders(spark, folder)
    bronze = layers.bronze_orders(raw, datetime.now(timezone.utc))
    both = bronze.select(
        "*", F.col("order_date").alias("raw_order_date"), F.col("expected_amount").alias("raw_expected_amount")
    )
    silver = layers.silver_orders(both, keep=("raw_order_date", "raw_expected_amount"))
    checks = [
        ("MISSING_KEY", quality.missing_key()),
        ("BAD_DATE", F.col("order_date").isNull()),
        ("BAD_AMOUNT", F.col("expected_amount").isNull()),
        ("MISSING_STATUS", F.col("order_status").isNull()),
    ]
    good, bad = quality.quarantine(
        silver, checks, ["order_id", "raw_order_date", "raw_expected_amount", "source_file"]
    )
    return good.drop("raw_order_date", "raw_expected_amount"), bad


def quarantine_invalid_erp_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside ERP rows failing basic checks, with reasons; store valid and quarantined rows."""
    good, bad = _quarantine_orders(spark, folder)
    store_and_publish(spark, good, "quarantine_invalid_erp_orders", folder, "erp_orders_valid", "chk")
    return store_and_publish(spark, bad, "quarantine_invalid_erp_orders", folder, "erp_orders_quarantine", "chk")


def _quarantine_transactions(spark: SparkSession, folder: str):
    raw = feeds.raw_transactions(spark, folder)
    bronze = layers.bronze_transactions(raw, datetime.now(timezone.utc))
    both = bronze.select(
        "*",
        F.col("transaction_date").alias("raw_transaction_date"),
        F.col("paid_amount").alias("raw_paid_amount"),
    )
    silver = layers.silver_transactions(both, keep=("raw_transaction_date", "raw_paid_amount"))
    checks = [
        ("MISSING_KEY", quality.missing_key()),
        ("BAD_TIMESTAMP", F.col("transaction_date").isNull()),
        ("BAD_AMOUNT", F.col("paid_amount").isNull()),
        ("MISSING_STATUS", F.col("transaction_status").isNull()),
    ]
    good, bad = quality.quarantine(
        silver,
        checks,
        ["transaction_id", "order_id", "raw_transaction_date", "raw_paid_amount", "source_file"],
    )
    return good.drop("raw_transaction_date", "raw_paid_amount"), bad


def quarantine_invalid_gateway_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside gateway rows failing basic checks, with reasons; store valid and quarantined rows."""
    good, bad = _quarantine_transactions(spark, folder)
    store_and_publish(spark, good, "quarantine_invalid_gateway_transactions", folder, "transactions_valid", "chk")
    return store_and_publish(
        spark, bad, "quarantine_invalid_gateway_transactions", folder, "transactions_quarantine", "chk"
    )


# --- reports over the reconciliation result ---------------------------------------------------


def recon_summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts and match rate per business day."""
    r = gold_result_frame(spark, folder)
    day = F.coalesce(F.col("erp_order_date"), local_date("gateway_transaction_date"))
    return summarize_by(r.withColumn("business_date", day), "business_date")


def recon_summary_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts and match rate per payment method."""
    r = gold_result_frame(spark, folder)
    method = F.coalesce(F.col("erp_payment_method"), F.col("gateway_payment_method"))
    return summarize_by(r.withColumn("payment_method", method), "payment_method")


def recon_amount_at_stake(spark: SparkSession, folder: str) -> DataFrame:
    """ERP and gateway totals and absolute differences per outcome."""
    return exposure.amount_at_stake(gold_result_frame(spark, folder))


def recon_customer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: rows, divergent rows, unpaid amounts and amount mismatches."""
    return exposure.customer_exposure(gold_result_frame(spark, folder))


def recon_open_item_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Unpaid orders aged into buckets as of the reporting date."""
    return exposure.open_item_aging(gold_result_frame(spark, folder), AGING_AS_OF)


def recon_duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeating on either side and the result rows each produces."""
    o, t = gold_frames(spark, folder)
    return exposure.duplicate_keys(o, t)


def key_typo_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched payment and order keys that differ by two swapped final characters."""
    return exposure.key_typo_candidates(*gold_frames(spark, folder))


def payment_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percentiles of hours from order day to payment, per payment method."""
    return payments.lag_percentiles(gold_result_frame(spark, folder))


def recon_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Only the result rows that need attention: every outcome but MATCHED; stored."""
    r = gold_result_frame(spark, folder).where(F.col("reconciliation_status") != "MATCHED")
    return store_and_publish(spark, r, "recon_divergences", folder, "recon_divergences", "out")


def recon_extra_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile with payment method and currency rules after the status rule."""
    o, t = gold_frames(spark, folder)
    return layers.gold_result(o, t, ORDERS_VS_PAYMENTS_EXTRA)


def recon_strict_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile with true presence flags and NULL-aware comparisons."""
    o, t = gold_frames(spark, folder)
    return layers.gold_result(o, t, ORDERS_VS_PAYMENTS_STRICT)



# Reference SQL (DuckDB dialect) over the raw feeds registered under their own
# names; tests compare the jobs above with it.
_E = f"e AS ({layer_jobs.CLEAN_ORDERS_SQL})"
_G = f"g AS ({layer_jobs.CLEAN_TRANSACTIONS_SQL})"
_D = """d AS (
  SELECT f.transaction_id, f.order_id, f.transaction_date, f.paid_amount, f.currency, f.payment_method,
         f.transaction_status, f.file_name AS first_file, f.landed_at AS first_landed_at, a.copies, a.files
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_name) AS rn FROM g) f
  JOIN (SELECT transaction_id, count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS files
        FROM g GROUP BY 1) a USING (transaction_id)
  WHERE f.rn = 1)"""
_R = f"r AS ({layer_jobs.RECON_ORDER_RESULT_SQL})"

GATEWAY_DEDUP_SQL = f"WITH {_G}, {_D} SELECT * FROM d"

RETRY_ATTEMPTS_SQL = f"""WITH {_G}, {_D},
a AS (SELECT order_id, count(*)::BIGINT AS attempts, sum((transaction_status = 'DECLINED')::INT)::BIGINT AS declined,
             min(CASE WHEN transaction_status = 'PAID' THEN transaction_date END) AS first_paid_at
      FROM d WHERE order_id IS NOT NULL GROUP BY 1 HAVING sum((transaction_status = 'DECLINED')::INT) > 0)
SELECT a.order_id, attempts, declined, first_paid_at,
       CASE WHEN first_paid_at IS NOT NULL THEN
         (SELECT count(*) FROM d WHERE d.order_id = a.order_id AND d.transaction_status = 'DECLINED'
                                   AND d.transaction_date < a.first_paid_at)::BIGINT END AS declined_before_paid
FROM a"""

DAILY_TOTALS_SQL = f"""WITH {_G}, {_D}
SELECT CAST(timezone('America/Sao_Paulo', transaction_date) AS DATE) AS business_date, currency, transaction_status,
       count(*)::BIGINT AS transactions, CAST(sum(paid_amount) AS DECIMAL(20,2)) AS amount_total,
       sum((paid_amount IS NULL)::INT)::BIGINT AS unreadable_amounts
FROM d GROUP BY 1, 2, 3"""

DUPLICATE_CHARGES_SQL = f"""WITH {_G}, {_D},
p AS (SELECT * FROM d WHERE transaction_status = 'PAID' AND order_id IS NOT NULL AND order_id <> ''
                         AND paid_amount IS NOT NULL AND transaction_date IS NOT NULL)
SELECT a.order_id, a.transaction_id AS first_transaction_id, b.transaction_id AS second_transaction_id, a.paid_amount,
       (epoch(b.transaction_date) - epoch(a.transaction_date))::BIGINT AS seconds_apart
FROM p a JOIN p b ON a.order_id = b.order_id AND a.paid_amount = b.paid_amount AND a.transaction_id <> b.transaction_id
WHERE (a.transaction_date < b.transaction_date
       OR (a.transaction_date = b.transaction_date AND a.transaction_id < b.transaction_id))
  AND epoch(b.transaction_date) - epoch(a.transaction_date) <= 600"""

REFUNDS_SQL = f"""WITH {_E}, {_G}, {_D},
x AS (SELECT order_id, sum((transaction_status = 'REFUNDED')::INT)::BIGINT AS refunds,
             sum((transaction_status = 'CHARGEBACK')::INT)::BIGINT AS chargebacks,
             CAST(sum(CASE WHEN transaction_status IN ('REFUNDED', 'CHARGEBACK') THEN paid_amount END) AS DECIMAL(20,2))
               AS reversed_total,
             CAST(sum(CASE WHEN transaction_status = 'PAID' THEN paid_amount END) AS DECIMAL(20,2)) AS paid_total
      FROM d WHERE order_id IS NOT NULL GROUP BY 1
      HAVING sum((transaction_status IN ('REFUNDED', 'CHARGEBACK'))::INT) > 0),
y AS (SELECT order_id, list_sort(list_distinct(list(order_status))) AS erp_statuses
      FROM e WHERE order_id IS NOT NULL GROUP BY 1)
SELECT x.*, y.erp_statuses FROM x LEFT JOIN y USING (order_id)"""

STATUS_TRANSITIONS_SQL = f"""WITH {_E},
k AS (SELECT order_id, landed_at,
             CASE WHEN count(DISTINCT order_status) + max((order_status IS NULL)::INT) > 1 THEN 'AMBIGUOUS'
                  ELSE min(order_status) END AS st
      FROM e WHERE order_id IS NOT NULL AND order_id <> '' GROUP BY 1, 2),
f AS (SELECT order_id, count(*) AS n, max(CASE WHEN ra = 1 THEN st END) AS first_status,
             max(CASE WHEN rd = 1 THEN st END) AS last_status
      FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS ra,
                      row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) AS rd FROM k) GROUP BY 1)
SELECT first_status, last_status, count(*)::BIGINT AS orders FROM f
WHERE n > 1 AND first_status IS DISTINCT FROM last_status GROUP BY 1, 2"""

VERSION_HISTORY_SQL = f"""WITH {_E},
v AS (SELECT order_id, landed_at AS valid_from, count(*)::BIGINT AS rows_in_version,
             (count(DISTINCT order_status) + max((order_status IS NULL)::INT) <= 1)
             AND (count(DISTINCT expected_amount) + max((expected_amount IS NULL)::INT) <= 1) AS agree,
             min(order_status) AS s, min(expected_amount) AS a
      FROM e WHERE order_id IS NOT NULL AND order_id <> '' GROUP BY 1, 2)
SELECT order_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
       rows_in_version, CASE WHEN agree THEN s END AS order_status, CASE WHEN agree THEN a END AS expected_amount,
       NOT agree AS conflicting
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)"""

_FILE_CONTROL = """SELECT '{feed}' AS feed, file_name, max(landed_at) AS landed_at, sum(n)::BIGINT AS rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows, sum(n * nk)::BIGINT AS null_keys,
       sum(n * ba)::BIGINT AS bad_amounts, sum(n * bd)::BIGINT AS bad_dates
FROM (SELECT file_name, {cols}, count(*) AS n, max(landed_at) AS landed_at,
             max((order_id IS NULL OR order_id = '')::INT) AS nk,
             max((raw_{amount} IS NOT NULL AND {amount} IS NULL)::INT) AS ba,
             max((raw_{date} IS NOT NULL AND {date} IS NULL)::INT) AS bd
      FROM {cte} GROUP BY file_name, {cols})
GROUP BY file_name"""


def _file_control_sql(feed: str, cte: str, cols: list[str], amount: str, date_col: str) -> str:
    raw = ", ".join(f"raw_{c}" for c in cols)
    return _FILE_CONTROL.format(feed=feed, cte=cte, cols=raw, amount=amount, date=date_col)


FILE_CONTROL_SQL = (
    f"WITH {_E}, {_G}\n"
    + _file_control_sql("erp", "e", feeds.ORDER_COLUMNS, "expected_amount", "order_date")
    + "\nUNION ALL\n"
    + _file_control_sql("gateway", "g", feeds.TRANSACTION_COLUMNS, "paid_amount", "transaction_date")
)

_PROFILE = """SELECT '{table}' AS table_name, '{col}' AS column_name, count(*)::BIGINT AS rows,
       sum((v IS NULL OR v = '')::INT)::BIGINT AS missing,
       sum((v <> '' AND regexp_full_match(v, '[ \\t\\xa0]+'))::INT)::BIGINT AS blank,
       sum((v <> '' AND NOT regexp_full_match(v, '[ \\t\\xa0]+')
            AND regexp_matches(v, '^[ \\t\\xa0]|[ \\t\\xa0]$'))::INT)::BIGINT AS padded,
       sum((v <> '' AND regexp_matches(v, '[a-z]'))::INT)::BIGINT AS lower_case,
       count(DISTINCT nullif(v, ''))::BIGINT AS distinct_values
FROM (SELECT {col} AS v FROM {table})"""

FEED_PROFILE_SQL = "\nUNION ALL\n".join(
    [_PROFILE.format(table="erp_orders", col=c) for c in feeds.ORDER_COLUMNS]
    + [_PROFILE.format(table="gateway_transactions", col=c) for c in feeds.TRANSACTION_COLUMNS]
)

LATE_ARRIVALS_SQL = f"""WITH {_E}, {_G}
SELECT 'erp' AS feed, (CAST(timezone('America/Sao_Paulo', landed_at) AS DATE) - order_date)::INT AS days_late,
       count(*)::BIGINT AS rows FROM e WHERE order_date IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'gateway', (CAST(timezone('America/Sao_Paulo', landed_at) AS DATE)
                   - CAST(timezone('America/Sao_Paulo', transaction_date) AS DATE))::INT, count(*)::BIGINT
FROM g WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

_MEASURES = """count(*)::BIGINT AS total_orders,
       sum((reconciliation_status = 'MATCHED')::INT)::BIGINT AS matched_count,
       sum((reconciliation_status <> 'MATCHED')::INT)::BIGINT AS divergent_count,
       sum((reconciliation_status = 'MISSING_IN_ERP')::INT)::BIGINT AS missing_in_erp_count,
       sum((reconciliation_status = 'MISSING_IN_GATEWAY')::INT)::BIGINT AS missing_in_gateway_count,
       sum((reconciliation_status = 'AMOUNT_MISMATCH')::INT)::BIGINT AS amount_mismatch_count,
       sum((reconciliation_status = 'STATUS_MISMATCH')::INT)::BIGINT AS status_mismatch_count,
       sum((reconciliation_status = 'MATCHED')::INT)::DOUBLE / count(*)::DOUBLE * 100.0 AS match_rate"""

SUMMARY_BY_DAY_SQL = f"""WITH {_R}
SELECT coalesce(erp_order_date, CAST(timezone('America/Sao_Paulo', gateway_transaction_date) AS DATE)) AS business_date,
       {_MEASURES}
FROM r GROUP BY 1"""

SUMMARY_BY_METHOD_SQL = f"""WITH {_R}
SELECT coalesce(erp_payment_method, gateway_payment_method) AS payment_method, {_MEASURES}
FROM r GROUP BY 1"""

AMOUNT_AT_STAKE_SQL = f"""WITH {_R}
SELECT reconciliation_status, count(*)::BIGINT AS result_rows,
       CAST(sum(erp_amount) AS DECIMAL(20,2)) AS erp_amount_total,
       CAST(sum(gateway_amount) AS DECIMAL(20,2)) AS gateway_amount_total,
       CAST(sum(abs(amount_difference)) AS DECIMAL(20,2)) AS abs_difference_total
FROM r GROUP BY 1"""

CUSTOMER_EXPOSURE_SQL = f"""WITH {_R}
SELECT customer_id, count(*)::BIGINT AS result_rows,
       sum((reconciliation_status <> 'MATCHED')::INT)::BIGINT AS divergent_rows,
       CAST(coalesce(sum(CASE WHEN reconciliation_status = 'MISSING_IN_GATEWAY' THEN erp_amount END), 0)
            AS DECIMAL(20,2)) AS unpaid_amount,
       CAST(coalesce(sum(CASE WHEN reconciliation_status = 'AMOUNT_MISMATCH' THEN abs(amount_difference) END), 0)
            AS DECIMAL(20,2)) AS mismatch_amount
FROM r GROUP BY 1"""

OPEN_ITEM_AGING_SQL = f"""WITH {_R},
o AS (SELECT *, DATE '2026-04-30' - erp_order_date AS age FROM r
      WHERE reconciliation_status = 'MISSING_IN_GATEWAY' AND erp_order_date IS NOT NULL)
SELECT CASE WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 60 THEN '31-60' ELSE '61+' END AS age_bucket,
       count(*)::BIGINT AS result_rows, count(DISTINCT order_id)::BIGINT AS orders,
       CAST(sum(erp_amount) AS DECIMAL(20,2)) AS open_amount
FROM o GROUP BY 1"""

DUPLICATE_KEYS_SQL = f"""WITH {_E}, {_G},
a AS (SELECT order_id, count(*) AS n FROM e WHERE order_id IS NOT NULL GROUP BY 1),
b AS (SELECT order_id, count(*) AS n, count(DISTINCT transaction_id) AS t FROM g WHERE order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(a.order_id, b.order_id) AS order_id, coalesce(a.n, 0)::BIGINT AS erp_rows,
       coalesce(b.n, 0)::BIGINT AS gateway_rows, coalesce(b.t, 0)::BIGINT AS distinct_transactions,
       CASE WHEN coalesce(a.n, 0) > 0 AND coalesce(b.n, 0) > 0 THEN a.n * b.n
            ELSE greatest(coalesce(a.n, 0), coalesce(b.n, 0)) END::BIGINT AS result_rows
FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
WHERE coalesce(a.n, 0) > 1 OR coalesce(b.n, 0) > 1"""

KEY_TYPO_SQL = f"""WITH {_R},
gk AS (SELECT DISTINCT order_id FROM r WHERE reconciliation_status = 'MISSING_IN_ERP' AND exists_in_gateway
                                         AND length(order_id) >= 2),
ek AS (SELECT DISTINCT order_id FROM r WHERE reconciliation_status = 'MISSING_IN_GATEWAY' AND length(order_id) >= 2),
p AS (SELECT gk.order_id AS gateway_order_id, ek.order_id AS erp_order_id FROM gk JOIN ek
      ON ek.order_id = substr(gk.order_id, 1, length(gk.order_id) - 2) || substr(gk.order_id, length(gk.order_id), 1)
                       || substr(gk.order_id, length(gk.order_id) - 1, 1)
      WHERE gk.order_id <> ek.order_id)
SELECT gateway_order_id, erp_order_id,
       EXISTS (SELECT 1 FROM r a, r b
               WHERE a.order_id = p.gateway_order_id AND a.reconciliation_status = 'MISSING_IN_ERP'
                 AND b.order_id = p.erp_order_id AND b.reconciliation_status = 'MISSING_IN_GATEWAY'
                 AND abs(a.gateway_amount - b.erp_amount) <= 0.01) AS amounts_agree
FROM p"""

PAYMENT_LAG_SQL = f"""WITH {_R},
l AS (SELECT erp_payment_method,
             (epoch(gateway_transaction_date) - epoch(timezone('America/Sao_Paulo', CAST(erp_order_date AS TIMESTAMP))))
               / 3600.0 AS h
      FROM r WHERE exists_in_erp AND exists_in_gateway AND gateway_status = 'PAID'
               AND erp_order_date IS NOT NULL AND gateway_transaction_date IS NOT NULL)
SELECT erp_payment_method, count(*)::BIGINT AS pairs,
       quantile_disc(h, 0.5) AS p50_hours, quantile_disc(h, 0.9) AS p90_hours, quantile_disc(h, 0.99) AS p99_hours,
       max(h) AS max_hours
FROM l GROUP BY 1"""

SPLIT_PAYMENTS_SQL = f"""WITH {_E}, {_G}, {_D},
p AS (SELECT order_id, CAST(sum(paid_amount) AS DECIMAL(20,2)) AS paid_total, count(*)::BIGINT AS payments
      FROM d WHERE transaction_status = 'PAID' AND order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(e.order_id, p.order_id) AS order_id, e.expected_amount, p.paid_total,
       coalesce(p.payments, 0)::BIGINT AS payments,
       CAST(e.expected_amount - p.paid_total AS DECIMAL(21,2)) AS amount_difference, e.order_status,
       CASE WHEN e.source_file IS NULL THEN 'MISSING_IN_ERP'
            WHEN p.order_id IS NULL THEN 'MISSING_IN_GATEWAY'
            WHEN abs(e.expected_amount - p.paid_total) > 0.01 THEN 'AMOUNT_MISMATCH'
            WHEN e.order_status IS NOT NULL AND e.order_status <> 'PAID' THEN 'STATUS_MISMATCH'
            ELSE 'MATCHED' END AS reconciliation_status
FROM e FULL OUTER JOIN p ON e.order_id = p.order_id"""

QUARANTINE_ORDERS_SQL = f"""WITH {_E}
SELECT order_id, raw_order_date, raw_expected_amount, source_file, reasons FROM (
  SELECT *, list_filter([CASE WHEN order_id IS NULL OR order_id = '' THEN 'MISSING_KEY' END,
                         CASE WHEN order_date IS NULL THEN 'BAD_DATE' END,
                         CASE WHEN expected_amount IS NULL THEN 'BAD_AMOUNT' END,
                         CASE WHEN order_status IS NULL THEN 'MISSING_STATUS' END], lambda x: x IS NOT NULL) AS reasons
  FROM e)
WHERE len(reasons) > 0"""

QUARANTINE_TRANSACTIONS_SQL = f"""WITH {_G}
SELECT transaction_id, order_id, raw_transaction_date, raw_paid_amount, source_file, reasons FROM (
  SELECT *, list_filter([CASE WHEN order_id IS NULL OR order_id = '' THEN 'MISSING_KEY' END,
                         CASE WHEN transaction_date IS NULL THEN 'BAD_TIMESTAMP' END,
                         CASE WHEN paid_amount IS NULL THEN 'BAD_AMOUNT' END,
                         CASE WHEN transaction_status IS NULL THEN 'MISSING_STATUS' END], lambda x: x IS NOT NULL) AS reasons
  FROM g)
WHERE len(reasons) > 0"""

#: All columns but ingestion_date, which is the time of the run.
STRICT_NULLS_SQL = f"""
WITH e AS (SELECT *, true AS here FROM ({layer_jobs.CLEAN_ORDERS_SQL})), g AS (SELECT *, true AS here FROM ({layer_jobs.CLEAN_TRANSACTIONS_SQL}))
SELECT coalesce(e.order_id, g.order_id) AS order_id, e.order_date AS erp_order_date, g.transaction_date AS gateway_transaction_date,
       e.customer_id, e.expected_amount AS erp_amount, g.paid_amount AS gateway_amount,
       CASE WHEN abs(e.expected_amount - g.paid_amount) <= 99999999.99
            THEN CAST(e.expected_amount - g.paid_amount AS DECIMAL(10,2)) END AS amount_difference,
       e.currency AS erp_currency, g.currency AS gateway_currency, e.order_status AS erp_status, g.transaction_status AS gateway_status,
       e.here IS NOT NULL AS exists_in_erp, g.here IS NOT NULL AS exists_in_gateway,
       e.payment_method AS erp_payment_method, g.payment_method AS gateway_payment_method,
       CASE WHEN e.here IS NULL THEN 'MISSING_IN_ERP' WHEN g.here IS NULL THEN 'MISSING_IN_GATEWAY'
            WHEN (e.expected_amount IS NULL) <> (g.paid_amount IS NULL) OR abs(e.expected_amount - g.paid_amount) > 0.01 THEN 'AMOUNT_MISMATCH'
            WHEN e.order_status IS DISTINCT FROM g.transaction_status THEN 'STATUS_MISMATCH' ELSE 'MATCHED' END AS reconciliation_status
FROM e FULL OUTER JOIN g ON e.order_id = g.order_id
"""

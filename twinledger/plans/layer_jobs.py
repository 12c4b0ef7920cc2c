"""Layer jobs of the orders-against-payments preset, each runnable on its own.

Each job reads the raw feeds kept under ``folder``, builds its layer, stores it
under the job's folder in the shared storage (replacing the earlier version),
publishes it as a named view and returns the stored table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from twinledger.operators.tables import publish
from twinledger.plans import feeds, layers
from twinledger.settings import job_dir
from twinledger.sources.files import store

TASK = "recon"


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _bronze_orders(spark: SparkSession, folder: str, run_ts: datetime) -> DataFrame:
    return layers.bronze_orders(feeds.raw_orders(spark, folder), run_ts)


def _bronze_transactions(spark: SparkSession, folder: str, run_ts: datetime) -> DataFrame:
    return layers.bronze_transactions(feeds.raw_transactions(spark, folder), run_ts)


def store_and_publish(spark: SparkSession, df: DataFrame, job: str, folder: str, name: str, step: str) -> DataFrame:
    """Replace the job's stored table ``name``, publish it as ``recon__<step>__<name>`` and return it."""
    stored = store(df, f"{job_dir(spark, job, folder)}/{name}")
    publish(stored, name, step, TASK)
    return stored


def bronze_erp_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Land the ERP order feed as text with one run timestamp and each row's file name."""
    df = _bronze_orders(spark, folder, _now())
    return store_and_publish(spark, df, "bronze_erp_orders", folder, "erp_orders", "stg")


def land_order_exports(spark: SparkSession, exports: str, root: str) -> DataFrame:
    """Land the ERP's comma-separated export files under ``root``, each by its own header.

    ``channel``, which newer exports have, is NULL for files without it.
    """
    landed = layers.land_files(spark, exports, [*feeds.ORDER_COLUMNS, "channel"], _now())
    stored = store(landed, f"{root}/erp_orders_exports")
    publish(stored, "erp_orders_exports", "stg", TASK)
    return stored


def bronze_gateway_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Land the gateway transaction feed as text with one run timestamp and each row's file name."""
    df = _bronze_transactions(spark, folder, _now())
    return store_and_publish(spark, df, "bronze_gateway_transactions", folder, "gateway_transactions", "stg")


def silver_erp_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and type the landed ERP orders; no row is dropped."""
    df = layers.silver_orders(_bronze_orders(spark, folder, _now()))
    return store_and_publish(spark, df, "silver_erp_orders", folder, "erp_orders", "calc")


def silver_gateway_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and type the landed gateway transactions; APPROVED reads as PAID."""
    df = layers.silver_transactions(_bronze_transactions(spark, folder, _now()))
    return store_and_publish(spark, df, "silver_gateway_transactions", folder, "gateway_transactions", "calc")


def gold_frames(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Silver orders and transactions of one run, computed lazily from the raw feeds."""
    run_ts = run_ts or _now()
    return (
        layers.silver_orders(_bronze_orders(spark, folder, run_ts)),
        layers.silver_transactions(_bronze_transactions(spark, folder, run_ts)),
    )


def gold_result_frame(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """The gold reconciliation result, lazily, without storing anything."""
    orders, transactions = gold_frames(spark, folder, run_ts)
    return layers.gold_result(orders, transactions)


def gold_recon_order_result(spark: SparkSession, folder: str) -> DataFrame:
    """Pair orders with transactions on the order key and label every row with one of five outcomes."""
    df = gold_result_frame(spark, folder)
    return store_and_publish(spark, df, "gold_recon_order_result", folder, "recon_order_result", "calc")


def gold_reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts and match rate over the reconciliation result, as one stored row."""
    df = layers.gold_summary(gold_result_frame(spark, folder))
    return store_and_publish(spark, df, "gold_reconciliation_summary", folder, "agg_reconciliation_summary", "calc")


# Reference SQL (DuckDB dialect) over the raw feeds registered under their own
# names. Tests compare the jobs above with it; ingestion_date is left out
# because it is the time of the run.
CLEAN_ORDERS_SQL = """
SELECT upper(trim(nullif(order_id, ''), ' ')) AS order_id,
       CASE WHEN length(regexp_replace(nullif(order_date, ''), '[^0-9]', '', 'g')) = 8
            THEN CAST(try_strptime(regexp_replace(order_date, '[^0-9]', '', 'g'), '%Y%m%d') AS DATE) END AS order_date,
       nullif(customer_id, '') AS customer_id,
       CASE WHEN strpos(expected_amount, '_') > 0 THEN NULL
            ELSE try_cast(nullif(expected_amount, '') AS DECIMAL(10,2)) END AS expected_amount,
       upper(nullif(currency, '')) AS currency,
       upper(nullif(payment_method, '')) AS payment_method,
       upper(nullif(order_status, '')) AS order_status,
       upper(file_name) AS source_file,
       file_name,
       landed_at,
       nullif(order_id, '') AS raw_order_id, nullif(order_date, '') AS raw_order_date,
       nullif(customer_id, '') AS raw_customer_id, nullif(expected_amount, '') AS raw_expected_amount,
       nullif(currency, '') AS raw_currency, nullif(payment_method, '') AS raw_payment_method,
       nullif(order_status, '') AS raw_order_status
FROM erp_orders
"""

CLEAN_TRANSACTIONS_SQL = """
SELECT nullif(transaction_id, '') AS transaction_id,
       upper(trim(nullif(order_id, ''), ' ')) AS order_id,
       CASE WHEN length(regexp_replace(nullif(transaction_date, ''), '[^0-9]', '', 'g')) = 14
            THEN timezone('America/Sao_Paulo',
                          try_strptime(regexp_replace(transaction_date, '[^0-9]', '', 'g'), '%Y%m%d%H%M%S')) END
         AS transaction_date,
       CASE WHEN strpos(paid_amount, '_') > 0 THEN NULL
            ELSE try_cast(nullif(paid_amount, '') AS DECIMAL(10,2)) END AS paid_amount,
       upper(nullif(currency, '')) AS currency,
       upper(nullif(payment_method, '')) AS payment_method,
       CASE WHEN upper(nullif(transaction_status, '')) = 'APPROVED' THEN 'PAID'
            ELSE upper(nullif(transaction_status, '')) END AS transaction_status,
       upper(file_name) AS source_file,
       file_name,
       landed_at,
       nullif(transaction_id, '') AS raw_transaction_id, nullif(order_id, '') AS raw_order_id,
       nullif(transaction_date, '') AS raw_transaction_date, nullif(paid_amount, '') AS raw_paid_amount,
       nullif(currency, '') AS raw_currency, nullif(payment_method, '') AS raw_payment_method,
       nullif(transaction_status, '') AS raw_transaction_status
FROM gateway_transactions
"""

RECON_ORDER_RESULT_SQL = f"""
WITH e AS ({CLEAN_ORDERS_SQL}), g AS ({CLEAN_TRANSACTIONS_SQL})
SELECT coalesce(e.order_id, g.order_id) AS order_id,
       e.order_date AS erp_order_date,
       g.transaction_date AS gateway_transaction_date,
       e.customer_id,
       e.expected_amount AS erp_amount,
       g.paid_amount AS gateway_amount,
       CASE WHEN abs(e.expected_amount - g.paid_amount) <= 99999999.99
            THEN CAST(e.expected_amount - g.paid_amount AS DECIMAL(10,2)) END AS amount_difference,
       e.currency AS erp_currency,
       g.currency AS gateway_currency,
       e.order_status AS erp_status,
       g.transaction_status AS gateway_status,
       e.order_id IS NOT NULL AS exists_in_erp,
       g.order_id IS NOT NULL AS exists_in_gateway,
       e.payment_method AS erp_payment_method,
       g.payment_method AS gateway_payment_method,
       CASE WHEN e.order_id IS NULL THEN 'MISSING_IN_ERP'
            WHEN g.order_id IS NULL THEN 'MISSING_IN_GATEWAY'
            WHEN abs(e.expected_amount - g.paid_amount) > 0.01 THEN 'AMOUNT_MISMATCH'
            WHEN e.order_status <> g.transaction_status THEN 'STATUS_MISMATCH'
            ELSE 'MATCHED' END AS reconciliation_status
FROM e FULL OUTER JOIN g ON e.order_id = g.order_id
"""

RECONCILIATION_SUMMARY_SQL = f"""
WITH r AS ({RECON_ORDER_RESULT_SQL})
SELECT count(*)::BIGINT AS total_orders,
       sum((reconciliation_status = 'MATCHED')::INT)::BIGINT AS matched_count,
       sum((reconciliation_status <> 'MATCHED')::INT)::BIGINT AS divergent_count,
       sum((reconciliation_status = 'MISSING_IN_ERP')::INT)::BIGINT AS missing_in_erp_count,
       sum((reconciliation_status = 'MISSING_IN_GATEWAY')::INT)::BIGINT AS missing_in_gateway_count,
       sum((reconciliation_status = 'AMOUNT_MISMATCH')::INT)::BIGINT AS amount_mismatch_count,
       sum((reconciliation_status = 'STATUS_MISMATCH')::INT)::BIGINT AS status_mismatch_count,
       sum((reconciliation_status = 'MATCHED')::INT)::DOUBLE / nullif(count(*), 0)::DOUBLE * 100.0 AS match_rate
FROM r
"""

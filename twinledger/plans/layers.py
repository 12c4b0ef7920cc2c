"""Bronze, silver and gold transformations of the orders-against-payments preset.

These are pure ``DataFrame -> DataFrame`` functions. Bronze keeps the text as
sent (an empty text counts as NULL) and adds one run timestamp and the source
file name. Silver cleans and types every column with built-in expressions; no
row is dropped or merged, and no stage shuffles. Gold reconciles the two silver
tables and summarises the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.clean import (
    DEFAULT_ZONE,
    empty_as_null,
    map_status,
    normalize_code,
    normalize_key,
    parse_date,
    parse_local_timestamp,
    parse_money,
)
from twinledger.operators.reconcile import ORDERS_VS_PAYMENTS, ReconSpec, reconcile
from twinledger.operators.summary import summarize
from twinledger.plans.feeds import ORDER_COLUMNS, TRANSACTION_COLUMNS
from twinledger.sources.files import read_by_header

BRONZE_ORDER_COLUMNS = [*ORDER_COLUMNS, "ingestion_date", "source_file"]
BRONZE_TRANSACTION_COLUMNS = [*TRANSACTION_COLUMNS, "ingestion_date", "source_file"]


def land(
    raw: DataFrame,
    columns: Sequence[str],
    run_ts: datetime | None,
    source: str = "file_name",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bronze: the feed columns as sent ('' as NULL), ``ingestion_date`` and ``source_file``.

    ``run_ts`` is taken once for the whole run so every row carries the same
    value; ``source`` names the column holding the file name of each row.
    ``keep`` carries further lineage columns (such as ``landed_at``) through.
    """
    stamp = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.lit(None).cast("timestamp")
    return raw.select(
        *[empty_as_null(c).alias(c) for c in columns],
        stamp.alias("ingestion_date"),
        F.col(source).alias("source_file"),
        *keep,
    )


def land_files(
    spark: SparkSession, path: str, columns: Sequence[str], run_ts: datetime | None, glob: str | None = None
) -> DataFrame:
    """Bronze straight from comma-separated export files: text as sent plus lineage.

    Each file is read by its own header, so columns may be reordered, missing or new.
    ``source_file`` is the name of the file each row was read from.
    """
    return land(read_by_header(spark, path, columns, glob=glob), columns, run_ts, "source_file")


def bronze_orders(raw: DataFrame, run_ts: datetime | None, source: str = "file_name", keep: Sequence[str] = ()) -> DataFrame:
    return land(raw, ORDER_COLUMNS, run_ts, source, keep)


def bronze_transactions(
    raw: DataFrame, run_ts: datetime | None, source: str = "file_name", keep: Sequence[str] = ()
) -> DataFrame:
    return land(raw, TRANSACTION_COLUMNS, run_ts, source, keep)


def silver_orders(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver orders: normalised key, parsed date, exact money, upper-cased codes and file name."""
    return bronze.select(
        normalize_key("order_id").alias("order_id"),
        parse_date("order_date").alias("order_date"),
        F.col("customer_id"),
        parse_money("expected_amount").alias("expected_amount"),
        normalize_code("currency").alias("currency"),
        normalize_code("payment_method").alias("payment_method"),
        normalize_code("order_status").alias("order_status"),
        F.col("ingestion_date"),
        F.upper("source_file").alias("source_file"),
        *keep,
    )


def silver_transactions(
    bronze: DataFrame,
    zone: str = DEFAULT_ZONE,
    status_map: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Silver transactions: normalised key, local time as an instant, exact money, codes, APPROVED read as PAID."""
    return bronze.select(
        F.col("transaction_id"),
        normalize_key("order_id").alias("order_id"),
        parse_local_timestamp("transaction_date", zone).alias("transaction_date"),
        parse_money("paid_amount").alias("paid_amount"),
        normalize_code("currency").alias("currency"),
        normalize_code("payment_method").alias("payment_method"),
        map_status("transaction_status", status_map).alias("transaction_status"),
        F.col("ingestion_date"),
        F.upper("source_file").alias("source_file"),
        *keep,
    )


def gold_result(orders: DataFrame, transactions: DataFrame, spec: ReconSpec = ORDERS_VS_PAYMENTS) -> DataFrame:
    """Gold reconciliation result of two silver tables."""
    return reconcile(orders, transactions, spec)


def gold_summary(result: DataFrame) -> DataFrame:
    return summarize(result)


def orders_with_lineage(raw: DataFrame) -> DataFrame:
    """Silver orders straight from the stored raw feed, keeping ``file_name`` and ``landed_at``."""
    return silver_orders(bronze_orders(raw, None, keep=("file_name", "landed_at")), keep=("file_name", "landed_at"))


def transactions_with_lineage(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Silver transactions straight from the stored raw feed, keeping ``file_name`` and ``landed_at``."""
    return silver_transactions(
        bronze_transactions(raw, None, keep=("file_name", "landed_at")), zone, keep=("file_name", "landed_at")
    )

"""The orders-against-payments preset: feed names, their columns and how to read them.

The ERP sends order lines and the payment gateway sends transaction lines, both
as daily export files. Stored copies of the raw feeds keep the text exactly as
sent together with ``file_name`` and ``landed_at``, the export file that carried
each line and the instant that file landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS = "erp_orders"
TRANSACTIONS = "gateway_transactions"
LEGACY = "legacy_export_lines"
REVIEWS = "match_reviews"
PAYERS = "payer_records"

# The seven text columns of each feed, in export order.
ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "expected_amount",
    "currency",
    "payment_method",
    "order_status",
]
TRANSACTION_COLUMNS = [
    "transaction_id",
    "order_id",
    "transaction_date",
    "paid_amount",
    "currency",
    "payment_method",
    "transaction_status",
]
FEED_COLUMNS = {ORDERS: ORDER_COLUMNS, TRANSACTIONS: TRANSACTION_COLUMNS}

# Field names of the older weekly ERP export, in record order.
LEGACY_FIELDS = [
    "order_id",
    "order_date",
    "customer_id",
    "expected_amount",
    "currency",
    "order_status",
    "notes",
]

RAW_ORDERS_DDL = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", file_name string, landed_at timestamp"
RAW_TRANSACTIONS_DDL = (
    ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS) + ", file_name string, landed_at timestamp"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``name`` kept as Parquet under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDERS)


def raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRANSACTIONS)

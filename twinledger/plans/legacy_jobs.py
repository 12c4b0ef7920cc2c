"""The ERP's older weekly export: parse it, conform it, stack it onto the current feed, backfill.

The legacy export is ';'-separated text with '"' quotes and no header; its
fields are order_id, order_date, customer_id, expected_amount, currency,
order_status and notes. It has no payment method.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.clean import empty_as_null
from twinledger.functions.conform import conform
from twinledger.operators.tables import stack
from twinledger.plans import feeds, layers
from twinledger.plans.layer_jobs import store_and_publish
from twinledger.sources.dialect import parse_records

# Target schema of the ERP feed that legacy records are conformed to.
ERP_FEED_SCHEMA = (
    "order_id string, order_date string, customer_id string, expected_amount decimal(10,2), "
    "currency string, payment_method string, order_status string"
)
ERP_FEED_DEFAULTS = {"payment_method": "UNKNOWN"}


def parse_legacy(lines: DataFrame) -> DataFrame:
    """One row per legacy record: file_name, line_no, the seven named fields and surplus fields."""
    return parse_records(lines, "line", feeds.LEGACY_FIELDS, ";", '"', "extra", keep=("file_name", "line_no"))


def scan_csv_dialect(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the legacy ';' export with its field names, padding short records and keeping surplus fields."""
    return parse_legacy(feeds.read_table(spark, folder, feeds.LEGACY))


def scan_csv_dialect_options(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the legacy export with spaces kept and 'N/A' for the missing fields of short records."""
    lines = feeds.read_table(spark, folder, feeds.LEGACY).where(F.col("line") != "")
    return parse_records(
        lines, "line", feeds.LEGACY_FIELDS, keep=("file_name", "line_no"), skip_spaces=False, fill="N/A"
    )


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform parsed legacy records to the ERP feed's schema, defaulting the absent payment method."""
    return conform(scan_csv_dialect(spark, folder), ERP_FEED_SCHEMA, ERP_FEED_DEFAULTS)


def union_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Current ERP rows then legacy records, appended by column position under the current names."""
    left = feeds.raw_orders(spark, folder).select(*feeds.ORDER_COLUMNS)
    right = scan_csv_dialect(spark, folder).select(*feeds.LEGACY_FIELDS)
    return stack(left, right, by_name=False)


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Current ERP rows and conformed legacy rows, appended by column name."""
    left = feeds.raw_orders(spark, folder).select(*feeds.ORDER_COLUMNS)
    conformed = conform_schema(spark, folder)
    right = conformed.select(*[F.col(c).cast("string").alias(c) for c in reversed(feeds.ORDER_COLUMNS)])
    return stack(left, right, by_name=True)


def legacy_as_bronze(lines: DataFrame, run_ts: datetime | None) -> DataFrame:
    """Legacy records as bronze ERP rows: the feed's text columns by name, no payment method."""
    parsed = parse_legacy(lines)
    text = parsed.select(
        *[
            (empty_as_null(c) if c != "payment_method" else F.lit(None).cast("string")).alias(c)
            for c in feeds.ORDER_COLUMNS
        ],
        F.col("file_name"),
    )
    return layers.bronze_orders(text, run_ts)


def legacy_orders_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile current and legacy orders together against the gateway; stored."""
    run_ts = datetime.now(timezone.utc)
    current = layers.bronze_orders(feeds.raw_orders(spark, folder), run_ts)
    legacy = legacy_as_bronze(feeds.read_table(spark, folder, feeds.LEGACY), run_ts)
    orders = layers.silver_orders(current.unionByName(legacy))
    tx = layers.silver_transactions(layers.bronze_transactions(feeds.raw_transactions(spark, folder), run_ts))
    result = layers.gold_result(orders, tx)
    return store_and_publish(spark, result, "legacy_orders_backfill", folder, "recon_with_legacy", "out")

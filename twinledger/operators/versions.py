"""Repeated deliveries and versions: one row per transaction, latest order, version history.

Every operator here reduces with aggregations that Spark pre-aggregates on the
map side, so a key holding a large share of the rows is mostly reduced before it
crosses the network. Picking "the row with the earliest (or latest) landing" is
a ``min``/``max`` over a struct whose first field is the ordering column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRANSACTION_VALUES = [
    "order_id",
    "transaction_date",
    "paid_amount",
    "currency",
    "payment_method",
    "transaction_status",
]
ORDER_VALUES = [
    "order_date",
    "customer_id",
    "expected_amount",
    "currency",
    "payment_method",
    "order_status",
]


def _pick(order_by: Sequence[str], values: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in values])


def dedup_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id with the values of its earliest-landed copy.

    ``transactions`` is silver with ``file_name`` and ``landed_at``. Adds
    first_file, first_landed_at, copies (all input rows of the id) and files
    (distinct file names among them). Ties on landed_at go to the smaller file name.
    """
    # One shuffle: copies are reduced before it, and an id's file names are as few as the exports.
    per_id = transactions.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set("file_name")).alias("files"),
        F.min(_pick(["landed_at", "file_name"], TRANSACTION_VALUES)).alias("_first"),
    )
    return per_id.select(
        "transaction_id",
        *[F.col(f"_first.{c}").alias(c) for c in TRANSACTION_VALUES],
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.landed_at").alias("first_landed_at"),
        F.col("copies").cast("long"),
        F.col("files").cast("long"),
    )


def keyed(key: str = "order_id") -> Column:
    """Rows whose key is usable for merging: neither NULL nor ''."""
    return F.col(key).isNotNull() & (F.col(key) != "")


def latest_orders(orders: DataFrame, prefer: Sequence[str] = ()) -> DataFrame:
    """Current state per order_id: the values of its latest-landed row.

    ``orders`` is silver with ``landed_at``; rows without a key must already be
    set aside. versions counts input rows, first_landed_at is the earliest landing.
    Among equal landings, the row with the greatest ``prefer`` columns counts.
    """
    return orders.groupBy("order_id").agg(
        F.max(_pick(["landed_at", *prefer], ORDER_VALUES)).alias("_last"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "order_id",
        *[F.col(f"_last.{c}").alias(c) for c in ORDER_VALUES],
        F.col("_last.landed_at").alias("landed_at"),
        "first_landed_at",
        F.col("versions").cast("long"),
    )


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of keyed silver orders into a current-orders table.

    A later landing replaces the stored row; an earlier or equal one never does
    (ties keep the stored row). versions add up and first_landed_at keeps the minimum.
    """
    incoming = latest_orders(batch)
    if current is None:
        return incoming
    both = current.select(*incoming.columns, F.lit(0).alias("_rank")).unionByName(
        incoming.select(*incoming.columns, F.lit(1).alias("_rank"))
    )
    # Equal landings prefer the stored row (rank 0 > rank 1 in the negated order).
    merged = both.groupBy("order_id").agg(
        F.max(F.struct(F.col("landed_at"), (-F.col("_rank")).alias("_pref"), *[F.col(c) for c in ORDER_VALUES])).alias("_last"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.sum("versions").alias("versions"),
    )
    return merged.select(
        "order_id",
        *[F.col(f"_last.{c}").alias(c) for c in ORDER_VALUES],
        F.col("_last.landed_at").alias("landed_at"),
        "first_landed_at",
        F.col("versions").cast("long"),
    )


def _agreeing(c: str) -> tuple[Column, Column]:
    """(all rows agree on c, NULL-aware; the agreed value) as aggregate expressions."""
    col = F.col(c)
    agree = ((F.count(col) == 0) | ((F.count(col) == F.count(F.lit(1))) & (F.min(col) == F.max(col))))
    return agree, F.min(col)


def version_history(orders: DataFrame) -> DataFrame:
    """Validity history of each order's delivered versions.

    A version is a distinct landed_at of a key; it is valid from that landing
    until the key's next one (valid_to NULL for the current version). When the
    version's rows disagree on order_status or expected_amount, both are NULL and
    conflicting is true.
    """
    s_agree, s_val = _agreeing("order_status")
    a_agree, a_val = _agreeing("expected_amount")
    versions = orders.groupBy("order_id", F.col("landed_at").alias("valid_from")).agg(
        F.count(F.lit(1)).alias("rows_in_version"),
        (s_agree & a_agree).alias("_agree"),
        s_val.alias("_status"),
        a_val.alias("_amount"),
    )
    w = Window.partitionBy("order_id").orderBy("valid_from")
    return versions.select(
        "order_id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.lead("valid_from").over(w).isNull().alias("is_current"),
        F.col("rows_in_version").cast("long"),
        F.when(F.col("_agree"), F.col("_status")).alias("order_status"),
        F.when(F.col("_agree"), F.col("_amount")).alias("expected_amount"),
        (~F.col("_agree")).alias("conflicting"),
    )


def relink(history: DataFrame) -> DataFrame:
    """Recompute valid_to and is_current of version rows from their valid_from order per key."""
    w = Window.partitionBy("order_id").orderBy("valid_from")
    return history.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def status_at_landing(orders: DataFrame) -> DataFrame:
    """Per key and landed_at, the status of those rows, or 'AMBIGUOUS' if they hold several (NULL counts)."""
    agree, value = _agreeing("order_status")
    return orders.groupBy("order_id", "landed_at").agg(
        F.when(agree, value).otherwise(F.lit("AMBIGUOUS")).alias("status")
    )


def status_transitions(orders: DataFrame) -> DataFrame:
    """Count keys by (first status, last status) where the two differ; keys with one landing are left out."""
    per_landing = status_at_landing(orders)
    per_key = per_landing.groupBy("order_id").agg(
        F.min(F.struct("landed_at", "status")).alias("_first"),
        F.max(F.struct("landed_at", "status")).alias("_last"),
        F.count(F.lit(1)).alias("_landings"),
    )
    changed = per_key.where(
        (F.col("_landings") > 1) & ~F.col("_first.status").eqNullSafe(F.col("_last.status"))
    )
    return changed.groupBy(
        F.col("_first.status").alias("first_status"), F.col("_last.status").alias("last_status")
    ).agg(F.count(F.lit(1)).alias("orders"))

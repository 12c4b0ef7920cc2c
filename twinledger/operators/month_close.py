"""Unpaid orders rolled forward month by month, as accountants close a ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinledger.functions.clean import DEFAULT_ZONE, local_date
from twinledger.operators.versions import keyed


def open_orders(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """(opened_at, resolved_at, amount) per order that arrived before its first payment did.

    Both feeds are reduced together, so that each is shuffled once and a key with many rows is
    mostly reduced before. ``resolved_at`` is NULL while no payment has arrived.
    """
    nothing, never = F.lit(None).cast("decimal(10,2)"), F.lit(None).cast("timestamp")
    ordered = orders.select("order_id", F.col("landed_at").alias("opened_at"), never.alias("resolved_at"), F.col("expected_amount").alias("amount"))
    paid = transactions.where(F.col("transaction_status") == "PAID")
    paid = paid.select("order_id", never.alias("opened_at"), F.col("landed_at").alias("resolved_at"), nothing.alias("amount"))
    by_order = ordered.union(paid).where(keyed()).groupBy("order_id")
    reduced = by_order.agg(
        F.min("opened_at").alias("opened_at"),
        F.min("resolved_at").alias("resolved_at"),
        F.coalesce(F.max("amount"), F.lit(0)).cast("decimal(10,2)").alias("amount"),
    )
    return reduced.where(F.col("opened_at").isNotNull() & (F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("opened_at"))))


def month_close(orders: DataFrame, transactions: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per calendar month, without gaps: unpaid orders at its start, opened, resolved and at its end.

    Each figure comes as a count and a total of order amounts. A month in which nothing happened
    carries the balance on.
    """

    def month(instant: str) -> Column:
        return F.trunc(local_date(instant, zone), "month")

    unpaid = open_orders(orders, transactions)
    events = unpaid.select(
        "amount",
        F.explode(
            F.array(
                F.struct(month("opened_at").alias("month"), F.lit("opened").alias("event")),
                F.struct(month("resolved_at").alias("month"), F.lit("resolved").alias("event")),
            )
        ).alias("e"),
    )
    events = events.select("amount", "e.*").where("month IS NOT NULL")
    kinds = ("opened", "resolved")
    moved = events.groupBy("month").agg(
        *[F.count_if(F.col("event") == kind).alias(f"{kind}_count") for kind in kinds],
        *[F.sum(F.when(F.col("event") == kind, F.col("amount"))).alias(f"{kind}_amount") for kind in kinds],
    )
    span = moved.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = months.join(moved, "month", "left").na.fill(0)
    # From here on there is one row per month, however many orders there are.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def figure(measure: str) -> list[Column]:
        kind = "bigint" if measure == "count" else "decimal(20,2)"
        opened, resolved = (F.col(f"{event}_{measure}") for event in kinds)
        closing = F.sum(opened - resolved).over(so_far)
        named = {"opening": closing - opened + resolved, "opened": opened, "resolved": resolved, "closing": closing}
        return [value.cast(kind).alias(f"{name}_{measure}") for name, value in named.items()]

    counts, amounts = figure("count"), figure("amount")
    return full.select("month", *[column for pair in zip(counts, amounts, strict=True) for column in pair])

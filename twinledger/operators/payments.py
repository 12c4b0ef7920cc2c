"""Payment-side analyses over deduplicated gateway transactions.

Inputs are one row per transaction (see ``versions.dedup_transactions``) with
cleaned, upper-cased, untrimmed statuses, so ' DECLINED' is not 'DECLINED'.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinledger.functions.clean import DEFAULT_ZONE, local_date, local_midnight
from twinledger.operators.joins import SkewPolicy, full_outer_join


def retry_attempts(tx: DataFrame) -> DataFrame:
    """Per order with a declined attempt: attempts, declines, first payment and declines before it."""
    status = F.col("transaction_status")
    per_order = (
        tx.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum((status == "DECLINED").cast("long")).alias("declined"),
            F.min(F.when(status == "PAID", F.col("transaction_date"))).alias("first_paid_at"),
        )
        .where(F.col("declined") > 0)
    )
    declines = tx.where((status == "DECLINED") & F.col("transaction_date").isNotNull()).select(
        "order_id", F.col("transaction_date").alias("_declined_at")
    )
    before = (
        declines.join(per_order.where(F.col("first_paid_at").isNotNull()).select("order_id", "first_paid_at"), "order_id")
        .where(F.col("_declined_at") < F.col("first_paid_at"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_before"))
    )
    return per_order.join(before, "order_id", "left").select(
        "order_id",
        F.col("attempts").cast("long"),
        F.col("declined").cast("long"),
        "first_paid_at",
        F.when(F.col("first_paid_at").isNotNull(), F.coalesce(F.col("_before"), F.lit(0))).cast("long").alias(
            "declined_before_paid"
        ),
    )


def daily_totals(tx: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local business day, currency and status: transactions, amount total, unreadable amounts."""
    return tx.groupBy(
        local_date("transaction_date", zone).alias("business_date"), "currency", "transaction_status"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("paid_amount").cast("decimal(20,2)").alias("amount_total"),
        F.sum(F.col("paid_amount").isNull().cast("long")).alias("unreadable_amounts"),
    )


def duplicate_charges(tx: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Pairs of approved transactions of one order with equal amounts at most ``window_seconds`` apart.

    A band join: time is cut into buckets of the window's width, the earlier
    transaction of a pair is copied into its own and the next bucket, and the
    pair is joined on (order, amount, bucket). Work grows with the pairs found,
    not with the square of a key's transactions.
    """
    paid = tx.where(
        (F.col("transaction_status") == "PAID")
        & F.col("order_id").isNotNull()
        & (F.col("order_id") != "")
        & F.col("paid_amount").isNotNull()
        & F.col("transaction_date").isNotNull()
    ).select(
        "order_id",
        "transaction_id",
        "paid_amount",
        F.unix_seconds("transaction_date").alias("ts"),
    )
    bucket = F.floor(F.col("ts") / F.lit(window_seconds))
    first = paid.select(
        F.col("order_id"),
        F.col("paid_amount"),
        F.col("transaction_id").alias("first_transaction_id"),
        F.col("ts").alias("t1"),
        F.explode(F.array(bucket, bucket + 1)).alias("b"),
    )
    second = paid.select(
        F.col("order_id"),
        F.col("paid_amount"),
        F.col("transaction_id").alias("second_transaction_id"),
        F.col("ts").alias("t2"),
        bucket.alias("b"),
    )
    pairs = first.join(second, ["order_id", "paid_amount", "b"]).where(
        (F.col("t2") - F.col("t1") <= window_seconds)
        & (
            (F.col("t1") < F.col("t2"))
            | ((F.col("t1") == F.col("t2")) & (F.col("first_transaction_id") < F.col("second_transaction_id")))
        )
    )
    return pairs.select(
        "order_id",
        "first_transaction_id",
        "second_transaction_id",
        "paid_amount",
        (F.col("t2") - F.col("t1")).cast("long").alias("seconds_apart"),
    )


def reversals(tx: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with a refunded or charged-back transaction: counts, totals and the ERP's statuses."""
    status = F.col("transaction_status")
    reversed_ = status.isin("REFUNDED", "CHARGEBACK")
    per_order = (
        tx.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum((status == "REFUNDED").cast("long")).alias("refunds"),
            F.sum((status == "CHARGEBACK").cast("long")).alias("chargebacks"),
            F.sum(F.when(reversed_, F.col("paid_amount"))).cast("decimal(20,2)").alias("reversed_total"),
            F.sum(F.when(status == "PAID", F.col("paid_amount"))).cast("decimal(20,2)").alias("paid_total"),
        )
        .where((F.col("refunds") + F.col("chargebacks")) > 0)
    )
    # Distinct statuses only: a handful of values per key whatever its row count.
    erp = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_set("order_status")).alias("erp_statuses")
    )
    return per_order.join(erp, "order_id", "left").select(
        "order_id",
        F.col("refunds").cast("long"),
        F.col("chargebacks").cast("long"),
        "reversed_total",
        "paid_total",
        "erp_statuses",
    )


def split_payment_recon(
    orders: DataFrame, tx: DataFrame, tolerance: Decimal = Decimal("0.01"), skew: SkewPolicy | None = SkewPolicy()
) -> DataFrame:
    """Reconcile each order row against the total of its key's approved payments."""
    groups = (
        tx.where((F.col("transaction_status") == "PAID") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("paid_amount").cast("decimal(20,2)").alias("p_total"),
            F.count(F.lit(1)).alias("p_count"),
        )
        .select(F.col("order_id").alias("p_key"), "p_total", "p_count", F.lit(True).alias("p_side"))
    )
    left = orders.select(
        F.col("order_id").alias("e_key"),
        F.col("expected_amount").alias("e_amount"),
        F.col("order_status").alias("e_status"),
        F.lit(True).alias("e_side"),
    )
    pairs = full_outer_join(left, groups, "e_key", "p_key", skew, right_unique=True)
    diff = F.col("e_amount") - F.col("p_total")
    outcome = (
        F.when(F.col("e_side").isNull(), F.lit("MISSING_IN_ERP"))
        .when(F.col("p_side").isNull(), F.lit("MISSING_IN_GATEWAY"))
        .when(F.abs(diff) > F.lit(tolerance), F.lit("AMOUNT_MISMATCH"))
        .when(F.col("e_status").isNotNull() & (F.col("e_status") != "PAID"), F.lit("STATUS_MISMATCH"))
        .otherwise(F.lit("MATCHED"))
    )
    return pairs.select(
        F.coalesce("e_key", "p_key").alias("order_id"),
        F.col("e_amount").alias("expected_amount"),
        F.col("p_total").alias("paid_total"),
        F.coalesce(F.col("p_count"), F.lit(0)).cast("long").alias("payments"),
        diff.cast("decimal(21,2)").alias("amount_difference"),
        F.col("e_status").alias("order_status"),
        outcome.alias("reconciliation_status"),
    )


def lag_percentiles(result: DataFrame, percentiles=(50, 90, 99), zone: str = DEFAULT_ZONE) -> DataFrame:
    """Exact nearest-rank percentiles of the hours from order day to payment, per ERP payment method.

    Lags have one-second resolution, so rows are first counted per (method,
    lag in seconds); the number of distinct lags is bounded by the time span,
    not by the data size. A running count over those few rows per method then
    finds, for each p, the smallest lag with at least p% of the lags at or below it.
    """
    pairs = result.where(
        F.col("exists_in_erp")
        & F.col("exists_in_gateway")
        & (F.col("gateway_status") == "PAID")
        & F.col("erp_order_date").isNotNull()
        & F.col("gateway_transaction_date").isNotNull()
    ).select(
        F.col("erp_payment_method"),
        (F.unix_seconds("gateway_transaction_date") - F.unix_seconds(local_midnight("erp_order_date", zone))).alias(
            "lag_s"
        ),
    )
    counts = pairs.groupBy("erp_payment_method", "lag_s").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("erp_payment_method").orderBy("lag_s")
    ranked = counts.select(
        "erp_payment_method",
        "lag_s",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(Window.partitionBy("erp_payment_method")).alias("total"),
    )
    aggs = [F.max("total").alias("pairs")]
    for p in percentiles:
        aggs.append(F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("lag_s"))).alias(f"_p{p}"))
    aggs.append(F.max("lag_s").alias("_max"))
    out = ranked.groupBy("erp_payment_method").agg(*aggs)
    return out.select(
        "erp_payment_method",
        F.col("pairs").cast("long"),
        *[(F.col(f"_p{p}") / F.lit(3600.0)).alias(f"p{p}_hours") for p in percentiles],
        (F.col("_max") / F.lit(3600.0)).alias("max_hours"),
    )

"""Reports over a reconciliation result: money at stake, customers, aging, duplicate keys.

Each is a grouped aggregation; groups such as the guest customer that hold a
large share of the rows are reduced on the map side before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.operators.joins import full_outer_join

def _zero() -> Column:
    return F.lit(0).cast("decimal(20,2)")


def _dec_sum(c: Column) -> Column:
    return F.sum(c).cast("decimal(20,2)")


def amount_at_stake(result: DataFrame) -> DataFrame:
    """Per outcome: rows, ERP and gateway totals and the total absolute difference."""
    return result.groupBy("reconciliation_status").agg(
        F.count(F.lit(1)).alias("result_rows"),
        _dec_sum(F.col("erp_amount")).alias("erp_amount_total"),
        _dec_sum(F.col("gateway_amount")).alias("gateway_amount_total"),
        _dec_sum(F.abs("amount_difference")).alias("abs_difference_total"),
    )


def customer_exposure(result: DataFrame) -> DataFrame:
    """Per customer as it stands: rows, divergent rows, unpaid amounts and amount mismatches."""
    s = F.col("reconciliation_status")
    return result.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.sum((s != "MATCHED").cast("long")).alias("divergent_rows"),
        F.coalesce(_dec_sum(F.when(s == "MISSING_IN_GATEWAY", F.col("erp_amount"))), _zero()).alias("unpaid_amount"),
        F.coalesce(_dec_sum(F.when(s == "AMOUNT_MISMATCH", F.abs("amount_difference"))), _zero()).alias(
            "mismatch_amount"
        ),
    )


AGE_BUCKETS = (("future", None, -1), ("0-7", 0, 7), ("8-30", 8, 30), ("31-60", 31, 60), ("61+", 61, None))


def open_item_aging(result: DataFrame, as_of: date) -> DataFrame:
    """Orders still without payment, aged in days as of ``as_of`` into buckets."""
    age = F.datediff(F.lit(as_of), F.col("erp_order_date"))
    bucket = None
    for name, lo, hi in AGE_BUCKETS:
        cond = (age <= hi) if lo is None else (age >= lo) if hi is None else age.between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    open_rows = result.where(
        (F.col("reconciliation_status") == "MISSING_IN_GATEWAY") & F.col("erp_order_date").isNotNull()
    ).select(bucket.alias("age_bucket"), "order_id", "erp_amount")
    # Distinct keys by a two-level aggregation: first per (bucket, key), then per bucket.
    per_key = open_rows.groupBy("age_bucket", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("erp_amount").alias("_amt")
    )
    return per_key.groupBy("age_bucket").agg(
        F.sum("_n").cast("long").alias("result_rows"),
        F.count("order_id").cast("long").alias("orders"),
        _dec_sum(F.col("_amt")).alias("open_amount"),
    )


def duplicate_keys(orders: DataFrame, tx: DataFrame) -> DataFrame:
    """Keys repeating on either side, with the result rows each one yields."""
    e = orders.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("e_key")).agg(
        F.count(F.lit(1)).alias("erp_rows")
    )
    per_tx = tx.where(F.col("order_id").isNotNull()).groupBy("order_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    g = per_tx.groupBy(F.col("order_id").alias("g_key")).agg(
        F.sum("_n").alias("gateway_rows"), F.count(F.lit(1)).alias("distinct_transactions")
    )
    both = full_outer_join(e, g, "e_key", "g_key", None)
    er = F.coalesce(F.col("erp_rows"), F.lit(0)).cast("long")
    gr = F.coalesce(F.col("gateway_rows"), F.lit(0)).cast("long")
    return both.where((er > 1) | (gr > 1)).select(
        F.coalesce("e_key", "g_key").alias("order_id"),
        er.alias("erp_rows"),
        gr.alias("gateway_rows"),
        F.coalesce(F.col("distinct_transactions"), F.lit(0)).cast("long").alias("distinct_transactions"),
        F.when((er > 0) & (gr > 0), er * gr).otherwise(F.greatest(er, gr)).alias("result_rows"),
    )


def key_typo_candidates(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Payment keys without an order that equal the key of an order without a payment, last two characters swapped.

    One pass over both feeds' keys tells which stand on one side only. Amounts are compared for
    the few pairs found: amounts within 0.01 of each other differ by -0.01, 0 or 0.01, so each
    order amount is expanded into those three values and joined.
    """
    sides = orders.select("order_id", F.lit(True).alias("erp")).union(transactions.select("order_id", F.lit(False)))
    seen = sides.where(F.length("order_id") >= 2).groupBy("order_id").agg(F.bool_or("erp").alias("in_erp"), F.bool_and("erp").alias("only_erp"))
    single = seen.where(~F.col("in_erp") | F.col("only_erp")).checkpoint()
    size = F.length("order_id")
    swapped = F.concat(F.col("order_id").substr(F.lit(1), size - 2), F.col("order_id").substr(size, F.lit(1)), F.col("order_id").substr(size - 1, F.lit(1)))
    unpaid = single.where("only_erp").select(F.col("order_id").alias("erp_order_id"))
    unordered = single.where("NOT in_erp").select(F.col("order_id").alias("gateway_order_id"), swapped.alias("erp_order_id"))
    pairs = unordered.where("gateway_order_id <> erp_order_id").join(unpaid, "erp_order_id").checkpoint()

    near = F.explode(F.array(*[(F.col("expected_amount") + F.lit(cent).cast("decimal(3,2)")).cast("decimal(11,2)") for cent in (-0.01, 0, 0.01)]))
    owed = orders.select(F.col("order_id").alias("erp_order_id"), near.alias("amount"))
    paid = transactions.select(F.col("order_id").alias("gateway_order_id"), F.col("paid_amount").cast("decimal(11,2)").alias("amount"))
    agreeing = pairs.join(owed, "erp_order_id").join(paid, ["gateway_order_id", "amount"], "left_semi")
    agreeing = agreeing.select("gateway_order_id", "erp_order_id").distinct().withColumn("_agree", F.lit(True))
    return pairs.join(agreeing, ["gateway_order_id", "erp_order_id"], "left").select(
        "gateway_order_id", "erp_order_id", F.coalesce("_agree", F.lit(False)).alias("amounts_agree")
    )

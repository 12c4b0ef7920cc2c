"""Analysts' verdicts on which order a payment belongs to, applied before the sides are paired.

A confirmed pair gives the payment the order's key, a rejected one takes a wrong key away. Both
happen before the join, so that every outcome, count and match rate follows the verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.functions.clean import empty_as_null, normalize_key

CONFIRMED, REJECTED = "MATCH", "NO_MATCH"


def _rank() -> Column:
    return F.struct("reviewed_at", "review_id")


def standing_verdicts(reviews: DataFrame) -> DataFrame:
    """(transaction_id, order_id, verdict, rank): the latest usable verdict on each pair.

    Verdicts that are neither MATCH nor NO_MATCH and orders without a key don't count. Of
    equally late verdicts the one with the greatest review_id stands.
    """
    usable = reviews.select("transaction_id", normalize_key(empty_as_null("order_id")).alias("order_id"), "verdict", _rank().alias("rank"))
    usable = usable.where(F.col("verdict").isin(CONFIRMED, REJECTED) & (F.col("order_id") != "") & F.col("transaction_id").isNotNull())
    latest = usable.groupBy("transaction_id", "order_id").agg(F.max(F.struct("rank", "verdict")).alias("latest"))
    return latest.select("transaction_id", "order_id", "latest.verdict", "latest.rank")


def apply_verdicts(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """The transactions with the order keys that the verdicts give them, and ``reviewed``.

    Every row of a transaction with a confirmed order takes the order confirmed last. Without
    one, a row loses its key if its pair was rejected. ``reviewed`` is true where that changed
    the key. Rows are never dropped or repeated.
    """
    verdicts = standing_verdicts(reviews)
    confirmed = verdicts.where(F.col("verdict") == CONFIRMED).groupBy("transaction_id")
    confirmed = confirmed.agg(F.max(F.struct("rank", "order_id")).alias("_confirmed"))
    rejected = verdicts.where(F.col("verdict") == REJECTED).select("transaction_id", "order_id", F.lit(True).alias("_rejected"))
    marked = transactions.join(confirmed, "transaction_id", "left").join(rejected, ["transaction_id", "order_id"], "left")
    own = F.when(F.col("_rejected").isNull(), F.col("order_id"))
    key = F.when(F.col("_confirmed").isNotNull(), F.col("_confirmed.order_id")).otherwise(own)
    return marked.select(
        *[key.alias(c) if c == "order_id" else F.col(c) for c in transactions.columns],
        (~key.eqNullSafe(F.col("order_id"))).alias("reviewed"),
    )

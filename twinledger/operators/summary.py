"""Reduce a reconciliation result to outcome counts and a match rate.

All measures come from one aggregation, which Spark runs as a partial
aggregate per task and a final one, so only a handful of numbers per task and
group cross the network however large the result is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("MATCHED", "MISSING_IN_ERP", "MISSING_IN_GATEWAY", "AMOUNT_MISMATCH", "STATUS_MISMATCH")

SUMMARY_COLUMNS = (
    "total_orders",
    "matched_count",
    "divergent_count",
    "missing_in_erp_count",
    "missing_in_gateway_count",
    "amount_mismatch_count",
    "status_mismatch_count",
    "match_rate",
)


def _count_of(cond: Column, zero_when_empty: bool) -> Column:
    # sum() of 0/1 flags is NULL on an empty input, as the global summary wants;
    # grouped summaries never see an empty group and may ask for 0 instead.
    s = F.sum(cond.cast("long"))
    return F.coalesce(s, F.lit(0).cast("long")) if zero_when_empty else s


def summary_measures(status: str = "reconciliation_status", zero_when_empty: bool = False) -> list[Column]:
    """The eight summary measures as aggregate expressions, in output order."""
    s = F.col(status)
    total = F.count(F.lit(1))
    matched = _count_of(s == "MATCHED", zero_when_empty)
    return [
        total.alias("total_orders"),
        matched.alias("matched_count"),
        _count_of(s != "MATCHED", zero_when_empty).alias("divergent_count"),
        _count_of(s == "MISSING_IN_ERP", zero_when_empty).alias("missing_in_erp_count"),
        _count_of(s == "MISSING_IN_GATEWAY", zero_when_empty).alias("missing_in_gateway_count"),
        _count_of(s == "AMOUNT_MISMATCH", zero_when_empty).alias("amount_mismatch_count"),
        _count_of(s == "STATUS_MISMATCH", zero_when_empty).alias("status_mismatch_count"),
    ]


def _with_rate(df: DataFrame, keys: list[str]) -> DataFrame:
    # Divide first, then scale: the other order gives different floating-point bits.
    rate = F.try_divide(F.col("matched_count").cast("double"), F.col("total_orders").cast("double")) * F.lit(100.0)
    return df.select(*keys, *SUMMARY_COLUMNS[:-1], rate.alias("match_rate"))


def summarize(result: DataFrame, status: str = "reconciliation_status") -> DataFrame:
    """One row: total rows, the count per outcome, the divergent count and the match rate.

    total_orders counts result rows, not distinct keys. On an empty input the
    total is 0 and every other measure is NULL.
    """
    return _with_rate(result.agg(*summary_measures(status)), [])


def summarize_by(result: DataFrame, *keys: str | Column, status: str = "reconciliation_status") -> DataFrame:
    """The summary measures per group; counts of absent outcomes are 0."""
    grouped = result.groupBy(*keys).agg(*summary_measures(status, zero_when_empty=True))
    names = [k if isinstance(k, str) else grouped.columns[i] for i, k in enumerate(keys)]
    return _with_rate(grouped, names)

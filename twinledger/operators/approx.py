"""One-pass approximate summaries with stated error bounds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are merged per task and per group, so their memory per group is fixed however
many rows the group holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.functions.clean import DEFAULT_ZONE, local_date


def distinct_keys_by_day(feeds_rows: DataFrame, rsd: float = 0.01, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per feed and local landing day: exact rows and an estimate of distinct non-NULL keys."""
    return feeds_rows.groupBy("feed", local_date("landed_at", zone).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("order_id", rsd).cast("long").alias("approx_keys"),
    )


def difference_quantiles(result: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of |difference| among amount mismatches.

    With ``accuracy`` a the rank error is at most 1/a of the rows; each quantile
    is one of the values.
    """
    values = result.where(
        (F.col("reconciliation_status") == "AMOUNT_MISMATCH") & F.col("amount_difference").isNotNull()
    ).select(F.abs("amount_difference").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return values.agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        F.col("rows").cast("long"),
        *[F.col("_q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(("q50", "q90", "q99"))],
    )


def _wilson(m: Column, n: Column, z: float) -> tuple[Column, Column]:
    p = m / n
    denom = F.lit(1.0) + F.lit(z * z) / n
    center = (p + F.lit(z * z / 2) / n) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z * z / 4) / (n * n)) / denom
    return (center - half) * 100.0, (center + half) * 100.0


def sampled_match_rate(result: DataFrame, fraction: float = 0.01, seed: int = 42, confidence: float = 0.95) -> DataFrame:
    """Match rate estimated from a Bernoulli sample of the rows, with a Wilson score interval.

    Each row is kept independently with probability ``fraction``. Whether a row
    is kept is a seeded hash of its content and of its ordinal among identical
    copies, so the same seed over the same rows keeps the same rows however the
    rows are partitioned or ordered (a position-based sampler after a shuffle
    is not repeatable). The run timestamp is not part of a row's content.
    """
    z = _z(confidence)
    cols = [c for c in result.columns if c != "ingestion_date"]
    # Identical rows are told apart by their ordinal; grouping by a 64-bit hash of
    # the content (and the outcome) keeps the shuffle to a few bytes per distinct row.
    content = F.xxhash64(*[F.col(c) for c in cols])
    copies = result.groupBy(content.alias("_h"), "reconciliation_status").agg(F.count(F.lit(1)).alias("_copies"))
    chunks = F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / DRAWS_PER_ROW)).cast("array<bigint>")
    chunked = copies.select("*", F.explode(chunks).alias("_chunk"))
    kept = _kept_copies(F.col("_h"), F.col("_chunk"), F.col("_copies"), fraction, seed)
    sample = chunked.select("reconciliation_status", kept.alias("_kept"))
    agg = sample.agg(
        F.coalesce(F.sum("_kept"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("reconciliation_status") == "MATCHED", F.col("_kept"))), F.lit(0)).cast("long").alias("m"),
    )
    n = F.col("n").cast("double")
    m = F.col("m").cast("double")
    low, high = _wilson(m, n, z)
    has = F.col("n") > 0
    return agg.select(
        F.col("n").cast("long").alias("sample_rows"),
        F.when(has, m / n * 100.0).alias("estimated_match_rate"),
        F.when(has, F.greatest(low, F.lit(0.0))).alias("ci_low"),
        F.when(has, F.least(high, F.lit(100.0))).alias("ci_high"),
    )


#: Copies of one row that are drawn together, so that no array grows with their number.
DRAWS_PER_ROW = 1000


def _uniform(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _kept_copies(row_hash: Column, chunk: Column, copies: Column, fraction: float, seed: int) -> Column:
    """How many of a chunk of a row's identical copies a Bernoulli(fraction) sample keeps, one seeded draw for each."""
    first = chunk * DRAWS_PER_ROW + 1
    last = F.least(copies, (chunk + 1) * DRAWS_PER_ROW)
    return F.size(F.filter(F.sequence(first, last), lambda i: _uniform(F.lit(seed), row_hash, i) < fraction)).cast("long")


def _z(confidence: float) -> float:
    # Two-sided normal quantile by bisection on erf; enough for any confidence level.
    target = confidence
    lo, hi = 0.0, 10.0
    for _ in range(100):
        mid = (lo + hi) / 2
        if math.erf(mid / math.sqrt(2)) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def top_divergent_customers(result: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with most divergent rows; counts are exact, pre-aggregated per task."""
    counts = (
        result.where((F.col("reconciliation_status") != "MATCHED") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("approx_divergent_rows"))
    )
    return counts.orderBy(F.col("approx_divergent_rows").desc(), F.col("customer_id")).limit(k)


def surely_unpaid(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """ERP keys that no gateway row names: an anti join on the key, exact (no false reports, no misses)."""
    erp = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    gw = transactions.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return erp.join(gw, "order_id", "left_anti")

"""A full outer equi-join that stays balanced when keys are skewed.

Spark runs a full outer equi-join as a sort-merge join on the hash of the key,
and adaptive execution cannot split skewed partitions of a full outer join.
Three kinds of key would then overload a single task:

* NULL keys, which never pair but all hash to one partition;
* a key heavy on one side only, which pairs with nothing or very little;
* a key heavy on both sides, whose m x n pairs all form in one task.

``full_outer_join`` adds a salt to the join key. Rows with a NULL key are spread
by a hash of the row. The pairs of a hot key form a grid: each left row takes a
grid row and is copied to all of its cells, each right row takes a grid column
and is copied to all of its cells, and every pair meets in exactly one cell. A key
heavy on one side only has a grid of one column or one row, so that its heavy side
isn't copied. Copies that land in a cell without a partner are dropped after the
join, so unpaired rows are never repeated.

Hot keys come from a sampled count per key on both sides, reduced to at most
``max_hot_keys`` rows by a top-k. That table has a proven size bound, so it is
broadcast; everything else is shuffled once on (key, salt). It is stored before the
join is planned: both sides must see the same grids, and where no key is hot, the join
needs no grids at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SkewPolicy:
    """When a key counts as hot and how far its rows are spread.

    hot_rows: a key with at least this many rows on one side is hot.
    hot_pairs: a key producing at least this many pairs is hot.
    pairs_per_task: target number of pairs in one grid cell.
    rows_per_task: target number of rows of one side in one grid cell.
    max_hot_keys: upper bound of the hot-key table, which is broadcast.
    null_salts: buckets over which rows with a NULL key are spread.
    sample_fraction: share of key occurrences counted to find hot keys (1.0 counts all).
    seed: seed of that sample.
    """

    hot_rows: int = 200_000
    hot_pairs: int = 2_000_000
    pairs_per_task: int = 2_000_000
    rows_per_task: int = 200_000
    max_hot_keys: int = 1_000_000
    null_salts: int = 8_192
    sample_fraction: float = 0.01
    seed: int = 17


def hot_keys(left: DataFrame, left_key: str, right: DataFrame, right_key: str, policy: SkewPolicy) -> DataFrame:
    """Keys that would overload one task, with the height and width of their grid of cells.

    Returns at most ``policy.max_hot_keys`` rows of (_hk, _height, _width).
    """
    keys = left.select(F.col(left_key).alias("_hk"), F.lit(1).alias("_m"), F.lit(0).alias("_n")).unionByName(
        right.select(F.col(right_key).alias("_hk"), F.lit(0).alias("_m"), F.lit(1).alias("_n"))
    )
    keys = keys.where(F.col("_hk").isNotNull())
    if policy.sample_fraction < 1.0:
        # Heavy keys show up in a small sample too; counts are scaled back up. Which keys
        # are flagged only affects balance, never the join's result.
        keys = keys.sample(withReplacement=False, fraction=policy.sample_fraction, seed=policy.seed)
    scale = 1.0 / policy.sample_fraction
    counts = keys.groupBy("_hk").agg(
        F.round(F.sum("_m") * scale).cast("long").alias("_m"), F.round(F.sum("_n") * scale).cast("long").alias("_n")
    )
    pairs = F.col("_m") * F.col("_n")
    big = F.greatest("_m", "_n")

    small = F.least("_m", "_n")
    # The smaller side is cut until a square cell would hold one task's pairs, then the
    # larger one until each cell does. A light smaller side stays whole.
    few = F.greatest(F.ceil(small / policy.pairs_per_task**0.5), F.lit(1))
    many = F.greatest(F.ceil(big * (small / few) / policy.pairs_per_task), F.ceil(big / policy.rows_per_task), F.lit(1))
    left_is_big = F.col("_m") >= F.col("_n")
    height = F.when(left_is_big, many).otherwise(few).cast("long")
    width = F.when(left_is_big, few).otherwise(many).cast("long")
    return (
        counts.where((pairs >= policy.hot_pairs) | (big >= policy.hot_rows))
        .orderBy(F.greatest(pairs, big).desc(), F.col("_hk"))
        .limit(policy.max_hot_keys)
        .select("_hk", height.alias("_height"), width.alias("_width"))
    )


def broadcast_if_few(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``keys``, to be sent to every task if they are at most ``most`` rows.

    A semi or anti join with a few stored keys then leaves the other side where it is, instead of
    shuffling all its rows.
    """
    return F.broadcast(keys) if keys.count() <= most else keys


def _row_hash(columns: list[str]) -> Column:
    """Spreads rows over buckets. The partition is part of it, so that equal rows spread out too."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns], F.spark_partition_id())


def _without_hot_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, policy: SkewPolicy, left_salt: list[str], right_salt: list[str]
) -> DataFrame:
    """The join where only NULL keys have to be spread."""

    def salted(side: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
        salt = F.when(F.col(key).isNull(), F.pmod(_row_hash(columns), F.lit(policy.null_salts))).otherwise(F.lit(0))
        return side.withColumn(name, salt.cast("bigint"))

    lx, rx = salted(left, left_key, left_salt, "_lsalt"), salted(right, right_key, right_salt, "_rsalt")
    same = (F.col(left_key) == F.col(right_key)) & (F.col("_lsalt") == F.col("_rsalt"))
    return lx.join(rx, same, "full").drop("_lsalt", "_rsalt")


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    policy: SkewPolicy | None = SkewPolicy(),
    left_salt: list[str] | None = None,
    right_salt: list[str] | None = None,
    right_unique: bool = False,
) -> DataFrame:
    """Full outer join of ``left`` and ``right`` on ``left_key = right_key`` (NULL pairs with nothing).

    Column names of the two sides must be disjoint. The result has every column of
    both sides; an unpaired row has NULL in the other side's columns. With
    ``policy=None`` this is the plain sort-merge join.

    ``left_salt`` and ``right_salt`` name the columns whose hash spreads a side's
    rows over buckets (all columns by default). Any choice gives the same result;
    fewer columns let Spark prune the rest at the scan, more columns spread
    near-identical rows better. ``right_unique`` says that no key repeats on the right, whose keys
    then aren't counted.
    """
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"column names of the two sides overlap: {sorted(overlap)}")
    if policy is None:
        return left.join(right, left[left_key] == right[right_key], "full")

    counted = right.sparkSession.createDataFrame([], right.select(right_key).schema) if right_unique else right
    hot = hot_keys(left, left_key, counted, right_key, policy).checkpoint()
    lcols = list(left.columns)
    rcols = list(right.columns)
    if hot.isEmpty():
        return _without_hot_keys(left, right, left_key, right_key, policy, left_salt or lcols, right_salt or rcols)
    hot = F.broadcast(hot)

    def salted(side: DataFrame, key: str, cols: list[str], is_left: bool, salt_cols: list[str] | None) -> DataFrame:
        x = side.join(hot, F.col(key) == F.col("_hk"), "left")
        own, other = ("_height", "_width") if is_left else ("_width", "_height")
        # The row hash is evaluated only in the branches that need it: NULL and hot keys.
        row_hash = _row_hash(salt_cols or cols)
        line = F.pmod(row_hash, F.col(own))
        across = F.sequence(F.lit(0), F.col(other) - 1).cast("array<bigint>")
        grid = F.transform(across, lambda k: line * F.col("_width") + k if is_left else k * F.col("_width") + line)
        salts = (
            F.when(F.col(key).isNull(), F.array(F.pmod(row_hash, F.lit(policy.null_salts)).cast("bigint")))
            .when(F.col("_hk").isNull(), F.array(F.lit(0).cast("bigint")))
            .otherwise(grid)
        )
        tag = "l" if is_left else "r"
        return x.select(
            *[F.col(f"`{c}`") for c in cols],
            F.explode(salts).alias(f"_{tag}salt"),
            (F.coalesce(F.col(other), F.lit(1)) > 1).alias(f"_{tag}copy"),
        )

    lx = salted(left, left_key, lcols, True, left_salt)
    rx = salted(right, right_key, rcols, False, right_salt)

    joined = lx.join(
        rx, (F.col(left_key) == F.col(right_key)) & (F.col("_lsalt") == F.col("_rsalt")), "full"
    )
    # A row is copied only if the other side has rows of its key, so each copied row pairs in
    # some cell; where it has no partner, the copy is dropped.
    keep = ~(F.coalesce(F.col("_lcopy"), F.lit(False)) & F.col("_rsalt").isNull()) & ~(
        F.coalesce(F.col("_rcopy"), F.lit(False)) & F.col("_lsalt").isNull()
    )
    return joined.where(keep).select(*[F.col(f"`{c}`") for c in lcols + rcols])

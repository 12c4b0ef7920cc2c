"""Named tables: publish, cache, refresh, stack and count them.

A published view is named ``[task__][step__]name`` and replaces any earlier view
of that name. Step tags (stg, ctx, calc, out, chk, dbg) only shape the name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = ("stg", "ctx", "calc", "out", "chk", "dbg")


def view_name(name: str, step: str | None = None, task: str | None = None) -> str:
    """Join the present parts with '__': ``task__step__name``."""
    if step is not None and step not in STEPS:
        raise ValueError(f"unknown step {step!r}; use one of {STEPS}")
    return "__".join(p for p in (task, step, name) if p)


def publish(
    df: DataFrame, name: str, step: str | None = None, task: str | None = None, cache: bool = False
) -> str:
    """Expose ``df`` to SQL under its view name and return that name.

    With ``cache`` the view is cached and filled at once; without it any cached
    data of an earlier view of that name is evicted.
    """
    full = view_name(name, step, task)
    spark = df.sparkSession
    if spark.catalog.tableExists(full) and spark.catalog.isCached(full):
        spark.catalog.uncacheTable(full)
    df.createOrReplaceTempView(full)
    if cache:
        spark.catalog.cacheTable(full)
        spark.table(full).count()  # fills the cache now rather than on first use
    return full


def refresh(spark: SparkSession, *names: str) -> list[DataFrame]:
    """Drop stale file listings and cached data of each named table, then rescan it."""
    if not names:
        raise ValueError("refresh needs at least one table name")
    out = []
    for name in names:
        spark.catalog.refreshTable(name)
        out.append(spark.table(name))
    return out


def stack(left: DataFrame, right: DataFrame, by_name: bool = True) -> DataFrame:
    """Append the rows of ``right`` to ``left``, keeping duplicates.

    By name, the column sets must be equal (Spark raises otherwise); by position,
    right values land under the left names.
    """
    if by_name:
        if set(left.columns) != set(right.columns):
            raise ValueError(
                f"column sets differ: {sorted(set(left.columns) ^ set(right.columns))}; conform both sides first"
            )
        return left.unionByName(right)
    return left.union(right)


def census(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per named table: row count, column count and a text form of the schema."""
    parts = []
    for name in names:
        t = spark.table(name)
        schema_text = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in t.schema.fields)
        parts.append(
            t.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count"),
                F.lit(len(t.columns)).cast("int").alias("column_count"),
                F.lit(schema_text).alias("schema"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

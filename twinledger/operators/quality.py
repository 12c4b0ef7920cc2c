"""Feed quality: per-file controls, per-column profiles, lateness and quarantine.

All counts are exact and come from aggregations with map-side combining; a
distinct count is a two-level aggregation (group by the value first), so no task
ever holds a set of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.functions.clean import DEFAULT_ZONE, empty_as_null, local_date

# White space that counts as padding in feed text: space, tab and no-break space.
PAD_CHARS = " \t "
_BLANK = f"^[{PAD_CHARS}]+$"
_PADDED = f"^[{PAD_CHARS}]|[{PAD_CHARS}]$"


def file_controls(
    raw_with_clean: DataFrame,
    feed: str,
    text_columns: Sequence[str],
    key: str,
    amount_raw: str,
    amount_clean: str,
    date_raw: str,
    date_clean: str,
) -> DataFrame:
    """Per delivered file: rows, repeated rows, missing keys, unreadable amounts and dates.

    ``raw_with_clean`` holds the feed's text columns (empty as NULL), its cleaned
    key, amount and date under the given names, plus file_name and landed_at.
    Repeated rows compare the text columns within a file.
    """
    flags = [
        (F.col(key).isNull() | (F.col(key) == "")).cast("long").alias("_nk"),
        (F.col(amount_raw).isNotNull() & F.col(amount_clean).isNull()).cast("long").alias("_ba"),
        (F.col(date_raw).isNotNull() & F.col(date_clean).isNull()).cast("long").alias("_bd"),
    ]
    distinct_rows = raw_with_clean.select("file_name", "landed_at", *text_columns, *flags).groupBy(
        "file_name", *text_columns
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("landed_at").alias("_landed"),
        F.max("_nk").alias("_nk"),
        F.max("_ba").alias("_ba"),
        F.max("_bd").alias("_bd"),
    )
    per_file = distinct_rows.groupBy("file_name").agg(
        F.max("_landed").alias("landed_at"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col("_n") * F.col("_nk")).alias("null_keys"),
        F.sum(F.col("_n") * F.col("_ba")).alias("bad_amounts"),
        F.sum(F.col("_n") * F.col("_bd")).alias("bad_dates"),
    )
    return per_file.select(
        F.lit(feed).alias("feed"),
        "file_name",
        "landed_at",
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
        F.col("null_keys").cast("long"),
        F.col("bad_amounts").cast("long"),
        F.col("bad_dates").cast("long"),
    )


def column_profile(raw: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, missing (NULL or ''), blank, padded, lower-case and distinct non-empty values."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
    )
    cells = raw.select(pairs.alias("_cell")).select("_cell.column_name", "_cell.value")
    v = F.col("value")
    present = v.isNotNull() & (v != "")
    blank = present & v.rlike(_BLANK)
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(~present | v.isNull(), F.col("_n")).otherwise(0)).cast("long").alias("missing"),
        F.sum(F.when(blank, F.col("_n")).otherwise(0)).cast("long").alias("blank"),
        F.sum(F.when(present & ~blank & v.rlike(_PADDED), F.col("_n")).otherwise(0)).cast("long").alias("padded"),
        F.sum(F.when(present & v.rlike("[a-z]"), F.col("_n")).otherwise(0)).cast("long").alias("lower_case"),
        F.sum(F.when(present, 1).otherwise(0)).cast("long").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def days_late(df: DataFrame, feed: str, business_date: Column, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows per number of days between the business date and the local landing date."""
    late = F.datediff(local_date("landed_at", zone), business_date)
    return (
        df.where(business_date.isNotNull())
        .groupBy(late.cast("int").alias("days_late"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "days_late", F.col("rows").cast("long"))
    )


def quarantine(
    rows: DataFrame, checks: Sequence[tuple[str, Column]], columns: Sequence[str | Column]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined); quarantined rows carry the names of failed checks in order.

    ``checks`` are (name, failing condition) pairs. Every input row lands in
    exactly one of the two outputs.
    """
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    tagged = rows.withColumn("_reasons", failed)
    bad = tagged.where(F.size("_reasons") > 0).select(*columns, F.col("_reasons").alias("reasons"))
    good = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    return good, bad


def missing_key(key: str = "order_id") -> Column:
    return F.col(key).isNull() | (F.col(key) == "")


def text_as_sent(columns: Sequence[str]) -> list[Column]:
    return [empty_as_null(c).alias(c) for c in columns]

"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_or_empty(text: Column) -> Column:
    """A NULL text counts as an empty one."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is.

    ``lower`` does that on pure ASCII text and is much faster than ``translate``.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The rows as one struct ``row`` beside the given columns, so that no name of theirs meets a name in ``docs``.

    ``select("row.*")`` brings the rows back as they were.
    """
    return docs.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in columns.items()])


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as tell it from the columns of ``docs``."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_within(
    rows: DataFrame, groups: list[str], order: list[str], name: str, rows_per_task: int = 500_000, cell: Column | None = None
) -> DataFrame:
    """Number the rows of each group from 0 without gathering a group in one task.

    Rows are dealt to hash cells of about ``rows_per_task`` rows. Each cell numbers
    its own rows, and the cell's count of earlier rows, summed from one row per group
    and cell, is added. ``order`` must tell rows apart for a repeatable numbering;
    equal rows get neighbouring numbers in either order. The numbers follow ``order`` inside
    a cell only, unless ``cell`` gives cells that grow with it.
    """
    if cell is None:
        cell = F.pmod(F.xxhash64(*order), F.lit(rows.count() // rows_per_task + 8))
    dealt = rows.withColumn("_cell", cell)
    before = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*groups, "_cell")
        .agg(F.count("*").alias("_n"))
        .select(
            *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
            F.col("_cell").alias("_c"),
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        )
    )
    within = Window.partitionBy(*groups, "_cell").orderBy(*order)
    numbered = dealt.withColumn("_within", F.row_number().over(within) - 1)
    match = F.col("_cell") == F.col("_c")
    for i, g in enumerate(groups):
        match = match & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return numbered.join(offsets, match).select(
        *[rows[c] for c in rows.columns], (F.col("_before") + F.col("_within")).alias(name)
    )


def checkpoint_and_free(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and remove the shuffle files behind them at once.

    Nothing reads those files after the checkpoint, but Spark keeps them until its
    driver collects garbage, which can be long after the next steps have filled the disks.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        conf.set(setting, before)

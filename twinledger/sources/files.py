"""Readers and writers for files and databases.

Every reader is a thin, declarative use of ``DataFrameReader`` so Spark keeps
its file splitting, predicate pushdown and column pruning; every writer is a
``DataFrameWriter`` call. Nothing here collects rows to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAVE_MODES = ("append", "overwrite", "ignore", "errorifexists")


class FormatUnavailable(RuntimeError):
    """The session has no data source for the requested format."""


def read(
    spark: SparkSession,
    path: str | Sequence[str],
    format: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read files of any format the session knows, with an optional declared schema.

    Useful options: ``header`` and ``sep`` for delimited text, ``inferSchema``
    (one more pass over the data), ``multiLine`` (records spanning lines; such
    files are not split), ``pathGlobFilter`` (only file names matching a pattern),
    ``encoding``, ``quote`` and ``escape``.
    """
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    paths = [path] if isinstance(path, str) else list(path)
    try:
        return reader.load(paths if len(paths) > 1 else paths[0])
    except Exception as exc:  # the JVM reports an unknown source as a generic error
        if _is_missing_source(exc):
            raise FormatUnavailable(f"data source format '{format}' is not available in this session") from exc
        raise


def _is_missing_source(exc: Exception) -> bool:
    text = str(exc)
    return "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text or "ClassNotFoundException" in text


def read_delimited_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    header: bool = True,
    sep: str = ",",
    glob: str | None = None,
    source_column: str | None = "source_file",
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files with every column as text, keeping padding and case.

    Empty fields read as NULL. With ``source_column`` each row also carries the
    name of the file it came from, taken from the scan's file metadata.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    opts: dict[str, Any] = {
        "header": header,
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "PERMISSIVE",
        "multiLine": multiline,
    }
    if glob:
        opts["pathGlobFilter"] = glob
    df = read(spark, path, "csv", schema, opts)
    if source_column:
        df = df.select(*[F.col(f"`{c}`") for c in columns], F.col("_metadata.file_name").alias(source_column))
    return df


def file_headers(spark: SparkSession, path: str, sep: str = ",", glob: str | None = None) -> DataFrame:
    """(source_file, names): the column names in the first line of each delimited file.

    Files are read as plain lines, of which each task keeps one per file. Names may be quoted,
    but hold no line break.
    """
    lines = read(spark, path, "text", options={"pathGlobFilter": glob} if glob else None)
    # The first block of a file begins with its header; ids rise within a task.
    block = F.col("_metadata.file_block_start").alias("block")
    lines = lines.select("value", F.col("_metadata.file_path").alias("source_file"), block, F.monotonically_increasing_id().alias("id"))
    first = F.min_by("value", F.struct("block", "id"))
    headers = lines.groupBy("source_file").agg(first.alias("line")).checkpoint()
    width = headers.agg(F.max(F.size(F.split("line", re.escape(sep))))).first()[0] or 1
    fields = [f"c{i}" for i in range(width)]
    parsed = F.from_csv("line", F.lit(", ".join(f"{name} string" for name in fields)), {"sep": sep, "quote": '"', "escape": '"'})
    return headers.select("source_file", F.array(*[parsed[name] for name in fields]).alias("names"))


def read_by_header(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",", glob: str | None = None, source_column: str = "source_file"
) -> DataFrame:
    """Read delimited files as text, each value under the column that its own file's header names.

    Files may list the ``columns`` in any order, lack some of them (NULL) and have others (left
    out). Values keep padding, case and line breaks; empty fields read as NULL. All files are read
    in one scan, whatever their headers.
    """
    headers = file_headers(spark, path, sep, glob).checkpoint()
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    fields = [f"c{i}" for i in range(width)]
    raw = read_delimited_text(spark, path, fields, True, sep, glob, None, multiline=True)
    raw = raw.select(F.array(*fields).alias("_values"), F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias(source_column))
    named = raw.join(headers.withColumnRenamed("source_file", "_path"), "_path")

    def value(column: str) -> Column:
        place = F.array_position("names", F.lit(column)).cast("int")
        return F.when(place > 0, F.get("_values", place - 1))

    return named.select(*[value(column).alias(column) for column in columns], source_column)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: Mapping[str, Any] | None = None,
    partition_column: str | None = None,
    lower_bound: Any = None,
    upper_bound: Any = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, or the result of a query the database runs.

    For large tables give ``partition_column`` with bounds and a partition count
    so several tasks read ranges in parallel instead of one task reading all.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    reader = spark.read.format("jdbc").option("url", url)
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


def _spread(df: DataFrame, files: int) -> DataFrame:
    """The rows in ``files`` partitions, none of which is empty if there are enough rows.

    Spark deals each task's rows out in turn from a start of its own, so that a few rows can meet
    in one partition. Up to a bounded number of rows, they are therefore numbered first.
    """
    bound = 1_000 * files
    if files == 1 or df.limit(bound).count() == bound:
        return df.repartition(files)
    numbered = df.select(F.struct("*").alias("row"), ((F.row_number().over(Window.orderBy(F.lit(1))) - 1) % files).alias("part"))
    return numbered.repartitionById(files, F.col("part").cast("int")).select("row.*")


def write(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "overwrite",
    enabled: bool = True,
    files: int | None = None,
    partition_by: Sequence[str] | None = None,
    options: Mapping[str, Any] | None = None,
) -> bool:
    """Write ``df`` to ``path``; returns whether a write happened.

    ``mode`` is one of append, overwrite, ignore and errorifexists. ``enabled=False``
    skips the write. ``files`` asks for that many output files per partition
    value (a shuffle just before the write); by default the write keeps the
    data's own parallelism.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    if not enabled:
        return False
    if files is not None:
        df = df.repartition(files, *partition_by) if partition_by else _spread(df, files)
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    try:
        writer.save(path)
    except Exception as exc:
        if _is_missing_source(exc):
            raise FormatUnavailable(f"data source format '{format}' is not available in this session") from exc
        raise
    return True


def store(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    Reading the stored copy back cuts the lineage, so later stages start from
    files rather than recomputing every earlier step.
    """
    write(df, path, "parquet", "overwrite", partition_by=partition_by)
    return df.sparkSession.read.parquet(path)

"""Erasing customers' numbers from stored layers without touching anything else in them."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.operators.joins import broadcast_if_few
from twinledger.plans.runs import RUN_MARKER
from twinledger.sources import store

REPORT = "layer string, rows bigint, erased_rows bigint"


def bare_number(customer: str | Column) -> Column:
    """A customer number in upper case, without spaces, tabs and no-break spaces around it."""
    return F.upper(F.btrim(customer, F.lit(" \t\u00a0")))


def _erase(spark: SparkSession, path: str, requested: DataFrame, customer_col: str) -> tuple[int, int]:
    rows = spark.read.parquet(path)
    named = rows.join(requested, bare_number(F.col(customer_col)) == F.col("_number"), "left")
    found = F.col("_number").isNotNull()
    total, erased = named.agg(F.count("*"), F.count_if(found)).first()
    if not erased:
        return total, 0
    # The whole table is rewritten from a finished copy, so no file of it keeps a requested number.
    copy = f"{path}-erased-{uuid.uuid4().hex}"
    clean = F.when(~found, F.col(customer_col)).cast(rows.schema[customer_col].dataType)
    named.select(*[clean.alias(c) if c == customer_col else F.col(c) for c in rows.columns]).write.parquet(copy)
    run = store.read_text(spark, f"{path}/{RUN_MARKER}")
    spark.read.parquet(copy).write.mode("overwrite").parquet(path)
    if run is not None:
        store.touch(spark, f"{path}/{RUN_MARKER}", run)
    store.remove(spark, copy)
    return total, erased


def forget_customers(spark: SparkSession, layers: Mapping[str, str], requests: DataFrame, customer_col: str = "customer_id") -> DataFrame:
    """Make ``customer_col`` NULL in every stored row of a requested customer; one report row per layer.

    ``layers`` maps names to the folders of stored tables, ``requests`` has one column with customer
    numbers. Spelling in case and padding doesn't matter. All other values, and all rows, stay.
    Layers without a requested number aren't written. Should a run stop while it rewrites a layer,
    the finished copy beside it still has every row.
    """
    requested = requests.select(bare_number(F.col(requests.columns[0])).alias("_number")).where("_number <> ''").distinct().checkpoint()
    requested = broadcast_if_few(requested)
    report = [(name, *_erase(spark, path, requested, customer_col)) for name, path in layers.items()]
    return spark.createDataFrame(report, REPORT)

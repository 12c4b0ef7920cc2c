"""Runs that readers see only after their layers have been checked against each other.

Every run stores its layers in a folder of its own. A small marker names the run that readers
see; it appears under its final name in one step, so that all layers change together. A run
whose checks fail leaves the marker, and with it the published layers, as they were.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.operators.tables import publish
from twinledger.plans import runs
from twinledger.sources import store

REPORT = "layer string, expected bigint, actual bigint, passed boolean"


def published_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the run that readers see; None before the first one passed."""
    names = store.names(spark, f"{root}/published")
    return store.read_text(spark, f"{root}/published/{max(names)}") if names else None


def read_published(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """A published layer. All layers read after the same publishing come from one run."""
    run = published_run(spark, root)
    if run is None:
        raise LookupError(f"no run has been published under {root}")
    return spark.read.parquet(f"{run}/{layer}")


def expected_pairs(orders: DataFrame, transactions: DataFrame) -> int:
    """How many result rows the keys of both sides must give."""
    sides = orders.select("order_id", F.lit(1).alias("m"), F.lit(0).alias("n")).union(transactions.select("order_id", F.lit(0), F.lit(1)))
    per_key = sides.groupBy("order_id").agg(F.sum("m").alias("m"), F.sum("n").alias("n"))
    unpaired = F.col("order_id").isNull() | (F.col("m") == 0) | (F.col("n") == 0)
    rows = F.when(unpaired, F.col("m") + F.col("n")).otherwise(F.col("m") * F.col("n"))
    return per_key.agg(F.sum(rows)).first()[0] or 0


def check_layers(spark: SparkSession, folder: str, run: str) -> list[tuple[str, int, int, bool]]:
    """(layer, expected, actual, passed): the rows that each stored layer must have, from the one before it."""
    stored = {name: spark.read.parquet(f"{run}/{name}") for name in runs.LAYERS}
    rows = {name: frame.count() for name, frame in stored.items()}
    expected = {}
    for feed in (runs.feeds.ORDERS, runs.feeds.TRANSACTIONS):
        expected[f"bronze_{feed}"] = runs.feeds.read_table(spark, folder, feed).count()
        expected[f"silver_{feed}"] = rows[f"bronze_{feed}"]
    result, summary = runs.LAYERS[-2:]
    expected[result] = expected_pairs(*[stored[f"silver_{feed}"] for feed in (runs.feeds.ORDERS, runs.feeds.TRANSACTIONS)])
    expected[summary] = stored[result].where(F.col("reconciliation_status") == "MATCHED").count()
    matched = stored[summary].first()
    actual = rows | {summary: (matched["matched_count"] or 0) if matched else -1}
    return [(name, expected[name], actual[name], expected[name] == actual[name]) for name in runs.LAYERS]


def checked_publish(spark: SparkSession, folder: str, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Run all stages out of sight, check the layers, and publish all of them if every check passes."""
    run = f"{root}/runs/{uuid.uuid4().hex}"
    runs.run_all(spark, folder, run, run_ts or datetime.now(timezone.utc), views=False)
    report = check_layers(spark, folder, run)
    if all(passed for *_, passed in report):
        number = max((int(name) for name in store.names(spark, f"{root}/published")), default=0) + 1
        store.put_text(spark, f"{root}/published/{number:09d}", run)
        for stage in runs.stages():
            publish(spark.read.parquet(f"{run}/{stage.name}"), *stage.view, "recon")
    return spark.createDataFrame(report, REPORT)

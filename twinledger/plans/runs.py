"""Layered, dated and incremental runs of the reconciliation.

* ``run_all`` lands, cleans, reconciles and summarises, storing every layer in
  order; each stage reads the stored output of the stage before it.
* ``resume`` restarts a stopped run: it redoes every stage from the first one
  whose stored output is missing, half written or older than its input.
* ``reconcile_as_of`` reconciles only rows landed by the end of a date and
  replaces that date's partition alone.
* ``incremental_upsert`` keeps a stored result current by recomputing only the
  keys a delivery touches; files that were merged before are skipped.
* ``StoredFeeds`` exchanges one delivered file in all stored layers.
* ``merge_current_orders`` and ``merge_history`` keep the current-orders table
  and the version history up to date from new deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.clean import DEFAULT_ZONE, end_of_local_day, local_date, normalize_key
from twinledger.operators import versions
from twinledger.operators.joins import broadcast_if_few
from twinledger.operators.tables import publish
from twinledger.plans import feeds, layers
from twinledger.sources import store
from twinledger.sources.files import write
from twinledger.sources.keyed import KeyedTable

LAYERS = (
    "bronze_erp_orders",
    "bronze_gateway_transactions",
    "silver_erp_orders",
    "silver_gateway_transactions",
    "gold_recon_order_result",
    "gold_reconciliation_summary",
)
#: File in each stored layer with the timestamp of the run that wrote it.
RUN_MARKER = "_RUN"


@dataclass(frozen=True)
class Stage:
    name: str
    inputs: tuple[str, ...]  # upstream layer names, or raw feed table names
    build: Callable[[dict[str, DataFrame], datetime], DataFrame]
    view: tuple[str, str]


def stages() -> list[Stage]:
    return [
        Stage("bronze_erp_orders", (feeds.ORDERS,), lambda i, ts: layers.bronze_orders(i[feeds.ORDERS], ts),
              ("erp_orders_raw", "stg")),
        Stage("bronze_gateway_transactions", (feeds.TRANSACTIONS,),
              lambda i, ts: layers.bronze_transactions(i[feeds.TRANSACTIONS], ts), ("gateway_transactions_raw", "stg")),
        Stage("silver_erp_orders", ("bronze_erp_orders",),
              lambda i, ts: layers.silver_orders(i["bronze_erp_orders"]), ("erp_orders", "calc")),
        Stage("silver_gateway_transactions", ("bronze_gateway_transactions",),
              lambda i, ts: layers.silver_transactions(i["bronze_gateway_transactions"]),
              ("gateway_transactions", "calc")),
        Stage("gold_recon_order_result", ("silver_erp_orders", "silver_gateway_transactions"),
              lambda i, ts: layers.gold_result(i["silver_erp_orders"], i["silver_gateway_transactions"]),
              ("recon_order_result", "calc")),
        Stage("gold_reconciliation_summary", ("gold_recon_order_result",),
              lambda i, ts: layers.gold_summary(i["gold_recon_order_result"]), ("agg_reconciliation_summary", "calc")),
    ]


def _input_path(folder: str, root: str, name: str) -> str:
    return feeds.table_path(folder, name) if name in (feeds.ORDERS, feeds.TRANSACTIONS) else f"{root}/{name}"


def _run_stage(spark: SparkSession, stage: Stage, folder: str, root: str, run_ts: datetime, views: bool = True) -> DataFrame:
    inputs = {n: spark.read.parquet(_input_path(folder, root, n)) for n in stage.inputs}
    out = f"{root}/{stage.name}"
    write(stage.build(inputs, run_ts), out, "parquet", "overwrite")
    store.touch(spark, f"{out}/{RUN_MARKER}", run_ts.isoformat())
    stored = spark.read.parquet(out)
    if views:
        publish(stored, stage.view[0], stage.view[1], "recon")
    return stored


def _run_of(spark: SparkSession, path: str) -> str | None:
    """Timestamp of the run that stored a layer; None if the layer is missing or half written."""
    return store.read_text(spark, f"{path}/{RUN_MARKER}") if store.is_complete(spark, path) else None


def run_all(spark: SparkSession, folder: str, root: str, run_ts: datetime | None = None, views: bool = True) -> DataFrame:
    """Run every stage in order, storing each layer under ``root``; returns the stored summary.

    With ``views`` each layer is published under its view name as soon as it is stored.
    A failing stage raises, so later stages do not run; nothing is rolled back.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    out = None
    for stage in stages():
        out = _run_stage(spark, stage, folder, root, run_ts, views)
    return out


def stale_stages(spark: SparkSession, folder: str, root: str) -> list[str]:
    """Stages to redo so that all layers come from one run over the present feeds.

    The run that stored the first layer goes on from its first layer that is missing, half
    written, left by another run or older than its input. If a feed changed after that run
    landed it, every stage is redone.
    """
    run = _run_of(spark, f"{root}/{LAYERS[0]}")
    for number, stage in enumerate(stages()):
        path = f"{root}/{stage.name}"
        if run is None or _run_of(spark, path) != run:
            return list(LAYERS[number:])
        done = store.modified_at(spark, f"{path}/_SUCCESS")
        for name in stage.inputs:
            source = _input_path(folder, root, name)
            marked = f"{source}/_SUCCESS"
            changed = store.modified_at(spark, marked if store.exists(spark, marked) else source)
            if changed is None or changed > done:
                return list(LAYERS if name in (feeds.ORDERS, feeds.TRANSACTIONS) else LAYERS[number:])
    return []


def resume(spark: SparkSession, folder: str, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Finish a stopped run: redo every stale stage whole, keep completed ones; report each layer.

    A run that goes on keeps its timestamp; ``run_ts`` is for one that starts anew.
    """
    todo = stale_stages(spark, folder, root)
    if todo and todo[0] != LAYERS[0]:
        run_ts = datetime.fromisoformat(_run_of(spark, f"{root}/{LAYERS[0]}"))
    run_ts = run_ts or datetime.now(timezone.utc)
    for stage in stages():
        if stage.name in todo:
            _run_stage(spark, stage, folder, root, run_ts)
    parts = []
    for name in LAYERS:
        path = f"{root}/{name}"
        stored = spark.read.parquet(path)
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("layer"), F.col("rows").cast("long"), F.lit(store.is_complete(spark, path)).alias("complete")
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def landed_by(raw: DataFrame, run_date: date, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows landed before the end of ``run_date`` in ``zone``."""
    return raw.where(F.col("landed_at") < end_of_local_day(F.lit(run_date), zone))


def as_of_result(spark: SparkSession, folder: str, run_date: date, run_ts: datetime | None = None) -> DataFrame:
    """The gold result over rows landed by the end of ``run_date``, tagged with run_date."""
    run_ts = run_ts or datetime.now(timezone.utc)
    orders = layers.silver_orders(layers.bronze_orders(landed_by(feeds.raw_orders(spark, folder), run_date), run_ts))
    tx = layers.silver_transactions(
        layers.bronze_transactions(landed_by(feeds.raw_transactions(spark, folder), run_date), run_ts)
    )
    return layers.gold_result(orders, tx).withColumn("run_date", F.lit(run_date))


def reconcile_as_of(spark: SparkSession, folder: str, target: str, run_date: date) -> DataFrame:
    """Store the as-of result in the run_date partition of ``target``, leaving other partitions as they are."""
    write(
        as_of_result(spark, folder, run_date),
        target,
        "parquet",
        "overwrite",
        partition_by=["run_date"],
        options={"partitionOverwriteMode": "dynamic"},
    )
    return spark.read.parquet(target).where(F.col("run_date") == F.lit(run_date))


def outcome_sets(result: DataFrame) -> DataFrame:
    """Per non-NULL key, its distinct outcomes sorted ascending (at most a handful of values)."""
    return result.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_set("reconciliation_status")).alias("outcomes")
    )


def outcome_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose sorted outcome sets differ between two results (absent counts as NULL)."""
    b = outcome_sets(before).withColumnRenamed("outcomes", "outcomes_before")
    a = outcome_sets(after).withColumnRenamed("outcomes", "outcomes_after")
    return b.join(a, "order_id", "full").where(~F.col("outcomes_before").eqNullSafe(F.col("outcomes_after")))


def _by_file(raw: DataFrame, feed: str) -> DataFrame:
    """The feed's rows with the batch they came in, which is one export file."""
    return raw.withColumn("batch", F.concat(F.lit(f"{feed}/"), "file_name"))


def _keys(raw: DataFrame) -> DataFrame:
    return raw.select(normalize_key(layers.empty_as_null("order_id")).alias("order_id"))


def _silver(orders: DataFrame, transactions: DataFrame, run_ts: datetime) -> tuple[DataFrame, DataFrame]:
    return layers.silver_orders(layers.bronze_orders(orders, run_ts)), layers.silver_transactions(layers.bronze_transactions(transactions, run_ts))


def _result_of(orders: DataFrame, transactions: DataFrame, keys: DataFrame | None, run_ts: datetime) -> DataFrame:
    """The gold result over raw rows: of the given keys, or of the rows without a key if ``keys`` is None."""
    sides = _silver(orders, transactions, run_ts)
    if keys is None:
        return layers.gold_result(*[side.where(F.col("order_id").isNull()) for side in sides])
    keys = broadcast_if_few(keys)
    return layers.gold_result(*[side.join(keys, "order_id", "left_semi") for side in sides])


def incremental_upsert(
    spark: SparkSession, folder: str, root: str, upto: date | None = None, zone: str = DEFAULT_ZONE, parts: int = 64
) -> DataFrame:
    """Merge every export file not merged yet (landed up to ``upto``) into the stored result.

    Keys that occur in the new files get all their result rows recomputed over every row
    delivered so far; other keys stay untouched, and so do the parts of the stored table that
    hold none of the new keys. New rows with a NULL key add their own unpaired rows. Merging
    several days at once gives the same table as merging them one by one, and files that the
    table remembers are skipped, also if others of their day come later.
    """
    table = KeyedTable(spark, root, "order_id", parts)
    feeds_now = [_by_file(feeds.raw_orders(spark, folder), feeds.ORDERS), _by_file(feeds.raw_transactions(spark, folder), feeds.TRANSACTIONS)]
    if upto is not None:
        feeds_now = [raw.where(local_date("landed_at", zone) <= F.lit(upto)) for raw in feeds_now]
    new = [raw.join(table.merged(), "batch", "left_anti") for raw in feeds_now]
    batches = new[0].select("batch").union(new[1].select("batch")).distinct().checkpoint()
    current = table.read()
    if current is not None and batches.isEmpty():
        return current
    run_ts = datetime.now(timezone.utc)
    if current is None:
        # Every key is new, so that there is nothing to look up or to replace.
        return table.write(layers.gold_result(*_silver(*feeds_now, run_ts)), batches)
    touched = _keys(new[0]).union(_keys(new[1])).where(F.col("order_id").isNotNull()).distinct().checkpoint()
    rows = _result_of(*feeds_now, touched, run_ts).unionByName(_result_of(*new, None, run_ts))
    return table.replace(touched, rows, batches)


def merge_current_orders(spark: SparkSession, folder: str, root: str, parts: int = 64) -> tuple[DataFrame, DataFrame]:
    """Merge ERP files not merged yet into the current-orders table; returns (table, rows set aside).

    Only parts of the table that hold a key of the new files are rewritten.
    """
    table = KeyedTable(spark, f"{root}/current", "order_id", parts)
    rows = _by_file(layers.orders_with_lineage(feeds.raw_orders(spark, folder)), feeds.ORDERS)
    set_aside = rows.where(~versions.keyed()).drop("batch")
    new = rows.join(table.merged(), "batch", "left_anti")
    batches = new.select("batch").distinct().checkpoint()
    current = table.read()
    if current is not None and batches.isEmpty():
        return current, set_aside
    new = new.where(versions.keyed()).drop("batch")
    keys = new.select("order_id").distinct().checkpoint()
    known = None if current is None else current.join(keys, "order_id", "left_semi")
    committed = table.replace(keys, versions.merge_latest(known, new), batches)
    write(set_aside, f"{root}/set_aside", "parquet", "overwrite")
    return committed, set_aside


class StoredFeeds:
    """The payments' bronze and silver layers cut by export file, and the result cut by order key.

    That is what it takes to exchange one delivered file without running everything again.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self.spark = spark
        self.orders_path = f"{root}/silver_erp_orders"
        self.bronze = KeyedTable(spark, f"{root}/bronze_gateway_transactions", "source_file", parts)
        self.silver = KeyedTable(spark, f"{root}/silver_gateway_transactions", "source_file", parts)
        self.result = KeyedTable(spark, f"{root}/gold_recon_order_result", "order_id", parts)

    def store(self, orders: DataFrame, transactions: DataFrame) -> DataFrame:
        """Store all layers from the raw feeds and return the reconciliation result."""
        run_ts = datetime.now(timezone.utc)
        write(layers.silver_orders(layers.bronze_orders(orders, run_ts)), self.orders_path, "parquet", "overwrite")
        bronze = self.bronze.write(layers.bronze_transactions(transactions, run_ts))
        silver = self.silver.write(layers.silver_transactions(bronze))
        return self.result.write(layers.gold_result(self.spark.read.parquet(self.orders_path), silver))

    def replace_file(self, file_name: str, corrected: DataFrame) -> DataFrame:
        """Put ``corrected`` (raw rows) in the place of all rows of ``file_name`` and return the result.

        Only result rows of keys in the old or the new file are computed anew. The bronze layer
        is exchanged last: a run that stopped before finds the old file there and does everything
        again. If the stored file already equals the corrected one, nothing is written.
        """
        names = self.spark.createDataFrame([(file_name,)], "source_file string")
        bronze = self.bronze.read()
        fresh = layers.bronze_transactions(corrected, datetime.now(timezone.utc)).checkpoint()
        old = bronze.where(F.col("source_file") == file_name).checkpoint()
        sides = [side.drop("ingestion_date") for side in (old, fresh)]
        if sides[0].exceptAll(sides[1]).isEmpty() and sides[1].exceptAll(sides[0]).isEmpty():
            return self.result.read()
        touched = _keys(old).union(_keys(fresh)).distinct().checkpoint()
        # The silver layer has file names in upper case, under which several files can meet.
        same_name = F.upper("source_file") == file_name.upper()
        others = bronze.where(same_name & (F.col("source_file") != file_name))
        cleaned = layers.silver_transactions(others.unionByName(fresh)).checkpoint()
        silver = self.silver.read().where(F.col("source_file") != file_name.upper()).unionByName(cleaned)

        def of_touched(side: DataFrame) -> DataFrame:
            keys = broadcast_if_few(touched.withColumnRenamed("order_id", "_key"))
            return side.join(keys, F.col("order_id").eqNullSafe(F.col("_key")), "left_semi")

        self.result.replace(touched, layers.gold_result(of_touched(self.spark.read.parquet(self.orders_path)), of_touched(silver)))
        self.silver.replace(names.select(F.upper("source_file")), cleaned)
        self.bronze.replace(names, fresh)
        return self.result.read()


def merge_history(
    spark: SparkSession, folder: str, root: str, only_files: Collection[str] | None = None
) -> DataFrame:
    """Merge not-yet-applied ERP files into the version history without rewriting closed versions.

    Each merge stores the versions that it closed inside its own committed table version;
    only the open (current) versions are rewritten. A merge that stops before its commit
    leaves nothing that counts. ``only_files`` limits the merge to those deliveries (files
    must be merged in landing order).
    """
    table = store.VersionedTable(spark, root)
    rows = layers.orders_with_lineage(feeds.raw_orders(spark, folder)).where(versions.keyed())
    # The delivered files are few (one per export) whatever the data size.
    files = {r.file_name for r in rows.select("file_name").distinct().collect()}
    if only_files is not None:
        files &= set(only_files)
    pending = sorted(files - table.applied())
    current = table.read()
    if pending:
        history = versions.version_history(rows.where(F.col("file_name").isin(pending)))
        if current is not None:
            history = versions.relink(current.unionByName(history))
        current = table.commit(history.where("is_current"), pending, final=history.where("NOT is_current"))
    if current is None:
        return versions.version_history(rows.limit(0))
    return table.read_final().unionByName(current)

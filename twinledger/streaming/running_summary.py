"""Running reconciliation summary over two arriving feeds, updated per batch from per-key changes.

For each batch it is stored how many rows of an order key have each pair of compared
values (amount and status) on each side, so that these counts grow with the different values
and not with the rows. When a batch brings rows for a key, its earlier counts tell how its
contribution to the summary changed: pairs formed with the new
rows (each labelled matched, amount or status mismatch), and unpaired rows
gained or lost (an ERP row is missing in the gateway while its key has no
gateway row, and the reverse). Rows with a NULL key never pair and are
counted as they pass. The changes of a batch are
summed and added to the previous batch's totals. Counts and totals are stored under the batch
id, so a replayed batch rewrites the same ones.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.clean import empty_as_null, map_status, normalize_code, normalize_key, parse_money
from twinledger.operators.joins import broadcast_if_few
from twinledger.plans import feeds
from twinledger.sources import store
from twinledger.streaming.jobs import _run, file_stream

TOLERANCE = Decimal("0.01")

DELTA_FIELDS = ["total", "matched", "amount_mismatch", "status_mismatch", "missing_in_erp", "missing_in_gateway"]
VALUES_DDL = "key string, amount decimal(10,2), status string, erp long, gateway long"


def _sums(rows: DataFrame, **fields: Column) -> DataFrame:
    """One row with the sum of each of ``fields``, and 0 in the other fields of the summary."""
    return rows.agg(*[F.coalesce(F.sum(fields.get(f, F.lit(0))), F.lit(0)).cast("long").alias(f) for f in DELTA_FIELDS])


def summary_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """By how much ``new`` value counts change the summary of the ``old`` ones; the sum of all rows counts.

    Keys without new rows change nothing, so ``old`` may have them or not.
    """
    both = new.select("*", F.lit(0).alias("old_erp"), F.lit(0).alias("old_gateway")).union(old.select("*", "erp", "gateway"))
    counts = ["erp", "gateway", "old_erp", "old_gateway"]
    values = both.where("key IS NOT NULL").groupBy("key", "amount", "status").agg(*[F.sum(c).alias(c) for c in counts]).persist()
    erp = values.where("erp > 0").select("key", "amount", "status", "erp", "old_erp")
    gateway = values.where("gateway > 0").select("key", F.col("amount").alias("paid"), F.col("status").alias("paid_status"), "gateway", "old_gateway")
    differs = F.coalesce(F.abs(F.col("amount") - F.col("paid")) > F.lit(TOLERANCE), F.lit(False))
    other_status = ~differs & F.coalesce(F.col("status") != F.col("paid_status"), F.lit(False))
    pairs = F.col("erp") * F.col("gateway") - F.col("old_erp") * F.col("old_gateway")
    paired = _sums(
        erp.join(gateway, "key"),
        total=pairs,
        matched=F.when(~differs & ~other_status, pairs),
        amount_mismatch=F.when(differs, pairs),
        status_mismatch=F.when(other_status, pairs),
    )

    def lone(rows: str, others: str) -> Column:
        return F.when(F.col(others) == 0, F.col(rows)).otherwise(0)

    no_order = lone("gateway", "erp") - lone("old_gateway", "old_erp")
    no_payment = lone("erp", "gateway") - lone("old_erp", "old_gateway")
    per_key = values.groupBy("key").agg(*[F.sum(c).alias(c) for c in counts])
    unpaired = _sums(per_key, total=no_order + no_payment, missing_in_erp=no_order, missing_in_gateway=no_payment)
    # A row without a key names no order, whichever side it is from.
    alone = F.col("erp") + F.col("gateway")
    keyless = _sums(new.where("key IS NULL"), total=alone, missing_in_erp=alone)
    changes = paired.union(unpaired).union(keyless).checkpoint()
    values.unpersist()
    return changes


def _tagged(spark: SparkSession, orders_source: str, tx_source: str, files_per_batch: int) -> DataFrame:
    o = file_stream(spark, orders_source, "parquet", feeds.RAW_ORDERS_DDL, files_per_batch=files_per_batch)
    t = file_stream(spark, tx_source, "parquet", feeds.RAW_TRANSACTIONS_DDL, files_per_batch=files_per_batch)
    side_o = o.select(
        F.lit("erp").alias("side"),
        normalize_key(empty_as_null("order_id")).alias("key"),
        parse_money(empty_as_null("expected_amount")).alias("amount"),
        normalize_code(empty_as_null("order_status")).alias("status"),
    )
    side_t = t.select(
        F.lit("gateway").alias("side"),
        normalize_key(empty_as_null("order_id")).alias("key"),
        parse_money(empty_as_null("paid_amount")).alias("amount"),
        map_status(empty_as_null("transaction_status")).alias("status"),
    )
    return side_o.unionByName(side_t)


def running_outcome_counts(
    spark: SparkSession, orders_source: str, tx_source: str, root: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Run the stream to its end, keeping the summary of all rows arrived so far after every batch."""
    totals, values = f"{root}/totals", f"{root}/values"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("key", "amount", "status").agg(
            F.count_if(F.col("side") == "erp").alias("erp"), F.count_if(F.col("side") == "gateway").alias("gateway")
        )
        counts.write.mode("overwrite").parquet(f"{values}/batch={batch_id}")
        stored = spark.read.schema(VALUES_DDL).option("basePath", values)
        new = stored.parquet(f"{values}/batch={batch_id}").drop("batch")
        old = stored.parquet(values).where(F.col("batch") < batch_id).drop("batch")
        step = summary_changes(new, old.join(broadcast_if_few(new.select("key")), "key", "left_semi"))
        if store.exists(spark, totals):
            prev = spark.read.option("basePath", totals).parquet(totals).where(F.col("batch") < batch_id)
            last = prev.agg(F.max("batch").alias("b"))
            step = step.unionByName(prev.join(last, prev.batch == last.b, "left_semi").drop("batch"))
        _sums(step, **{f: F.col(f) for f in DELTA_FIELDS}).write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")

    rows = _tagged(spark, orders_source, tx_source, files_per_batch)
    q = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    return current_summary(spark, root)


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary row after the latest stored batch, laid out as the reconciliation summary."""
    totals = spark.read.option("basePath", f"{root}/totals").parquet(f"{root}/totals")
    last = totals.agg(F.max("batch").alias("b"))
    t = totals.join(last, totals.batch == last.b, "left_semi")
    has = F.col("total") > 0
    rate = F.try_divide(F.col("matched").cast("double"), F.col("total").cast("double")) * F.lit(100.0)
    return t.select(
        F.col("total").alias("total_orders"),
        F.when(has, F.col("matched")).alias("matched_count"),
        F.when(has, F.col("total") - F.col("matched")).alias("divergent_count"),
        F.when(has, F.col("missing_in_erp")).alias("missing_in_erp_count"),
        F.when(has, F.col("missing_in_gateway")).alias("missing_in_gateway_count"),
        F.when(has, F.col("amount_mismatch")).alias("amount_mismatch_count"),
        F.when(has, F.col("status_mismatch")).alias("status_mismatch_count"),
        F.when(has, rate).alias("match_rate"),
    )

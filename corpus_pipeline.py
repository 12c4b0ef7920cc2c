"""From raw documents to training shards in five stages.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before kept, and
returns a DataFrame. ``run`` stores every stage as Parquet under the shared folder and
reads it back for the next one, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm import decontamination, mixing, quality, sharding, simhash
from twinledger.llm.columns import free_name, packed
from twinledger.settings import shared_dir

#: Documents of one source that stand together in the mixed order.
BLOCK_DOCS = 16


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. A NULL text is judged like an empty one."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies. All texts without words are copies of each other."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage. A NULL text holds none."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add a last column ``position``, each document's place in the order in which sources alternate by weight.

    Documents without a source are one source more.
    """
    mixed = mixing.mix_sources(packed(docs, doc_id=F.col("doc_id"), source=F.col("source")), block_docs=BLOCK_DOCS)
    position = F.col("slot") * BLOCK_DOCS + F.col("place")
    return mixed.select("row.*", position.alias(free_name(docs, "position")))


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents to shards and number them there in the mixed order, which the last column holds."""
    *kept, position = docs.columns
    # Positions are distinct, so the texts are moved once, after the numbering.
    placed = sharding.assign_shards(docs.select("doc_id", F.col(position).alias("at")), position_col="at")
    rows = docs.select(F.struct(*kept).alias("row"), F.col(position).alias("at"))
    new = [F.col(name).alias(free_name(docs.select(*kept), name)) for name in ("shard", "slot")]
    return rows.join(placed.drop("doc_id"), "at").select("row.*", *new)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    All columns of the documents return as they were. ``shard`` and ``slot`` are added, with an
    underscore more if the documents have such a column. An empty table gives an empty result.
    The stored stages stay in the shared folder, from which the result is read.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs

"""Exact duplicates by block naming.

A text is cut into fixed-size blocks. Equal blocks get one integer name, then each
adjacent pair of names gets one name, and so on until a text has a single name. Two
texts share that name only if they are equal, whatever their length, and no step
compares or moves a text longer than one block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.columns import text_or_empty

def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space.

    Plain replacements do most of it; the slower pattern runs only where spaces still repeat.
    """
    text = text_or_empty(text)
    for sign in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(sign), F.lit(" "))
    return F.when(text.contains("  "), F.regexp_replace(text, "  +", " ")).otherwise(text)


def block_digest(block: Column, attempt: int) -> Column:
    """128 bits by which a block finds its name; each attempt uses another seed."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), block).alias("a"), F.xxhash64(F.lit(2 * attempt + 1), block).alias("b"))


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_chars: int, attempt: int) -> DataFrame:
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    cut = F.when(F.char_length("text") <= block_chars, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    rows = rows.select("id", F.sha2("text", 256).alias("text_sha256"), cut.alias("blocks"))
    rows = rows.select("id", "text_sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "block"))
    return rows.withColumn("digest", block_digest(F.col("block"), attempt))


def _name_blocks(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    """Each document's blocks with their names.

    Different blocks come together, sorted by digest; a block's place in that order is its
    name. Only the distinct blocks are shuffled with their text. Should two different
    blocks share a digest, all are named again with other seeds.
    """
    attempt = 0
    while True:
        blocks = _blocks(docs, id_col, text_col, block_chars, attempt)
        names = (
            blocks.select("digest", "block")
            .distinct()
            .groupBy("digest")
            .agg(F.count("*").alias("spellings"))
            .sortWithinPartitions("digest")
            .select("digest", "spellings", F.monotonically_increasing_id().alias("name"))
            .checkpoint()
        )
        if names.where("spellings > 1").isEmpty():
            named = blocks.drop("block").join(names, "digest")
            return named.groupBy("id", "text_sha256", "n", "i", "name").agg(F.count("*").alias("rows")).checkpoint()
        attempt += 1


def _name_pairs(rows: DataFrame) -> DataFrame:
    """Replace each adjacent pair of names by one name; a last name without a partner pairs with -1."""
    place = F.col("i") % 2
    pairs = rows.groupBy("id", "text_sha256", "rows", "n", F.floor(F.col("i") / 2).cast("int").alias("i")).agg(
        F.max(F.when(place == 0, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(place == 1, F.col("name"))), F.lit(-1)).alias("right"),
    )
    pairs = pairs.withColumn("n", F.ceil(F.col("n") / 2).cast("int")).checkpoint()
    names = (
        pairs.select("left", "right")
        .distinct()
        .sortWithinPartitions("left", "right")
        .withColumn("name", F.monotonically_increasing_id())
        .checkpoint()
    )
    return pairs.join(names, ["left", "right"]).drop("left", "right").checkpoint()


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 16_384) -> DataFrame:
    """One (id, text_sha256, rows, level, name) per document; equal (level, name) means equal normalised text."""
    rows, level, done = _name_blocks(docs, id_col, text_col, block_chars), 0, []
    while True:
        done.append(rows.where("n = 1").select("id", "text_sha256", "rows", F.lit(level).alias("level"), "name"))
        rows = rows.where("n > 1")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done)
        rows, level = _name_pairs(rows), level + 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 16_384) -> DataFrame:
    """Group equal texts and keep the row with the smallest id of each group.

    Returns (id, keep_id, group_size, kept, text_sha256), one row per document. A NULL text
    is empty, and empty texts equal each other. Rows that repeat both id and text are one
    document: returned once, counted in ``group_size``. Rows that share an id but not the
    text are judged apart. A NULL id is kept only where its whole group has none.
    """
    named = text_identities(docs, id_col, text_col, block_chars)
    groups = named.groupBy("level", "name").agg(F.min("id").alias("keep_id"), F.sum("rows").alias("group_size"))
    groups = groups.checkpoint()  # read back by a plain shuffle, whose large partitions Spark can split
    return named.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group that :func:`exact_duplicates` finds, all columns as they were."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    kept = kept.select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"))
    keyed = docs.withColumn("_key", F.sha2(normalised(F.col(text_col)), 256))
    match = (F.col("_key") == F.col("_sha")) & F.col(id_col).eqNullSafe(F.col("_id"))
    return keyed.join(kept, match, "left_semi").dropDuplicates([id_col, "_key"]).select(*docs.columns)

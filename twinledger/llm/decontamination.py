"""Finding and removing benchmark passages in training texts.

Every run of ``words`` consecutive words of a benchmark item is a window (an item with
fewer words is one window). The windows' hashes are broadcast; each document's word
positions probe them while the text is scanned, and a hit counts only if the words
themselves agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.columns import ascii_lower, packed, text_or_empty

#: What parts words in lower-cased text, and in text as it was written.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WRITTEN_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters and any character outside ASCII."""
    return F.array_remove(F.split(ascii_lower(text_or_empty(text)), SEPARATORS), "")


def benchmark_windows(items: DataFrame, words: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per distinct window: its hash, width, words and the ids of the items that hold it."""
    rows = items.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("w")).where("size(w) > 0")
    rows = rows.withColumn("width", F.least(F.size("w"), F.lit(words)))
    rows = rows.select("item", "w", "width", F.explode(F.sequence(F.lit(1), F.expr("size(w) - width + 1"))).alias("at"))
    rows = rows.select("item", "width", F.slice("w", F.col("at"), F.col("width")).alias("window"))
    return rows.groupBy("width", "window").agg(F.collect_set(F.coalesce(F.col("item").cast("string"), F.lit(""))).alias("items")).withColumn(
        "window_hash", F.xxhash64("window")
    )


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    broadcast_windows: int = 2_000_000,
) -> DataFrame:
    """Per document: (id, text_hash, n_words, hits, items).

    ``hits`` lists the (start, width) word ranges that equal a window, in order; ``items``
    the ids, as strings, of the benchmark items they come from. Documents without a hit
    are returned too. A NULL text has no words. Rows that repeat both id and text are
    returned once. More than ``broadcast_windows`` windows are joined by a shuffle instead
    of a broadcast, with the same result.
    """
    windows = benchmark_windows(items, words, item_id_col, item_text_col).checkpoint()
    known = windows.agg(F.count("*").alias("n"), F.collect_set("width").alias("widths")).first()
    widths = F.array(*[F.lit(width) for width in sorted(known["widths"]) or [words]])

    text = text_or_empty(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), words_of(text).alias("w"))
    # Place 0 stands for the document itself, so that one pass also returns documents without a hit.
    rows = rows.select("id", "text_hash", "w", F.explode(F.sequence(F.lit(0), F.size("w"))).alias("start"))
    rows = rows.select("*", F.explode(widths).alias("doc_width"))
    fits = (F.col("start") > 0) & (F.col("start") + F.col("doc_width") - 1 <= F.size("w"))
    here = F.slice("w", F.col("start"), F.col("doc_width"))
    rows = rows.withColumn("doc_hash", F.when(fits, F.xxhash64(here))).withColumn("n", F.size("w"))
    same_hash = F.col("doc_hash") == F.col("window_hash")
    if known["n"] <= broadcast_windows:
        found = rows.join(F.broadcast(windows), same_hash, "left")
    else:
        # Only a window's own words are shuffled, and only where there is a window.
        rows = rows.select("id", "text_hash", "n", "start", "doc_width", "doc_hash", here.alias("here"))
        here = F.col("here")
        found = rows.where("doc_hash IS NOT NULL").join(windows.hint("merge"), same_hash)
        found = found.unionByName(rows.where("start = 0"), allowMissingColumns=True)
    is_hit = F.col("window_hash").isNotNull() & (here == F.col("window"))
    found = found.where((F.col("start") == 0) | is_hit).select(
        "id",
        "text_hash",
        "n",
        F.when(F.col("start") > 0, F.struct("start", F.col("doc_width").alias("width"))).alias("hit"),
        F.when(F.col("start") > 0, F.col("items")).alias("items"),
    )
    return found.groupBy("id", "text_hash").agg(
        F.max("n").alias("n_words"),
        F.array_sort(F.collect_set("hit")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def _words_covered(hits: Column) -> Column:
    """Number of words inside any of the sorted (start, width) ranges."""
    start = F.struct(F.lit(1).alias("next"), F.lit(0).cast("long").alias("n"))

    def add(state: Column, hit: Column) -> Column:
        end = hit["start"] + hit["width"]
        fresh = F.greatest(end - F.greatest(hit["start"], state["next"]), F.lit(0))
        return F.struct(F.greatest(end, state["next"]).alias("next"), (state["n"] + fresh).alias("n"))

    return F.aggregate(hits, start, add, lambda state: state["n"])


def contamination_report(docs: DataFrame, items: DataFrame, words: int = 10) -> DataFrame:
    """Per document how many of its words lie in benchmark windows, and from how many items they come."""
    return benchmark_hits(docs, items, words).select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        _words_covered(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, words: int = 10, id_col: str = "doc_id", text_col: str = "text", spans_only: bool = False
) -> DataFrame:
    """Remove documents that hold a benchmark window or, with ``spans_only``, just the words inside windows.

    All columns return as they were, apart from the shortened texts. A NULL text holds no
    window; without documents or items nothing is removed.
    """
    hits = benchmark_hits(docs, items, words, id_col, text_col).where("size(hits) > 0")
    hits = hits.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hit_hash"), F.col("hits").alias("_hits"))
    keyed = packed(docs, id=F.col(id_col), text_hash=F.xxhash64(text_or_empty(F.col(text_col))))
    match = (F.col("text_hash") == F.col("_hit_hash")) & F.col("id").eqNullSafe(F.col("_id"))
    if not spans_only:
        return keyed.join(hits, match, "left_anti").select("row.*")
    text = F.col(f"row.`{text_col}`")
    head = F.regexp_extract(text, f"^{WRITTEN_SEPARATORS}*", 0)
    covered = F.array_distinct(F.flatten(F.transform("_hits", lambda h: F.sequence(h["start"], h["start"] + h["width"] - 1))))
    words_here = F.regexp_extract_all(text, F.lit(f"[^{WRITTEN_SEPARATORS[1:]}+{WRITTEN_SEPARATORS}*"), F.lit(0))
    numbered = F.arrays_zip(F.sequence(F.lit(1), F.size(words_here)).alias("at"), words_here.alias("word"))
    kept = F.filter(numbered, lambda w: ~F.array_contains(covered, w["at"]))
    shortened = F.when(F.col("_hits").isNull(), text).otherwise(F.concat(head, F.array_join(kept["word"], "")))
    return keyed.join(hits, match, "left").select(*[shortened.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])

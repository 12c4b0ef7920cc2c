"""Credentials in texts, told apart from copied examples by how many owners share them.

Patterns find the candidates. A value that many owners hold is documentation or sample
code that people copied; one that a single owner holds may well be live. Only hashes of
the values are counted and stored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.columns import text_or_empty

#: kind: (pattern, group that holds the value, least length of that group). A match that is too short is dropped.
BASE_KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20),
    # Runs of under 24 characters, which are most words' letters, are skipped in the pattern itself.
    "hex": (r"([0-9a-f]{24,})", 1, 24),
}
#: Shapes that are credentials only if their value belongs to few owners.
OWNED_KINDS = {
    "bearer": (r"((?i:bearer)\x20+([A-Za-z0-9._~+/-]+=*))", 2, 20),
    "url": (r"([a-z][a-z0-9+.-]{1,20}://[^\s:/@]*:([^\s:/@]+)@)", 2, 6),
    "prefixed": (r"((?:ghp|gho|ghs|xoxb|xoxp|sk|pk|rk|glpat)[_-][A-Za-z0-9_-]+)", 1, 24),
    "jwt": (r"(eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)", 1, 40),
}


#: Lower-case strings of which a text must hold one before a kind's pattern can match; looking for them is much cheaper.
HINTS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "bearer": ("bearer",),
    "url": ("://",),
    "prefixed": ("ghp", "gho", "ghs", "xox", "sk_", "sk-", "pk_", "pk-", "rk_", "rk-", "glpat"),
    "jwt": ("eyj",),
}


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value_hash:bigint,long_enough:boolean>>"


def running(items: Column, size: Callable, place: Callable, kind: str) -> Column:
    """What ``place`` finds for each item, given the total size of the items before it.

    An array that grows by one item at a time is copied each time. Items are therefore taken
    in groups of about the root of their number, whose starts are added up first: 100,000
    items then cost some 20 million cheap copies instead of 5 billion.
    """
    none = F.array().cast(kind)

    def cut(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")
        starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), width)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.slice(items, at, width))

    def add(state: Column, group: Column) -> Column:
        total = F.aggregate(group, F.lit(0), lambda n, item: n + size(item))
        return F.struct((state["at"] + total).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def find(groups: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(groups, begin, add, lambda state: state["starts"])

        def within(group: Column, start: Column) -> Column:
            return F.aggregate(group, F.struct(start.alias("at"), none.alias("found")), place, lambda state: state["found"])

        return F.flatten(F.zip_with(groups, starts, within))

    # A value that a lambda function is given is computed once, however often it is used there.
    return F.transform(F.transform(F.array(items), cut), find)[0]


def _may_match(text: Column, lowered: Column, kind: str, pattern: str) -> Column:
    hints = HINTS.get(kind)
    return reduce(Column.__or__, [lowered.contains(h) for h in hints]) if hints else text.rlike(pattern)


def _spans(text: Column, lowered: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """The kind's matches as (start, rank, end, kind, value_hash), offsets in code points.

    Each match is taken together with the text since the previous one, whose length gives
    its place. ``\\G`` ties it to that spot, so that a text is read once.
    """
    tiled = F.lit(rf"(?s)\G(.*?){pattern}")
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, tiled, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, tiled, F.lit(2)).alias("match"),
        F.regexp_extract_all(text, tiled, F.lit(group + 1)).alias("value"),
    )

    def size(piece: Column) -> Column:
        return F.char_length(piece["gap"]) + F.char_length(piece["match"])

    def place(placed: Column, piece: Column) -> Column:
        end = placed["at"] + size(piece)
        span = F.struct(
            (end - F.char_length(piece["match"])).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            F.xxhash64(piece["value"]).alias("value_hash"),
            (F.char_length(piece["value"]) >= least).alias("long_enough"),
        )
        return F.struct(end.alias("at"), F.concat(placed["found"], F.array(span)).alias("found"))

    spans = running(pieces, size, place, SPANS)
    found = F.filter(spans, lambda s: s["long_enough"])
    return F.when(_may_match(text, lowered, kind, pattern), found).otherwise(F.array().cast(SPANS))


def secret_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """(id, text_hash, owner, repository, spans) per row, spans by start and then kind."""
    text = F.col("text")
    kinds = {**BASE_KINDS, **OWNED_KINDS}
    rows = docs.select(
        F.col(id_col).alias("id"),
        text_or_empty(F.col(text_col)).alias("text"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
    )
    rows = rows.withColumn("lowered", F.lower("text"))
    spans = F.concat(*[_spans(text, F.col("lowered"), kind, rank, *how) for rank, (kind, how) in enumerate(kinds.items())])
    return rows.select("id", F.xxhash64("text").alias("text_hash"), "owner", "repository", F.array_sort(spans).alias("spans"))


def ownership(candidates: DataFrame) -> DataFrame:
    """For each value hash, how many owners and how many repositories hold it.

    Repeats are reduced in three steps, so a value that fills a third of the corpus is
    counted down before each shuffle.
    """
    held = candidates.select("owner", "repository", F.explode("spans.value_hash").alias("value_hash")).distinct()
    by_owner = held.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """(id, text_hash, spans) per row; each span is (start, rank, end, kind, copied).

    ``copied`` marks widely copied examples: values that ``example_owners`` owners or more
    hold, or two owners at least in ``example_repositories`` repositories. One owner's value is
    never an example, in however many repositories it stands. Spans of the base kinds always stay; those of the owned kinds stay only if
    the value isn't copied. A NULL text is empty, a NULL owner one owner like any other.
    Repeated rows return as often as they come.
    """
    found = secret_candidates(docs, id_col, text_col, owner_col, repository_col).checkpoint()
    copied = (F.col("owners") >= example_owners) | ((F.col("owners") > 1) & (F.col("repositories") >= example_repositories))
    owners = ownership(found).select("value_hash", copied.alias("copied")).checkpoint()
    # Numbering the rows lets repeated ones keep their own spans.
    held = found.where("size(spans) > 0").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    marked = held.select("id", "text_hash", "row", F.explode("spans").alias("s")).select("id", "text_hash", "row", "s.*")
    marked = marked.join(owners, "value_hash").where((F.col("rank") < len(BASE_KINDS)) | ~F.col("copied"))
    spans = marked.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "copied"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    kept = held.select("id", "text_hash", "row").join(spans, "row", "left")
    kept = kept.select("id", "text_hash", F.coalesce("spans", none).alias("spans"))
    return kept.union(found.where("size(spans) = 0").select("id", "text_hash", none))


def redact_secrets(docs: DataFrame, replacement: str = "[SECRET]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every live-looking secret in the texts; widely copied examples stay. All columns return as they were."""
    found = find_secrets(docs, id_col, text_col).distinct()
    found = found.select(F.col("id").alias("_id"), F.col("text_hash").alias("_found_hash"), F.col("spans").alias("_spans"))
    keyed = docs.withColumn("_hash", F.xxhash64(text_or_empty(F.col(text_col))))
    joined = keyed.join(found, (F.col("_hash") == F.col("_found_hash")) & F.col(id_col).eqNullSafe(F.col("_id")), "left")
    text = F.col(text_col)
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = F.when(span["start"] >= state["at"], F.lit(replacement)).otherwise("")
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.concat(state["out"], before, fresh).alias("out"))

    live = F.filter("_spans", lambda s: ~s["copied"])
    rest = F.aggregate(live, begin, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    clean = F.when(F.size(live) > 0, rest).otherwise(text)
    return joined.select(*[clean.alias(c) if c == text_col else keyed[c] for c in docs.columns])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of base matches by kind, all spans, and how many are copied examples."""
    spans = F.col("spans")
    counts = [_count(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))
    return find_secrets(docs).select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["copied"])).cast("long").alias("n_copied"),
    )

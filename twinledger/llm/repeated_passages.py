"""Passages that repeat across documents, found by two-stage suffix sorting.

A passage repeats if ``length`` bytes of it also start in a document with a smaller id.
Sorting every suffix of a corpus in one place is out of reach, so the suffixes are first
brought together by content. Each window of ``length`` bytes belongs to the smallest hashed
``ANCHOR``-gram inside it, and equal windows have equal anchors. A run of neighbouring
windows with one anchor is a piece. Hashes of the pieces are compared first: a piece that an
earlier document holds too is repeated as a whole, without its text being moved. Only where
an anchor stands in different pieces is their text dealt out by anchor, and each task sorts
the suffixes of its share, leaving out windows that meet no other document's by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinledger.llm.columns import checkpoint_and_free, text_or_empty

ANCHOR = 16
#: Bytes of text that a task sorts at a time, if not more carry over from before.
SORT_BYTES = 1_000_000
#: Pieces of one anchor, beyond which they are dealt out window by window.
CROWDED = 20_000
#: Pieces that a task lists before it hands them on.
LISTED = 200_000


def _slide(x: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        x, span = pick(x[:-span], x[span:]), 2 * span
    return pick(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


def _gram_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring bytes (8 or more), joined from hashes of shorter neighbours."""
    x = text.astype(np.uint64)
    for step in (1, 2, 4):
        x = (x[:-step] << np.uint64(8 * step)) | x[step:]
    span = 8
    while span < width:
        step = min(span, width - span)
        first = x[:-step] * np.uint64(0x9E3779B97F4A7C15)
        x = (first ^ (first >> np.uint64(29)) ^ x[step:]) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
        span += step
    return x


def window_runs(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last) for each run of neighbouring windows whose smallest hashed ANCHOR-gram is the same."""
    if len(raw) < length:
        none = np.empty(0, np.int64)
        return none, none, none
    grams = _gram_hashes(np.frombuffer(raw, np.uint8), ANCHOR)
    least = _slide(grams, length - ANCHOR + 1, np.minimum).view(np.int64)
    breaks = np.flatnonzero(least[1:] != least[:-1])
    last = np.append(breaks, len(least) - 1)
    return least[last], np.append(0, breaks + 1), last


def _sort_directly(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ``at`` sorted by their first ``length`` bytes, and each one's common prefix with the one before."""
    windows = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(length, np.uint8)), length)[at]
    order = np.argsort(windows.view(f"S{length}").ravel(), kind="stable")
    windows = windows[order]
    differ = windows[1:] != windows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    return at[order], np.append(np.zeros(min(len(at), 1), np.int64), common)


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values[first..last]`` for each pair, from minima over spans of doubling width."""
    out, left, span = np.empty(len(first), np.int64), np.arange(len(first)), 1
    while len(left):
        fits = last[left] - first[left] + 1 < 2 * span
        now = left[fits]
        out[now] = np.minimum(values[first[now]], values[last[now] - span + 1])
        left = left[~fits]
        if len(left):
            values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return out


def sorted_suffixes(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Suffix lists in sorted order with common prefixes (up to ``length``), equal windows always in one list.

    ``text`` holds pieces that end in a 0, which occurs nowhere else. Only suffixes whose
    first byte is smaller than their second are sorted directly, and those that don't rise
    within ``length`` bytes. A suffix one step before a sorted one is induced: its place
    follows from its first byte and the place of its successor.
    """
    rises = np.flatnonzero(text[:-1] < text[1:])
    rises = rises[text[rises] > 0]
    upcoming = np.r_[rises, len(text) + length][np.searchsorted(rises, np.arange(len(text)))]
    flat = np.flatnonzero((upcoming - np.arange(len(text)) >= length - 1) & (text > 0))
    is_direct = np.zeros(len(text), bool)
    is_direct[rises] = is_direct[flat] = True
    if len(flat):
        yield _sort_directly(text, flat, length)
    order, common = _sort_directly(text, rises, length)
    while len(order):
        yield order, common
        chosen = np.flatnonzero((order > 0) & ~is_direct[order - 1] & (text[order - 1] > 0))
        if not len(chosen):
            return
        before = order[chosen] - 1
        by_byte = np.argsort(text[before], kind="stable")
        order, successor = before[by_byte], chosen[by_byte]
        same = np.flatnonzero(text[order[1:]] == text[order[:-1]])
        # The common prefix of two successors is the least one between them in sorted order.
        between = _least_between(common, successor[same] + 1, successor[same + 1])
        common = np.zeros(len(order), np.int64)
        common[same + 1] = np.minimum(between + 1, length)


def _shared_windows(text: np.ndarray, at: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Those of the windows ``at`` whose hash occurs under several owners, in order."""
    hashes = _gram_hashes(text, length)[at]
    order = np.argsort(hashes)
    hashes = hashes[order]
    again = hashes[1:] == hashes[:-1]
    several = np.append(again, False) | np.append(False, again)
    order, hashes = order[several], hashes[several]
    if not len(order):
        return order
    run = np.append(0, np.flatnonzero(hashes[1:] != hashes[:-1]) + 1)
    owner = owner[order]
    shared = np.minimum.reduceat(owner, run) < np.maximum.reduceat(owner, run)
    return np.sort(at[order[np.repeat(shared, np.diff(np.append(run, len(order))))]])


def repeats_in(pieces: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, offset) of each window that also occurs under a smaller owner.

    Equal windows have equal hashes, so only text whose windows meet another owner's by hash is sorted.
    """
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)  # UTF-8 has no byte 255, so only ends become 0
    sizes = np.array([len(p) + 1 for p in pieces])
    begin = np.cumsum(sizes) - sizes
    piece_of = np.repeat(np.arange(len(pieces)), sizes)
    # A window that begins closer to the end of its piece would run on into the next one.
    at = np.flatnonzero(np.arange(len(text)) + length < np.repeat(begin + sizes, sizes))
    at = _shared_windows(text, at, owners[piece_of[at]], length)
    if not len(at):
        return at, at
    first, last = _runs(piece_of[at], at)
    sizes = at[last] - at[first] + length + 1
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1]) + np.repeat(at[first] - ends + sizes, sizes)
    text, stop = text[place], np.repeat(ends, sizes)
    text[ends - 1] = 0
    repeated = []
    for order, common in sorted_suffixes(text, length):
        common[0] = 0
        run = np.flatnonzero(common < length)
        owner = owners[piece_of[place[order]]]
        least = np.repeat(np.minimum.reduceat(owner, run), np.diff(np.append(run, len(order))))
        # A suffix shorter than a window runs on into the next piece and doesn't count.
        repeated.append(order[(owner > least) & (order + length < stop[order])])
    found = place[np.sort(np.concatenate(repeated))] if repeated else np.empty(0, np.int64)
    return piece_of[found], found - begin[piece_of[found]]


def repeats_by_anchor(owner: np.ndarray, piece: pd.Series, length: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Byte ranges (row, start, stop) that also occur under a smaller owner, and which rows hold a piece first.

    Owners come in order, so a piece's first row has its smallest owner. The piece is sorted
    once for that row, its ranges hold for all its rows, and rows of later owners repeat it whole.
    """
    code, _ = pd.factorize(piece)
    _, rows = np.unique(code, return_index=True)
    is_first = np.zeros(len(code), bool)
    is_first[rows] = True
    part, offset = repeats_in([piece.iat[r] for r in rows], owner[rows], length)
    later = np.flatnonzero(owner > owner[rows][code])
    whole = pd.DataFrame({"row": later, "start": np.zeros(len(later), np.int64), "stop": piece.iloc[later].str.len().to_numpy(np.int64)})
    if not len(part):
        return whole, is_first
    first, last = _runs(part, offset)
    ranges = pd.DataFrame({"code": part[first], "start": offset[first], "stop": offset[last] + length})
    ranges = ranges.merge(pd.DataFrame({"code": code, "row": np.arange(len(code))}), on="code")
    return pd.concat([whole, ranges[["row", "start", "stop"]]], ignore_index=True), is_first


def _runs(piece: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring offsets in one piece."""
    breaks = np.flatnonzero((np.diff(piece) != 0) | (np.diff(offset) != 1)) + 1
    return np.r_[0, breaks], np.r_[breaks, len(piece)] - 1


def _gathered(parts: Iterator[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Frames of about ``LISTED`` rows from the columns of many small parts."""
    held, count = [], 0

    def frame() -> pd.DataFrame:
        return pd.DataFrame({name: np.concatenate([part[name] for part in held]) for name in held[0]})

    for part in parts:
        held.append(part)
        count += len(part["start"])
        if count >= LISTED:
            yield frame()
            held, count = [], 0
    if held:
        yield frame()


def _key(id_col: str, text_col: str) -> tuple[Column, Column]:
    """What tells documents apart: the id, a NULL one being the largest, and a hash of the text."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)), F.xxhash64(text_or_empty(F.col(text_col)))


def compared_pieces(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """(owner, text_hash, whole, open): the pieces of each document that others share.

    ``whole`` holds [start, stop) of pieces that an earlier document holds too, and ``open``
    those whose anchor also stands in different pieces, so that only their text can tell.
    """

    def list_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def of_each() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for owner, text_hash, text in batch.itertuples(index=False):
                    raw = text.encode()
                    anchor, start, last = window_runs(raw, length)
                    stop = last + length
                    ends = zip(start.tolist(), stop.tolist(), strict=True)
                    piece = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in ends], np.uint64).view(np.int64)
                    same = {"owner": np.full(len(anchor), owner), "text_hash": np.full(len(anchor), text_hash)}
                    yield same | {"anchor": anchor, "piece": piece, "start": start, "stop": stop}

        return _gathered(of_each())

    owner, text_hash = _key(id_col, text_col)
    rows = docs.where(F.octet_length(text_col) >= length).select(
        owner.alias("owner"), text_hash.alias("text_hash"), F.col(text_col).alias("text")
    )
    listed = rows.mapInPandas(list_pieces, "owner long, text_hash long, anchor long, piece long, start int, stop int")
    # One order serves both windows, so the pieces are shuffled and sorted once.
    around = Window.partitionBy("anchor").orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (
        listed.withColumn("spread", F.min("owner").over(around) < F.max("owner").over(around))
        .withColumn("differ", F.min("piece").over(around) < F.max("piece").over(around))
        .withColumn("crowded", F.count("*").over(around) > CROWDED)
        .where("spread")
        .withColumn("copied", F.col("owner") > F.min("owner").over(Window.partitionBy("anchor", "piece")))
        .where("copied or differ")
    )
    return shared.groupBy("owner", "text_hash").agg(
        F.collect_list(F.when(F.col("copied"), F.struct("start", "stop"))).alias("whole"),
        F.collect_list(F.when(~F.col("copied"), F.struct("anchor", "start", "stop", "crowded"))).alias("open"),
    )


def single_windows(raw: bytes, start: np.ndarray, stop: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of the pieces begins, and a hash of the window."""
    at = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(start.tolist(), stop.tolist(), strict=True)])
    return at, _gram_hashes(np.frombuffer(raw, np.uint8), length)[at].view(np.int64)


def open_pieces(docs: DataFrame, compared: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """(owner, text_hash, anchor, start, piece): the text of the open pieces.

    Pieces of a crowded anchor are cut into single windows with the window's hash for an
    anchor, so that no anchor has more different pieces than one task can hold.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def of_each() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for owner, text_hash, text, anchor, start, stop, crowded in batch.itertuples(index=False):
                    raw = text.encode()
                    if crowded.any():
                        at, window = single_windows(raw, start[crowded], stop[crowded], length)
                        anchor, start = np.append(anchor[~crowded], window), np.append(start[~crowded], at)
                        stop = np.append(stop[~crowded], at + length)
                    piece = np.empty(len(start), object)
                    piece[:] = [raw[a:b] for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                    same = {"owner": np.full(len(start), owner), "text_hash": np.full(len(start), text_hash)}
                    yield same | {"anchor": anchor, "start": start, "piece": piece}

        return _gathered(of_each())

    owner, text_hash = _key(id_col, text_col)
    same = (owner == F.col("_owner")) & (text_hash == F.col("_hash"))
    # This join and that of the ranges deal out the documents alike, so that one shuffle of the texts can serve both.
    unsure = compared.where(F.size("open") > 0).select(
        F.col("owner").alias("_owner"), F.col("text_hash").alias("_hash"), F.col("open").alias("_open")
    )
    texts = docs.join(unsure, same).select(
        "_owner", "_hash", F.col(text_col).alias("_text"), F.col("_open.anchor").alias("_anchor"), "_open.start", "_open.stop", "_open.crowded"
    )
    return texts.mapInPandas(cut, "owner long, text_hash long, anchor long, start int, piece binary")


def _with_ranges(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """The documents with ``_start`` and ``_stop``: where their repeated byte ranges lie, in order; NULL if there are none."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sort a bounded share at a time; different pieces of an unfinished anchor carry over."""
        rows: list[pd.DataFrame] = []

        def flush() -> pd.DataFrame:
            part = pd.concat(rows, ignore_index=True)
            found, is_first = repeats_by_anchor(part["owner"].to_numpy(), part["piece"], length)
            anchor = part["anchor"].to_numpy()
            rows[:] = [part[(anchor == anchor[-1]) & is_first].assign(old=True)]
            found = found[~part["old"].to_numpy()[found["row"]]]
            at = part.iloc[found["row"]]
            base = at["start"].to_numpy()
            return pd.DataFrame(
                {
                    "owner": at["owner"].to_numpy(),
                    "text_hash": at["text_hash"].to_numpy(),
                    "start": base + found["start"].to_numpy(),
                    "stop": base + found["stop"].to_numpy(),
                }
            )

        gathered = carried = 0
        for batch in batches:
            rows.append(batch.assign(old=False))
            gathered += int(batch["piece"].str.len().sum())
            # Waiting for as much text as carries over keeps the repeated sorting in proportion.
            if gathered >= max(SORT_BYTES, carried):
                yield flush()
                gathered, carried = 0, int(rows[0]["piece"].str.len().sum())
        if gathered:
            yield flush()

    owner, text_hash = _key(id_col, text_col)
    compared = checkpoint_and_free(compared_pieces(docs, length, id_col, text_col))
    same = (owner == F.col("_owner")) & (text_hash == F.col("_hash"))
    pieces = open_pieces(docs, compared, length, id_col, text_col)
    dealt = pieces.repartition("anchor").sortWithinPartitions("anchor", "owner")
    found = dealt.mapInPandas(search, "owner long, text_hash long, start int, stop int")
    found = found.groupBy("owner", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("part"))
    repeated = compared.join(found, ["owner", "text_hash"], "left").where((F.size("whole") > 0) | F.col("part").isNotNull())
    ranges = repeated.select(
        F.col("owner").alias("_owner"),
        F.col("text_hash").alias("_hash"),
        F.sort_array(F.concat("whole", F.coalesce("part", F.array().cast("array<struct<start:int,stop:int>>")))).alias("_ranges"),
    )
    joined = docs.join(ranges, same, "left")
    return joined.select(*[docs[c] for c in docs.columns], F.col("_ranges.start").alias("_start"), F.col("_ranges.stop").alias("_stop"))


def _kept(raw: bytes, start: np.ndarray | None, stop: np.ndarray | None) -> tuple[bytes, int]:
    """The bytes outside the ranges, and the number of maximal removed runs."""
    if start is None:
        return raw, 0
    reach = np.maximum.accumulate(stop)
    apart = start[1:] > reach[:-1]
    first, last = start[np.append(True, apart)].tolist(), reach[np.append(apart, True)].tolist()
    return b"".join(raw[a:b] for a, b in zip([0, *last], [*first, len(raw)], strict=True)), len(first)


def drop_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts, all other columns as they were.

    Characters cut in half at a passage's edge are left out.
    """

    @F.pandas_udf("string")
    def rest(texts: pd.Series, start: pd.Series, stop: pd.Series) -> pd.Series:
        return pd.Series([_kept(t.encode(), a, b)[0].decode(errors="ignore") for t, a, b in zip(texts, start, stop, strict=True)])

    joined = _with_ranges(docs, length, id_col, text_col)
    cut = F.when(F.col("_start").isNull(), F.col(text_col)).otherwise(rest(text_or_empty(F.col(text_col)), "_start", "_stop"))
    return joined.select(*[cut.alias(c) if c == text_col else F.col(c) for c in docs.columns])


def repeated_passage_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document how many bytes repeat earlier documents, in how many runs, and a checksum of the rest.

    A NULL text is empty. Documents that share an id never count as each other's source.
    Repeated rows return as often as they come.
    """

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def summary(texts: pd.Series, start: pd.Series, stop: pd.Series) -> pd.DataFrame:
        out = []
        for text, a, b in zip(texts, start, stop, strict=True):
            raw = text.encode()
            kept, runs = _kept(raw, a, b)
            out.append((len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept_sha256"])

    text = text_or_empty(F.col("text"))
    joined = _with_ranges(docs.select("doc_id", "text"), length, "doc_id", "text")
    return joined.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), summary(text, "_start", "_stop").alias("s")).select(
        "doc_id", "n_bytes", "s.*"
    )

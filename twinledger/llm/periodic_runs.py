"""Passages that repeat themselves: runs of words with a period, found with a suffix array.

A run is a stretch of words in which each word equals the one a period before it, extended as
far as that holds. Machine-made text loops, boilerplate tables and stuck generators leave such
runs. The search works on word numbers and needs no tree: two suffixes of one LCP interval of
depth d whose starts lie d words apart begin a square (the same d words twice), and only the
suffixes outside the largest child of an interval have to look for their partner.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.arrow_text import join_units, text_slices
from twinledger.llm.columns import text_or_empty

SLICE_BYTES = 8 << 20
RESULT = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _repeating(codes: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """Whether each word lies in ``width`` words that stand more than once in its text.

    Equal hashes can only add words, so what the search looks at is never too little.
    """
    covered = np.zeros(len(codes) + 1, np.int64)
    starts = np.arange(len(codes) - width + 1)
    starts = starts[rows[starts] == rows[starts + width - 1]] if len(codes) >= width else starts[:0]
    if not len(starts):
        return covered[:-1] > 0
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    window = mixed
    size = 1
    while size < width:  # hash twice as many words at once, with an overlap in the last step
        step = min(size, width - size)
        window = window[: len(window) - step] * np.uint64(0x94D049BB133111EB) + (window[step:] ^ (window[step:] >> np.uint64(31)))
        size += step
    hashes = window[starts] + rows[starts].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(starts), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    np.add.at(covered, starts[again], 1)
    np.add.at(covered, starts[again] + width, -1)
    return np.cumsum(covered[:-1]) > 0


class SuffixArray:
    """Suffixes of a sequence in order, with the ranks of all blocks of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        rank = np.unique(words, return_inverse=True)[1]
        self.ranks = [np.append(rank, -1).astype(np.int32)]
        while rank.max() < n - 1:
            half = 1 << (len(self.ranks) - 1)
            follow = np.zeros(n, np.int64)
            follow[: max(n - half, 0)] = rank[half:] + 1
            rank = np.unique(rank.astype(np.int64) * (n + 1) + follow, return_inverse=True)[1]
            self.ranks.append(np.append(rank, -1).astype(np.int32))
        self.place = rank
        self.order = np.argsort(rank)
        lcp = self.common_after(self.order[:-1], self.order[1:])
        #: lcp[k] is the common prefix of suffixes k-1 and k; -1 stands at both ends.
        self.lcp = np.concatenate([[-1], lcp, [-1]])

    def common_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from different places i and j on."""
        i, j, length = i.copy(), j.copy(), np.zeros(len(i), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            step = (self.ranks[level][i] == self.ranks[level][j]) * (1 << level)
            i, j, length = i + step, j + step, length + step
        return length

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words right before places i and j, where i < j."""
        i, j, length = i.copy(), j.copy(), np.zeros(len(i), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            size = 1 << level
            back = np.maximum(i - size, 0)
            step = ((i >= size) & (self.ranks[level][back] == self.ranks[level][j - i + back])) * size
            i, j, length = i - step, j - step, length + step
        return length


def _interval_children(lcp: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first place, end, depth, interval's first place, interval's end) of each child of each LCP interval but its largest."""
    values = lcp.tolist()
    n = len(values) - 1
    left, right, head, last = [0] * n, [n] * n, list(range(n)), [True] * n
    stack = [0]
    for k in range(1, n + 1):
        value = values[k]
        while stack and values[stack[-1]] > value:
            right[stack.pop()] = k
        if k < n:
            left[k] = stack[-1]
            if values[stack[-1]] == value:
                head[k], last[stack[-1]] = head[stack[-1]], False
            stack.append(k)
    left, right, head, last = (np.array(x) for x in (left, right, head, last))
    inner = np.flatnonzero(lcp[:-1] > 0)
    final = inner[last[inner]]  # behind an interval's last boundary stands one more child
    start = np.concatenate([left[inner], final])
    end = np.concatenate([inner, right[final]])
    boundary = np.concatenate([inner, final])
    group = head[boundary]
    order = np.lexsort((end - start, group))
    largest = np.append(group[order][1:] != group[order][:-1], True) if len(order) else np.zeros(0, bool)
    keep = order[~largest]
    return start[keep], end[keep], lcp[boundary[keep]], left[group[keep]], right[boundary[keep]]


def _runs(words: np.ndarray, min_length: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, smallest period) of every run of at least ``min_length`` words and ``min_repeats`` periods."""
    if len(words) < 2:
        return (np.zeros(0, np.int64),) * 3
    suffixes = SuffixArray(words)
    start, end, depth, low, high = _interval_children(suffixes.lcp)
    sizes = end - start
    child = np.repeat(np.arange(len(sizes)), sizes)
    at = suffixes.order[np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[child]]
    found = []
    for side in (1, -1):
        partner = at + side * depth[child]
        inside = (partner >= 0) & (partner < len(words))
        place = suffixes.place[np.where(inside, partner, 0)]
        square = inside & (place >= low[child]) & (place < high[child])
        found.append(np.stack([np.minimum(at, partner)[square], depth[child][square]]))
    first, period = np.concatenate(found, axis=1)
    # A square goes on to the right if the next word repeats too; its run is found from the last one.
    stop = first + 2 * period
    ends = (stop == len(words)) | (words[np.minimum(stop, len(words) - 1)] != words[stop - period])
    first, period, stop = first[ends], period[ends], stop[ends]
    first = first - suffixes.common_before(first, first + period)
    long = stop - first >= np.maximum(min_length, min_repeats * period)
    # Multiples of a run's period give the same stretch; the smallest one counts.
    runs = np.stack([first, stop, period])[:, long]
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    first, stop, period = runs[:, new]
    return first, stop, period


def _search(texts: pa.Array, min_length: int, min_repeats: int) -> pa.Array:
    lists = pc.ascii_split_whitespace(texts)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    words, rows = words.filter(filled), rows.filter(filled).to_numpy()
    codes = words.dictionary_encode().indices.to_numpy()
    # A run of L words equals itself shifted by a period, so L - L / min_repeats words stand twice.
    at = np.flatnonzero(_repeating(codes, rows, min_length - min_length // min_repeats))
    stretch = np.cumsum(np.append(True, (np.diff(at) > 1) | (np.diff(rows[at]) > 0))[: len(at)])
    # Numbers that differ between stretches keep matches inside one of them.
    start, end, period = _runs(stretch * (len(codes) + 1) + codes[at], min_length, min_repeats)
    start, length = at[start], end - start

    dropped = np.zeros(len(codes) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped[:-1]) == 0
    collapsed = join_units(words.filter(pa.array(kept)).cast(pa.binary()), rows[kept], len(texts), b" ")

    first_word = np.searchsorted(rows, np.arange(len(texts)))
    order = np.lexsort((period, start))
    row = rows[start[order]]
    columns = [start[order] - first_word[row], length[order], period[order]]
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["start", "length", "period"])
    offsets = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, runs), collapsed], names=["runs", "collapsed"])


def periodic_runs(text: Column, min_length: int = 24, min_repeats: int = 3) -> Column:
    """A struct of a text's ``runs`` and the ``collapsed`` text that keeps one period of each.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists (start, length,
    period) by start, then period: every stretch of at least ``min_length`` words and
    ``min_repeats`` times its smallest period that no neighbouring word extends. ``collapsed``
    joins the words that stay by one space. A NULL or blank text has no words and no runs.
    """
    if min_repeats < 2 or min_length < 2:
        raise ValueError("a run repeats at least once: min_repeats and min_length start at 2")

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_search(texts.slice(*at), min_length, min_repeats) for at in text_slices(texts, SLICE_BYTES)])

    return search(text_or_empty(text))


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, exactly compared; of equal ones the first, then the shortest period."""

    def compare(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        first = F.when(more != 0, -more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(first).cast("int")

    return F.get(F.array_sort(runs, compare), F.lit(0))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = found.withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Exact search for the vectors with the greatest inner products, on a bit-sliced index.

Vectors become small integers. The index keeps, per block of rows and per component, one bitmap
for each bit of the integers. A query's scores are then added up for 64 rows at a time with
bitmap arithmetic: no score of any row is formed on its own. The bitmaps of the sums give the
best rows from the most significant one downwards; rows that tie at the border are told apart
exactly, by their ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of an index block and queries of a group; a task works on one pair of them at a time.
BLOCK_ROWS = 32_768
GROUP_QUERIES = 256
#: Tasks of the search at most; beyond that many pairs, a task works on several in turn.
MOST_TASKS = 20_000
#: Integers beyond this bound could give scores that no long holds.
LARGEST = 2**24

INDEX = "ids binary, low long, slices binary, bits int, width int"
QUERIES = "query_ids binary, numbers binary, query_width int"
HITS = "query long, query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; NULL if one is missing, not finite or too large."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.when(fits, numbers)


def _matrices(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and integers of up to ``max_rows`` rows at a time; shorter vectors end with zeros."""
    waiting: list[pa.RecordBatch] = []

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = rows["numbers"].combine_chunks()
        sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        out = np.zeros((len(sizes), sizes.max()), np.int64)
        out[np.arange(out.shape[1]) < sizes[:, None]] = values
        return rows["id"].to_numpy(), out

    for batch in batches:
        while batch.num_rows:
            room = max_rows - sum(b.num_rows for b in waiting)
            waiting.append(batch.slice(0, room))
            batch = batch.slice(room)
            if room <= waiting[-1].num_rows:
                yield matrix(pa.Table.from_batches(waiting))
                waiting = []
    if waiting:
        yield matrix(pa.Table.from_batches(waiting))


def _packed(bits: np.ndarray) -> np.ndarray:
    """The last axis as bits of 64-bit words."""
    short = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, short)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(np.uint64)


def slice_block(ids: np.ndarray, numbers: np.ndarray) -> dict:
    """One index row: the block's ids, ascending, and its bitmaps by component and bit."""
    order = np.argsort(ids, kind="stable")
    ids, numbers = ids[order], numbers[order]
    low = int(numbers.min()) if numbers.size else 0
    above = (numbers - low).T
    bits = int(above.max()).bit_length() if above.size else 0
    slices = [_packed((above >> bit & 1).astype(np.uint8)) for bit in range(bits)]
    stacked = np.stack(slices, axis=1) if slices else np.zeros(0, np.uint64)
    return {"ids": ids.tobytes(), "low": low, "slices": stacked.tobytes(), "bits": bits, "width": numbers.shape[1]}


def pack_queries(ids: np.ndarray, numbers: np.ndarray) -> dict:
    return {"query_ids": ids.tobytes(), "numbers": numbers.tobytes(), "query_width": numbers.shape[1]}


def add_slices(levels: dict[int, list[np.ndarray]], words: int) -> np.ndarray:
    """Bitmaps of the sums of bitmaps, whose weights are the powers of two that ``levels`` names."""
    sums, weight = [], 0
    while any(level >= weight for level in levels):
        parts = np.concatenate(levels.pop(weight, [np.zeros((0, words), np.uint64)]))
        carried = levels.setdefault(weight + 1, []) if len(parts) > 1 else []
        while len(parts) > 1:  # three bitmaps make one of this weight and one of the next
            third = max(len(parts) // 3, 1)
            a, b, c = parts[:third], parts[third : 2 * third], parts[2 * third : 3 * third]
            either = a ^ b
            carry = a & b
            if len(c):
                carry |= either & c
                either = either ^ c
            carried.append(carry)
            parts = np.concatenate([either, parts[3 * third :]]) if len(parts) > 3 * third else either
        sums.append(parts[0] if len(parts) else np.zeros(words, np.uint64))
        weight += 1
    return np.array(sums, np.uint64).reshape(len(sums), words)


def top_rows(sums: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """The k candidates with the greatest sums; the first of those that tie at the border."""
    sure, tied = np.zeros_like(candidates), candidates
    for bitmap in sums[::-1]:
        upper = tied & bitmap
        count = int(np.bitwise_count(sure | upper).sum())
        if count > k:
            tied = upper
        else:
            sure, tied = sure | upper, tied & ~bitmap
            if count == k:
                break
    rows = [np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")) for bitmap in (sure, tied)]
    return np.concatenate([rows[0], rows[1][: k - len(rows[0])]])


class Block:
    """An index block, ready to score queries against all of its rows."""

    def __init__(self, ids: bytes, low: int, slices: bytes, bits: int, width: int):
        self.ids, self.low, self.bits = np.frombuffer(ids, np.int64), low, bits
        self.valid = _packed(np.ones(len(self.ids), np.uint8))
        plain = np.frombuffer(slices, np.uint64).reshape(width, bits, len(self.valid))
        #: Components first as they are, then inverted, for queries with a negative one.
        self.slices = np.concatenate([plain, ~plain]).reshape(-1, len(self.valid))
        self.width = width

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows with another id than the query's."""
        query = query[: self.width]
        component, bit = np.nonzero(np.abs(query)[:, None] >> np.arange(25) & 1)
        place = (component + self.width * (query[component] < 0)) * self.bits
        levels: dict[int, list[np.ndarray]] = {}
        for weight in range(int(bit.max(initial=-1)) + self.bits):
            level = weight - bit
            used = (level >= 0) & (level < self.bits)
            if used.any():
                levels[weight] = [self.slices[place[used] + level[used]]]
        sums = add_slices(levels, len(self.valid))

        own = np.arange(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        candidates = self.valid.copy()
        np.bitwise_and.at(candidates, own >> 6, ~(np.uint64(1) << (own & 63).astype(np.uint64)))
        rows = top_rows(sums, candidates, k)
        bits = sums[:, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
        scores = (bits.astype(np.int64) << np.arange(len(sums))[:, None]).sum(axis=0)
        # Inverted components count from the top of their range; take that back.
        shift = self.low * int(query.sum()) + ((1 << self.bits) - 1) * int(query[query < 0].sum())
        return self.ids[rows], scores + shift


def _schema(ddl: str) -> pa.Schema:
    types = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _in_blocks(vectors: DataFrame, id_col: str, vector_col: str, scale: int, block_rows: int, pack: Callable, schema: str) -> DataFrame:
    """One row, made by ``pack``, per block of vectors; those that :func:`quantised` refuses are left out."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers in _matrices(batches, block_rows):
            yield pa.RecordBatch.from_pylist([pack(ids.astype(np.int64), numbers)], _schema(schema))

    numbers = vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("numbers"))
    numbers = numbers.where("id IS NOT NULL AND numbers IS NOT NULL")
    return numbers.coalesce(vectors.count() // block_rows + 1).mapInArrow(blocks, schema)


def top_k_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
    group_queries: int = GROUP_QUERIES,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k greatest integer inner products of each query, exactly.

    Components are multiplied by ``scale`` and rounded down. Ties go to the smaller id. Rows
    with the query's own id are no candidates; fewer than k candidates are all returned. Rows
    without an id and vectors that are NULL or hold a NULL, non-finite or huge component (2**24
    and more after scaling) take no part. A shorter vector counts as if it ended with zeros.
    Repeated candidates each take a rank, and repeated queries are each answered.

    Every query meets every block, as exactness asks for; a task holds one block and one group
    of queries, and passes on no more than k rows for each query.
    """
    index = _in_blocks(vectors, id_col, vector_col, scale, block_rows, slice_block, INDEX).checkpoint()
    groups = _in_blocks(queries, id_col, vector_col, scale, group_queries, pack_queries, QUERIES)
    groups = groups.withColumn("group", F.monotonically_increasing_id()).checkpoint()

    # Blocks are dealt to lanes, and each group of queries visits every lane.
    lanes = max(index.count(), 1)
    dealt = index.withColumn("block", F.monotonically_increasing_id()).withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)))
    visits = groups.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    pairs = visits.join(dealt, "lane").repartition(min(4 * lanes * groups.count() + 1, MOST_TASKS), "block", "group")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                block = Block(*(pair[name] for name in ("ids", "low", "slices", "bits", "width")))
                ids = np.frombuffer(pair["query_ids"], np.int64)
                numbers = np.frombuffer(pair["numbers"], np.int64).reshape(len(ids), pair["query_width"])
                hits = [block.best(int(query_id), query, k) for query_id, query in zip(ids, numbers, strict=True)]
                number = np.repeat(np.arange(len(ids)), [len(found) for found, _ in hits])
                found, scores = (np.concatenate(part) for part in zip(*hits, strict=True))
                columns = [pair["group"] * group_queries + number, ids[number], found, scores]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_schema(HITS))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.mapInArrow(search, HITS).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, every: int = 50) -> DataFrame:
    """The five best partners of each vector whose id is divisible by ``every``."""
    return top_k_products(vectors, vectors.where(F.col("vec_id") % every == 0))

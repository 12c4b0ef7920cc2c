"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is a circle of hash cells. Each shard owns several virtual nodes on it, and a
document belongs to the next node clockwise from its id's cell. A shard takes no more
than its load bound; documents beyond it go on clockwise to the next node whose shard
has room. Because a document's place depends on its id and on the overflow alone, adding
a shard moves only a part of the documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinledger.llm.columns import free_name, number_within, packed, text_or_empty

#: Positions of a given order that are numbered together.
POSITIONS_PER_CELL = 1_000_000


def virtual_nodes(shards: int, nodes_per_shard: int, cells: int) -> list[tuple[int, int]]:
    """The ring's (cell, shard) nodes in clockwise order."""
    return sorted(
        (zlib.crc32(f"shard {shard} node {node}".encode()) % cells, shard)
        for shard in range(shards)
        for node in range(nodes_per_shard)
    )


def _load_bounds(rows: int, shards: int, slack: float) -> list[int]:
    if slack > 0:
        return [int(-(-rows * (1 + slack) // shards))] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def place_cells(counts: dict[int, int], nodes: list[tuple[int, int]], bounds: list[int]) -> list[tuple]:
    """Deal each cell's rows to shards: (cell, first row, row after the last, shard, first slot).

    Every cell first fills its own shard up to the bound. What is left goes on clockwise,
    passing the nodes of full shards. The work and the list grow with the number of cells
    and shards, not with the rows.
    """
    filled, placed, left = [0] * len(bounds), [], []

    def put(cell: int, start: int, stop: int, shard: int) -> int:
        taken = min(stop - start, bounds[shard] - filled[shard])
        if taken:
            placed.append((cell, start, start + taken, shard, filled[shard]))
            filled[shard] += taken
        return start + taken

    for cell in sorted(counts):
        shard = nodes[bisect_left(nodes, (cell, -1)) % len(nodes)][1]
        start = put(cell, 0, counts[cell], shard)
        if start < counts[cell]:
            left.append((cell, start))
    open_nodes = [node for node in nodes if filled[node[1]] < bounds[node[1]]]
    for cell, start in left:
        while start < counts[cell]:
            shard = open_nodes[bisect_left(open_nodes, (cell, -1)) % len(open_nodes)][1]
            start = put(cell, start, counts[cell], shard)
            if filled[shard] == bounds[shard]:
                open_nodes = [node for node in open_nodes if node[1] != shard]
    return placed


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    id_col: str = "doc_id",
    slack: float = 0.0,
    nodes_per_shard: int = 64,
    cells: int = 65_536,
    position_col: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a row's place in its shard, counted from 0 without gaps.

    No shard holds more than ``(1 + slack)`` times the mean number of rows, rounded up; with
    no slack the counts differ by one at most. The driver sees one count per hash cell, at
    most ``cells`` of them, and the same bound holds for the broadcast plan. Rows with a
    NULL or repeated id are placed like any others. An empty table stays empty.

    Slots follow the hash of the id or, if ``position_col`` names a column of whole numbers,
    those numbers, so that each shard is read in the order they give. A new column whose name is
    taken gets an underscore more.
    """
    position = F.lit(None).cast("long") if position_col is None else F.col(position_col)
    rows = packed(docs, id=F.col(id_col), position=position)
    hashed = rows.withColumn("_cell", F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int"))
    counts = {row["_cell"]: row["n"] for row in hashed.groupBy("_cell").agg(F.count("*").alias("n")).collect()}
    bounds = _load_bounds(sum(counts.values()), shards, slack)
    plan = docs.sparkSession.createDataFrame(
        place_cells(counts, virtual_nodes(shards, nodes_per_shard, cells), bounds),
        "_ring_cell int, _start long, _stop long, _shard int, _slot long",
    )
    in_cell = Window.partitionBy("_cell").orderBy(F.xxhash64(F.lit("slot"), "id"), "id")
    ranked = hashed.withColumn("_rank", F.row_number().over(in_cell) - 1)
    here = (F.col("_cell") == F.col("_ring_cell")) & (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_stop"))
    placed = ranked.join(F.broadcast(plan), here).select(
        "row",
        "position",
        F.col("_shard").alias("shard"),
        (F.col("_slot") + F.col("_rank") - F.col("_start")).alias("slot"),
    )
    if position_col is not None:
        cell = F.floor(F.col("position") / POSITIONS_PER_CELL)
        placed = number_within(placed.drop("slot"), ["shard"], ["position"], "slot", cell=cell)
    return placed.select("row.*", *[F.col(name).alias(free_name(docs, name)) for name in ("shard", "slot")])


def shard_layout(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document goes, with the size and checksum by which a shard's file can be verified."""
    text = text_or_empty(F.col(text_col))
    sized = docs.select(
        id_col, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(sized, shards, id_col).select(
        id_col, "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

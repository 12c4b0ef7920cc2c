"""Interleaving sources by target weight with Pfair scheduling.

Time is a row of slots, one block of documents each. A source of weight w gets its j-th
block (from 0) released at slot floor(j / w) and due before slot ceil((j + 1) / w). Taking
among the released blocks the one due first meets every deadline, so at any moment each
source that still has documents is less than one block away from its target share.

Weights are whole multiples of a small unit. After 1 / unit slots every source has had exactly
its share and the schedule begins anew, so planning one such cycle is enough for any corpus.
With more than a million blocks the unit is a millionth, which keeps that cycle short.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.columns import free_name, number_within, packed

#: Weights are rounded to whole multiples of this share of their sum, so that deadlines are exact whole numbers.
UNIT = 2**-32
#: Slots that are planned one by one. A corpus with more blocks repeats a cycle of about as many.
CYCLE = 2**20
#: Blocks of a source whose slots are kept in one row of the plan.
CHUNK = 1_000


def whole_units(weights: list[float], unit: float = UNIT) -> list[int]:
    """Each weight as a number of units, at least one."""
    total = sum(weights)
    return [max(1, round(weight / total / unit)) for weight in weights]


def pfair_slots(units: list[int], blocks: list[int]) -> list[array]:
    """For each source the slots of its blocks in the first cycle, earliest deadline first among released blocks.

    Only blocks that exist are scheduled: the slots of a source that has run out stay empty
    where no other source has a block released.
    """
    whole = sum(units)
    slots = [array("q") for _ in units]
    blocks = [min(count, share) for count, share in zip(blocks, units, strict=True)]
    waiting = [(0, source) for source, count in enumerate(blocks) if count]
    released: list[tuple[int, int]] = []
    slot = 0
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            source = heapq.heappop(waiting)[1]
            heapq.heappush(released, (-(-(len(slots[source]) + 1) * whole // units[source]), source))
        source = heapq.heappop(released)[1]
        slots[source].append(slot)
        slot += 1
        if len(slots[source]) < blocks[source]:
            heapq.heappush(waiting, (len(slots[source]) * whole // units[source], source))
    return slots


def target_weights(sizes: dict, weights: dict | None, smoothing: float) -> dict:
    """A weight for every source, as :func:`mix_sources` describes."""
    given = {source: float(weight) for source, weight in (weights or {}).items() if source in sizes}
    if any(not 0 <= weight < float("inf") for weight in given.values()):
        raise ValueError("weights must be finite and not negative")
    others = {source: size**smoothing for source, size in sizes.items() if source not in given}
    if others:
        left = max(1 - sum(given.values()), 0)
        given |= {source: left * weight / sum(others.values()) for source, weight in others.items()}
    return given if sum(given.values()) else dict.fromkeys(given, 1.0)


def mix_sources(
    docs: DataFrame,
    weights: dict | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    block_docs: int = 16,
    smoothing: float = 0.7,
) -> DataFrame:
    """Add ``block``, ``slot`` and ``place``: reading by (slot, place) interleaves the sources by weight.

    ``weights`` maps sources to target weights. If it names all sources, only their ratios
    count. If not, its weights are shares of the whole, and the other sources divide what is
    left to 1 by their row counts to the power ``smoothing``, which lifts small sources. A
    source of weight 0 comes as rarely as can be; if all weights are 0, all are equal.
    Every document appears once: when a source has run out, its later slots stay empty. NULL is
    a source like any other. A new column whose name is taken gets an underscore more.

    The driver sees one row per source and plans one cycle: at most about a million slots
    of 8 bytes, which is also what is broadcast, however many documents there are. Corpora of
    more blocks than that follow weights that are rounded to a millionth of their sum.
    """
    sizes = {row[0]: row[1] for row in docs.groupBy(source_col).agg(F.count("*")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s))
    wanted = target_weights(sizes, weights, smoothing)
    blocks = [-(-sizes[source] // block_docs) for source in sources]
    units = whole_units([wanted[source] for source in sources], UNIT if sum(blocks) <= CYCLE else 1 / CYCLE)
    slots = pfair_slots(units, blocks)
    planned = list(zip(sources, units, slots, strict=True))
    chunks = [(s, share, at // CHUNK, np.asarray(of[at : at + CHUNK])) for s, share, of in planned for at in range(0, len(of), CHUNK)]
    columns = {
        "_source": pa.array([source for source, _, _, _ in chunks]),
        "_units": pa.array([share for _, share, _, _ in chunks], pa.int64()),
        "_chunk": pa.array([chunk for _, _, chunk, _ in chunks], pa.int64()),
        "_slots": pa.array([part for _, _, _, part in chunks], pa.list_(pa.int64())),
    }
    kind = docs.schema[source_col].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(pa.table(columns), f"_source {kind}, _units long, _chunk long, _slots array<long>")
    shares = plan.where("_chunk = 0").select(F.col("_source").alias("_of"), F.col("_units").alias("_share"))

    rows = packed(docs, source=F.col(source_col), id=F.col(id_col))
    numbered = number_within(rows, ["source"], ["id"], "_row").withColumn("_block", F.floor(F.col("_row") / block_docs))
    numbered = numbered.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("_of")))
    numbered = numbered.withColumn("_turn", F.col("_block") % F.col("_share"))
    turn = F.col("source").eqNullSafe(F.col("_source")) & (F.floor(F.col("_turn") / CHUNK) == F.col("_chunk"))
    cycle = F.floor(F.col("_block") / F.col("_share")) * sum(units)
    return numbered.join(F.broadcast(plan), turn).select(
        "row.*",
        F.col("_block").alias(free_name(docs, "block")),
        (cycle + F.get("_slots", (F.col("_turn") % CHUNK).cast("int"))).alias(free_name(docs, "slot")),
        (F.col("_row") % block_docs).alias(free_name(docs, "place")),
    )


def mixing_order(docs: DataFrame) -> DataFrame:
    """Each document's place in the mixed reading order, by smoothed source weights."""
    return mix_sources(docs.select("doc_id", "source"))

"""Near duplicates by SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints are linked if they differ in at most two bits. If the bits are cut
into partitions and partition i is given u_i units that add up to distance + 1, a linked
pair agrees up to u_i - 1 bits in at least one partition that has units. Bits that go
together share a partition, and dynamic programming deals the units so that the expected
number of candidates is least. Only fingerprints that meet another one there are verified.

Verification doesn't compare pairs. Every candidate is entered under itself and its 64
one-bit neighbours: two fingerprints meet in an entry exactly when they differ in two bits
or fewer, and no entry can hold more than 65 fingerprints, however large a group of near
copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.columns import packed, text_or_empty
from twinledger.operators.components import connected_components

BITS = 64
CHUNK = 255 * 256


def fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are lower-cased in A-Z only and parted by ASCII white space, which is what
    ``bytes.lower`` and ``bytes.split`` do.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = iter([words])
    else:
        shingles = zip(*(islice(words, k, None) for k in range(words_per_shingle)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    set_bits, total = np.zeros(BITS, np.int64), 0
    while (hashes := np.fromiter((digest(join(s), 42) for s in islice(shingles, CHUNK)), np.uint64)).size:
        total += hashes.size
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of up to 255 ones fit in a byte, which keeps the counting in small, fast integers.
        set_bits += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """(id, text_hash, fingerprint) per row, the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, words_per_shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    text = text_or_empty(F.col(text_col))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), simhash(text).alias("fingerprint"))


def _together(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set, over all of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fingerprint"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        first, second = np.indices(total.shape)
        yield pd.DataFrame({"i": first.ravel(), "j": second.ravel(), "n": total.ravel().astype(np.int64)})

    sums = prints.select("fingerprint").mapInPandas(count, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n")).collect()
    both = np.zeros((BITS, BITS))
    for i, j, n in sums:
        both[i, j] = n
    return prints.count(), both


def partition_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into equal parts of correlated bits: each part starts from a free bit and takes its closest ones."""
    share = both / max(rows, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    bond = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for left in range(parts, 0, -1):
        part = [free.pop(0)]
        while len(part) < (len(free) + len(part)) // left:
            best = max(free, key=lambda b: bond[b, part].sum())
            free.remove(best)
            part.append(best)
        out.append(sorted(part))
    return out


def deal_units(costs: list[list[float]], units: int) -> list[int]:
    """Units for each part, adding up to ``units``, with the least sum of ``costs[part][units of it]``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        nxt: dict[int, tuple[float, list[int]]] = {}
        for used, (total, dealt) in best.items():
            for u, price in enumerate(cost[: units - used + 1]):
                if used + u not in nxt or total + price < nxt[used + u][0]:
                    nxt[used + u] = (total + price, [*dealt, u])
        best = nxt
    return best[units][1]


def _probe_costs(rows: int, ones: np.ndarray, part: list[int]) -> list[float]:
    """Expected probes and candidates per fingerprint for 0, 1 and 2 units in a part.

    Two fingerprints agree in bit b with probability p² + (1 - p)², p being its share of ones.
    """
    agree = ones[part] ** 2 + (1 - ones[part]) ** 2
    exact = float(np.prod(agree))
    off_by_one = exact * float(np.sum((1 - agree) / np.maximum(agree, 1e-9)))
    return [0.0, 1 + rows * exact, 1 + len(part) + rows * (exact + off_by_one)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def candidates(prints: DataFrame, max_distance: int = 2, parts: int = 2) -> DataFrame:
    """Those of the distinct fingerprints that may have another one within ``max_distance`` bits.

    Parts of 32 bits seldom meet by chance. With three shorter parts the chance meetings, and
    with them the candidates, grow with the square of the corpus.
    """
    rows, both = _together(prints)
    groups = partition_bits(rows, both, parts)
    units = deal_units([_probe_costs(rows, np.diag(both) / max(rows, 1), g) for g in groups], max_distance + 1)
    keys, probes = [], []
    for i, (group, u) in enumerate(zip(groups, units, strict=True)):
        if u:
            key = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))))
            keys.append(F.struct(F.lit(i).alias("part"), key.alias("key")))
            probes.append(F.struct(F.lit(i).alias("part"), key.alias("key"), F.lit(1).alias("own")))
            for b in group if u > 1 else []:
                near = key.bitwiseXOR(F.lit(_signed(1 << b)))
                probes.append(F.struct(F.lit(i).alias("part"), near.alias("key"), F.lit(0).alias("own")))
    held = prints.select(F.explode(F.array(*keys)).alias("k")).groupBy("k.part", "k.key").agg(F.count("*").alias("n")).checkpoint()
    asked = prints.select("fingerprint", F.explode(F.array(*probes)).alias("p")).select("fingerprint", "p.*")
    return asked.join(held, ["part", "key"]).where("n > own").select("fingerprint").distinct()


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges (a, b) whose connected components are those of all pairs within ``max_distance`` (0, 1 or 2) bits."""
    near = [F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << b))) for b in range(BITS)]
    entries = candidates(prints, max_distance).select("fingerprint", F.explode(F.array("fingerprint", *near)).alias("entry"))
    met = entries.groupBy("entry").agg(F.collect_set("fingerprint").alias("members")).where("size(members) > 1")
    hub = F.array_min("members") if max_distance == 2 else F.col("entry")
    pairs = met.where(F.array_contains("members", hub)).select(F.explode("members").alias("a"), hub.alias("b"))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """(id, text_hash, fingerprint, root, component_id) per row; equal roots mean near copies.

    ``root`` is a fingerprint of the component and tells it from all others. ``component_id``
    is the smallest id that can be reached over links, which components share if ids repeat
    or are NULL. A NULL text is empty;
    texts without words have fingerprint 0 and are linked like any other. Repeated rows
    return as often as they come. A component whose ids are all NULL has a NULL id.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    marked = fingerprints(docs, id_col, text_col, words_per_shingle).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    rooted = prints.join(connected_components(links(prints, max_distance)), F.col("fingerprint") == F.col("node"), "left")
    rooted = rooted.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(firsts, "root").select("fingerprint", "root", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select("id", "text_hash", "fingerprint", "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """The document with the smallest id of each group of near copies, all columns as they were.

    Where that id repeats, the text with the smallest hash stays.
    """
    found = near_duplicates(docs, id_col, text_col, words_per_shingle, max_distance)
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("m"))
    kept = kept.select(F.col("m.id").alias("_id"), F.col("m.text_hash").alias("_kept_hash"))
    keyed = packed(docs, id=F.col(id_col), text_hash=F.xxhash64(text_or_empty(F.col(text_col))))
    match = (F.col("text_hash") == F.col("_kept_hash")) & F.col("id").eqNullSafe(F.col("_id"))
    return keyed.join(kept, match, "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint as 16 hexadecimal digits and the smallest document id of its group."""
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""Arrow helpers shared by the corpus operators that cut texts into words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """(offset, rows) of consecutive slices that hold at most ``max_bytes`` of text, or one text each.

    A task's memory then depends on this bound and on the longest text, not on the batch.
    An empty batch has one empty slice.
    """
    if len(texts) == 0:
        yield 0, 0
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(total, total[start] + max_bytes, "right")) - 1
        end = max(end, start + 1)
        yield start, end - start
        start = end


def join_units(units: pa.Array, parents: np.ndarray, rows: int, separator: bytes = b"") -> pa.Array:
    """One text per row from the units whose ``parents`` (ascending row numbers) name that row."""
    offsets = pa.array(np.searchsorted(parents, np.arange(rows + 1)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units), separator).cast(pa.string())

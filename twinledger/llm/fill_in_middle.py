"""Fill-in-the-middle training texts: a middle part moves to the end, behind its surroundings.

A model that reads left to right learns to fill gaps from texts in which the part between a
prefix and a suffix comes last. Texts are cut between words, never inside one. Whole batches
are cut, filtered by part and joined again by Arrow's compute functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.arrow_text import join_units, text_slices
from twinledger.llm.columns import text_or_empty

#: Signs in front of the prefix, the suffix and the middle.
SIGNS = ("<P>", "<S>", "<M>")
#: A unit is a word with the white space before it; this byte, which no UTF-8 text holds, marks its end.
WORD, UNIT_END = rb"([^\x09-\x0D\x20]+)", b"\xff"
SLICE_BYTES = 16 << 20

RESULT = "struct<n:long,form:string,prefix_chars:long,middle_chars:long,text:string>"


def _split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All units in one flat array, the row of each, and each row's place of its first unit."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=WORD, replacement=rb"\1" + UNIT_END)
    lists = pc.split_pattern(marked, UNIT_END)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(units), 0)  # behind the last word stands an empty piece
    units, parents = units.filter(filled), parents.filter(filled).to_numpy()
    return units, parents, np.searchsorted(parents, np.arange(len(texts) + 1))


def _remainder(value: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def _rearranged(texts: pa.Array, draws: list[pa.Array], middle_percent: int, suffix_first_percent: int, signs: tuple[str, ...]) -> pa.Array:
    rows = len(texts)
    units, parents, first = _split_units(texts)
    n = pa.array(np.diff(first), pa.int64())
    ordinals = np.arange(len(units)) - first[parents]
    one, two = (_remainder(draw, pc.add(n, 1)) for draw in draws[:2])
    begin, end = (pick(one, two).to_numpy()[parents] for pick in (pc.min_element_wise, pc.max_element_wise))

    roles = (ordinals < begin, (ordinals >= begin) & (ordinals < end), ordinals >= end)
    prefix, middle, suffix = (join_units(units.filter(pa.array(role)), parents[role], rows) for role in roles)

    plain = pc.or_(pc.equal(n, 0), pc.greater_equal(_remainder(draws[2], pa.scalar(100)), middle_percent))
    for sign in signs:
        plain = pc.or_(plain, pc.match_substring(texts, sign))
    suffix_first = pc.less(_remainder(draws[3], pa.scalar(100)), suffix_first_percent)
    p, s, m = signs
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, "")
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, "")
    nothing = pa.scalar(None, pa.int64())
    columns = {
        "n": n,
        "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, nothing, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, nothing, pc.utf8_length(middle).cast(pa.int64())),
        "text": pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def fill_in_middle(
    text: Column,
    key: Column,
    seed: int = 42,
    middle_percent: int = 50,
    suffix_first_percent: int = 80,
    signs: tuple[str, str, str] = SIGNS,
) -> Column:
    """A struct of the number of units, the form, the parts' lengths and the training text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``
    for a text left as it is: ``middle_percent`` of the texts are rearranged, and of those
    ``suffix_first_percent`` begin with the suffix. Empty texts and texts that hold one of the
    ``signs`` stay plain. The cuts depend on ``seed`` and ``key`` alone, so that a repeated run
    or a restarted task gives the same texts; rows of one key and text are treated alike.
    A NULL text is empty, a NULL key counts as an empty one.
    """
    for sign in signs:
        if any(sign.startswith(sign[-k:]) for k in range(1, len(sign))) or not sign:
            raise ValueError(f"{sign!r} can't be told apart from text before it: its end repeats its beginning")

    @F.arrow_udf(RESULT)
    def rearrange(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        parts = [
            _rearranged(texts.slice(*at), [x.slice(*at) for x in (a, b, c, d)], middle_percent, suffix_first_percent, signs)
            for at in text_slices(texts, SLICE_BYTES)
        ]
        return pa.concat_arrays(parts)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    return rearrange(text_or_empty(text), *draws)


def restore(form: Column, text: Column, signs: tuple[str, str, str] = SIGNS) -> Column:
    """The original text of a training text that :func:`fill_in_middle` made."""
    p, s, m = signs

    def parts(first: str, second: str) -> list[Column]:
        rest = F.substring(text, len(first) + 1, 2**31 - 1)
        halves = F.split(rest, f"\\Q{second}\\E", 2)
        return [halves[0], *(F.split(halves[1], f"\\Q{m}\\E", 2)[i] for i in range(2))]

    prefix, suffix, middle = parts(p, s)
    late_suffix, late_prefix, late_middle = parts(s, p)
    psm, spm = F.concat(prefix, middle, suffix), F.concat(late_prefix, late_middle, late_suffix)
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """Per document the form and part lengths, with digests of the training text and of the text restored from it."""
    made = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore(F.col("form"), F.col("text")), 256).alias("restored_sha256"),
    )

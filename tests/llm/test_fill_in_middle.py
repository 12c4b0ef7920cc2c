"""Fill-in-the-middle texts against a plain Python version, and their exact round trip."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from twinledger.llm.fill_in_middle import fill_in_middle, restore

TEXTS = [
    "", None, " ", "\n\t ", "one", " one", "one ", "a  b c\nd e ", "zwei Wörter", "signs <P> inside here", "half a sign < P> or <", "P> <S",
    "\U0001f600 smile \x1c more", *[" ".join(f"w{i}" for i in range(n)) for n in range(2, 60)], "long " * 30_000, "x" * 100_000,
]


def _expected(key, text, middle, suffix_first):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text or "")
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    begin, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, gap, suffix = "".join(units[:begin]), "".join(units[begin:end]), "".join(units[end:])
    if not units or any(sign in text for sign in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= middle:
        return len(units), "plain", None, None, text or ""
    if draws[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(gap), f"<S>{suffix}<P>{prefix}<M>{gap}"
    return len(units), "psm", len(prefix), len(gap), f"<P>{prefix}<S>{suffix}<M>{gap}"


@pytest.mark.parametrize(("middle", "suffix_first"), [(50, 80), (100, 0), (100, 100), (0, 50)])
def test_texts_are_cut_between_words_and_restored(spark, middle, suffix_first):
    # The further columns bear names that the operator might use for its own.
    rows = [(i, t, "x", 7, None) for i, t in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long, units string").repartition(3)
    made = docs.withColumn("made", fill_in_middle(F.col("text"), F.col("doc_id"), 42, middle, suffix_first))
    got = made.select("*", restore(F.col("made.form"), F.col("made.text")).alias("back")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row.made) == _expected(row.doc_id, row.text, middle, suffix_first)
        assert row.back == (row.text or "") and (row.form, row.n) == ("x", 7)


def test_small_slices_change_nothing_and_empty_tables_pass(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").coalesce(1)

    def make():
        return docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))

    whole = sorted(make().collect())
    monkeypatch.setattr("twinledger.llm.fill_in_middle.SLICE_BYTES", 50)
    made = make()
    assert sorted(made.collect()) == whole
    assert made.where("doc_id < 0").count() == 0
    without_key = docs.select(fill_in_middle(F.col("text"), F.lit(None)).alias("made"))
    assert without_key.count() == len(TEXTS)


def test_a_sign_that_overlaps_itself_is_refused(spark):
    with pytest.raises(ValueError, match="can't be told apart"):
        fill_in_middle(F.col("text"), F.col("doc_id"), signs=("||", "<S>", "<M>"))

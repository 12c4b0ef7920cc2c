"""Runs of repeating words against a plain Python version that tries every period."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from twinledger.llm.periodic_runs import periodic_runs, strongest_run


def _runs(words, min_length, min_repeats):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place > start and place + period - start >= max(min_length, min_repeats * period):
                found.setdefault((start, place + period), period)
            place += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _texts():
    """Invented words from small alphabets, many of them in loops."""
    draw = random.Random(5)
    texts = ["", None, "  ", "one", "a " * 24, "a " * 23, "ä b\n" * 300, "x" * 50_000, "a b c " * 8 + "a b", "same " * 5_000]
    for _ in range(250):
        words = [draw.choice("abcdefgh"[: draw.randint(1, 4)]) for _ in range(draw.choice([5, 30, 90]))]
        start, period = draw.randrange(len(words)), draw.randint(1, 9)
        words += (words[start : start + period] * 12)[: draw.randint(0, 60)] + draw.choices("abc", k=draw.randint(0, 20))
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (4, 2), (2, 2), (10, 4)])
def test_runs_and_collapsed_texts(spark, min_length, min_repeats):
    rows = [(i, t, 1, "x") for i, t in enumerate(_texts())] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, runs string").repartition(3)
    got = docs.withColumn("found", periodic_runs(F.col("text"), min_length, min_repeats))
    got = got.select("*", strongest_run(F.col("found.runs")).alias("best")).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (row.text or "").split()
        expected = _runs(words, min_length, min_repeats) if len(words) < 1_000 else [(0, len(words), 1)]
        assert [tuple(run) for run in row.found.runs] == expected, row.text[:80]
        dropped = set()
        for start, length, period in expected:
            dropped.update(range(start + period, start + length))
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(expected, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (tuple(row.best) if row.best else None) == best


def test_small_slices_change_nothing_and_empty_tables_pass(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "doc_id long, text string").coalesce(1)

    def search():
        return docs.select("doc_id", periodic_runs(F.col("text")).alias("found"))

    whole = sorted(search().collect())
    monkeypatch.setattr("twinledger.llm.periodic_runs.SLICE_BYTES", 100)
    found = search()
    assert sorted(found.collect()) == whole
    assert found.where("doc_id < 0").count() == 0
    with pytest.raises(ValueError, match="repeats"):
        periodic_runs(F.col("text"), min_repeats=1)

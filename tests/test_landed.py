"""Merging of small landed files: rows stay, large files stay, and a stop leaves every row readable once."""

from __future__ import annotations

import pytest

from twinledger.settings import session_settings
from twinledger.sources import store
from twinledger.sources.landed import LandedTable


def _land(spark, table, files, rows=3):
    made = [(f"p{n % 2}", f"f {n}+%.csv", n * 1_000 + i) for n in files for i in range(rows)]
    table.land(spark.createDataFrame(made, "part string, file string, v int"), "file")


def _values(table):
    return sorted(r.v for r in table.read().collect())


def test_small_files_are_merged_until_one_is_left(spark, tmp_dir):
    table = LandedTable(spark, tmp_dir, "part")
    _land(spark, table, range(9))
    _land(spark, table, [9], rows=30_000)
    before, values = table.files(), _values(table)
    assert {part: len(paths) for part, paths in before.items()} == {"p0": 5, "p1": 5}
    large = max(before["p1"], key=before["p1"].get)
    size = before["p1"][large]
    got = {r.part: tuple(r)[1:] for r in table.compact(size).collect()}
    assert got == {"p0": (15, 5, 1), "p1": (30_012, 5, 2)}
    assert _values(table) == values and large in table.files()["p1"]
    # Replaced files are gone, and a second run writes nothing.
    assert sum(map(len, table.files().values())) == len(store.data_files(spark, tmp_dir)) == 3
    assert {tuple(r)[2:] for r in table.compact(size).collect()} == {(1, 1), (2, 2)} and len(store.data_files(spark, tmp_dir)) == 3


@pytest.mark.parametrize("at", ["put_text", "remove"])
def test_a_stop_while_merging_loses_and_doubles_nothing(spark, tmp_dir, monkeypatch, at):
    table = LandedTable(spark, tmp_dir, "part")
    _land(spark, table, range(6))
    values = _values(table)
    with monkeypatch.context() as patch:
        patch.setattr(store, at, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            table.compact()
    assert _values(table) == values
    again = LandedTable(spark, tmp_dir, "part")
    again.compact()
    assert _values(again) == values and all(len(paths) == 1 for paths in again.files().values())


def test_merged_files_keep_to_the_size(spark, tmp_dir):
    table = LandedTable(spark, tmp_dir, "part")
    _land(spark, table, range(0, 24, 2), rows=2_000)
    size = 4 * max(table.files()["p0"].values())
    table.compact(size)
    sizes = table.files()["p0"].values()
    assert len(sizes) < 12 and max(sizes) <= 2 * size and sum(s < size / 2 for s in sizes) <= 1


def test_a_large_landed_file_is_written_by_several_tasks(spark, tmp_dir):
    table = LandedTable(spark, tmp_dir, "part")
    with session_settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        _land(spark, table, [0], rows=100_000)
    assert len(table.files()["p0"]) > 1 and _values(table) == list(range(100_000))

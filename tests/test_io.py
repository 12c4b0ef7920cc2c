"""Sinks, save modes, named views, census and the readers' options."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from twinledger.operators.tables import publish, stack
from twinledger.plans import feeds
from twinledger.sources.files import FormatUnavailable, read, read_by_header, read_delimited_text, write


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stack_rules(spark):
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([("b", 2)], "v string, k int")
    assert stack(a, b).collect()[1].k == 2
    with pytest.raises(ValueError):
        stack(a, spark.createDataFrame([(1,)], "z int"))


def test_glob_and_lineage(spark, tmp_dir):
    df = spark.createDataFrame([(" a ", "1"), ("b", "")], "x string, y string")
    write(df.coalesce(1), f"{tmp_dir}/data", "csv", options={"header": True, "ignoreLeadingWhiteSpace": False,
                                                              "ignoreTrailingWhiteSpace": False})
    got = read_delimited_text(spark, f"{tmp_dir}/data", ["x", "y"], glob="*.csv")
    rows = sorted((r.x, r.y) for r in got.collect())
    assert rows == [(" a ", "1"), ("b", None)]
    assert all(r.source_file.endswith(".csv") for r in got.collect())


def test_land_csv_files_equals_landing_the_table(spark, sf001, tmp_dir):
    from twinledger.plans import layers

    raw = feeds.raw_orders(spark, sf001)
    # One CSV file per export file name, as the ERP delivers them.
    for name in [r.file_name for r in raw.select("file_name").distinct().limit(3).collect()]:
        part = raw.where(F.col("file_name") == name).select(*feeds.ORDER_COLUMNS)
        write(part.coalesce(1), f"{tmp_dir}/{name}", "csv", options={"header": True, "quote": '"', "escape": '"',
                                                                     "ignoreLeadingWhiteSpace": False,
                                                                     "ignoreTrailingWhiteSpace": False})
    landed = layers.land_files(spark, f"{tmp_dir}/*", feeds.ORDER_COLUMNS, None)
    names = [r.file_name for r in raw.select("file_name").distinct().limit(3).collect()]
    expected = layers.bronze_orders(raw.where(F.col("file_name").isin(names)), None)
    assert landed.count() == expected.count()
    got_files = {r.source_file for r in landed.select("source_file").distinct().collect()}
    assert all(f.startswith("part-") for f in got_files)
    cols = feeds.ORDER_COLUMNS
    assert _bag(landed.select(*cols)) == _bag(expected.select(*cols))


def test_single_file_write(spark, tmp_dir):
    import os

    df = spark.range(1000).repartition(8)
    write(df, f"{tmp_dir}/one", "parquet", files=1)
    assert len([f for f in os.listdir(f"{tmp_dir}/one") if f.startswith("part-")]) == 1


@pytest.mark.parametrize(("rows", "files"), [(5, 8), (8, 8), (9, 8), (1, 3), (0, 4), (3_000, 8)])
def test_no_file_stays_empty_while_there_are_rows(spark, tmp_dir, rows, files):
    import os

    write(spark.range(rows).repartition(5), tmp_dir, files=files)
    assert len([f for f in os.listdir(tmp_dir) if f.startswith("part-")]) == max(min(rows, files), 1)
    assert sorted(r.id for r in spark.read.parquet(tmp_dir).collect()) == list(range(rows))


def test_files_are_read_by_their_own_headers(spark, tmp_dir):
    files = {
        "a.csv": 'k,v\n1, x \n2,"a\nb"\n3,\n', "b.csv": 'new,"v",k\nn,"say ""hi"", you",4\n', "c.csv": "v\nonly\nv\n", "d.csv": "k,v\n", "e.txt": "k\n9\n",
    }
    for name, text in files.items():
        with open(f"{tmp_dir}/{name}", "w") as file:
            file.write(text)
    got = read_by_header(spark, tmp_dir, ["k", "v", "absent"], glob="*.csv").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("1", " x ", None, "a.csv"), ("2", "a\nb", None, "a.csv"), ("3", None, None, "a.csv"), ("4", 'say "hi", you', None, "b.csv"),
        (None, "only", None, "c.csv"), (None, "v", None, "c.csv"),
    ], key=repr)


def test_unknown_format(spark, tmp_dir):
    with pytest.raises(FormatUnavailable):
        read(spark, tmp_dir, "no_such_format_xyz")


def test_publish_replaces(spark):
    a = spark.createDataFrame([(1,)], "k int")
    name = publish(a, "t", "dbg")
    publish(a.union(a), "t", "dbg")
    assert spark.table(name).count() == 2

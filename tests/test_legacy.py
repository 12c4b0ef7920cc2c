"""Legacy export parsing against Python's csv module, conforming and stacking."""

from __future__ import annotations

import csv
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import table_sets
from twinledger.plans import feeds, legacy_jobs
from twinledger.sources.dialect import parse_records

NAMES = feeds.LEGACY_FIELDS


def _brute_fields(line: str) -> list[str]:
    """Character-by-character reference: spaces are skipped at the start of each field."""
    fields: list[str] = []
    i, n = 0, len(line)
    while True:
        while i < n and line[i] == " ":
            i += 1
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] != ";":
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = line.find(";", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i < n and line[i] == ";":
            i += 1
            continue
        return fields


def _python_parse(line: str):
    fields = _brute_fields(line)
    rows = list(csv.reader(io.StringIO(line, newline=""), delimiter=";", quotechar='"', skipinitialspace=True))
    assert not line or rows[0] == fields
    padded = fields + [None] * (len(NAMES) - len(fields))
    extra = fields[len(NAMES):] or None
    return tuple(padded[: len(NAMES)]) + (tuple(extra) if extra else None,)


# Made-up records covering quoting, doubled quotes, line breaks, short and long records.
ODD_LINES = [
    'O1;20251004;C1;25.92;BRL;PAID;caixa',
    'O2;04/10/2025;C2;44.57;BRL;PAID;',
    'O3;20251001; C3;"32,06";BRL;PAID;"nota; com ""aspas"" e\nquebra"',
    'O4;20251002;C4',
    'O5;20251003;C5;1.00;BRL;PAID;x;extra1;extra2',
    'O6;  20251003;C6;"1,5";BRL;PAID;' + "ã" * 3000,
    'O7;"";C7;;BRL;;',
    'O8;2025"10"03;C8;1;BRL;PAID;a "b" c',
]


def test_parser_matches_python_csv_on_odd_lines(spark):
    df = spark.createDataFrame([(line,) for line in ODD_LINES], "line string")
    got = parse_records(df, "line", NAMES).collect()
    for line, row in zip(ODD_LINES, got):
        expected = _python_parse(line)
        assert tuple(row[n] for n in NAMES) + ((tuple(row.extra) if row.extra else None),) == expected, line


@pytest.mark.parametrize("which", table_sets("sf0.01", "odd"))
def test_parser_matches_python_csv_on_table(spark, data_root, which):
    folder = str(data_root / which)
    got = legacy_jobs.scan_csv_dialect(spark, folder)
    assert got.columns == ["file_name", "line_no", *NAMES, "extra"]
    rows = got.collect()
    lines = {(r.file_name, r.line_no): r.line for r in feeds.read_table(spark, folder, feeds.LEGACY).collect()}
    assert len(rows) == feeds.read_table(spark, folder, feeds.LEGACY).count()
    for r in rows:
        expected = _python_parse(lines[(r.file_name, r.line_no)])
        assert tuple(r[n] for n in NAMES) + ((tuple(r.extra) if r.extra else None),) == expected


def test_conform_and_unions(spark, sf01):
    conformed = legacy_jobs.conform_schema(spark, sf01)
    assert [f.simpleString() for f in conformed.schema.fields][3] == "expected_amount:decimal(10,2)"
    assert conformed.where(F.col("payment_method") != "UNKNOWN").count() == 0
    n_left = feeds.raw_orders(spark, sf01).count()
    n_right = feeds.read_table(spark, sf01, feeds.LEGACY).count()
    pos = legacy_jobs.union_positional(spark, sf01)
    byname = legacy_jobs.union_by_name(spark, sf01)
    assert pos.count() == byname.count() == n_left + n_right
    assert pos.columns == byname.columns == feeds.ORDER_COLUMNS
    current = Counter(map(tuple, feeds.raw_orders(spark, sf01).select(*feeds.ORDER_COLUMNS).collect()))
    parsed = legacy_jobs.scan_csv_dialect(spark, sf01).select(*feeds.LEGACY_FIELDS).collect()
    assert Counter(map(tuple, pos.collect())) == current + Counter(map(tuple, parsed))
    text = conformed.select(*[F.col(c).cast("string") for c in feeds.ORDER_COLUMNS])
    assert Counter(map(tuple, byname.collect())) == current + Counter(map(tuple, text.collect()))
    # By position, the legacy status lands under payment_method; by name it stays a status.
    assert byname.where("payment_method = 'UNKNOWN'").count() == n_right
    assert pos.where("payment_method = 'PAID'").count() > 0


def test_conform_edges(spark):
    from decimal import Decimal

    from twinledger.functions.conform import conform

    df = spark.createDataFrame(
        [("1", "x", None, "12,5", 7), ("2", None, "a", " 3.456 ", 8)],
        "id string, `a.b` string, Name string, amount string, extra int",
    )
    out = conform(
        df,
        "id int, `a.b` string, name string, amount decimal(10,2), missing string, other int",
        {"a.b": "filled", "missing": "dflt", "name": "n"},
    )
    rows = out.collect()
    assert out.columns == ["id", "a.b", "name", "amount", "missing", "other"]
    # A default never fills a NULL cell of a present column; names match case-sensitively.
    assert [r["a.b"] for r in rows] == ["x", None]
    assert [r["name"] for r in rows] == ["n", "n"]
    assert [r.amount for r in rows] == [None, Decimal("3.46")]
    assert [r.missing for r in rows] == ["dflt", "dflt"] and [r.other for r in rows] == [None, None]
    assert [r.id for r in rows] == [1, 2]


def test_backfill_keeps_current_keys(spark, sf01):
    from twinledger.plans import layer_jobs

    gold = layer_jobs.gold_result_frame(spark, sf01).drop("ingestion_date")
    back = legacy_jobs.legacy_orders_backfill(spark, sf01).drop("ingestion_date")
    keys = feeds.raw_orders(spark, sf01).select(F.upper(F.trim("order_id")).alias("order_id")).distinct()
    legacy_keys = legacy_jobs.scan_csv_dialect(spark, sf01).select(F.upper(F.trim("order_id")).alias("order_id"))
    only_current = keys.join(legacy_keys, "order_id", "left_anti")
    a = gold.join(only_current, "order_id", "left_semi")
    b = back.join(only_current, "order_id", "left_semi")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("line", [";20251004;C1", ";;", " ;x", '  "a;b" c;d', '"open; end', ";", 'a;"x""y";', ""])
def test_empty_and_padded_first_fields(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    row = parse_records(df, "line", NAMES[:2]).first()
    fields = _brute_fields(line)
    assert [row[n] for n in NAMES[:2]] == (fields + [None, None])[:2]
    assert row.extra == (fields[2:] or None)


def test_kept_spaces_and_fill_value(spark):
    df = spark.createDataFrame([(' a; "12,50";"x;y" z',), (";",)], "line string")
    rows = parse_records(df, "line", ["a", "b", "c", "d"], skip_spaces=False, fill="N/A").collect()
    assert [tuple(r) for r in rows] == [(" a", ' "12,50"', "x;y z", "N/A", None), ("", "", "N/A", "N/A", None)]

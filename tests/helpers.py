"""Comparison helpers: run reference SQL in DuckDB and compare multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb


TABLES = ("erp_orders", "gateway_transactions", "legacy_export_lines", "match_reviews", "payer_records")


def duck(folder: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_rows, duck_rows, limit=10):
    a = Counter(spark_rows)
    b = Counter(tuple(norm(v) for v in r) for r in duck_rows)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:limit]}; "
        f"{sum(only_b.values())} rows only in reference, e.g. {list(only_b)[:limit]}"
    )


def table_sets(*names: str) -> list[str]:
    """Those of the named table folders that exist under TEST_DATA_DIR (the odd-rows copy may be absent)."""
    import os
    from pathlib import Path

    root = Path(os.environ.get("TEST_DATA_DIR", ""))
    return [n for n in names if (root / n).is_dir()]

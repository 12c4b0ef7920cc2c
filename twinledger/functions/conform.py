"""Conform a table to a target schema in one projection.

Columns are matched by exact, case-sensitive name at top level. Present columns
are cast with ``try_cast`` (text that does not convert gives NULL instead of an
error), absent ones take a typed default or NULL, and the rest are dropped.
A default never fills a NULL cell of a present column.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, _parse_datatype_string


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform_columns(
    df: DataFrame, schema: StructType | str, defaults: Mapping[str, Any] | None = None
) -> list[Column]:
    """The list of columns that turns ``df`` into ``schema``; use it in one ``select``."""
    target = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            src = df[_quoted(field.name)]
            if df.schema[field.name].dataType == field.dataType:
                c = src
            elif isinstance(field.dataType, StringType):
                c = src.cast(field.dataType)
            else:
                c = src.try_cast(field.dataType)
        elif field.name in defaults:
            c = F.lit(defaults[field.name]).try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return cols


def conform(df: DataFrame, schema: StructType | str, defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Order, cast, add and drop columns so ``df`` has exactly ``schema``'s columns."""
    return df.select(*conform_columns(df, schema, defaults))

"""Parse delimited records held as text, with a given dialect, in Spark.

Each input row holds one record (which may contain line breaks inside quoted
fields). Fields are split on the delimiter; a field starting with the quote
character runs to the closing quote, a doubled quote inside stands for one
quote, and the quotes are removed; without a closing quote it runs to the end of
the record. Spaces at the start of a field are skipped unless asked for; other
spaces are kept. A short record gets a fill value (NULL by default) for its
missing fields and surplus fields are kept, in order, in an array.

The split is one ``regexp_extract_all`` per record and the unquoting one
``transform``, so parsing runs inside the JVM with no Python per row. The
patterns use possessive quantifiers, which keep long quoted notes from
exhausting the regex engine's stack.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _patterns(delimiter: str, quote: str, skip_spaces: bool) -> tuple[str, str]:
    d, q = re.escape(delimiter), re.escape(quote)
    inside = f"(?:[^{q}]++|{q}{q})*+"
    field = f"{d}{' *+' if skip_spaces else ''}({q}{inside}(?:{q}[^{d}]*+|\\z)|[^{d}]*+)"
    quoted = f"(?s)^{q}({inside})(?:{q}(.*))?\\z"
    return field, quoted


def split_fields(line: Column, delimiter: str = ";", quote: str = '"', skip_spaces: bool = True) -> Column:
    """The record's fields as an array of text, quotes removed."""
    field, quoted = _patterns(delimiter, quote, skip_spaces)
    # With a delimiter in front of every field, an empty first field is found like any other.
    raw = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(field), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, quoted, 1)
        rest = F.regexp_extract(f, quoted, 2)
        return F.when(f.startswith(quote), F.concat(F.replace(inner, F.lit(quote * 2), F.lit(quote)), rest)).otherwise(f)

    return F.transform(raw, unquote)


def parse_records(
    df: DataFrame,
    line: str,
    names: Sequence[str],
    delimiter: str = ";",
    quote: str = '"',
    extra: str = "extra",
    keep: Sequence[str] = (),
    skip_spaces: bool = True,
    fill: str | None = None,
) -> DataFrame:
    """Parse ``line`` into the named fields plus ``extra``; ``keep`` columns are carried over."""
    fields = split_fields(F.col(line), delimiter, quote, skip_spaces)
    n = len(names)
    parsed = df.select(*keep, fields.alias("_fields"))
    return parsed.select(
        *keep,
        *[
            F.when(F.size("_fields") > i, F.get("_fields", F.lit(i))).otherwise(F.lit(fill)).alias(name)
            for i, name in enumerate(names)
        ],
        F.when(F.size("_fields") > n, F.slice("_fields", n + 1, F.size("_fields") - n)).alias(extra),
    )

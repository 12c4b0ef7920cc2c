"""Column cleaners for raw feed text.

Each function maps a raw text column to a cleaned, typed column using Spark
built-ins only, so whole stages stay inside generated code. All of them are
NULL-safe and never raise on bad input: unreadable text becomes NULL, which
keeps them correct under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Business times in the feeds are wall-clock times of this zone.
DEFAULT_ZONE = "America/Sao_Paulo"

# Gateway status codes that mean the same as an ERP status.
DEFAULT_STATUS_MAP = {"APPROVED": "PAID"}

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: str | Column) -> Column:
    """An empty text counts as missing: '' becomes NULL, anything else is kept."""
    return F.nullif(_col(c), F.lit(""))


def normalize_key(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces, then upper-case.

    Tabs and no-break spaces stay, so such keys differ from clean ones; a key of
    only spaces becomes '' and still pairs with other blank keys.
    """
    return F.upper(F.trim(_col(c)))


def normalize_code(c: str | Column) -> Column:
    """Upper-case a code without trimming it, so 'PIX ' stays distinct from 'PIX'."""
    return F.upper(_col(c))


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), "[^0-9]", "")


def parse_date(c: str | Column) -> Column:
    """Keep only the digits; exactly eight that form a valid yyyyMMdd day give that date.

    So '2026-01-05', '2026/01/05' and '20260105' parse, while day-first text,
    unpadded fields, impossible days and text with a time give NULL.
    """
    d = digits_only(c)
    return F.when(F.length(d) == 8, F.try_to_date(d, "yyyyMMdd"))


def parse_local_timestamp(c: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Keep only the digits; exactly fourteen forming yyyyMMddHHmmss give that wall time in ``zone``.

    The zone is appended to the text, so the instant does not depend on the
    session time zone. A trailing 'Z' is dropped as text; offsets, fractions of
    a second and missing times leave a digit count other than 14 and give NULL.
    """
    d = digits_only(c)
    return F.when(
        F.length(d) == 14,
        F.try_to_timestamp(F.concat(d, F.lit(" " + zone)), F.lit("yyyyMMddHHmmss VV")),
    )


def parse_money(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Read text as exact money, rounded half up to ``scale`` places.

    Surrounding ASCII white space is ignored and a sign or exponent is allowed;
    a decimal comma, currency sign, grouping or a value beyond the precision
    gives NULL.
    """
    return _col(c).try_cast(DecimalType(precision, scale))


def map_status(c: str | Column, mapping: Mapping[str, str] | None = None) -> Column:
    """Upper-case a status and translate exact matches through ``mapping``.

    The value is not trimmed first, so ' approved' becomes ' APPROVED' and is
    not mapped. Values absent from the mapping, and NULL, pass through.
    """
    mapping = DEFAULT_STATUS_MAP if mapping is None else mapping
    u = normalize_code(c)
    if not mapping:
        return u
    expr = None
    for raw, mapped in mapping.items():
        cond = u == F.lit(raw.upper())
        expr = F.when(cond, F.lit(mapped)) if expr is None else expr.when(cond, F.lit(mapped))
    return expr.otherwise(u)


def local_date(ts: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date of an instant in ``zone``, independent of the session time zone."""
    shifted = F.from_utc_timestamp(_col(ts), zone)
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_midnight(d: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """The instant of 00:00 in ``zone`` on date ``d``, independent of the session time zone."""
    utc_wall = F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))
    return F.to_utc_timestamp(utc_wall, zone)


def end_of_local_day(d: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """The instant at which date ``d`` ends in ``zone`` (00:00 of the next day)."""
    return local_midnight(F.date_add(_col(d), 1), zone)

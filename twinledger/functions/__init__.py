"""Column-level functions: cleaners for raw text and schema conforming."""

from twinledger.functions.clean import (
    DEFAULT_STATUS_MAP,
    DEFAULT_ZONE,
    digits_only,
    empty_as_null,
    end_of_local_day,
    local_date,
    local_midnight,
    map_status,
    normalize_code,
    normalize_key,
    parse_date,
    parse_local_timestamp,
    parse_money,
)
from twinledger.functions.conform import conform_columns, conform

__all__ = [
    "DEFAULT_STATUS_MAP",
    "DEFAULT_ZONE",
    "conform",
    "conform_columns",
    "digits_only",
    "empty_as_null",
    "end_of_local_day",
    "local_date",
    "local_midnight",
    "map_status",
    "normalize_code",
    "normalize_key",
    "parse_date",
    "parse_local_timestamp",
    "parse_money",
]

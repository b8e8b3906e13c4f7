"""Column expressions shared by the loaders, staging and reports."""

from clickwell.functions.columns import (
    DEFAULT_MISSING_TOKENS,
    empty_to_null,
    from_epoch_millis,
    missing_to_null,
    normalize_event_type,
    null_flag,
    parse_timestamp,
    strict_long,
    to_id,
    trim_spaces,
    ntz_literal,
)

__all__ = [
    "DEFAULT_MISSING_TOKENS",
    "empty_to_null",
    "from_epoch_millis",
    "missing_to_null",
    "normalize_event_type",
    "null_flag",
    "parse_timestamp",
    "strict_long",
    "to_id",
    "trim_spaces",
    "ntz_literal",
]

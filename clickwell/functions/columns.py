"""Column rules, written as built-in Spark expressions so they stay in codegen.

Every function takes and returns a ``Column``; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a CSV export reader treats as a missing value, besides the
# empty field.  These are the defaults of the pandas CSV reader, which the
# exports were historically read with; "NA" is on the list although it is also
# a country code, so callers may pass their own list.
DEFAULT_MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

_EPOCH = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from text or a naive ``datetime``.

    ``F.lit(datetime)`` would give a zoned timestamp that shifts with the
    session time zone, so the value goes through text.
    """
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def from_epoch_millis(c) -> Column:
    """Epoch milliseconds to a zoneless timestamp, exact to the millisecond.

    Adding the count to a zoneless epoch keeps the result independent of the
    session time zone, unlike ``timestamp_millis`` followed by a cast.
    """
    return F.timestamp_add("MILLISECOND", _col(c), F.lit(_EPOCH).cast("timestamp_ntz"))


def parse_timestamp(c) -> Column:
    """ISO text, with or without a fraction, to a zoneless timestamp."""
    return _col(c).cast("timestamp_ntz")


def strict_long(c, what: str = "value") -> Column:
    """Text to a 64-bit integer; any non-integer text fails the job.

    The check does not depend on the session's ANSI setting: a value that
    does not parse raises an error instead of turning into NULL.
    """
    c = _col(c)
    parsed = c.try_cast("bigint")
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not an integer {what}: "), c)),
    ).otherwise(parsed)


def to_id(c, what: str = "id") -> Column:
    """An id written as ``123`` or ``123.0`` to an exact 64-bit integer.

    A fraction is truncated (``1.5`` gives 1).  Going through a wide decimal
    keeps ids beyond 2**53 exact, where a float would round them.  Text that
    is not a number fails the job.  Plain digits, the usual case, are parsed directly.
    """
    c = _col(c)
    as_decimal = c.try_cast("decimal(38,10)")
    return F.coalesce(c.try_cast("bigint"), F.when(
        c.isNotNull() & as_decimal.isNull(),
        F.raise_error(F.concat(F.lit(f"not a number {what}: "), c)),
    ).otherwise(as_decimal.cast("bigint")))


def missing_to_null(c, tokens=DEFAULT_MISSING_TOKENS) -> Column:
    """NULL when the whole field is empty or one of the missing-value tokens."""
    c = _col(c)
    return F.when((c == "") | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def trim_spaces(c) -> Column:
    """Remove ASCII spaces (U+0020) from both ends; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def empty_to_null(c) -> Column:
    """NULL in place of the empty string."""
    return F.nullif(_col(c), F.lit(""))


def normalize_event_type(c) -> Column:
    """The staged spelling of an event type: spaces trimmed, then lower case.

    Lower-casing uses the Unicode default full case mapping without a locale,
    so 'İ' becomes 'i' followed by U+0307.  An all-space type becomes the
    empty string and is kept.
    """
    return F.lower(trim_spaces(c))


def null_flag(c) -> Column:
    """1 when the value is NULL, else 0."""
    return F.when(_col(c).isNull(), 1).otherwise(0)

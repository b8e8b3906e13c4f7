"""Write-time checks that Parquet tables do not enforce on their own.

Parquet accepts NULLs in columns declared NOT NULL and has no primary key,
so every warehouse write validates its rows first and refuses the write when
a rule is broken.  Each check is one aggregation pass; only a handful of
counters ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.errors import ConstraintViolation, MissingColumnsError


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Required names absent from ``columns``, in ascending order.

    Names are compared exactly, case included.
    """
    present = set(columns)
    return sorted({c for c in required if c not in present})


def require_columns(columns: Iterable[str], required: Iterable[str], source: str = "") -> None:
    """Fail with the sorted list of missing columns before any job starts."""
    missing = missing_columns(columns, required)
    if missing:
        raise MissingColumnsError(missing, source)


def null_report(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``(column_name, null_rows)``: one row per column, 0 included, in one pass."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_rows")


def enforce_not_null(df: DataFrame, columns: Iterable[str], table: str = "") -> None:
    """Refuse a write when any required column holds a NULL."""
    columns = list(columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = [(c, row[c]) for c in columns if row[c]]
    if bad:
        detail = ", ".join(f"{c}: {n}" for c, n in bad)
        raise ConstraintViolation(f"NULL in required columns of {table or 'the write'} ({detail})", bad)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, rows)`` for every key offered more than once, plus the NULL key if present.

    Identical rows count separately.  The count is a partial aggregation, so
    a hot key is combined on the map side before the shuffle.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | F.col(key).isNull())
    )


def enforce_primary_key(df: DataFrame, key: str, table: str = "") -> None:
    """Refuse a write with a NULL or repeated key."""
    bad = duplicate_keys(df, key).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r[key]!r} x{r['rows']}" for r in bad)
        raise ConstraintViolation(f"NULL or repeated {key} in {table or 'the write'} (e.g. {sample})",
                                  [tuple(r) for r in bad])


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill columns the write omits with their defaults.

    A column the write supplies is kept as it is, NULLs included; the NOT NULL
    check then refuses an explicit NULL instead of filling it.
    """
    absent = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(absent) if absent else df

"""Data-quality reports on the staging layer and the marts.

Reports never stop a run: they return small DataFrames for a person or a
dashboard to read.  Each one is a single aggregation; the orphan check first
collapses events to one count per user, so the join that follows moves one
row per user instead of one per event and a very active user cannot skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.functions.columns import normalize_event_type, null_flag


def row_count(df: DataFrame, alias: str = "cnt") -> DataFrame:
    """One row holding the number of rows; 0 when empty."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def row_counts_long(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, cnt)``, one row per named table, 0 for an empty one."""
    parts = [row_count(df).select(F.lit(name).alias("table_name"), "cnt") for name, df in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_counts_wide(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row with a count column per named table, from scalar subqueries."""
    spark = tables[0][1].sparkSession
    return spark.range(1).select(
        *[df.agg(F.count(F.lit(1))).scalar().alias(name) for name, df in tables]
    )


def null_counts(df: DataFrame, columns: Sequence[str] = ("user_id", "event_type", "event_ts")) -> DataFrame:
    """``null_<column>`` counts in one pass; all NULL on an empty table."""
    return df.agg(*[F.sum(null_flag(c)).cast("bigint").alias(f"null_{c}") for c in columns])


def _missing_users(events: DataFrame, users: DataFrame, alias: str) -> DataFrame:
    """Per-user event counts for user_ids no user row holds.

    Events are first counted per user with a map-side combined aggregate, so
    at most one row per user and task is shuffled however many events a user
    has.  The lookup of those counts in the users is a left outer join with a
    NULL test rather than an anti join, which the optimizer would otherwise
    move below the aggregate and apply to every event; the users side is
    broadcast only when the planner finds it under its size threshold.  A
    repeated user row can only repeat matched counts, which the NULL test drops.
    """
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias(alias))
    known = users.select("user_id", F.lit(True).alias("_known"))
    return (per_user.join(known, "user_id", "left")
            .where(F.col("_known").isNull())
            .select("user_id", alias))


def orphan_count(events: DataFrame, users: DataFrame, alias: str = "orphan_events") -> DataFrame:
    """Events (not users) whose ``user_id`` matches no user row, as one count.

    A NULL ``user_id`` matches nothing and counts as an orphan.
    """
    missing = _missing_users(events, users, alias)
    return missing.agg(F.coalesce(F.sum(alias), F.lit(0)).cast("bigint").alias(alias))


def orphan_users(events: DataFrame, users: DataFrame, alias: str = "orphan_events") -> DataFrame:
    """``(user_id, <alias>)``: each user_id that events name but no user row holds, with its event count.

    The drill-down of ``orphan_count``, most events first.
    """
    return _missing_users(events, users, alias).orderBy(F.desc(alias), F.asc_nulls_first("user_id"))


def in_report_order(distribution: DataFrame) -> DataFrame:
    """A type distribution ordered most frequent first, ties by type."""
    return distribution.orderBy(F.desc("cnt"), F.asc("event_type"))


def type_distribution(events: DataFrame) -> DataFrame:
    """``(event_type, cnt)``, most frequent first, ties by type."""
    return in_report_order(events.groupBy("event_type").agg(F.count(F.lit(1)).alias("cnt")))


def type_spellings(raw_events: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw type, its staged spelling and its row count."""
    return (
        raw_events.where(F.col("event_type").isNotNull())
        .groupBy(F.col("event_type").alias("raw_type"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("raw_type", normalize_event_type("raw_type").alias("staged_type"), "cnt")
    )


def offered_counts(feeds: Sequence[tuple[str, DataFrame]], batch_col: str = "export_no") -> DataFrame:
    """``(table_name, export_no, offered)`` per batch, plus a total row with NULL batch.

    Every offered row counts, including rows a load later ignores.
    """
    parts = []
    for name, df in feeds:
        parts.append(
            df.rollup(batch_col)
            .agg(F.count(F.lit(1)).alias("offered"))
            .select(F.lit(name).alias("table_name"), F.col(batch_col), "offered")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class StagingReport:
    """The four staging reports; each attribute is a lazy DataFrame."""

    def __init__(self, stg_users: DataFrame, stg_events: DataFrame):
        self.row_counts = row_counts_long([("stg.users", stg_users), ("stg.events", stg_events)])
        self.null_counts = null_counts(stg_events)
        self.orphans = orphan_count(stg_events, stg_users, "orphan_events")
        self.distribution = type_distribution(stg_events)

    def frames(self) -> dict[str, DataFrame]:
        return {
            "row_counts": self.row_counts,
            "null_counts": self.null_counts,
            "orphans": self.orphans,
            "distribution": self.distribution,
        }


class MartReport:
    """The three mart reports; each attribute is a lazy DataFrame."""

    def __init__(self, dim_users: DataFrame, fact_events: DataFrame):
        self.row_counts = row_counts_wide([("dds_users", dim_users), ("dds_events", fact_events)])
        self.orphans = orphan_count(fact_events, dim_users, "orphan_events_dds")
        self.distribution = type_distribution(fact_events)

    def frames(self) -> dict[str, DataFrame]:
        return {"row_counts": self.row_counts, "orphans": self.orphans, "distribution": self.distribution}

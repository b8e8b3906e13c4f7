"""Point lookups on staged events and facts, in time order.

Each filter is a plain predicate, so Spark pushes it into the Parquet scan
(row groups whose statistics exclude it are skipped); on a table laid out by
``clickwell.operators.layout`` the date filter also prunes whole partitions.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.functions.columns import ntz_literal


@dataclass(frozen=True)
class ScanFigures:
    """What a query read from its Parquet files: folders of dates or other partition values, files, and rows."""

    partitions: int
    files: int
    rows: int


def scan_figures(df: DataFrame) -> ScanFigures:
    """Run a filter on stored rows, without a shuffle, and report what it had to read.

    Rows of skipped row groups don't count.
    """
    run = df._jdf.queryExecution()
    run.toRdd().count()
    leaves = run.executedPlan().collectLeaves()
    read = {name: 0 for name in ("numPartitions", "numFiles", "numOutputRows")}
    for i in range(leaves.size()):
        metrics = leaves.apply(i).metrics()
        for name in read:
            if metrics.contains(name):
                read[name] += metrics.apply(name).value()
    return ScanFigures(*read.values())


def _in_time_order(df: DataFrame) -> DataFrame:
    return df.orderBy("event_ts", "event_id")


def events_for_user(events: DataFrame, user_id: int) -> DataFrame:
    """All rows of one user, by time then id."""
    return _in_time_order(events.where(F.col("user_id") == F.lit(user_id)))


def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    """All rows of one exactly matched type, by time then id."""
    return _in_time_order(events.where(F.col("event_type") == F.lit(event_type)))


def events_in_window(events: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= event_ts < end`` (zoneless), by time then id."""
    return _in_time_order(within(events, start, end))


def within(events: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= event_ts < end`` (zoneless), in no order.

    When the frame carries an ``event_date`` column, the matching date range
    is added so that a date-partitioned table is pruned.
    """
    cond = (F.col("event_ts") >= ntz_literal(start)) & (F.col("event_ts") < ntz_literal(end))
    if "event_date" in events.columns:
        first_day = _as_datetime(start).date()
        last_day = (_as_datetime(end) - _dt.timedelta(microseconds=1)).date()
        cond = cond & F.col("event_date").between(F.lit(first_day), F.lit(last_day))
    return events.where(cond)


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))

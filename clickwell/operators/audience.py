"""Distinct active users of any span of days, from one stored summary per day.

A day's summary is a HyperLogLog sketch of its users.  Sketches of several days merge
into one that counts a user once, so a span never reads the facts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the registers: a standard error of 0.4 % in up to 64 KB a day.
SKETCH_SIZE = 16


def daily_users(events: DataFrame) -> DataFrame:
    """``event_date`` and ``users``, the sketch of the users with an event on it."""
    users = events.select(F.col("event_ts").cast("date").alias("event_date"), "user_id")
    return users.where("event_date IS NOT NULL").groupBy("event_date").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def active_users(days: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """For each date from the first to the last, the estimated users of the last ``spans`` days, as ``users_<days>d``."""
    bounds = days.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).where("first IS NOT NULL")
    dates = bounds.select(F.explode(F.sequence("first", "last")).alias("event_date"))
    last = bounds.select("last").scalar()
    # A day counts for its own date and those after it that reach back to it.
    reached = days.select(F.explode(F.sequence("event_date", F.least(F.date_add("event_date", max(spans) - 1), last))).alias("date"), F.col("event_date").alias("day"), "users")
    age = F.datediff("date", "day")
    merged = reached.groupBy("date").agg(*(F.hll_union_agg(F.when(age < n, F.col("users"))).alias(f"users_{n}d") for n in spans))
    counts = [F.coalesce(F.hll_sketch_estimate(f"users_{n}d").cast("double"), F.lit(0.0)).alias(f"users_{n}d") for n in spans]
    return dates.join(merged, dates.event_date == merged.date, "left").select("event_date", *counts)

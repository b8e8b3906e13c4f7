"""User profiles over time, from exports that each overwrite the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwell.functions.columns import empty_to_null, trim_spaces

PROFILE = ("email", "country")


def profile_versions(feed: DataFrame) -> DataFrame:
    """Which profile each user had from when to when: ``user_id``, ``email``, ``country``, ``valid_from``, ``valid_to``.

    A row of ``feed`` takes effect at its ``updated_at``, whenever it arrived; rows without one are left
    out.  Of several rows for one moment, the last by ``export_no`` and ``line_no`` counts.  Rows
    that change nothing go on with the version before.  The last version has no ``valid_to``.
    """
    profile = F.struct(*(empty_to_null(trim_spaces(c)).alias(c) for c in PROFILE))
    # Repeated rows of a moment are folded before the shuffle.
    moments = feed.where("updated_at IS NOT NULL").groupBy("user_id", F.col("updated_at").alias("valid_from")).agg(
        F.max_by(profile, F.struct("export_no", "line_no")).alias("profile")
    )
    in_time = Window.partitionBy("user_id").orderBy("valid_from")
    changed = F.row_number().over(in_time) == 1
    for c in PROFILE:
        changed = changed | ~F.col("profile")[c].eqNullSafe(F.lag(F.col("profile")[c]).over(in_time))
    versions = moments.withColumn("changed", changed).where("changed")
    return versions.select("user_id", "profile.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def with_profile(events: DataFrame, versions: DataFrame) -> DataFrame:
    """``events`` with ``email``, ``country`` and ``valid_from`` of the version that was valid at ``event_ts``, or NULLs.

    Versions don't overlap, so an event meets one at most.  Spark splits the events of a very active user over
    several tasks, each with that user's few versions.
    """
    e, v = events.alias("e"), versions.alias("v")
    valid = (F.col("v.valid_from") <= F.col("e.event_ts")) & (F.col("v.valid_to").isNull() | (F.col("e.event_ts") < F.col("v.valid_to")))
    return e.join(v, (F.col("e.user_id") == F.col("v.user_id")) & valid, "left").select("e.*", *(f"v.{c}" for c in (*PROFILE, "valid_from")))

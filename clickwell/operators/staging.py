"""Staging rules: clean RAW rows into the staged users and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.functions.columns import empty_to_null, normalize_event_type, ntz_literal, trim_spaces

EVENT_REQUIRED = ("event_id", "user_id", "event_type", "event_ts")


def lineage_columns(source: str, load_ts) -> dict:
    """The ``source`` label and zoneless ``load_ts`` stamped on a run's rows."""
    return {"source": F.lit(source), "load_ts": ntz_literal(load_ts)}


def add_lineage(df: DataFrame, source: str, load_ts) -> DataFrame:
    """Stamp each row with a source label and the run's load time."""
    return df.withColumns(lineage_columns(source, load_ts))


def clean_profile_text(c):
    """Profile text as staged: ASCII spaces trimmed, then empty becomes NULL."""
    return empty_to_null(trim_spaces(c))


def staged_users(raw_users: DataFrame) -> DataFrame:
    """RAW users with trimmed email and country; case kept, no row dropped."""
    return raw_users.select(
        "user_id",
        clean_profile_text("email").alias("email"),
        clean_profile_text("country").alias("country"),
        "created_at",
        "updated_at",
    )


def stage_users(raw_users: DataFrame, source: str, load_ts) -> DataFrame:
    """Staged users stamped with ``source`` and ``load_ts``."""
    return add_lineage(staged_users(raw_users), source, load_ts)


def drop_incomplete(df: DataFrame, columns: Sequence[str] = EVENT_REQUIRED) -> DataFrame:
    """Keep rows where every listed column is non-NULL; drop the rest silently."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def staged_events(raw_events: DataFrame) -> DataFrame:
    """Complete RAW events with their type trimmed and lower-cased.

    The NULL test sees the type before trimming, so an all-space type
    survives as the empty string.
    """
    return drop_incomplete(raw_events).select(
        "event_id",
        "user_id",
        normalize_event_type("event_type").alias("event_type"),
        "event_ts",
    )


def stage_events(raw_events: DataFrame, source: str, load_ts) -> DataFrame:
    """Staged events stamped with ``source`` and ``load_ts``."""
    return add_lineage(staged_events(raw_events), source, load_ts)

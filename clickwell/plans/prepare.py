"""Prepare step: split a clickstream into an events export and a users export.

Events are numbered 1..N in file order (files by path, rows by position) and
renamed; users are derived as one row per visitor with the first and last
event time.  The numbering needs no global sort: see
``clickwell.operators.numbering``.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.columns import from_epoch_millis
from clickwell.operators.numbering import number_by, number_in_file_order
from clickwell.sources.csv import export_csv


def prepared_events(clicks: DataFrame, start=1) -> DataFrame:
    """``(event_id, user_id, event_type, event_ts)`` for every clickstream row.

    ``clicks`` must carry file positions (see ``clickwell.sources``).  Repeated
    rows stay separate; the type is kept as given; the time is read as
    zoneless epoch milliseconds.  ``start`` may be a number or a Column
    (for example one above the largest stored id).
    """
    numbered = number_in_file_order(clicks, "event_id", start)
    return numbered.select(
        "event_id",
        F.col("visitorid").alias("user_id"),
        F.col("event").alias("event_type"),
        from_epoch_millis("timestamp").alias("event_ts"),
    )


def derived_users(clicks: DataFrame) -> DataFrame:
    """One row per non-NULL visitor: first and last event time, empty profile.

    Every row counts whatever its event text; NULL times are ignored.  The
    min/max aggregate is combined on the map side, so a visitor with a large
    share of all clicks costs no more than any other.
    """
    ts = from_epoch_millis("timestamp")
    return (
        clicks.where(F.col("visitorid").isNotNull())
        .groupBy(F.col("visitorid").alias("user_id"))
        .agg(F.min(ts).alias("created_at"), F.max(ts).alias("updated_at"))
        .select(
            "user_id",
            F.lit(None).cast("string").alias("email"),
            F.lit(None).cast("string").alias("country"),
            "created_at",
            "updated_at",
        )
    )


def clicks_by_visitor_time(clicks: DataFrame) -> DataFrame:
    """``(event_id, visitorid, timestamp)`` numbered by visitor, time (NULL last), file position."""
    order = [
        F.asc("visitorid"),
        F.asc_nulls_last("timestamp"),
        F.asc("_src_file"),
        F.asc("_src_split"),
        F.asc("_src_seq"),
    ]
    numbered = number_by(clicks.select("visitorid", "timestamp", "_src_file", "_src_split", "_src_seq"), order)
    return numbered.select("event_id", "visitorid", "timestamp")


@dataclass(frozen=True)
class Exports:
    """Where the prepare step put its exports, and the rows written to each."""

    users: str
    events: str
    user_rows: int
    event_rows: int


EXPORTS_SCHEMA = "users string, events string, user_rows long, event_rows long, run_name string, made_at timestamp"


def prepare_exports(clicks: DataFrame, out_dir: str, start=1, run_name: str | None = None) -> Exports:
    """Write the users export (ascending user_id) and the events export.

    ``out_dir`` may hold earlier exports.  Each call writes to new folders below it, and
    once both are complete they become the current exports, in place of the earlier ones
    (see :func:`current_exports`).  Nothing is deleted.
    """
    return write_exports(derived_users(clicks).orderBy("user_id"), prepared_events(clicks, start), out_dir, run_name)


def write_exports(users: DataFrame, events: DataFrame, out_dir: str, run_name: str | None = None) -> Exports:
    """Write both exports and make them the current ones of ``out_dir``."""
    spark, folder = users.sparkSession, f"{out_dir}/export-{uuid.uuid4().hex}"
    seen = {name: Observation() for name in ("users", "events")}
    count = F.count(F.lit(1)).alias("rows")
    paths = [export_csv(df.observe(seen[name], count), f"{folder}/{name}") for name, df in (("users", users), ("events", events))]
    made = Exports(*paths, seen["users"].get["rows"], seen["events"].get["rows"])
    values = [*asdict(made).values(), run_name, datetime.now(timezone.utc)]
    row = spark.createDataFrame([tuple(values)], EXPORTS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{out_dir}/_exports")
    return made


def current_exports(spark: SparkSession, out_dir: str, run_name: str | None = None) -> Exports | None:
    """The latest complete exports in ``out_dir``, or the latest that ``run_name`` made; None without any."""
    try:
        made = spark.read.schema(EXPORTS_SCHEMA).parquet(f"{out_dir}/_exports")
        if run_name is not None:
            made = made.where(F.col("run_name") == run_name)
        latest = made.orderBy(F.desc("made_at")).drop("run_name", "made_at").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return Exports(*latest) if latest else None

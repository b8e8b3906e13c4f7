"""Jobs and reports run over a folder of Parquet tables.

The folder holds one Parquet table per input, named ``<table>.parquet``:
``clickstream``, ``user_feed``, ``event_feed`` (the exports offered to the
RAW load, with ``export_no`` and ``line_no``), and the stored layers
``raw_users``, ``raw_events``, ``dim_users`` and ``fact_events``.

Reports and reductions are returned as lazy DataFrames.  Jobs that change
the warehouse adopt the stored tables into a fresh warehouse under the
session's checkpoint folder (no copy), run there and return the resulting
table.  Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell import schemas
from clickwell.errors import ConstraintViolation, LoadStopped
from clickwell.operators import lookups, quality
from clickwell.operators import staging as staging_rules
from clickwell.operators.constraints import duplicate_keys, null_report
from clickwell.operators import accounts, activity, audience, history, items, journeys, propensity
from clickwell.operators.graph import stored
from clickwell.operators.keyed import first_per_key, ignored_rows, insert_missing, last_per_key, unseen, upsert
from clickwell.operators.layout import with_event_date, write_clustered
from clickwell.operators.staging import add_lineage, drop_incomplete, stage_events, staged_events
from clickwell.plans import drills, mart_load, raw_load, staging_load
from clickwell.plans.checks import run_mart_checks, run_staging_checks
from clickwell.plans.prepare import clicks_by_visitor_time, derived_users, prepare_exports, prepared_events
from clickwell.plans.raw_load import batches_by_column, load_event_batches, load_raw_exports, load_user_batches
from clickwell.plans.runs import run_from_clickstream, run_incremental
from clickwell.plans.staging_load import checked_write, write_staged_with_defaults
from clickwell.plans.warehouse import Warehouse, rows_frame
from clickwell.session import new_work_dir
from clickwell.sources.csv import export_csv, read_events_export, read_users_export
from clickwell.sources.parquet import read_clickstream_parquet
from clickwell.streaming.visits import follow_visits, visits

# Run parameters used by the jobs below: the source label, the load time of
# a run (and of its replay), the busiest visitor, a week and an event type.
SOURCE = "test"
LOAD_TS = "2026-08-01 00:00:00"
REPLAY_LOAD_TS = "2026-08-02 00:00:00"
HEAVY_USER = 99000017
WEEK_START = "2026-04-06 00:00:00"
WEEK_END = "2026-04-13 00:00:00"
LOOKUP_TYPE = "transaction"
#: Visitors are scored as they stood then, for the days that follow.
SCORED_AT, SCORED_DAYS = datetime(2026, 6, 15, tzinfo=timezone.utc), 30
FEED_ORDER = ("export_no", "line_no")

STORED = {
    "raw.users": "raw_users",
    "raw.events": "raw_events",
    "dds.dim_users": "dim_users",
    "dds.fact_events": "fact_events",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_clickstream_parquet(spark, f"{tables_dir}/clickstream.parquet")


def seeded_warehouse(spark: SparkSession, tables_dir: str, tables=tuple(STORED)) -> Warehouse:
    """A new warehouse whose stored layers are the folder's tables (adopted, not copied)."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    if tables:
        wh.adopt({t: f"{tables_dir}/{STORED[t]}.parquet" for t in tables})
    return wh


def _staged(spark, tables_dir):
    su = staging_rules.stage_users(table(spark, tables_dir, "raw_users"), SOURCE, LOAD_TS)
    se = stage_events(table(spark, tables_dir, "raw_events"), SOURCE, LOAD_TS)
    return su, se


# -- staging and mart reports ------------------------------------------------

def stg_row_counts(spark, tables_dir):
    """Rows of each staged table, built from RAW: (table_name, cnt)."""
    su, se = _staged(spark, tables_dir)
    return quality.row_counts_long([("stg.users", su), ("stg.events", se)])


def stg_null_counts(spark, tables_dir):
    """NULLs in the required staged event columns (0, or NULL when empty)."""
    return quality.null_counts(_staged(spark, tables_dir)[1])


def raw_null_counts(spark, tables_dir):
    """NULL users, types and times among stored RAW events."""
    return quality.null_counts(table(spark, tables_dir, "raw_events"))


def stg_orphan_events(spark, tables_dir):
    """Staged events whose user has no staged user row."""
    su, se = _staged(spark, tables_dir)
    return quality.orphan_count(se, su, "orphan_events")


def dds_orphan_events(spark, tables_dir):
    """Stored facts whose user is missing from the stored dimension."""
    return quality.orphan_count(table(spark, tables_dir, "fact_events"),
                                table(spark, tables_dir, "dim_users"), "orphan_events_dds")


def stg_orphan_users(spark, tables_dir):
    """Users named by staged events but missing from staged users, with their event counts."""
    su, se = _staged(spark, tables_dir)
    return quality.orphan_users(se, su, "orphan_events")


def dds_orphan_users(spark, tables_dir):
    """Users named by stored facts but missing from the stored dimension, with their fact counts."""
    return quality.orphan_users(table(spark, tables_dir, "fact_events"),
                                table(spark, tables_dir, "dim_users"), "orphan_events_dds")


def mart_row_counts(spark, tables_dir):
    """Sizes of the stored dimension and fact table in one row."""
    return quality.row_counts_wide([("dds_users", table(spark, tables_dir, "dim_users")),
                                    ("dds_events", table(spark, tables_dir, "fact_events"))])


def dds_event_type_distribution(spark, tables_dir):
    """Stored facts per event type, most frequent first."""
    return quality.type_distribution(table(spark, tables_dir, "fact_events"))


def staging_checks(spark, tables_dir):
    """Rebuild staging from RAW, store all four staging reports, return the type distribution.

    The row counts, NULL counts and orphan count are stored next to it as
    ``dq.stg_row_counts``, ``dq.stg_null_counts`` and ``dq.stg_orphans``.
    """
    wh = seeded_warehouse(spark, tables_dir, ("raw.users", "raw.events"))
    staging_load.load_staging(wh, SOURCE, LOAD_TS, "checks")
    run_staging_checks(wh, "checks")
    return quality.in_report_order(wh.table("dq.stg_distribution"))


def mart_checks(spark, tables_dir):
    """Merge staging into the stored marts, store the three mart reports, return the distribution.

    The one-row mart sizes and the orphan count are stored next to it as
    ``dq.dds_row_counts`` and ``dq.dds_orphans``.
    """
    wh = _marts_loaded(spark, tables_dir)
    run_mart_checks(wh, "checks")
    return quality.in_report_order(wh.table("dq.dds_distribution"))


def staging_checks_all_reports(spark, tables_dir):
    """All stored staging reports in one row, to be read next to the type distribution."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.users", "raw.events"))
    staging_load.load_staging(wh, SOURCE, LOAD_TS, "checks")
    run_staging_checks(wh, "checks")
    counts, nulls = wh.table("dq.stg_row_counts"), wh.table("dq.stg_null_counts")
    return spark.range(1).select(
        counts.where("table_name = 'stg.users'").select("cnt").scalar().alias("stg_users"),
        counts.where("table_name = 'stg.events'").select("cnt").scalar().alias("stg_events"),
        *[nulls.select(c).scalar().alias(c) for c in ("null_user_id", "null_event_type", "null_event_ts")],
        wh.table("dq.stg_orphans").scalar().alias("orphan_events"),
        wh.table("dq.stg_distribution").agg(F.count(F.lit(1))).scalar().alias("type_rows"),
    )


def mart_checks_all_reports(spark, tables_dir):
    """All stored mart reports in one row, to be read next to the type distribution."""
    wh = _marts_loaded(spark, tables_dir)
    run_mart_checks(wh, "checks")
    counts = wh.table("dq.dds_row_counts")
    return spark.range(1).select(
        *[counts.select(c).scalar().alias(c) for c in ("dds_users", "dds_events")],
        wh.table("dq.dds_orphans").scalar().alias("orphan_events_dds"),
        wh.table("dq.dds_distribution").agg(F.count(F.lit(1))).scalar().alias("type_rows"),
    )


def checks_on_empty_layers(spark, tables_dir):
    """Every staging and mart report over empty tables, combined in one row."""
    dim = table(spark, tables_dir, "dim_users").where(F.lit(False))
    facts = table(spark, tables_dir, "fact_events").where(F.lit(False))
    stg_users, stg_events = dim, facts
    stg = quality.StagingReport(stg_users, stg_events)
    dds = quality.MartReport(dim, facts)
    stg_counts = {n: df.agg(F.count(F.lit(1))).scalar() for n, df in
                  (("stg_users", stg_users), ("stg_events", stg_events))}
    type_rows = (stg.distribution.agg(F.count(F.lit(1))).scalar()
                 + dds.distribution.agg(F.count(F.lit(1))).scalar())
    return spark.range(1).select(
        stg_counts["stg_users"].alias("stg_users"),
        stg_counts["stg_events"].alias("stg_events"),
        *[stg.null_counts.select(c).scalar().alias(c)
          for c in ("null_user_id", "null_event_type", "null_event_ts")],
        stg.orphans.scalar().alias("orphan_events"),
        dds.row_counts.select("dds_users").scalar().alias("dds_users"),
        dds.row_counts.select("dds_events").scalar().alias("dds_events"),
        dds.orphans.scalar().alias("orphan_events_dds"),
        type_rows.cast("bigint").alias("type_rows"),
    )


def event_type_spellings(spark, tables_dir):
    """Each raw type spelling, its staged form and its row count."""
    return quality.type_spellings(table(spark, tables_dir, "raw_events"))


def load_metrics(spark, tables_dir):
    """Rows each export offered to a RAW load of the feeds, per export and in total.

    The counts are the ones the load reports batch by batch while it runs;
    ``clickwell.operators.quality.offered_counts`` gives the same figures
    from the feeds without loading them.
    """
    wh = seeded_warehouse(spark, tables_dir, ("raw.users", "raw.events"))
    users, events = _feeds(spark, tables_dir)
    metrics = raw_load.load_raw(wh, users, events, "load_metrics")
    rows = [(t, None if b is None else int(b), n) for t, b, n in metrics.rows()]
    return rows_frame(spark, rows, T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("export_no", T.IntegerType()),
        T.StructField("offered", T.LongType()),
    ]))


# -- write validation ----------------------------------------------------------

def _refused_write(spark, tables_dir, table_name, df, required, key, faults: DataFrame) -> DataFrame:
    """Offer ``df`` as the new content of a filled table; returns ``faults``.

    The write must be refused if there is any fault, and then leaves the table as it was.
    """
    wh = seeded_warehouse(spark, tables_dir, ("raw.users", "raw.events"))
    if table_name.startswith("stg."):
        staging_load.load_staging(wh, SOURCE, LOAD_TS, "filled")
    before = wh.locations(table_name)
    try:
        wh.publish([checked_write(wh, table_name, df, required, key)], "validate", table_name)
    except ConstraintViolation:
        if wh.locations(table_name) != before:
            raise RuntimeError(f"a refused write changed {table_name}") from None
        return faults
    if not faults.isEmpty():
        raise RuntimeError(f"a faulty write to {table_name} was accepted")
    return faults


def reject_null_required(spark, tables_dir):
    """NULLs per required staged-event column in the event feed, offered to filled staging and refused."""
    offered = add_lineage(table(spark, tables_dir, "event_feed").select(*schemas.RAW_EVENTS.names),
                          SOURCE, LOAD_TS)
    report = null_report(offered, schemas.STG_EVENTS_REQUIRED)
    repeated = duplicate_keys(offered, "event_id").select("event_id")
    faults = offered.where(" OR ".join(f"{c} IS NULL" for c in schemas.STG_EVENTS_REQUIRED)).select("event_id").union(repeated)
    _refused_write(spark, tables_dir, "stg.events", offered, schemas.STG_EVENTS_REQUIRED, "event_id", faults)
    return report


def duplicate_event_ids(spark, tables_dir):
    """event_ids offered more than once by the event feed, with their row counts; the write to
    filled RAW events is refused."""
    feed = table(spark, tables_dir, "event_feed")
    return _refused_write(spark, tables_dir, "raw.events", feed, ["event_id"], "event_id", duplicate_keys(feed, "event_id"))


def duplicate_user_ids(spark, tables_dir):
    """user_ids offered more than once by the user feed, with their row counts; the write to
    filled RAW users is refused."""
    feed = table(spark, tables_dir, "user_feed")
    return _refused_write(spark, tables_dir, "raw.users", feed, ["user_id"], "user_id", duplicate_keys(feed, "user_id"))


def drop_incomplete_events(spark, tables_dir):
    """RAW events with id, user, type and time all present, unchanged."""
    return drop_incomplete(table(spark, tables_dir, "raw_events"))


# -- prepare and numbering -----------------------------------------------------

def prepare_clickstream(spark, tables_dir):
    """The clickstream numbered 1..N in file order and renamed to events.

    Runs the prepare step, which writes the users and events exports to a new
    folder; the events are returned as prepared, before the CSV hand-off turns
    missing-value tokens into NULL.
    """
    source = clicks(spark, tables_dir)
    prepare_exports(source, new_work_dir(spark, "exports"))
    return prepared_events(source)


def derive_users(spark, tables_dir):
    """One user per visitor with first and last event time, as written to the users export."""
    path = export_csv(derived_users(clicks(spark, tables_dir)).orderBy("user_id"),
                      f"{new_work_dir(spark, 'exports')}/users")
    return read_users_export(spark, path).orderBy("user_id")


def number_clicks_by_visitor_time(spark, tables_dir):
    """Clickstream rows numbered by visitor, time (NULL last) and file position."""
    return clicks_by_visitor_time(clicks(spark, tables_dir))


def number_clicks_from_stored_max(spark, tables_dir):
    """The clickstream numbered above the largest stored RAW event id."""
    stored_max = table(spark, tables_dir, "raw_events").agg(F.max("event_id")).scalar()
    start = F.coalesce(stored_max, F.lit(0)) + F.lit(1)
    return prepared_events(clicks(spark, tables_dir), start)


# -- keyed reductions ------------------------------------------------------------

def latest_user_rows(spark, tables_dir):
    """The last offered user_feed row of each user_id."""
    return last_per_key(table(spark, tables_dir, "user_feed"), "user_id", FEED_ORDER)


def first_event_rows(spark, tables_dir):
    """The first offered event_feed row of each event_id."""
    return first_per_key(table(spark, tables_dir, "event_feed"), "event_id", FEED_ORDER)


def new_raw_events(spark, tables_dir):
    """The event rows a RAW load inserts: first feed row of each id not stored."""
    firsts = first_per_key(table(spark, tables_dir, "event_feed"), "event_id", FEED_ORDER)
    return unseen(firsts, table(spark, tables_dir, "raw_events"), "event_id")


def ignored_event_rows(spark, tables_dir):
    """Feed rows a RAW load ignores, why, and whether they differ from the row kept."""
    return ignored_rows(table(spark, tables_dir, "event_feed"), table(spark, tables_dir, "raw_events"), FEED_ORDER)


def new_facts(spark, tables_dir):
    """Staged events whose event_id is not yet a stored fact."""
    se = _staged(spark, tables_dir)[1]
    return unseen(se, table(spark, tables_dir, "fact_events"), "event_id")


def stage_users(spark, tables_dir):
    """Staged users after a staging run: trimmed profile text, blanks as NULL, every row kept."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.users", "raw.events"))
    staging_load.load_staging(wh, SOURCE, LOAD_TS, "stage_users")
    return wh.table("stg.users")


# -- lookups ---------------------------------------------------------------------

def fact_events_for_user(spark, tables_dir, user_id: int = HEAVY_USER):
    """All facts of one user (default: the busiest visitor) in time order."""
    return lookups.events_for_user(table(spark, tables_dir, "fact_events"), user_id)


def fact_events_in_window(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Facts of one week in time order."""
    return lookups.events_in_window(table(spark, tables_dir, "fact_events"), start, end)


def fact_events_of_type(spark, tables_dir, event_type: str = LOOKUP_TYPE):
    """Facts of one event type in time order."""
    return lookups.events_of_type(table(spark, tables_dir, "fact_events"), event_type)


def stg_events_for_user(spark, tables_dir, user_id: int = HEAVY_USER):
    """Staged events of one user in time order."""
    return lookups.events_for_user(_staged(spark, tables_dir)[1], user_id)


def stg_events_in_window(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Staged events of one week in time order."""
    return lookups.events_in_window(_staged(spark, tables_dir)[1], start, end)


def fact_events_clustered_lookups(spark, tables_dir):
    """The user, week and type lookups on facts stored by date; an error if the week reads more than its seven dates."""
    wh = seeded_warehouse(spark, tables_dir, ("dds.fact_events",))
    wh.compact("dds.fact_events")
    facts = wh.table("dds.fact_events", with_date=True)
    read = lookups.scan_figures(lookups.within(facts, WEEK_START, WEEK_END))
    if read.partitions > 7:
        raise RuntimeError(f"the lookup of a week read {read.partitions} dates")
    found = {
        "user": lookups.events_for_user(facts, HEAVY_USER),
        "week": lookups.events_in_window(facts, WEEK_START, WEEK_END),
        "type": lookups.events_of_type(facts, LOOKUP_TYPE),
    }
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("lookup"), *schemas.FACT_EVENTS.names) for name, df in found.items()])


# -- jobs that write ---------------------------------------------------------------

def cluster_fact_events(spark, tables_dir):
    """Facts laid out by event date, sorted by user and time; read back with event_date."""
    path = f"{new_work_dir(spark, 'clustered')}/fact_events"
    write_clustered(with_event_date(table(spark, tables_dir, "fact_events")), path)
    schema = T.StructType(schemas.FACT_EVENTS.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def csv_round_trip_users(spark, tables_dir):
    """Stored RAW users exported to headed CSV and read back as the RAW loader does."""
    path = export_csv(table(spark, tables_dir, "raw_users").select(*schemas.RAW_USERS.names),
                      f"{new_work_dir(spark, 'export')}/users")
    return read_users_export(spark, path)


def csv_round_trip_events(spark, tables_dir):
    """The event feed exported to headed CSV and read back as the RAW loader does."""
    path = export_csv(table(spark, tables_dir, "event_feed"), f"{new_work_dir(spark, 'export')}/events")
    return read_events_export(spark, path)


def _feeds(spark, tables_dir):
    return table(spark, tables_dir, "user_feed"), table(spark, tables_dir, "event_feed")


def load_raw(spark, tables_dir):
    """RAW events after loading the user and event feeds into the stored RAW layer."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.users", "raw.events"))
    users, events = _feeds(spark, tables_dir)
    raw_load.load_raw(wh, users, events, "load_raw")
    return wh.table("raw.events")


def load_raw_users(spark, tables_dir):
    """RAW users after upserting the user feed, batch by batch."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.users",))
    users = table(spark, tables_dir, "user_feed")
    batches = batches_by_column(users, "export_no", required=["user_id"], what="user feed")
    load_user_batches(wh, batches, "load_raw_users", FEED_ORDER)
    return wh.table("raw.users")


def load_staging(spark, tables_dir):
    """Staged events after rebuilding staging from the stored RAW layer."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.users", "raw.events"))
    staging_load.load_staging(wh, SOURCE, LOAD_TS, "load_staging")
    return wh.table("stg.events")


def _marts_loaded(spark, tables_dir) -> Warehouse:
    wh = seeded_warehouse(spark, tables_dir)
    staging_load.load_staging(wh, SOURCE, LOAD_TS, "marts")
    mart_load.load_marts(wh, "marts")
    return wh


def load_marts(spark, tables_dir):
    """Facts after merging staging (built from RAW) into the stored marts."""
    return _marts_loaded(spark, tables_dir).table("dds.fact_events")


def load_dimension(spark, tables_dir):
    """The user dimension after merging staged users into the stored dimension."""
    return _marts_loaded(spark, tables_dir).table("dds.dim_users")


def apply_staging_defaults(spark, tables_dir):
    """Staged RAW events written without source and load time, filled by defaults."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.events",))
    events = staged_events(wh.table("raw.events"))
    write_staged_with_defaults(wh, "stg.events", events, "defaults")
    return wh.table("stg.events")


def apply_user_staging_defaults(spark, tables_dir):
    """Staged RAW users written without source and load time, filled by defaults."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.users",))
    write_staged_with_defaults(wh, "stg.users", staging_rules.staged_users(wh.table("raw.users")), "defaults")
    return wh.table("stg.users")


def incremental_staging(spark, tables_dir):
    """Staged events after the feeds reach RAW, with only the added events staged anew."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.users", "raw.events"))
    staging_load.load_staging(wh, SOURCE, LOAD_TS, "stored")
    raw_load.load_raw(wh, *_feeds(spark, tables_dir), "feeds")
    staging_load.stage_added_events(wh, SOURCE, REPLAY_LOAD_TS, "added")
    return wh.table("stg.events")


def _from_clickstream(spark, tables_dir) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    run_from_clickstream(wh, clicks(spark, tables_dir), new_work_dir(spark, "exports"),
                         SOURCE, LOAD_TS, "clickstream")
    return wh


def clickstream_to_facts(spark, tables_dir):
    """Facts of a whole warehouse run from the clickstream into empty layers."""
    return _from_clickstream(spark, tables_dir).table("dds.fact_events")


def clickstream_to_dimension(spark, tables_dir):
    """The dimension of a whole warehouse run from the clickstream into empty layers."""
    return _from_clickstream(spark, tables_dir).table("dds.dim_users")


def clickstream_into_stored_raw(spark, tables_dir):
    """RAW events after loading the prepared clickstream (ids from 1) into stored RAW."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.users", "raw.events"))
    made = prepare_exports(clicks(spark, tables_dir), new_work_dir(spark, "exports"))
    load_raw_exports(wh, [made.users], [made.events], "clickstream")
    return wh.table("raw.events")


def _incremental(spark, tables_dir) -> Warehouse:
    wh = seeded_warehouse(spark, tables_dir)
    users, events = _feeds(spark, tables_dir)
    run_incremental(wh, users, events, SOURCE, LOAD_TS, "incremental")
    return wh


def incremental_warehouse_load(spark, tables_dir):
    """Facts after loading the feeds through RAW, staging and marts."""
    return _incremental(spark, tables_dir).table("dds.fact_events")


def incremental_dimension_load(spark, tables_dir):
    """The dimension after loading the feeds through RAW, staging and marts."""
    return _incremental(spark, tables_dir).table("dds.dim_users")


def nightly_loads(spark, tables_dir):
    """Facts after one warehouse run per export, a day apart, by two writers in turn."""
    wh = seeded_warehouse(spark, tables_dir)
    writers = [wh, Warehouse(spark, wh.root)]
    users, events = _feeds(spark, tables_dir)
    exports = users.select("export_no").union(events.select("export_no")).distinct().orderBy("export_no").collect()
    for night, (export,) in enumerate(exports):
        offered = [df.where(F.col("export_no") == export) for df in (users, events)]
        load_ts = datetime.fromisoformat(LOAD_TS) + timedelta(days=night)
        run_incremental(writers[night % 2], *offered, SOURCE, load_ts, f"export-{export}")
    return wh.table("dds.fact_events")


def add_clickstream_to_warehouse(spark, tables_dir):
    """Facts after a new clickstream, numbered above every stored event, went through all layers."""
    wh = seeded_warehouse(spark, tables_dir)
    stored = wh.table("raw.events").select("event_id").union(wh.table("dds.fact_events").select("event_id"))
    start = (stored.agg(F.max("event_id")).first()[0] or 0) + 1
    run_from_clickstream(wh, clicks(spark, tables_dir), new_work_dir(spark, "exports"), SOURCE, LOAD_TS,
                         "new-clickstream", start=start)
    return wh.table("dds.fact_events")


def rerun_full_load(spark, tables_dir):
    """Facts after running the incremental load twice with the same feeds."""
    wh = _incremental(spark, tables_dir)
    users, events = _feeds(spark, tables_dir)
    run_incremental(wh, users, events, SOURCE, REPLAY_LOAD_TS, "incremental-replay")
    return wh.table("dds.fact_events")


def resume_raw_load_after_stop(spark, tables_dir):
    """RAW events after an event load stopped after batch 2 and inside batch 3, then resumed."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.events",))
    batches = batches_by_column(table(spark, tables_dir, "event_feed"), "export_no", key="event_id",
                                required=["event_id", "user_id"], what="event feed")
    drills.run_until_done(
        lambda stop: load_event_batches(wh, batches, "resume-events", FEED_ORDER, stop),
        ["events:2:committed", "events:3:written"])
    return wh.table("raw.events")


def resume_user_load_after_stop(spark, tables_dir):
    """RAW users after a user load stopped after batch 1 and inside batch 2, then resumed."""
    wh = seeded_warehouse(spark, tables_dir, ("raw.users",))
    batches = batches_by_column(table(spark, tables_dir, "user_feed"), "export_no", required=["user_id"],
                                what="user feed")
    drills.run_until_done(
        lambda stop: load_user_batches(wh, batches, "resume-users", FEED_ORDER, stop),
        ["users:1:committed", "users:2:written"])
    return wh.table("raw.users")


def publish_marts_atomically(spark, tables_dir):
    """The facts a reader sees when a mart load stops between its writes and its publication."""
    wh = seeded_warehouse(spark, tables_dir)
    staging_load.load_staging(wh, SOURCE, LOAD_TS, "atomic")
    try:
        mart_load.load_marts(wh, "atomic", drills.stops_at(["marts:written"]))
    except LoadStopped:
        pass
    return wh.table("dds.fact_events")


# -- activity ------------------------------------------------------------------------

def daily_activity(spark, tables_dir):
    """Events, active users and new users per day, from the stored facts."""
    return activity.daily_activity(table(spark, tables_dir, "fact_events"))


def user_sessions(spark, tables_dir):
    """The visits of every user, from the stored facts."""
    return activity.user_sessions(table(spark, tables_dir, "fact_events"))


def weekly_retention(spark, tables_dir):
    """How many users come back in the weeks after their first, from the stored facts."""
    return activity.weekly_retention(table(spark, tables_dir, "fact_events"))


def purchase_funnel_by_country(spark, tables_dir):
    """Users who view, add to the cart and buy, by the country of the stored dimension."""
    return activity.purchase_funnel(table(spark, tables_dir, "fact_events"), table(spark, tables_dir, "dim_users"))


def reconcile_facts(spark, tables_dir):
    """Events on which staging, built from the stored RAW events, and the stored facts disagree."""
    return activity.reconcile(staged_events(table(spark, tables_dir, "raw_events")), table(spark, tables_dir, "fact_events"))


def user_history(spark, tables_dir):
    """Which email and country each user had from when to when, from the user exports."""
    return history.profile_versions(table(spark, tables_dir, "user_feed"))


def facts_with_profile(spark, tables_dir):
    """Stored facts with the profile that their user had at that time."""
    facts = table(spark, tables_dir, "fact_events").select("event_id", "user_id", "event_type", "event_ts")
    return history.with_profile(facts, user_history(spark, tables_dir))


def find_crawlers(spark, tables_dir):
    """Each visitor's busiest 24 hours in the clickstream, and who is too busy for a person."""
    return journeys.busiest_days(journeys.journey_clicks(table(spark, tables_dir, "clickstream")))


def purchase_propensity(spark, tables_dir):
    """How likely each visitor is to buy in the next 30 days, learned from the days before.

    The quality on those 30 days is logged; it doesn't affect the scores.
    """
    clicks = journeys.journey_clicks(table(spark, tables_dir, "clickstream"))
    cutoff = int(SCORED_AT.timestamp() * 1000)
    scores = stored(propensity.purchase_propensity(clicks, cutoff, SCORED_DAYS), "propensity")
    quality_row = propensity.propensity_quality(scores, propensity.buyers(clicks, cutoff, SCORED_DAYS)).first()
    logging.getLogger(__name__).info("purchase propensity: %s", quality_row.asDict())
    return scores


def active_users_in_spans(spark, tables_dir):
    """Estimated active users of the last 7 and 30 days for each date, from stored daily summaries of the facts."""
    path = new_work_dir(spark, "daily-users")
    audience.daily_users(table(spark, tables_dir, "fact_events")).write.parquet(path)
    return audience.active_users(spark.read.parquet(path))


def link_user_accounts(spark, tables_dir):
    """The person behind each account, by all emails that the exports and RAW ever gave it."""
    feed, stored_users = (table(spark, tables_dir, name).select("user_id", "email") for name in ("user_feed", "raw_users"))
    return accounts.linked_accounts(feed.union(stored_users))


def item_importance(spark, tables_dir):
    """Items ranked by how visitors of the clickstream move between them."""
    clickstream = table(spark, tables_dir, "clickstream")
    return items.item_importance(journeys.journey_clicks(clickstream), clickstream.select("itemid"))


def live_visits(spark, tables_dir):
    """Every visit in the clickstream, read as a stream."""
    # The stream gets a pattern, since its path could not name a single file otherwise.
    stream = spark.readStream.schema(table(spark, tables_dir, "clickstream").schema).parquet(f"{tables_dir}/{{clickstream}}.parquet")
    actions = new_work_dir(spark, "visits")
    follow_visits(stream, actions, new_work_dir(spark, "visits-progress"))
    return visits(spark, actions)

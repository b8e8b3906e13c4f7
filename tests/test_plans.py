"""Physical plans keep the properties that matter on a large cluster."""

import contextlib
import io

from pyspark.sql import functions as F

from clickwell.operators import quality
from clickwell.operators.keyed import first_per_key, ignored_rows, last_per_key
from clickwell.plans import table_jobs
from clickwell.plans.prepare import derived_users
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_keyed_reductions_combine_on_the_map_side(spark):
    feed = table_jobs.table(spark, data_dir("sf0.01"), "event_feed")
    for df in (first_per_key(feed, "event_id", ["export_no", "line_no"]),
               last_per_key(feed, "event_id", ["export_no", "line_no"])):
        text = plan(df)
        assert "partial_" in text and "Window" not in text


def test_rows_in_equal_places_are_picked_by_their_other_columns(spark):
    for texts in ("ab", "ba"):
        rows = spark.createDataFrame([(1, 5, t) for t in texts] + [(1, None, None)], "id long, line long, text string").coalesce(1)
        assert last_per_key(rows, "id", ["line"]).collect() == [(1, 5, "b")]
        assert first_per_key(rows.where("line = 5"), "id", ["line"]).collect() == [(1, 5, "a")]
        assert first_per_key(rows, "id", ["line"]).collect() == [(1, None, None)]


def test_ignored_rows_use_no_window(spark):
    tables = data_dir("sf0.01")
    df = ignored_rows(table_jobs.table(spark, tables, "event_feed"),
                      table_jobs.table(spark, tables, "raw_events"), ["export_no", "line_no"])
    text = plan(df)
    assert "Window" not in text and "partial_count" in text


def test_file_order_numbering_broadcasts_offsets_and_keeps_rows_in_place(spark):
    text = plan(table_jobs.prepare_clickstream(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text
    assert text.count("Exchange hashpartitioning") <= 1


def test_reports_aggregate_partially(spark):
    tables = data_dir("sf0.01")
    text = plan(quality.type_distribution(table_jobs.table(spark, tables, "fact_events")))
    assert "partial_count" in text
    text = plan(derived_users(table_jobs.clicks(spark, tables)))
    assert "partial_min" in text and "partial_max" in text


def test_scans_are_pruned_and_filtered(spark):
    tables = data_dir("sf0.01")
    text = plan(table_jobs.fact_events_in_window(spark, tables))
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in text
    text = plan(quality.offered_counts([("events", table_jobs.table(spark, tables, "event_feed"))]))
    assert "ReadSchema: struct<export_no:int>" in text
    text = plan(table_jobs.raw_null_counts(spark, tables))
    assert "event_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_lookup_on_clustered_layout_prunes_dates(spark, scratch):
    from clickwell.operators.layout import with_event_date, write_clustered
    from clickwell.operators.lookups import events_in_window
    path = f"{scratch}/facts"
    write_clustered(with_event_date(table_jobs.table(spark, data_dir("sf0.001"), "fact_events")), path)
    facts = spark.read.parquet(path)
    df = events_in_window(facts, "2026-04-06 00:00:00", "2026-04-13 00:00:00")
    assert "PartitionFilters: [isnotnull(event_date" in plan(df)
    expected = table_jobs.fact_events_in_window(spark, data_dir("sf0.001")).collect()
    assert [r["event_id"] for r in df.collect()] == [r["event_id"] for r in expected]
    assert facts.where(F.col("event_date") != F.col("event_ts").cast("date")).count() == 0


def test_orphan_check_counts_before_joining(spark):
    text = plan(table_jobs.stg_orphan_events(spark, data_dir("sf0.01")))
    assert "LeftOuter" in text and "LeftAnti" not in text
    join_at = text.index("LeftOuter")
    assert "partial_count" in text[join_at:]


def test_hot_user_with_a_third_of_events(spark):
    events = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(99000017)).otherwise(F.col("id") % 40).alias("user_id"))
    users = spark.range(0, 40, 2).select(F.col("id").alias("user_id"))
    assert quality.orphan_count(events, users).first()[0] == 1000 + 1000
    top = quality.orphan_users(events, users).first()
    assert tuple(top) == (99000017, 1000)


def test_clustered_layout_spreads_a_hot_user_over_tasks(spark):
    from clickwell.operators.layout import clustered, with_event_date
    events = spark.range(6000).select(
        F.col("id").alias("event_id"),
        F.when(F.col("id") % 3 == 0, F.lit(99000017)).otherwise(F.col("id") % 97).alias("user_id"),
        F.lit("view").alias("event_type"),
        (F.lit("2026-04-06 00:00:00").cast("timestamp_ntz")
         + F.make_interval(secs=(F.col("id") % 50).cast("int"))).alias("event_ts"))
    # Tiny test data would otherwise be merged into one partition by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        laid_out = clustered(with_event_date(events)).withColumn("_task", F.spark_partition_id())
        tasks = laid_out.where(F.col("user_id") == 99000017).select("_task").distinct().count()
        total = laid_out.count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1
    assert total == 6000

"""Loads that touch only what is new, and tables stored for lookups."""

import pytest
from pyspark.sql import functions as F

from clickwell.errors import LoadStopped
from clickwell.operators.lookups import events_in_window
from clickwell.plans.drills import stops_at
from clickwell.plans.raw_load import Batch, load_event_batches, load_user_batches
from clickwell.plans.staging_load import load_staging, stage_added_events
from clickwell.plans.warehouse import Warehouse
from clickwell.sources.csv import export_csv, read_events_export
from tests.test_bookkeeping import events, ids, users


def test_only_added_events_are_staged(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    load_event_batches(wh, [Batch("1", events(spark, 5, 6))], "first", ["line_no"])
    load_staging(wh, "a", "2026-08-01 00:00:00", "first")
    load_event_batches(wh, [Batch("1", events(spark, 2, 6, 9))], "second", ["line_no"])
    for day in (2, 3):  # the second run finds nothing new
        stage_added_events(wh, "a", f"2026-08-0{day} 00:00:00", f"added-{day}")
        staged = {r.event_id: r.load_ts.day for r in wh.table("stg.events").collect()}
        assert staged == {5: 1, 6: 1, 2: 2, 9: 2}


def test_user_batches_are_seen_at_once_and_folded_at_the_end(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    batches = [Batch("1", users(spark, 1, 2)), Batch("2", users(spark, 2, 3).withColumn("email", F.lit("new"))),
               Batch("3", users(spark, 3).withColumn("email", F.lit("newest")))]
    with pytest.raises(LoadStopped):
        load_user_batches(wh, batches, "load", ["line_no"], stops_at(["users:3:committed"]))
    expected = {2: "new", 3: "newest"}
    assert len(wh.locations("raw.users")) == 3
    for _ in range(2):
        found = {r.user_id: r.email for r in wh.table("raw.users").collect()}
        assert sorted(found) == [1, 2, 3] and expected.items() <= found.items()
        load_user_batches(wh, batches, "load", ["line_no"])
    assert len(wh.locations("raw.users")) == 1


def test_week_lookup_reads_only_its_dates(spark, scratch, capsys):
    wh = Warehouse(spark, f"{scratch}/wh")
    facts = spark.range(30).select(
        F.col("id").alias("event_id"), F.lit(1).alias("user_id"), F.lit("view").alias("event_type"),
        F.expr("timestamp_ntz'2026-04-01 00:00:00' + make_dt_interval(cast(id as int))").alias("event_ts"),
        F.lit("a").alias("source"), F.expr("timestamp_ntz'2026-08-01 00:00:00'").alias("load_ts"))
    wh.publish([wh.write("dds.fact_events", facts.where("id < 9"))], "load", "1")
    wh.publish([wh.write("dds.fact_events", facts.where("id >= 9"))], "load", "2")
    wh.compact("dds.fact_events")
    week = events_in_window(wh.table("dds.fact_events", with_date=True), "2026-04-06 00:00:00", "2026-04-13 00:00:00")
    assert ids(week, "event_id") == list(range(5, 12))
    week.explain("formatted")
    assert "(event_date#" in (plan := capsys.readouterr().out.split("PartitionFilters: ")[1].split("\n")[0])
    assert "2026-04-06" in plan and "2026-04-12" in plan and "2026-04-13" not in plan


def test_exports_keep_line_breaks(spark, scratch):
    texts = ['view\nref="a, b"', "two\n\nbreaks\n", " padded\t", 'quote"']
    rows = spark.createDataFrame(list(enumerate(texts)), "event_id long, event_type string").selectExpr(
        "event_id", "1L user_id", "event_type", "timestamp_ntz'2026-04-01 00:00:00' event_ts")
    back = read_events_export(spark, export_csv(rows, f"{scratch}/events"))
    assert [r.event_type for r in back.orderBy("event_id").collect()] == texts

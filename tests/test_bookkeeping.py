"""No ordinary way of using a warehouse skips or loses rows."""

import pytest
from pyspark.sql import functions as F

from clickwell.errors import LoadStopped, StaleWriteError
from clickwell.operators.quality import StagingReport
from clickwell.plans import drills
from clickwell.plans.mart_load import load_marts
from clickwell.plans.prepare import current_exports, prepare_exports
from clickwell.plans.raw_load import Batch, LoadMetrics, load_event_batches, load_raw_exports, load_user_batches
from clickwell.plans.runs import run_from_clickstream
from clickwell.plans.staging_load import load_staging
from clickwell.plans.warehouse import Warehouse
from clickwell.sources.csv import read_clickstream_csv
from clickwell.streaming.ingest import ingest_exports

TIME = "timestamp_ntz '2026-05-01 10:00:00'"


def users(spark, *ids):
    return spark.range(1).select(F.explode(F.array(*map(F.lit, ids)).cast("array<long>")).alias("user_id")).selectExpr(
        "user_id", "'a@b' email", "'DE' country", f"{TIME} created_at", f"{TIME} updated_at", "1 export_no", "user_id line_no")


def events(spark, *ids):
    return users(spark, *ids).selectExpr("user_id event_id", "1L user_id", "'view' event_type", f"{TIME} event_ts", "1 export_no", "user_id line_no")


def ids(df, key):
    return sorted(r[0] for r in df.select(key).collect())


def test_two_open_warehouses_used_in_turn(spark, scratch):
    a, b = Warehouse(spark, f"{scratch}/wh"), Warehouse(spark, f"{scratch}/wh")
    for wh, n in ((a, 1), (b, 2), (a, 3)):
        load_user_batches(wh, [Batch("1", users(spark, n))], f"load-{n}", ["line_no"])
    assert ids(a.table("raw.users"), "user_id") == ids(b.table("raw.users"), "user_id") == [1, 2, 3]


def test_a_write_from_an_outdated_read_is_refused(spark, scratch):
    a, b = Warehouse(spark, f"{scratch}/wh"), Warehouse(spark, f"{scratch}/wh")
    stale = a.write("raw.users", a.table("raw.users").union(users(spark, 1).select(*a.schema_of("raw.users").names)))
    load_user_batches(b, [Batch("1", users(spark, 2))], "b", ["line_no"])
    with pytest.raises(StaleWriteError):
        a.publish([stale], "a", "1")
    assert ids(a.table("raw.users"), "user_id") == [2]


def test_new_checkpoint_under_an_old_run_name(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    for n in (1, 2):
        events(spark, n).write.parquet(f"{scratch}/in{n}")
        ingest_exports(spark, f"{scratch}/in{n}", "events", wh, f"{scratch}/check{n}", "stream")
    assert ids(wh.table("raw.events"), "event_id") == [1, 2]


def test_two_deliveries_under_one_run_name(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    for n in (1, 2):
        load_event_batches(wh, [Batch(str(n), events(spark, n))], "nightly", ["line_no"])
        load_staging(wh, "s", "2026-05-02 00:00:00", "nightly")
        assert load_marts(wh, "nightly") and not load_marts(wh, "nightly")
    assert ids(wh.table("dds.fact_events"), "event_id") == [1, 2]


def test_exports_are_replaced_and_stopped_runs_resume(spark, scratch):
    for name, rows in (("old", "1,7,view,1,\n"), ("new", "1,7,view,1,\n2,8,view,1,\n")):
        spark.createDataFrame([("timestamp,visitorid,event,itemid,transactionid\n" + rows.rstrip(),)], "v string").coalesce(1).write.text(f"{scratch}/{name}")
        made = prepare_exports(read_clickstream_csv(spark, f"{scratch}/{name}"), f"{scratch}/exports")
        assert current_exports(spark, f"{scratch}/exports") == made
    assert (made.user_rows, made.event_rows) == (2, 2)
    wh, clicks = Warehouse(spark, f"{scratch}/wh"), read_clickstream_csv(spark, f"{scratch}/new")
    run = (wh, clicks, f"{scratch}/exports", "s", "2026-05-02 00:00:00", "run")
    with pytest.raises(LoadStopped):
        run_from_clickstream(*run, stop=drills.stops_at(["events:1:written"]))
    run_from_clickstream(*run)
    assert ids(wh.table("dds.fact_events"), "event_id") == [1, 2]


def test_ids_repeated_inside_an_export(spark, scratch):
    lines = {
        "users": ["user_id,email,country,created_at,updated_at", "1,first,,,", "2,only,,,", "1,last,,,"],
        "events": ["event_id,user_id,event_type,event_ts", "5,1,first,", "6,1,only,", "5,1,last,"],
    }
    for name, text in lines.items():
        spark.createDataFrame([("\n".join(text),)], "v string").coalesce(1).write.text(f"{scratch}/{name}")
    wh = Warehouse(spark, f"{scratch}/wh")
    metrics = load_raw_exports(wh, [f"{scratch}/users"], [f"{scratch}/events"], "run")
    assert {r.user_id: r.email for r in wh.table("raw.users").collect()} == {1: "last", 2: "only"}
    assert {r.event_id: r.event_type for r in wh.table("raw.events").collect()} == {5: "first", 6: "only"}
    assert metrics.rows()[-2:] == [("users", None, 3), ("events", None, 3)]
    assert LoadMetrics().rows() == [("users", None, 0), ("events", None, 0)]


def test_staging_reports_by_hand(spark):
    staged = spark.createDataFrame([(1, 7, "view"), (2, 8, None), (3, None, "view")], "event_id long, user_id long, event_type string")
    report = StagingReport(users(spark, 7).select("user_id"), staged.withColumn("event_ts", F.expr(TIME))).frames()
    assert [tuple(r) for r in report["null_counts"].collect()] == [(1, 1, 0)]
    assert report["orphans"].first()[0] >= 1

"""Load rules: upsert, first-write-wins, constraints, atomic publication, restarts."""

import datetime as dt
import os
import time

import pytest

from clickwell.errors import ConstraintViolation, LoadStopped
from clickwell.operators import quality
from clickwell.operators.constraints import enforce_primary_key
from clickwell.plans import drills
from clickwell.plans.mart_load import load_marts
from clickwell.plans.raw_load import Batch, batches_by_column, load_event_batches, load_raw, load_user_batches
from clickwell.plans.staging_load import checked_write, load_staging, write_staged_with_defaults
from clickwell.plans.warehouse import Warehouse
from clickwell.streaming.ingest import ingest_exports

USER_FEED = "user_id long, email string, country string, created_at timestamp_ntz, updated_at timestamp_ntz, " \
            "export_no int, line_no long"
EVENT_FEED = "event_id long, user_id long, event_type string, event_ts timestamp_ntz, export_no int, line_no long"
D1, D2, D3 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)


def users_feed(spark):
    # Made-up profiles: user 1 is refreshed with NULLs and an older time; user 2 repeats inside export 2.
    return spark.createDataFrame([
        (1, "a@x", "DE", D1, D3, 1, 1),
        (2, "b@x", None, D1, D2, 1, 2),
        (1, None, None, D2, D1, 2, 1),
        (2, " b2@x ", "NA", D1, D3, 2, 2),
        (2, "b3@x", "  ", D1, D3, 2, 3),
        (3, "", None, None, None, 3, 1),
        (3, "", None, None, None, 3, 1),
    ], USER_FEED)


def events_feed(spark):
    # Made-up events: a replayed id with a new type, NULL type and time, exact copies.
    return spark.createDataFrame([
        (10, 1, " VIEW ", D1, 1, 1),
        (11, 2, None, D1, 1, 2),
        (12, 9, "view", None, 1, 3),
        (10, 1, "transaction", D2, 2, 1),
        (13, 3, "   ", D2, 2, 2),
        (13, 3, "   ", D2, 2, 2),
        (14, 4, "AddToCart", D3, 3, 1),
        (20, 4, "view", D3, 3, 2),
    ], EVENT_FEED)


def stored_raw(spark, wh):
    users = spark.createDataFrame([(3, "old@x", "PL", D1, D1), (5, "e@x", None, D1, D1)],
                                  "user_id long, email string, country string, created_at timestamp_ntz, "
                                  "updated_at timestamp_ntz")
    events = spark.createDataFrame([(20, 5, "View", D1), (21, None, "view", D1)],
                                   "event_id long, user_id long, event_type string, event_ts timestamp_ntz")
    wh.publish([wh.write("raw.users", users), wh.write("raw.events", events)], "seed", "seed")


@pytest.fixture()
def wh(spark, scratch):
    w = Warehouse(spark, os.path.join(scratch, "wh"))
    stored_raw(spark, w)
    return w


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_raw_load_rules(spark, wh):
    load_raw(wh, users_feed(spark), events_feed(spark), "run1")
    assert rows(wh.table("raw.users")) == [
        (1, None, None, D2, D1),
        (2, "b3@x", "  ", D1, D3),
        (3, "", None, None, None),
        (5, "e@x", None, D1, D1),
    ]
    assert rows(wh.table("raw.events")) == sorted([
        (10, 1, " VIEW ", D1), (11, 2, None, D1), (12, 9, "view", None), (13, 3, "   ", D2),
        (14, 4, "AddToCart", D3), (20, 5, "View", D1), (21, None, "view", D1)], key=repr)
    before = (rows(wh.table("raw.users")), rows(wh.table("raw.events")))
    load_raw(wh, users_feed(spark), events_feed(spark), "run2")
    assert (rows(wh.table("raw.users")), rows(wh.table("raw.events"))) == before


def test_null_key_in_feed_fails_before_any_write(spark, wh):
    bad = spark.createDataFrame([(None, 1, "view", D1, 1, 1)], EVENT_FEED)
    seq_before = len(wh.commits())
    with pytest.raises(ConstraintViolation):
        load_raw(wh, users_feed(spark), bad, "run")
    assert len(wh.commits()) == seq_before


def test_repeated_key_without_order_is_refused(spark, wh):
    with pytest.raises(ConstraintViolation):
        enforce_primary_key(users_feed(spark), "user_id")
    with pytest.raises(ConstraintViolation):
        load_user_batches(wh, [Batch("1", users_feed(spark).drop("export_no", "line_no"))], "run")


def test_staging_marts_and_reports(spark, wh):
    load_raw(wh, users_feed(spark), events_feed(spark), "run")
    load_staging(wh, "test", "2026-08-01 00:00:00", "run")
    staged = rows(wh.table("stg.events"))
    assert [r[:3] for r in staged] == [(10, 1, "view"), (13, 3, ""), (14, 4, "addtocart"), (20, 5, "view")]
    assert rows(wh.table("stg.users"))[1][:3] == (2, "b3@x", None)
    report = quality.StagingReport(wh.table("stg.users"), wh.table("stg.events"))
    assert rows(report.row_counts) == [("stg.events", 4), ("stg.users", 4)]
    assert report.orphans.first()[0] == 1
    load_marts(wh, "run")
    marts = quality.MartReport(wh.table("dds.dim_users"), wh.table("dds.fact_events"))
    assert tuple(marts.row_counts.first()) == (4, 4)
    assert rows(marts.distribution) == [("", 1), ("addtocart", 1), ("view", 2)]


def test_empty_layers_report_zero_and_null(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "empty"))
    stg = quality.StagingReport(wh.table("stg.users"), wh.table("stg.events"))
    assert rows(stg.row_counts) == [("stg.events", 0), ("stg.users", 0)]
    assert tuple(stg.null_counts.first()) == (None, None, None)
    assert stg.orphans.first()[0] == 0 and stg.distribution.count() == 0
    marts = quality.MartReport(wh.table("dds.dim_users"), wh.table("dds.fact_events"))
    assert tuple(marts.row_counts.first()) == (0, 0)


def test_refused_write_leaves_target_unchanged(spark, wh):
    load_raw(wh, users_feed(spark), events_feed(spark), "run")
    load_staging(wh, "test", "2026-08-01 00:00:00", "run")
    before = rows(wh.table("stg.events"))
    bad = wh.table("raw.events").selectExpr("event_id", "user_id", "event_type", "event_ts",
                                             "'x' AS source", "CAST(NULL AS timestamp_ntz) AS load_ts")
    with pytest.raises(ConstraintViolation):
        checked_write(wh, "stg.events", bad, ["event_id", "load_ts"], "event_id")
    with pytest.raises(ConstraintViolation):
        write_staged_with_defaults(wh, "stg.events", bad, "explicit-null")
    assert rows(wh.table("stg.events")) == before


def test_defaults_fill_omitted_lineage_once(spark, wh):
    events = wh.table("raw.events").where("user_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL")
    write_staged_with_defaults(wh, "stg.events", events, "defaults")
    staged = wh.table("stg.events").collect()
    assert {r["source"] for r in staged} == {"kaggle_retailrocket"}
    assert len({r["load_ts"] for r in staged}) == 1


def test_mart_publication_is_all_or_nothing(spark, wh):
    load_raw(wh, users_feed(spark), events_feed(spark), "run")
    load_staging(wh, "test", "2026-08-01 00:00:00", "run")
    with pytest.raises(LoadStopped):
        load_marts(wh, "marts", drills.stops_at(["marts:written"]))
    reader = Warehouse(spark, wh.root)
    assert reader.table("dds.dim_users").count() == 0
    assert reader.table("dds.fact_events").count() == 0
    load_marts(wh, "marts")
    reader = Warehouse(spark, wh.root)
    assert reader.table("dds.fact_events").count() == 4
    assert reader.table("dds.dim_users").count() == 4
    load_marts(wh, "marts")
    assert Warehouse(spark, wh.root).table("dds.fact_events").count() == 4


def test_resumed_loads_equal_uninterrupted(spark, scratch):
    straight = Warehouse(spark, os.path.join(scratch, "straight"))
    stored_raw(spark, straight)
    load_raw(straight, users_feed(spark), events_feed(spark), "run")
    resumed = Warehouse(spark, os.path.join(scratch, "resumed"))
    stored_raw(spark, resumed)
    users = batches_by_column(users_feed(spark), "export_no")
    events = batches_by_column(events_feed(spark), "export_no", key="event_id")
    order = ("export_no", "line_no")
    drills.run_until_done(lambda stop: load_user_batches(resumed, users, "run", order, stop),
                          ["users:1:committed", "users:2:written"])
    drills.run_until_done(lambda stop: load_event_batches(resumed, events, "run", order, stop),
                          ["events:2:committed", "events:3:written"])
    assert rows(resumed.table("raw.users")) == rows(straight.table("raw.users"))
    assert rows(resumed.table("raw.events")) == rows(straight.table("raw.events"))
    assert len([c for c in resumed.commits() if c["batch_key"].startswith("events:")]) == 3


@pytest.mark.parametrize("kind", ["users", "events"])
def test_stream_ingest_with_restart_equals_batch_load(spark, scratch, kind):
    feed = users_feed(spark) if kind == "users" else events_feed(spark)
    table = "raw.users" if kind == "users" else "raw.events"
    straight = Warehouse(spark, os.path.join(scratch, "straight"))
    stored_raw(spark, straight)
    load_raw(straight, users_feed(spark), events_feed(spark), "run")

    streamed = Warehouse(spark, os.path.join(scratch, "streamed"))
    stored_raw(spark, streamed)
    source = os.path.join(scratch, "source")
    checkpoint = os.path.join(scratch, "checkpoint")
    numbers = sorted(r[0] for r in feed.select("export_no").distinct().collect())
    for i, n in enumerate(numbers):
        feed.where(f"export_no = {n}").coalesce(1).write.parquet(os.path.join(source, f"export_{n:04d}"))
        time.sleep(1.1)
        if i == 1:
            ingest_exports(spark, os.path.join(source, "*"), kind, streamed, checkpoint, "stream")
    ingest_exports(spark, os.path.join(source, "*"), kind, streamed, checkpoint, "stream")
    ingest_exports(spark, os.path.join(source, "*"), kind, streamed, checkpoint, "stream")
    assert rows(streamed.table(table)) == rows(straight.table(table))


def test_checks_are_stored_as_report_tables(spark, wh):
    from clickwell.plans.checks import run_mart_checks, run_staging_checks
    wh.create_layer("dds")
    assert wh.table("dds.dim_users").count() == 0
    load_raw(wh, users_feed(spark), events_feed(spark), "run")
    load_staging(wh, "test", "2026-08-01 00:00:00", "run")
    run_staging_checks(wh, "run")
    load_marts(wh, "run")
    run_mart_checks(wh, "run")
    wh.create_layer("dds")
    reader = Warehouse(spark, wh.root)
    assert rows(reader.table("dq.stg_row_counts")) == [("stg.events", 4), ("stg.users", 4)]
    assert rows(reader.table("dq.stg_orphans")) == [(1,)]
    assert rows(reader.table("dq.dds_row_counts")) == [(4, 4)]
    assert rows(reader.table("dq.dds_distribution")) == [("", 1), ("addtocart", 1), ("view", 2)]


def test_command_line_run(spark, scratch, capsys):
    from clickwell.__main__ import main
    src = os.path.join(scratch, "clicks.csv")
    with open(src, "w", encoding="utf-8") as f:
        f.write("timestamp,visitorid,event,itemid,transactionid\n1700000000000,1, View ,2,\n1700000000001,2,NA,3,\n")
    root = os.path.join(scratch, "wh")
    assert main(["run", "--warehouse", root, "--run", "r1", "--clickstream", src,
                 "--exports", os.path.join(scratch, "exports"), "--load-ts", "2026-08-01 00:00:00"]) == 0
    assert "offered: users 2, events 2" in capsys.readouterr().out
    facts = rows(Warehouse(spark, root).table("dds.fact_events"))
    assert [f[:3] for f in facts] == [(1, 1, "view")]


def test_compaction_keeps_content_and_later_appends(spark, wh):
    load_raw(wh, users_feed(spark), events_feed(spark), "run")
    before = rows(wh.table("raw.events"))
    assert len(wh.locations("raw.events")) > 2
    wh.compact("raw.events", files=2)
    assert len(wh.locations("raw.events")) == 1
    assert rows(wh.table("raw.events")) == before
    extra = spark.createDataFrame([(30, 1, "view", D3, 4, 1)], EVENT_FEED)
    load_raw(wh, users_feed(spark).limit(0), extra, "run2")
    reader = Warehouse(spark, wh.root)
    assert len(reader.locations("raw.events")) == 2
    assert rows(reader.table("raw.events")) == sorted(before + [(30, 1, "view", D3)], key=repr)


def test_mart_load_checks_only_events_appended_since_the_last_merge(spark, wh):
    from clickwell.operators.keyed import insert_missing
    from clickwell.plans.mart_load import candidate_events
    load_raw(wh, users_feed(spark), events_feed(spark), "run1")
    load_staging(wh, "test", "2026-08-01 00:00:00", "run1")
    load_marts(wh, "run1")
    first_facts = wh.table("dds.fact_events")
    # Second delivery: a replayed id with another type, a new id and a new incomplete row.
    more = spark.createDataFrame([
        (10, 1, "transaction", D3, 1, 1),
        (40, 2, " VIEW", D3, 1, 2),
        (41, 2, None, D3, 1, 3),
    ], EVENT_FEED)
    load_raw(wh, users_feed(spark).limit(0), more, "run2")
    load_staging(wh, "test", "2026-08-02 00:00:00", "run2")
    candidates, *_ = candidate_events(wh)
    assert sorted(r["event_id"] for r in candidates.collect()) == [40]
    expected = rows(insert_missing(first_facts, wh.table("stg.events"), "event_id"))
    load_marts(wh, "run2")
    assert rows(Warehouse(spark, wh.root).table("dds.fact_events")) == expected
    assert (40, 2, "view") in [r[:3] for r in expected]
    load_staging(wh, "test", "2026-08-03 00:00:00", "run3")
    assert candidate_events(wh)[0].count() == 0
    wh.compact("dds.fact_events")
    load_marts(wh, "run3")
    assert rows(Warehouse(spark, wh.root).table("dds.fact_events")) == expected


def test_raw_compaction_falls_back_to_checking_every_staged_event(spark, wh):
    from clickwell.operators.keyed import insert_missing
    from clickwell.plans.mart_load import candidate_events
    load_raw(wh, users_feed(spark), events_feed(spark), "run1")
    load_staging(wh, "test", "2026-08-01 00:00:00", "run1")
    load_marts(wh, "run1")
    facts = wh.table("dds.fact_events")
    more = spark.createDataFrame([(50, 3, "view", D3, 1, 1)], EVENT_FEED)
    load_raw(wh, users_feed(spark).limit(0), more, "run2")
    wh.compact("raw.events")
    load_staging(wh, "test", "2026-08-02 00:00:00", "run2")
    staged = wh.table("stg.events")
    assert candidate_events(wh)[0].count() == staged.count()
    expected = rows(insert_missing(facts, staged, "event_id"))
    load_marts(wh, "run2")
    assert rows(Warehouse(spark, wh.root).table("dds.fact_events")) == expected

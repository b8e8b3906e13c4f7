"""Lookups and review reports against rows written out by hand, order included."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickwell.operators.layout import with_event_date, write_clustered
from clickwell.operators.lookups import scan_figures
from clickwell.plans import table_jobs

EVENT = "event_id long, user_id long, event_type string, event_ts timestamp_ntz"
MARCH_1, MARCH_2, MARCH_3 = (datetime(2026, 3, day, 12) for day in (1, 2, 3))
LOADED = datetime(2026, 8, 1)


@pytest.fixture()
def save(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def ids(df):
    return [row["event_id"] for row in df.collect()]


def test_fact_lookups_return_whole_rows_in_time_order(spark, save):
    facts = [
        (9, 1, "view", MARCH_1, "shop", LOADED),
        (2, 1, "transaction", MARCH_3, "shop", LOADED),
        (4, 1, "view", MARCH_2, "shop", LOADED),
        (3, 1, "view", MARCH_2, "shop", LOADED),
        (1, 2, "transaction", MARCH_2, "shop", LOADED),
        (5, 2, "transactions", MARCH_1, "shop", LOADED),
        (6, 11, "transaction", MARCH_2, "shop", LOADED),
    ]
    folder = save("fact_events", facts, f"{EVENT}, source string, load_ts timestamp_ntz")
    user = table_jobs.fact_events_for_user(spark, folder, 1).collect()
    assert [tuple(row) for row in user] == [facts[0], facts[3], facts[2], facts[1]]
    assert ids(table_jobs.fact_events_for_user(spark, folder, 7)) == []
    assert ids(table_jobs.fact_events_of_type(spark, folder, "transaction")) == [1, 6, 2]
    # The start belongs to the window, the end doesn't.
    assert ids(table_jobs.fact_events_in_window(spark, folder, "2026-03-01 12:00:00", "2026-03-02 12:00:00")) == [5, 9]


def test_staged_events_of_a_user(spark, save):
    save("raw_users", [(1, None, None, None, None)], "user_id long, email string, country string, created_at timestamp_ntz, updated_at timestamp_ntz")
    folder = save("raw_events", [
        (8, 1, " View ", MARCH_1),
        (7, 1, "TRANSACTION", MARCH_1),
        (6, 1, None, MARCH_1),
        (5, 1, "view", None),
        (4, 2, "view", MARCH_1),
        (3, 1, "  ", MARCH_3),
    ], EVENT)
    staged = table_jobs.stg_events_for_user(spark, folder, 1).collect()
    assert [tuple(row)[:4] for row in staged] == [(7, 1, "transaction", MARCH_1), (8, 1, "view", MARCH_1), (3, 1, "", MARCH_3)]


def test_event_type_spellings(spark, save):
    types = ["view", "view", " VIEW", "\tview", "add to cart ", "   ", "VİEW", None]
    folder = save("raw_events", [(i, None, kind, None) for i, kind in enumerate(types)], EVENT)
    assert {tuple(row) for row in table_jobs.event_type_spellings(spark, folder).collect()} == {
        ("view", "view", 2),
        (" VIEW", "view", 1),
        ("\tview", "\tview", 1),
        ("add to cart ", "add to cart", 1),
        ("   ", "", 1),
        ("VİEW", "vi̇ew", 1),
    }


def test_ignored_event_rows(spark, save):
    save("raw_events", [(1, 10, "view", MARCH_1), (2, 10, None, MARCH_1)], EVENT)
    folder = save("event_feed", [
        (1, 10, "view", MARCH_1, 1, 1),  # stored, the same
        (1, 10, "View", MARCH_1, 2, 1),  # stored, spelled differently
        (2, 10, None, MARCH_1, 1, 2),  # stored, NULL on both sides
        (3, 10, "view", MARCH_1, 1, 9),  # new
        (3, 10, "view", MARCH_1, 2, 3),  # repeats it
        (3, 11, "view", MARCH_1, 3, 1),  # repeats it for another user
        (4, 10, "view", None, 2, 2),  # new
        (4, 10, "view", MARCH_1, 3, 2),  # repeats it with a time
    ], f"{EVENT}, export_no int, line_no long")
    found = table_jobs.ignored_event_rows(spark, folder).orderBy("event_id", "export_no").collect()
    assert [tuple(row) for row in found] == [
        (1, 1, 1, "stored", False),
        (1, 2, 1, "stored", True),
        (2, 1, 2, "stored", False),
        (3, 2, 3, "repeat", False),
        (3, 3, 1, "repeat", True),
        (4, 3, 2, "repeat", True),
    ]


def test_lookups_by_user_and_type_skip_row_groups(spark, scratch):
    rows = spark.range(200_000).select(
        F.col("id").alias("event_id"),
        (F.xxhash64("id") % 50_000).alias("user_id"),
        F.element_at(F.array(F.lit("view"), F.lit("addtocart"), F.lit("transaction")), (F.col("id") % 50 % 3 + 1).cast("int")).alias("event_type"),
        (F.lit("2026-04-06 00:00:00").cast("timestamp_ntz") + F.make_interval(hours=(F.col("id") % 48).cast("int"))).alias("event_ts"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clustered(with_event_date(rows), f"{scratch}/facts")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    facts = spark.read.parquet(f"{scratch}/facts")
    all_rows = scan_figures(facts).rows
    for condition, most in (("event_type = 'transaction'", 0.7), ("user_id = 1234", 0.5)):
        assert facts.where(condition).count() == rows.where(condition).count() > 0
        assert scan_figures(facts.where(condition)).rows < most * all_rows

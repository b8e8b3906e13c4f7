"""Profiles over time, journeys and audiences, on rows written out by hand and against exact counts."""

from datetime import date, datetime

from pyspark.sql import functions as F

from clickwell.operators.audience import active_users, daily_users
from clickwell.operators.history import profile_versions, with_profile
from clickwell.plans import table_jobs
from tests.conftest import data_dir

CLICKS = "user_id long, item long, transactionid long, event_type string, at long"


def test_versions_and_the_profile_at_a_time(spark):
    day = lambda n: datetime(2026, 3, n)
    feed = spark.createDataFrame(
        [(1, " a@x ", "DE", day(3), 2, 1), (1, "a@x", "DE", day(5), 1, 1), (1, None, " ", day(9), 3, 1),
         (1, "old", "DE", day(3), 1, 7), (1, "never", None, None, 1, 8), (2, None, None, day(1), 1, 2)],
        "user_id long, email string, country string, updated_at timestamp_ntz, export_no int, line_no long")
    versions = profile_versions(feed)
    assert {tuple(r) for r in versions.collect()} == {(1, "a@x", "DE", day(3), day(9)), (1, None, None, day(9), None), (2, None, None, day(1), None)}
    events = spark.createDataFrame([(i, 1, day(n)) for i, n in enumerate((2, 3, 8, 9))] + [(9, 3, day(4))], "event_id long, user_id long, event_ts timestamp_ntz")
    found = {r.event_id: (r.email, r.valid_from) for r in with_profile(events, versions).collect()}
    assert found == {0: (None, None), 1: ("a@x", day(3)), 2: ("a@x", day(3)), 3: (None, day(9)), 9: (None, None)}


def test_users_of_spans_are_near_the_exact_counts(spark):
    events = spark.read.parquet(f"{data_dir('sf0.1')}/fact_events.parquet")
    found = table_jobs.active_users_in_spans(spark, data_dir("sf0.1")).collect()
    days = events.select(F.col("event_ts").cast("date").alias("day"), "user_id").distinct().toPandas()
    assert len(found) == (max(days.day) - min(days.day)).days + 1
    for row in found:
        age = days.day.map(lambda d: (row.event_date - d).days)
        for n in (7, 30):
            exact = days.user_id[(age >= 0) & (age < n)].nunique()
            assert abs(row[f"users_{n}d"] - exact) <= 0.03 * exact


def test_spans_over_days_without_events(spark):
    events = spark.createDataFrame([(1, datetime(2026, 3, 1, 23)), (1, datetime(2026, 3, 12)), (2, datetime(2026, 3, 12))], "user_id long, event_ts timestamp_ntz")
    found = {r.event_date: (round(r.users_7d), round(r.users_30d)) for r in active_users(daily_users(events)).collect()}
    assert len(found) == 12 and found[date(2026, 3, 1)] == (1, 1) and found[date(2026, 3, 9)] == (0, 1) and found[date(2026, 3, 12)] == (2, 2)
    assert active_users(daily_users(events.where("false"))).collect() == []

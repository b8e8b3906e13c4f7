"""Activity reports against hand-written rows."""

from datetime import date, datetime

import pytest

from clickwell.operators import activity

ROWS = [
    (1, 1, "view", "2026-03-02 23:50:00"), (2, 1, "addtocart", "2026-03-03 00:20:00"), (3, 1, "transaction", "2026-03-03 00:50:01"),
    (4, 2, "view", "2026-03-03 10:00:00"), (5, 2, "view", "2026-03-03 10:00:00"), (6, 1, "view", "2026-03-16 08:00:00"), (7, 3, "view", "2026-03-09 00:00:00"),
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(ROWS, "event_id long, user_id long, event_type string, ts string").selectExpr("event_id", "user_id", "event_type", "cast(ts as timestamp_ntz) event_ts")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_activity(events):
    assert rows(activity.daily_activity(events)) == [
        (date(2026, 3, 16), 1, 1, 0), (date(2026, 3, 2), 1, 1, 1), (date(2026, 3, 3), 4, 2, 1), (date(2026, 3, 9), 1, 1, 1)]


def test_sessions_cross_midnight_and_break_after_thirty_minutes(events):
    at = lambda text: datetime.fromisoformat(text)
    assert sorted(map(tuple, activity.user_sessions(events).collect())) == [
        (1, at("2026-03-02 23:50:00"), at("2026-03-03 00:20:00"), 2, 0),
        (1, at("2026-03-03 00:50:01"), at("2026-03-03 00:50:01"), 1, 1),
        (1, at("2026-03-16 08:00:00"), at("2026-03-16 08:00:00"), 1, 0),
        (2, at("2026-03-03 10:00:00"), at("2026-03-03 10:00:00"), 2, 0),
        (3, at("2026-03-09 00:00:00"), at("2026-03-09 00:00:00"), 1, 0)]


def test_weekly_retention(events):
    assert rows(activity.weekly_retention(events)) == [
        (date(2026, 3, 2), 0, 2, 1.0), (date(2026, 3, 2), 2, 1, 0.5), (date(2026, 3, 9), 0, 1, 1.0)]


def test_purchase_funnel(spark, events):
    users = spark.createDataFrame([(1, "DE"), (2, None), (9, "FR")], "user_id long, country string")
    assert rows(activity.purchase_funnel(events, users)) == [("DE", 1, 1, 1, 1, 1.0), (None, 2, 2, 0, 0, 0.0)]


def test_reconcile(events):
    facts = events.where("event_id <> 2").selectExpr("event_id + int(event_id = 7) AS event_id", "user_id", "if(event_id = 3, 'view', event_type) event_type", "event_ts")
    assert [(r.event_id, r.status, r.staged_event_type, r.fact_event_type) for r in activity.reconcile(events, facts).orderBy("event_id").collect()] == [
        (2, "missing", "addtocart", None), (3, "differs", "transaction", "view"), (7, "missing", "view", None), (8, "extra", None, "view")]

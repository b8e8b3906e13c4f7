"""What users do over time, from the event facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_BREAK = "INTERVAL 30 MINUTES"


def _day():
    return F.col("event_ts").cast("date")


def daily_activity(events: DataFrame) -> DataFrame:
    """Events, active users and users seen for the first time, per calendar date."""
    by_user = events.groupBy(_day().alias("event_date"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    days = by_user.groupBy("event_date").agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("active_users"))
    first = by_user.groupBy("user_id").agg(F.min("event_date").alias("event_date"))
    new = first.groupBy("event_date").agg(F.count(F.lit(1)).alias("new_users"))
    return days.join(new, "event_date", "left").fillna(0, ["new_users"])


def number_sessions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``start`` and ``end`` with ``session``, one number for those that follow each other without a break."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("start") > before + F.expr(SESSION_BREAK))
    return rows.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(order)).drop("begins")


def _sessions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows of ``start``, ``end`` and counts that follow each other without a break."""
    return number_sessions(rows, keys).groupBy(*keys, "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("transactions").alias("transactions")
    ).drop("session")


def user_sessions(events: DataFrame) -> DataFrame:
    """Each user's visits: a break of more than 30 minutes starts a new one.

    Visits are found within each day first and then joined over midnight, so that no
    task sorts all events of a very active user.
    """
    rows = events.select(
        "user_id", _day().alias("day"), F.col("event_ts").alias("start"), F.col("event_ts").alias("end"),
        F.lit(1).cast("long").alias("events"), (F.col("event_type") == "transaction").cast("long").alias("transactions"),
    )
    visits = _sessions(_sessions(rows, ["user_id", "day"]).drop("day"), ["user_id"])
    return visits.withColumnsRenamed({"start": "session_start", "end": "session_end"})


def weekly_retention(events: DataFrame) -> DataFrame:
    """By the week of a user's first event (from Monday): the users active in each later week, and their share."""
    week = F.date_sub(_day(), F.weekday(_day()))
    active = events.select("user_id", week.alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    weeks = active.join(cohorts, "user_id").groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(
        F.count(F.lit(1)).alias("users")
    )
    size = F.max(F.when(F.col("week_no") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return weeks.withColumn("share", F.col("users") / size)


def purchase_funnel(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per country, the users with any event and those who viewed, added to the cart and bought."""
    did = {"viewed": "view", "added": "addtocart", "bought": "transaction"}
    per_user = events.groupBy("user_id").agg(*[F.max((F.col("event_type") == kind).cast("long")).alias(name) for name, kind in did.items()])
    found = per_user.join(users.select("user_id", "country"), "user_id", "left").groupBy("country")
    counts = found.agg(F.count(F.lit(1)).alias("users"), *[F.sum(name).alias(name) for name in did])
    return counts.withColumn("buy_rate", F.col("bought") / F.col("users"))


def reconcile(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Events that only one side has or on which the two disagree."""
    columns = ["user_id", "event_type", "event_ts"]
    sides = [
        df.select("event_id", F.lit(True).alias(f"in_{side}"), *[F.col(c).alias(f"{side}_{c}") for c in columns])
        for side, df in (("staged", staged), ("fact", facts))
    ]
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"staged_{c}").eqNullSafe(F.col(f"fact_{c}"))
    status = F.when(F.col("in_fact").isNull(), "missing").when(F.col("in_staged").isNull(), "extra").when(~same, "differs")
    found = sides[0].join(sides[1], "event_id", "full").withColumn("status", status).where("status IS NOT NULL")
    return found.select("event_id", "status", *[f"{side}_{c}" for c in columns for side in ("staged", "fact")])

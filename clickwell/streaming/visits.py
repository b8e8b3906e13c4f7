"""Follow the clickstream as it arrives and keep every visitor's visits up to date.

The stream stores what visits need of each action in a Parquet folder whose log names each micro-batch once, so a
stopped stream goes on without losing or repeating actions.  :func:`visits` may be read at any time, while the stream runs
too, and shows all visits as they stand: a late action of any age extends a visit, joins two or forms its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.columns import from_epoch_millis
from clickwell.operators.activity import number_sessions
from clickwell.operators.journeys import journey_clicks

ACTION = "user_id long, item long, at timestamp_ntz, bought long"


def follow_visits(clickstream: DataFrame, actions_dir: str, checkpoint_dir: str) -> None:
    """Take in all actions that the stream ``clickstream`` now holds, and stop.

    Running it again with the same folders goes on after the last action taken in.
    """
    bought = F.coalesce(F.col("event_type") == "transaction", F.lit(False)).cast("long").alias("bought")
    actions = journey_clicks(clickstream).select("user_id", "item", from_epoch_millis("at").alias("at"), bought)
    actions.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(actions_dir).awaitTermination()


def visits(spark: SparkSession, actions_dir: str) -> DataFrame:
    """One row per visit, from all actions taken in so far; visits that are still open are included.

    Visits are found within each date first and then joined over midnight, so that no task sorts all actions of a
    very active visitor.
    """
    actions = spark.read.schema(ACTION).parquet(actions_dir)
    moments = actions.select("user_id", F.col("at").cast("date").alias("day"), F.col("at").alias("start"), F.col("at").alias("end"), "item", "bought")
    parts = number_sessions(moments, ["user_id", "day"]).groupBy("user_id", "day", "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("events"), F.sum("bought").alias("transactions"), F.collect_set("item").alias("items"))
    return number_sessions(parts.drop("session"), ["user_id"]).groupBy("user_id", "session").agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items")))).cast("long").alias("items"), F.sum("transactions").alias("transactions"),
    ).drop("session")

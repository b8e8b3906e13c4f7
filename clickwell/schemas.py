"""Schemas of the exports and of the warehouse tables."""

from pyspark.sql import types as T

CLICKSTREAM = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("visitorid", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("transactionid", T.LongType()),
])

# Columns a clickstream export must carry; itemid and transactionid are
# required although no later step uses them.
CLICKSTREAM_REQUIRED = ("timestamp", "visitorid", "event", "itemid", "transactionid")

RAW_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
])

LINEAGE = [
    T.StructField("source", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
]

STG_USERS = T.StructType(RAW_USERS.fields + LINEAGE)
STG_EVENTS = T.StructType(RAW_EVENTS.fields + LINEAGE)
DIM_USERS = STG_USERS
FACT_EVENTS = STG_EVENTS

# Columns that may never be NULL in a staged or mart table.
STG_USERS_REQUIRED = ("user_id", "source", "load_ts")
STG_EVENTS_REQUIRED = ("event_id", "user_id", "event_type", "event_ts", "source", "load_ts")

USER_FEED_ORDER = ("export_no", "line_no")
EVENT_FEED_ORDER = ("export_no", "line_no")

# Data-quality report tables, one snapshot per run of the checks.
REPORTS = {
    "dq.stg_row_counts": T.StructType([T.StructField("table_name", T.StringType()),
                                       T.StructField("cnt", T.LongType())]),
    "dq.stg_null_counts": T.StructType([T.StructField("null_user_id", T.LongType()),
                                        T.StructField("null_event_type", T.LongType()),
                                        T.StructField("null_event_ts", T.LongType())]),
    "dq.stg_orphans": T.StructType([T.StructField("orphan_events", T.LongType())]),
    "dq.stg_distribution": T.StructType([T.StructField("event_type", T.StringType()),
                                         T.StructField("cnt", T.LongType())]),
    "dq.dds_row_counts": T.StructType([T.StructField("dds_users", T.LongType()),
                                       T.StructField("dds_events", T.LongType())]),
    "dq.dds_orphans": T.StructType([T.StructField("orphan_events_dds", T.LongType())]),
    "dq.dds_distribution": T.StructType([T.StructField("event_type", T.StringType()),
                                         T.StructField("cnt", T.LongType())]),
}

"""Ingest export files as a stream of micro-batches into RAW.

New export files dropped into a folder are picked up by a file stream
(``maxFilesPerTrigger`` files per micro-batch, in arrival order).  Each
micro-batch is merged with ``foreachBatch``: events are inserted when their
id is unseen (first write wins, events of any age accepted, no watermark),
users are upserted (last offered row wins).  The stream's checkpoint records
which files were consumed; the warehouse log records which micro-batches
were published, so a micro-batch replayed after a failure is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.operators.numbering import SRC_FILE, SRC_SEQ, SRC_SPLIT
from clickwell.plans.raw_load import Batch, load_event_batches, load_user_batches
from clickwell.plans.warehouse import Warehouse
from clickwell.sources.csv import EVENT_EXPORT_COLUMNS, POSITION, READ_OPTIONS, USER_EXPORT_COLUMNS, events_from_text, users_from_text

USER_FEED = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("export_no", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
])

EVENT_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("export_no", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
])

ORDER = ("export_no", "line_no")


def _merge_batch(wh: Warehouse, kind: str, load_name: str, checkpoint_dir: str, csv: bool):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        # Micro-batches are numbered from 0 under each checkpoint, which has an id of its own.
        stream = wh.spark.read.schema("id string").json(f"{checkpoint_dir}/metadata").first()["id"]
        order = ORDER
        if csv:
            typed, order = (users_from_text if kind == "users" else events_from_text), POSITION
            batch = typed(batch.withColumn(SRC_SEQ, F.monotonically_increasing_id()), extra=POSITION)
        batches = [Batch(f"stream-{stream}-{epoch_id}", batch)]
        if kind == "users":
            load_user_batches(wh, batches, load_name, order, fold=False)
        else:
            load_event_batches(wh, batches, load_name, order)
    return merge


def ingest_exports(spark: SparkSession, source_dir: str, kind: str, wh: Warehouse,
                   checkpoint_dir: str, load_name: str, files_per_batch: int = 1,
                   file_format: str = "parquet") -> None:
    """Consume every export file now in ``source_dir`` and stop.

    ``kind`` is ``"users"`` or ``"events"``.  Parquet files hold the feed columns
    including ``export_no`` and ``line_no``; with ``file_format="csv"`` the files are headed
    exports as the prepare step writes them, ordered by place.  Running it again
    with the same ``checkpoint_dir`` resumes after the last consumed file; a new
    one offers every file again.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        names = USER_EXPORT_COLUMNS if kind == "users" else EVENT_EXPORT_COLUMNS
        text = T.StructType([T.StructField(c, T.StringType()) for c in names])
        stream = reader.schema(text).options(**READ_OPTIONS, multiLine=True).csv(source_dir).select(
            "*", F.col("_metadata.file_path").alias(SRC_FILE), F.col("_metadata.file_block_start").alias(SRC_SPLIT))
    else:
        stream = reader.schema(USER_FEED if kind == "users" else EVENT_FEED).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(_merge_batch(wh, kind, load_name, checkpoint_dir, file_format == "csv"))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if kind == "users" and len(wh.locations("raw.users")) > 1:
        wh.compact("raw.users")

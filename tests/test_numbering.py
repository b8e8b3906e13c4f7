"""File-order and explicit-order numbering give exactly 1..N at any partitioning."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickwell.operators.numbering import number_by, number_in_file_order
from clickwell.sources.csv import read_clickstream_csv

# Row counts of the files, in path order; one file is empty.
SIZES = [7, 0, 130, 1, 55, 23]


def _clicks_frame(n, seed):
    # Made-up clicks for this test: a heavy visitor, NULL times, padded and NULL types.
    rows = []
    for i in range(n):
        visitor = [5, 99000017, 3, 99000017][(i * 7 + seed) % 4]
        ts = None if i % 17 == 3 else 1_700_000_000_000 + ((i * 37 + seed) % 11) * 1000
        rows.append((ts, visitor, ["view", " VIEW ", None, "   "][i % 4], i % 9, None))
    # repeated rows on purpose
    if n > 2:
        rows[1] = rows[0]
    return pd.DataFrame(rows, columns=["timestamp", "visitorid", "event", "itemid", "transactionid"]).astype(
        {"timestamp": "Int64", "visitorid": "Int64", "itemid": "Int64", "transactionid": "Int64"})


def _write_parquet_files(folder):
    frames = []
    for k, n in enumerate(SIZES):
        pdf = _clicks_frame(n, k)
        table = pa.Table.from_pandas(pdf, preserve_index=False, schema=pa.schema([
            ("timestamp", pa.int64()), ("visitorid", pa.int64()), ("event", pa.string()),
            ("itemid", pa.int64()), ("transactionid", pa.int64())]))
        pq.write_table(table, os.path.join(folder, f"part_{k:02d}.parquet"), row_group_size=16)
        frames.append(pdf)
    return pd.concat(frames, ignore_index=True)


def _write_csv_files(folder):
    frames = []
    for k, n in enumerate(SIZES):
        pdf = _clicks_frame(n, k)
        pdf.to_csv(os.path.join(folder, f"part_{k:02d}.csv"), index=False)
        frames.append(pdf)
    return pd.concat(frames, ignore_index=True)


@pytest.mark.parametrize("max_bytes", ["256", "128m"])
def test_csv_file_order_across_splits(spark, scratch, max_bytes):
    expected = _write_csv_files(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        clicks = read_clickstream_csv(spark, [os.path.join(scratch, f) for f in sorted(os.listdir(scratch))])
        got = number_in_file_order(clicks).orderBy("event_id").select("event_id", "visitorid").toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert list(got["event_id"]) == list(range(1, len(expected) + 1))
    assert list(got["visitorid"]) == list(expected["visitorid"])


def test_csv_offsets_are_broadcast_without_automatic_broadcasts(spark, scratch, capsys):
    _write_csv_files(scratch)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        number_in_file_order(read_clickstream_csv(spark, scratch)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_number_by_is_gap_free_with_a_hot_key(spark):
    df = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("k"), F.col("id").alias("pos"))
    got = number_by(df, [F.asc("k"), F.asc("pos")]).orderBy("event_id").toPandas()
    brute = df.toPandas().sort_values(["k", "pos"])
    assert list(got["event_id"]) == list(range(1, 5001))
    assert list(got["pos"]) == list(brute["pos"])

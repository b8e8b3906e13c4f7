"""Strict, exact CSV reading and writing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickwell.errors import MissingColumnsError, MissingInputError
from clickwell.functions.columns import DEFAULT_MISSING_TOKENS
from clickwell.plans.raw_load import load_raw_exports
from clickwell.plans.warehouse import Warehouse
from clickwell.sources.csv import (
    ROWS_PER_FILE,
    export_csv,
    missing_columns_per_file,
    read_clickstream_csv,
    read_events_export,
    read_users_export,
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_missing_columns_are_listed_sorted(spark, scratch):
    path = _write(scratch, "c.csv", "timestamp,visitorid,transactionid,note\n1,2,3,x\n")
    with pytest.raises(MissingColumnsError) as err:
        read_clickstream_csv(spark, path)
    assert err.value.missing == ["event", "itemid"]
    assert missing_columns_per_file(spark, [path]) == [(path, "event"), (path, "itemid")]


def test_reordered_and_extra_columns_give_the_same_rows(spark, scratch):
    a = _write(scratch, "a.csv", "timestamp,visitorid,event,itemid,transactionid\n5,1, Hi ,2,\n")
    b = _write(scratch, "b.csv", "note,transactionid,event,itemid,visitorid,timestamp\nx,, Hi ,2,1,5\n")
    cols = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
    ra = read_clickstream_csv(spark, a).select(*cols).collect()
    rb = read_clickstream_csv(spark, b).select(*cols).collect()
    assert ra == rb and tuple(ra[0]) == (5, 1, " Hi ", 2, None)


@pytest.mark.parametrize("body", ["1,2,view,3\n", "1,2,view,3,4,5\n", "abc,2,view,3,\n", "1.5,2,view,3,\n"])
def test_malformed_lines_and_values_fail(spark, scratch, body):
    path = _write(scratch, "bad.csv", "timestamp,visitorid,event,itemid,transactionid\n1,2,view,3,\n" + body)
    with pytest.raises(Exception):
        read_clickstream_csv(spark, path).collect()


def test_missing_input_fails_before_any_write(spark, scratch):
    users = _write(scratch, "u.csv", "user_id,email,country,created_at,updated_at\n1,,,,\n")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(MissingInputError):
        load_raw_exports(wh, [users], [os.path.join(scratch, "absent.csv")], "run")
    assert wh.commits() == []


def test_float_and_large_ids(spark, scratch):
    path = _write(scratch, "e.csv", "event_id,user_id,event_type,event_ts\n"
                                    "1.0,9007199254740993,view,2024-01-01 00:00:00\n"
                                    "2.5,3,view,2024-01-01 00:00:00.123456\n")
    rows = sorted(tuple(r) for r in read_events_export(spark, path).collect())
    assert rows == [(1, 9007199254740993, "view", dt.datetime(2024, 1, 1)),
                    (2, 3, "view", dt.datetime(2024, 1, 1, 0, 0, 0, 123456))]


def test_empty_id_fails(spark, scratch):
    path = _write(scratch, "e.csv", "event_id,user_id,event_type,event_ts\n,3,view,2024-01-01 00:00:00\n")
    with pytest.raises(Exception):
        read_events_export(spark, path).collect()


def test_na_country_is_missing_by_default_and_kept_with_own_tokens(spark, scratch):
    path = _write(scratch, "u.csv", "user_id,email,country,created_at,updated_at\n1,\ta@b\t,NA,,\n")
    default = read_users_export(spark, path).first()
    assert default["country"] is None and default["email"] == "\ta@b\t"
    tokens = [t for t in DEFAULT_MISSING_TOKENS if t != "NA"]
    assert read_users_export(spark, path, tokens=tokens).first()["country"] == "NA"


def test_round_trip_keeps_text_and_microseconds(spark, scratch):
    # Made-up profile rows with padding, quotes, commas, tabs and Unicode.
    rows = [(1, '  "Quoted", padded  ', "\tDE ", "2024-01-01 10:00:00.123456", "2024-01-02 00:00:00"),
            (2, "ünï cödé ", None, None, "2024-01-03 00:00:00.000001"),
            (3, "", "NA", "2024-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "user_id long, email string, country string, created_at string, updated_at string")
    df = df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("created_at", "updated_at")})
    path = export_csv(df, os.path.join(scratch, "users"))
    back = sorted(tuple(r) for r in read_users_export(spark, path).collect())
    original = sorted(tuple(r) for r in df.collect())
    assert back[:2] == original[:2]
    assert back[2] == (3, None, None, dt.datetime(2024, 1, 1), None)


def test_session_zone_does_not_shift_times(spark, scratch):
    path = _write(scratch, "c.csv", "timestamp,visitorid,event,itemid,transactionid\n1700000060500,20,view,501,\n")
    from clickwell.plans.prepare import prepared_events
    zone = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for z in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", z)
        results.append(prepared_events(read_clickstream_csv(spark, path)).first()["event_ts"])
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert results == [dt.datetime(2023, 11, 14, 22, 14, 20, 500000)] * 2


def test_files_with_different_headers_are_refused(spark, scratch):
    a = _write(scratch, "a.csv", "timestamp,visitorid,event,itemid,transactionid\n5,1,view,2,\n")
    b = _write(scratch, "b.csv", "visitorid,timestamp,event,itemid,transactionid\n1,5,view,2,\n")
    with pytest.raises(Exception):
        read_clickstream_csv(spark, [a, b]).collect()


def test_exports_without_line_breaks_are_split(spark, scratch):
    rows = spark.range(3000).select(F.col("id").alias("user_id"), F.lit('say "hi", all').alias("email"), F.lit("DE").alias("country"), *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("created_at", "updated_at")])
    broken = rows.withColumn("email", F.when(F.col("user_id") == 2999, "two\nlines").otherwise(F.col("email")))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        for name, df, split in (("plain", rows, True), ("broken", broken, False)):
            back = read_users_export(spark, export_csv(df.coalesce(1), f"{scratch}/{name}"))
            assert (back.rdd.getNumPartitions() > 3) == split
            assert sorted(back.collect(), key=lambda r: r.user_id) == df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_long_exports_are_cut_into_files(spark, scratch):
    rows = ROWS_PER_FILE * 2 + 5
    path = export_csv(spark.range(0, rows, 1, 1), os.path.join(scratch, "long"))
    files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    starts = [spark.read.csv(os.path.join(path, f), header=True, schema="id long").first().id for f in files]
    assert starts == [0, ROWS_PER_FILE, 2 * ROWS_PER_FILE]
    assert spark.read.csv(path, header=True, schema="id long").distinct().count() == rows

"""Whole runs from the clickstream, checked against a row-by-row pandas version."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickwell.functions.columns import DEFAULT_MISSING_TOKENS
from clickwell.plans import table_jobs
from tests.conftest import data_dir

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]
EPOCH = dt.datetime(1970, 1, 1)
MISSING = set(DEFAULT_MISSING_TOKENS) | {""}


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def _ts(ms):
    return None if pd.isna(ms) else EPOCH + dt.timedelta(milliseconds=int(ms))


def clicks_in_file_order(folder):
    return pq.read_table(os.path.join(data_dir(folder), "clickstream.parquet")).to_pandas()


def brute_prepared(folder, start=1):
    c = clicks_in_file_order(folder)
    return [(start + i, int(r.visitorid), _none(r.event), _ts(r.timestamp))
            for i, r in enumerate(c.itertuples(index=False))]


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: t[0])


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepare_clickstream(spark, folder):
    assert as_rows(table_jobs.prepare_clickstream(spark, data_dir(folder))) == brute_prepared(folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_number_clicks_from_stored_max(spark, folder):
    stored = pq.read_table(os.path.join(data_dir(folder), "raw_events.parquet")).to_pandas()
    start = int(stored["event_id"].max()) + 1 if len(stored) else 1
    got = as_rows(table_jobs.number_clicks_from_stored_max(spark, data_dir(folder)))
    assert got == brute_prepared(folder, start)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clickstream_to_facts(spark, folder):
    expected = []
    for event_id, user, event, ts in brute_prepared(folder):
        if ts is None or event is None or event in MISSING:
            continue
        expected.append((event_id, user, event.strip(" ").lower(), ts, "test", dt.datetime(2026, 8, 1)))
    assert as_rows(table_jobs.clickstream_to_facts(spark, data_dir(folder))) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_clickstream_into_stored_raw(spark, folder):
    stored = pq.read_table(os.path.join(data_dir(folder), "raw_events.parquet")).to_pandas()
    rows = {int(r.event_id): (int(r.event_id), None if pd.isna(r.user_id) else int(r.user_id),
                              _none(r.event_type), None if pd.isna(r.event_ts) else r.event_ts.to_pydatetime())
            for r in stored.itertuples(index=False)}
    for event_id, user, event, ts in brute_prepared(folder):
        if event_id not in rows:
            rows[event_id] = (event_id, user, None if event in MISSING else event, ts)
    expected = [rows[k] for k in sorted(rows)]
    assert as_rows(table_jobs.clickstream_into_stored_raw(spark, data_dir(folder))) == expected

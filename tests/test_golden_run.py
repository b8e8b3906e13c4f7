"""A six-row clickstream through every layer, twice.

Row 2 has a padded type, rows 3 and 4 are identical, row 5 is out of time
order and row 6 has a type of three spaces.
"""

import datetime as dt
import os

from clickwell.operators import quality
from clickwell.plans.runs import run_from_clickstream
from clickwell.plans.warehouse import Warehouse
from clickwell.sources.csv import read_clickstream_csv

# A made-up clickstream export for this test.
GOLDEN = """timestamp,visitorid,event,itemid,transactionid
1700000060500,20,view,501,
1700000000000,10, VIEW ,502,
1700000120001,20,AddToCart,501,
1700000120001,20,AddToCart,501,
1699999999999,10,transaction,502,9001
1700000000000,30,   ,503,
"""


def t(h, m, s, ms):
    return dt.datetime(2023, 11, 14, h, m, s, ms * 1000)


EXPECTED_FACTS = [
    (1, 20, "view", t(22, 14, 20, 500)),
    (2, 10, "view", t(22, 13, 20, 0)),
    (3, 20, "addtocart", t(22, 15, 20, 1)),
    (4, 20, "addtocart", t(22, 15, 20, 1)),
    (5, 10, "transaction", t(22, 13, 19, 999)),
    (6, 30, "", t(22, 13, 20, 0)),
]

EXPECTED_DIM = [
    (10, None, None, t(22, 13, 19, 999), t(22, 13, 20, 0)),
    (20, None, None, t(22, 14, 20, 500), t(22, 15, 20, 1)),
    (30, None, None, t(22, 13, 20, 0), t(22, 13, 20, 0)),
]


def _run(spark, scratch, load_ts, run):
    src = os.path.join(scratch, "clicks.csv")
    if not os.path.exists(src):
        with open(src, "w", encoding="utf-8") as f:
            f.write(GOLDEN)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    run_from_clickstream(wh, read_clickstream_csv(spark, src), os.path.join(scratch, f"exports-{run}"),
                         "test", load_ts, run)
    return wh


def test_golden_clickstream_twice(spark, scratch):
    wh = _run(spark, scratch, "2024-02-01 00:00:00", "first")
    facts = sorted(tuple(r)[:4] for r in wh.table("dds.fact_events").collect())
    assert facts == EXPECTED_FACTS
    dim = sorted(tuple(r) for r in wh.table("dds.dim_users").collect())
    assert [d[:5] for d in dim] == EXPECTED_DIM
    assert {d[5:] for d in dim} == {("test", dt.datetime(2024, 2, 1))}

    report = quality.MartReport(wh.table("dds.dim_users"), wh.table("dds.fact_events"))
    assert tuple(report.row_counts.first()) == (3, 6)
    assert report.orphans.first()[0] == 0
    assert [tuple(r) for r in report.distribution.collect()] == [
        ("addtocart", 2), ("view", 2), ("", 1), ("transaction", 1)]
    stg = quality.StagingReport(wh.table("stg.users"), wh.table("stg.events"))
    assert tuple(stg.null_counts.first()) == (0, 0, 0)

    facts_before = sorted(tuple(r) for r in wh.table("dds.fact_events").collect())
    wh2 = _run(spark, scratch, "2024-02-02 00:00:00", "second")
    assert sorted(tuple(r) for r in wh2.table("dds.fact_events").collect()) == facts_before
    dim2 = sorted(tuple(r) for r in wh2.table("dds.dim_users").collect())
    assert [d[:6] for d in dim2] == [d[:6] for d in dim]
    assert {d[6] for d in dim2} == {dt.datetime(2024, 2, 2)}
    assert {r["load_ts"] for r in wh2.table("stg.events").collect()} == {dt.datetime(2024, 2, 2)}
    assert wh2.table("raw.events").count() == 6

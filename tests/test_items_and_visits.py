"""Moves between items, items of one visit, live visits and linked accounts, against plain computations."""

import os
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from clickwell.operators.accounts import linked_accounts
from clickwell.streaming.visits import visits

CLICKS = "user_id long, item long, event_type string, at long"
MINUTE = 60_000


def plain_visits(rows):
    by_user = defaultdict(list)
    for row in rows:
        by_user[row[0]].append(row)
    for user, own in by_user.items():
        own.sort(key=lambda r: r[3])
        visit = [own[0]]
        for before, row in pairwise(own):
            if row[3] - before[3] > 30 * MINUTE:
                yield user, visit
                visit = []
            visit.append(row)
        yield user, visit


def test_accounts_are_linked_over_others(spark):
    rows = [(5, "a@x"), (9, " A@x "), (9, "b@x"), (7, "B@X"), (3, None), (4, " "), (2, "c@x"), (2, "c@x"), (8, "\tc@x")]
    found = {tuple(r) for r in linked_accounts(spark.createDataFrame(rows, "user_id long, email string")).collect()}
    assert found == {(5, 5, 3), (9, 5, 3), (7, 5, 3), (3, 3, 1), (4, 4, 1), (2, 2, 1), (8, 8, 1)}

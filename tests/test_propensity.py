"""Purchase scores: learned from the past only, and measured as a plain count of pairs would."""

import random

import pytest
from clickwell.operators.propensity import buyers, propensity_quality, purchase_propensity

CLICKS = "user_id long, item long, transactionid long, event_type string, at long"


def test_quality_counts_pairs(spark):
    scores = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, 0.5), (4, 0.1), (5, 0.7)], "user_id long, score double")
    found = propensity_quality(scores, spark.createDataFrame([(1,), (2,), (9,)], "user_id long")).first()
    assert (found.visitors, found.buyers, found.share) == (5, 2, 0.4)
    assert found.ranked_right == pytest.approx((3 + 1.5) / 6) and found.mean_score == pytest.approx(0.54)

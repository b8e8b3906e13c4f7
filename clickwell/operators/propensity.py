"""How likely each visitor is to buy soon, learned from what visitors did before.

The model looks at visitors as they stood some days ago and learns which of them have
bought since.  It then scores them as they stand at the cutoff.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.operators.journeys import DAY

KINDS = ("view", "addtocart", "transaction")
#: Days back over which actions are counted.
RECENT = (7, 30, 60)


def behaviour(clicks: DataFrame, until: int) -> DataFrame:
    """Each visitor with an action before ``until``: how much they did lately, and when they were last seen.

    Nothing here grows with the length of the record, so that the values mean the same at any time.
    Counts and days enter as logarithms, so that a crawler's don't outweigh everyone's.
    """
    age = (F.lit(until) - F.col("at")) / DAY
    counts = [
        F.log1p(F.count(F.when((F.col("event_type") == kind) & (age <= days), 1))).alias(f"{kind}_{days}d")
        for kind in KINDS
        for days in RECENT
    ]
    return clicks.where(F.col("at") < until).groupBy("user_id").agg(*counts, F.log1p(F.min(age)).alias("since_last"))


def buyers(clicks: DataFrame, start: int, days: int) -> DataFrame:
    """Who buys within ``days`` from ``start`` on."""
    return clicks.where((F.col("event_type") == "transaction") & (F.col("at") >= start) & (F.col("at") < start + days * DAY)).select("user_id").distinct()


def labelled(visitors: DataFrame, bought: DataFrame) -> DataFrame:
    """``visitors`` with ``label``, 1 for those in ``bought``."""
    return visitors.join(bought.withColumn("label", F.lit(1.0)), "user_id", "left").fillna(0.0, ["label"])


def learn_propensity(clicks: DataFrame, cutoff: int, days: int = 30) -> Column | None:
    """The probability of a purchase within ``days`` for rows of :func:`behaviour`, learned from actions before ``cutoff`` alone.

    None if nobody came early enough to learn from.  The column holds only the learned weights: the fitted model also
    holds its training summary and with it the session, which can't be sent to executors once the session has observed rows.
    """
    past = clicks.where(F.col("at") < cutoff)
    start = cutoff - days * DAY
    examples = labelled(behaviour(past, start), buyers(past, start, days))
    if examples.isEmpty():
        return None
    features = [c for c in examples.columns if c not in ("user_id", "label")]
    examples = VectorAssembler(inputCols=features, outputCol="features").transform(examples)
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(examples)
    strength = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, features)), F.lit(model.intercept))
    return 1 / (1 + F.exp(-strength))


def purchase_propensity(clicks: DataFrame, cutoff: int, days: int = 30) -> DataFrame:
    """``user_id`` and ``score``, the estimated probability of a purchase in the ``days`` from ``cutoff`` on.

    ``clicks`` are as in :mod:`clickwell.operators.journeys`, ``cutoff`` is in epoch milliseconds.
    Without earlier visitors to learn from, all scores are 0.
    """
    visitors = behaviour(clicks, cutoff)
    probability = learn_propensity(clicks, cutoff, days)
    return visitors.select("user_id", (F.lit(0.0) if probability is None else probability).alias("score"))


def propensity_quality(scores: DataFrame, bought: DataFrame) -> DataFrame:
    """How well scores foretold who bought, in one row: ``visitors``, ``buyers``, their ``share``, the ``mean_score``,
    and ``ranked_right``, the share of pairs of a buyer and another visitor in which the buyer scores higher (ties count half)."""
    by_score = labelled(scores, bought).groupBy(F.round("score", 4).alias("place")).agg(
        F.sum("label").alias("yes"), F.sum(1 - F.col("label")).alias("no"), F.sum("score").alias("total")
    )
    # Rounded scores bound this table at 10,001 rows, which one task can order.
    ordered = by_score.withColumn("right", F.col("yes") * F.expr("sum(no) OVER (ORDER BY place) - no / 2"))
    sums = ordered.agg(*(F.sum(c).alias(c) for c in ("yes", "no", "total", "right")))
    visitors = F.col("yes") + F.col("no")
    return sums.select(
        visitors.cast("long").alias("visitors"), F.col("yes").cast("long").alias("buyers"), F.try_divide("yes", visitors).alias("share"),
        F.try_divide("total", visitors).alias("mean_score"), F.try_divide("right", F.col("yes") * F.col("no")).alias("ranked_right"),
    )

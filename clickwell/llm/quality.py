"""Document quality from pairwise preferences.

A document's strength is a weighted sum of features of its whole text.  The
weights come from all pairs of one good and one bad labelled document.  A pair costs
exp(bad strength - good strength), and the weights have the lowest mean cost.  That mean
is the product of one mean over the good and one over the bad documents, so all pairs
take no more work than all documents.  The strength at the quantile that separates the
labelled shares becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.llm.columns import free_name
from clickwell.llm.worker import release
from clickwell.operators.graph import stored

PENALTY = 1e-3
#: Bins in which strengths are counted to find the threshold.
BINS = 1000

FEATURES = ("upper", "digits", "stops", "marks", "other", "spaces", "word_length", "repeated_words", "repeated_runs", "repeated_lines", "ends", "length")
_CLASSES = np.zeros((256, 6))
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?'\"()-")):
    _CLASSES[list(_chars), _i] = 1
_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum() and not _CLASSES[b].any()], 4] = 1
_CLASSES[[9, 10, 11, 12, 13, 32], 5] = 1


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES``, each about 0 to 1; an empty or NULL text has zeros."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    shares = np.bincount(data, minlength=256) @ _CLASSES / len(data)
    lines = [x for x in text.split("\n") if x]
    runs = max(1, len(words) - 2)
    return [
        *shares.tolist(),
        min(1.0, len(data) / len(words) / 20),
        1 - len(set(words)) / len(words),
        1 - len(set(zip(words, islice(words, 1, None), islice(words, 2, None)))) / runs if len(words) > 2 else 0.0,
        1 - len(set(lines)) / len(lines),
        sum(x[-1] in ".!?" for x in lines) / len(lines),
        min(1.0, np.log1p(len(words)) / 10),
    ]


def features(text: Column) -> Column:
    """An array with the values of ``FEATURES``."""

    @F.arrow_udf("array<double>")
    def values(texts: pa.Array) -> pa.Array:
        release()
        return pa.array([text_features(t.as_py()) for t in texts], type=pa.list_(pa.float64()))

    return values(text)


@dataclass
class QualityRanker:
    """Strength = weights . features; documents at or above the threshold are good."""

    weights: list[float]
    threshold: float

    def strength(self, values: Column) -> Column:
        return sum((F.lit(w) * values[i] for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self, values: Column) -> Column:
        """0 to 1 and monotone in the strength; 0.5 at the threshold."""
        above = self.strength(values) - self.threshold
        return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), above))))


def _kind_sums(values: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For good and for bad rows: how many there are, and the sums of exp(-strength) (of exp(strength) if bad),
    alone, times the features and times their products."""
    sums = []
    for kind, sign in ((good, -1), (~good, 1)):
        rows = values[kind]
        cost = np.exp(sign * (rows @ weights))
        sums.append(np.concatenate([[len(rows), cost.sum()], cost @ rows, ((rows * cost[:, None]).T @ rows).ravel()]))
    return np.array(sums)


def _fit_weights(sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The weights with the lowest mean cost of all pairs, given what :func:`_kind_sums` finds over all rows for any weights."""
    size = len(FEATURES)

    def costs(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The mean cost of all pairs with its first and second derivatives."""
        good, bad = (row[1:] / row[0] for row in sums(weights))
        first, second = (-good[1 : size + 1], bad[1 : size + 1]), [x[size + 1 :].reshape(size, size) for x in (good, bad)]
        mixed = np.outer(*first)
        bend = second[0] * bad[0] + second[1] * good[0] + mixed + mixed.T
        slope = first[0] * bad[0] + first[1] * good[0]
        return good[0] * bad[0] + PENALTY / 2 * weights @ weights, slope + PENALTY * weights, bend + PENALTY * np.eye(size)

    weights = np.zeros(size)
    cost, slope, bend = costs(weights)
    for _ in range(50):
        step = -np.linalg.solve(bend, slope)
        step *= min(1, 5 / max(np.abs(step).max(), 1e-300))
        while (found := costs(weights + step))[0] > cost and np.abs(step).max() >= 1e-6:
            step /= 2
        if found[0] > cost:
            break
        weights, (cost, slope, bend) = weights + step, found
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _one_kind(good: int, bad: int) -> QualityRanker:
    """With one kind of label only, nothing is preferred."""
    return QualityRanker([0.0] * len(FEATURES), 0.0 if good or not bad else 1.0)


def fit_ranker(values: np.ndarray, good: np.ndarray) -> QualityRanker:
    """Learn from feature rows in memory and their labels."""
    bad = int((~good).sum())
    if bad in (0, len(good)):
        return _one_kind(len(good) - bad, bad)
    weights = _fit_weights(lambda w: _kind_sums(values, good, w))
    # Half-way between the neighbours of the quantile that leaves the labelled share of bad documents below.
    return QualityRanker(weights.tolist(), float(np.sort(values @ weights)[bad - 1 : bad + 1].mean()))


def _middle(rows: DataFrame, value: Column, below: int) -> float:
    """Half-way between the two neighbouring values that have ``below`` rows up to the lower one.

    Rows are counted in bins of equal width.  While both values lie in one bin, that bin is divided again.
    """
    values = rows.select(value.alias("v"))
    low, high = values.agg(F.min("v"), F.max("v")).first()
    while low < high:
        place = F.least(F.floor((F.col("v") - low) / (high - low) * BINS), F.lit(BINS - 1))
        bins = values.where(F.col("v").between(low, high)).groupBy(place.alias("bin")).agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        bins = sorted(bins.collect())  # at most BINS
        for i, found in enumerate(bins):
            if below <= found.n:
                break
            below -= found.n
        if below == found.n:
            return (found.high + bins[i + 1].low) / 2
        low, high = found.low, found.high
    return low


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityRanker:
    """Fit on all labelled documents, as :func:`fit_ranker` does in memory.

    Label 1 is good and 0 is bad; rows with a NULL id or label teach nothing.  Only sums over the
    features and counts come to the driver.
    """
    known = labels.select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("good")).where("id IS NOT NULL AND good IS NOT NULL")
    # Features are taken before the join, so that no text is shuffled.
    rows = docs.select(F.col(id_column).alias("id"), features(F.col(text_column)).alias("values")).join(known, "id")
    rows = stored(rows.select("values", "good"), "quality-features")
    counts = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).first()
    if not counts.good or not counts.bad:
        return _one_kind(*counts)

    def sums(weights: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                values = batch.column(0).flatten().to_numpy().reshape(-1, len(FEATURES))
                total = total + _kind_sums(values, batch.column(1).to_numpy(zero_copy_only=False), weights)
            if np.ndim(total):
                yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "value"])

        added = rows.mapInArrow(part, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
        return added.orderBy("place").toArrow().column("value").to_numpy().reshape(2, -1)

    ranker = QualityRanker(_fit_weights(sums).tolist(), 0.0)
    ranker.threshold = _middle(rows, ranker.strength(F.col("values")), counts.bad)
    return ranker


def score_quality(docs: DataFrame, ranker: QualityRanker, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 good, 0 bad), replacing columns of these names."""
    docs = docs.drop("score", "predicted")
    values = free_name(docs, "features")
    scored = docs.withColumn(values, features(F.col(text_column))).withColumn("score", ranker.score(F.col(values)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop(values)

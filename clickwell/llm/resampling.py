"""Importance resampling of documents towards a target collection.

Words and pairs of neighbouring words are hashed to buckets.  A bucket's gain is the log ratio
of its share in the target to its share in the documents, and a document's weight is the mean
gain of its features.  A random part that depends on the document's id alone is added to each weight, so
that taking the highest scores draws documents in proportion to their importance, without replacement.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.llm.columns import free_name
from clickwell.operators.graph import stored
from clickwell.llm.text_pieces import text_pieces
from clickwell.operators.numbering import number_by

BUCKETS = 10_000
#: Log ratios are counted in thousandths.
SCALE = 1_000
#: Keys that one round of the selection compares all rows with.
PIVOTS = 15
#: Lower-cases A-Z; all other ASCII characters but digits and a-z separate words.
WORDS = bytes.maketrans(
    bytes(b for b in range(128) if not chr(b).isdigit() and not chr(b).islower()),
    bytes(ord(chr(b).lower()) if chr(b) in string.ascii_uppercase else 32 for b in range(128) if not chr(b).isdigit() and not chr(b).islower()),
)


def feature_buckets(text: bytes | None, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The buckets of all words and pairs of neighbouring words of a text, piece by piece."""
    last = None
    for piece in text_pieces(text, WORDS):
        words = piece.split()
        if not words:
            continue
        single = list(map(crc32, words))
        # The checksum of a pair goes on from that of its first word.
        firsts, seconds = (single, words[1:]) if last is None else ([last, *single], words)
        pairs = map(crc32, map(b" ".__add__, seconds), firsts)
        yield np.fromiter(chain(single, pairs), dtype=np.int64, count=len(single) + len(seconds)) % buckets
        last = single[-1]


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in feature_buckets(text.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        yield pa.record_batch([np.arange(buckets), total], names=["bucket", "n"])

    found = texts.select(F.col(text_column).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for row in found.collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares, rounded down."""
    n, of_documents, of_target = len(documents), sum(documents), sum(target)
    ratios = (((t + 1) * (of_documents + n)) / ((s + 1) * (of_target + n)) for s, t in zip(documents, target))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], dtype=np.int64)


def add_weights(docs: DataFrame, gains: np.ndarray, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_features`` and ``weight``, the mean gain of the features, rounded down; 0 without any."""

    @F.arrow_udf("struct<n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        sizes, weights = [], []
        for text in texts:
            size = total = 0
            for found in feature_buckets(text.as_py(), len(gains)):
                size += len(found)
                total += int(gains[found].sum())
            sizes.append(size)
            weights.append(total // size if size else 0)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], names=["n_features", "weight"])

    docs = docs.drop("n_features", "weight")
    found = free_name(docs, "found")
    weighed = docs.withColumn(found, weigh(F.col(text_column).cast("binary")))
    return weighed.withColumns({c: F.col(found)[c] for c in ("n_features", "weight")}).drop(found)


def random_part(seed: int, key: Column) -> Column:
    """A draw from the Gumbel distribution that is fixed by the seed and the key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(share)))


def key_at(rows: DataFrame, columns: list[str], place: int) -> tuple | None:
    """The values of ``columns``, without NULLs, in the row at ``place`` (from 1) by ascending order; None beyond the last.

    Each round picks random keys among the rows still in question and counts exactly how many
    rows lie below, at and between them.  Only these counts come to the driver.
    """
    key, left, turn = F.struct(*columns), rows.select(*columns), 0
    if place < 1:
        return None
    while True:
        draws = [F.min_by(key, F.xxhash64(*columns, F.lit(turn * PIVOTS + i))).alias(f"p{i}") for i in range(PIVOTS)]
        pivots = sorted({tuple(p) for p in left.agg(*draws).first() if p is not None})
        if not pivots:
            return None
        fixed = [F.struct(*(F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(columns, p))) for p in pivots]
        # Even sections lie between two pivots, odd ones at a pivot.
        section = sum(((key >= p).cast("int") + (key > p).cast("int") for p in fixed), F.lit(0))
        counts = {r.section: r["count"] for r in left.groupBy(section.alias("section")).count().collect()}
        at = 0
        while at <= 2 * len(pivots) and place > counts.get(at, 0):
            place -= counts.get(at, 0)
            at += 1
        if at > 2 * len(pivots):
            return None
        if at % 2:
            return pivots[at // 2]
        if at:
            left = left.where(key > fixed[at // 2 - 1])
        if at // 2 < len(fixed):
            left = left.where(key < fixed[at // 2])
        turn += 1


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, preferring those like ``target``.

    Returns ``id_column``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; the ranks go from 1
    down the scores, equal scores by ascending id, and are NULL for documents not drawn.  Ids are whole numbers.
    NULL and empty texts have no features and are never drawn.  A NULL id comes after all others.  Of rows that
    repeat an id and its score, as many are drawn as fit.  Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, target_column))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    score = (F.col("weight") + random_part(seed, F.col("id"))).alias("score")
    scored = stored(add_weights(texts, gains).select("id", "n_features", "weight", score), "scores")

    # A text of n words has n + (n - 1) features.
    eligible = F.col("n_features") >= max(1, 2 * min_words - 1)
    order = {"down": -F.col("score"), "up": F.coalesce("id", F.lit((1 << 63) - 1))}
    keyed = scored.withColumns(order)
    wanted = keyed.where(eligible).count() * percent // 100
    last = key_at(keyed.where(eligible), ["down", "up"], wanted)
    drawn = F.lit(False) if last is None else eligible & ((F.col("down") < last[0]) | (F.col("down") == last[0]) & (F.col("up") <= last[1]))
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    ranked = number_by(keyed.where(drawn), [F.col("down"), F.col("up"), F.col("weight")], "rank")
    return ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")).union(
        keyed.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    )

"""Resampled documents against a plain computation over all rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickwell.llm.resampling import key_at, resample
from tests.conftest import data_dir


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(docs, target):
    features = {i: plain_features(t) for i, t in docs}
    own, other = Counter(b for f in features.values() for b in f), Counter(b for t in target for b in plain_features(t))
    s, t = own.total(), other.total()
    gain = lambda b: math.floor(1000 * math.log((other[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000))))
    found = {}
    for i, f in features.items():
        weight = math.floor(sum(map(gain, f)) / len(f)) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        found[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((-found[i][2], i) for i in found if len(features[i]) >= 39)
    ranks = {i: r + 1 for r, (_, i) in enumerate(able[: 25 * len(able) // 100])}
    return {(i, *values, ranks.get(i)) for i, values in found.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_against_plain_computation(spark, scale):
    docs, target = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet") for t in ("documents", "benchmark"))
    found = resample(docs, target).collect()
    expected = plain_resample([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], [r.text for r in target.select("text").collect()])
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr("clickwell.llm.text_pieces.PIECE", 50)
    texts = [r.text for r in odd_docs.collect()]
    found = resample(odd_docs, odd_docs, percent=50).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: r.n_features for r in found} == {i: len(plain_features(t)) for i, t in enumerate(texts)}
    assert [r["rank"] for r in found if r["rank"]] == [1]
    assert resample(no_docs, odd_docs).collect() == []
    repeated = odd_docs.withColumn("doc_id", F.when(F.col("doc_id") < 7, F.col("doc_id")))
    assert sorted(r["rank"] for r in resample(repeated.union(repeated), odd_docs, percent=75, min_words=3).collect() if r["rank"]) == list(range(1, 10))


def test_key_at_any_place(spark):
    values = [(i * 7919 % 101 // 3, i % 5) for i in range(300)]
    rows = spark.createDataFrame(values, "a long, b long")
    for place in (1, 2, 150, 299, 300):
        assert key_at(rows, ["a", "b"], place) == sorted(values)[place - 1]
    assert key_at(rows, ["a", "b"], 301) is None and key_at(rows, ["a", "b"], 0) is None

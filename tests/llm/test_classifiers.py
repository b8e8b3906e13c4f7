"""Quality and language models on held-out rows, and sharding."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwell.llm.jobs import document_languages, quality_scores
from clickwell.llm.language_id import FOREIGN, byte_limits, fit_model, identify_languages, learn_languages
from clickwell.llm.quality import FEATURES, fit_ranker, learn_quality, score_quality, text_features
from clickwell.llm.sharding import assign_shards, lookup_table
from tests.conftest import data_dir


def test_held_out_quality(spark):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet"))
    rows = quality_scores(spark, data_dir("sf0.01")).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 0), (4, 1), (9, None), (None, 1)], "doc_id long, quality int")
    rows = score_quality(odd_docs, learn_quality(odd_docs, labels)).collect()
    assert len(rows) == 11 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert rows[0].score == rows[1].score
    nothing = learn_quality(no_docs, labels)
    assert {r.predicted for r in score_quality(odd_docs, nothing).collect()} == {1}
    assert score_quality(no_docs, nothing).collect() == []


def test_preferences_set_the_weights():
    draw = np.random.default_rng(0)
    values = draw.random((2000, len(FEATURES)))
    good = values[:, 1] - values[:, 0] > 0.2
    ranker = fit_ranker(values, good)
    strength = values @ np.array(ranker.weights)
    assert ((strength >= ranker.threshold) == good).mean() > 0.98


def test_every_labelled_document_counts(spark):
    # Made-up texts: more capitals and fewer digits are better, with some labels the wrong way round.
    docs = spark.range(24_000).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.expr("repeat('AB ', int(hash(id, 1) & 7))"), F.expr("repeat('12 ', int(hash(id, 2) & 7))"), F.expr("repeat('word ', 3 + int(hash(id, 3) & 7))")).alias("text"),
        F.expr("int((hash(id, 1) & 7) + (hash(id, 4) & 3) > (hash(id, 2) & 7))").alias("quality"),
    )
    rows = docs.orderBy("doc_id").collect()
    every = fit_ranker(np.array([text_features(r.text) for r in rows]), np.array([r.quality == 1 for r in rows]))
    found = learn_quality(docs, docs)
    assert found.weights == pytest.approx(every.weights, rel=1e-6, abs=1e-6) and found.threshold == pytest.approx(every.threshold, abs=1e-6)


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, data_dir("sf0.01")).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_code_lengths_follow_the_counts():
    model = fit_model(["ab"], ["xx"], [3])
    # In " ab ", every byte has followed its longest context three times, with one escape to be paid for.
    assert model.costs(["ab"])[0, 0] == pytest.approx(3 * np.log2(4 / 3), rel=1e-5)
    # "b" after a space: escapes from that context and then the share of "b" without context.
    start = np.log2(4) + np.log2(12 / 3)
    assert model.costs(["b"])[0, 0] == pytest.approx(start + np.log2(4 / 3), rel=1e-5)


def test_many_words_leave_room_for_rare_languages(spark):
    # Made-up words: 210,000 that occur twice in one language, and three that occur once in another.
    words = F.array_join(F.transform(F.sequence(F.lit(100_000), F.lit(310_000)), lambda i: F.translate(i.cast("string"), "0123456789", "abcdefghij")), " ")
    docs = spark.range(1).select(F.lit(1).alias("doc_id"), F.concat_ws(" ", words, words).alias("text"), F.lit("aa").alias("lang"))
    model = learn_languages(docs.union(spark.createDataFrame([(2, "qoph zuzu wyrt", "zz")], docs.schema)))
    assert model.languages == ["aa", "zz"] and model.costs(["zuzu"])[0].argmin() == 1


def test_models_and_limits_take_every_labelled_document(spark):
    # Made-up texts: 3,000 documents of one language, each with a word of its own.
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    docs = spark.range(1_000, 4_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("q"), word).alias("text"), F.lit("xx").alias("lang"))
    model = learn_languages(docs)
    words = [r.text for r in docs.collect()]
    every = fit_model(words, ["xx"] * len(words), [1] * len(words))
    assert all(np.array_equal(a[0], b[0]) and np.allclose(a[1], b[1]) for a, b in zip(model.bytes, every.bytes, strict=True))
    bits = sorted(r.byte_bits for r in identify_languages(docs, model).collect())
    assert byte_limits(docs, model).first().limit == pytest.approx(FOREIGN * bits[int(0.99 * len(bits)) - 1])


def test_languages_of_odd_rows(odd_docs, no_docs):
    rows = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(odd_docs, learn_languages(odd_docs)).collect()}
    assert all(rows[i] == ("und", 0.0) for i in (0, 1, 2, 10)) and rows[4] == ("xx", 1.0) and len(rows) == 11
    untaught = identify_languages(odd_docs, learn_languages(no_docs))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    before, after = lookup_table(names, 5003), lookup_table(names[:-1], 5003)
    shares = Counter(before).values()
    assert max(shares) - min(shares) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.15 * 5003
    with pytest.raises(ValueError):
        lookup_table(names, 5000)


def test_shards_of_odd_rows(odd_docs, no_docs):
    docs = odd_docs.withColumn("doc_id", F.expr("nullif(doc_id, 3)")).withColumnRenamed("score", "shard")
    rows = assign_shards(docs.union(docs), "doc_id", ["a", "b", "c"]).collect()
    assert len({(r.doc_id, r.shard) for r in rows}) == 11 and {r.shard for r in rows} <= {"a", "b", "c"}
    assert assign_shards(no_docs, "doc_id", ["a"]).collect() == []


def test_texts_without_letters_have_no_language(spark):
    model = fit_model(["hello", "bonjour"], ["en", "fr"], [3, 3])
    texts = ["½ ②", "12 _ !", "", None, "a½"]
    found = identify_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [(r.lang_pred == "und", r.score == 0) for r in found] == [(True, True)] * 4 + [(False, False)]

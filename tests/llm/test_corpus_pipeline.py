"""The stages hand on documents and keep what they should."""

import base64
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, data_dir("sf0.001"))
        assert after.columns == docs.columns and 0 < after.count() <= before.count()
        before = after
    rows = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert {r[0] for r in rows.select("doc_id").distinct().collect()} == {r[0] for r in before.select("doc_id").collect()}


def test_texts_in_no_known_language_go(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    draw = random.Random(4)
    # Made up for the test: random letters, encoded random bytes, and a language that no document is labelled with.
    noise = [
        " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(100)),
        base64.b64encode(draw.randbytes(900)).decode(),
        "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 5,
    ]
    mixed = docs.union(spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(noise)], docs.schema))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, mixed, "").select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_on_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.union(odd_docs.where("doc_id IN (3, 4)")).union(odd_docs.selectExpr("NULL AS doc_id", "text", "lang", "score").where("text = 'x'"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir("sf0.001"))
        assert kept.columns == docs.columns and {r.text for r in kept.collect()} <= {r.text for r in docs.collect()}
        assert stage(spark, no_docs, data_dir("sf0.001")).collect() == []
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, "").collect()} == {*range(11), None}
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [0, 2, 3, 3, 4, 4, 7, 9, 10]


def test_documents_without_any_language_label_stay(spark, odd_docs):
    kept = corpus_pipeline.keep_known_languages(spark, odd_docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7, 8, 9]


def test_languages_are_predicted_once(spark, odd_docs, capsys):
    corpus_pipeline.keep_known_languages(spark, odd_docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [") == 2  # for the texts, and for the limits of the languages

"""From raw documents to training sequences, in stages that are each written before the next.

``run(spark, tables_dir)`` applies all stages to the ``documents`` table and returns the
packed sequences.  A stage that fails can be run again from what its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators.graph import stored
from clickwell.llm.exact_duplicates import find_exact_duplicates
from clickwell.llm.jobs import held_out, read_table, tokenizer_file
from clickwell.llm.language_id import byte_limits, identify_languages, learn_languages
from clickwell.llm.near_duplicates import find_near_duplicates
from clickwell.llm.packing import pack_documents
from clickwell.llm.quality import learn_quality, score_quality


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose predicted quality is good; all of them if none is labelled as bad.  NULL and empty texts are scored as well."""
    model = learn_quality(docs.where(~held_out(F.col("doc_id"))), read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a learned language; those without any letter go, as do noise, encoded data and unknown languages.

    If no document is labelled with its language, there is nothing to compare with, and all that have a letter stay.
    """
    labelled = docs.where(~held_out(F.col("doc_id")))
    model = learn_languages(labelled)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = F.broadcast(byte_limits(labelled, model))
    found = identify_languages(docs, model)
    return found.join(known, (found.lang_pred == known.language) & (found.byte_bits <= known["limit"]), "left_semi").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id; NULL and empty texts are equal.  Rows that repeat id and text all stay."""
    return find_exact_duplicates(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each class of near copies, the document with the smallest id; those without an id stay."""
    copies = find_near_duplicates(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

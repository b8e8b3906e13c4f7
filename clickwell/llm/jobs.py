"""The corpus operators over a folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each function takes the session and the folder and returns one row per document, piece
or page.  Tokenizer files are looked for in the folder that the environment variable
``TOKENIZER_DIR`` names, which every machine has under the same path.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.exact_duplicates import find_exact_duplicates
from clickwell.llm.fingerprints import as_text, fingerprint, likeness, spliced_anchors, with_next_text
from clickwell.llm.html_text import extract_text
from clickwell.llm.language_id import identify_languages, learn_languages
from clickwell.llm.language_model import learn_language_model, score_texts
from clickwell.llm.near_duplicates import find_near_duplicates
from clickwell.llm.packing import pack_documents
from clickwell.llm.quality import learn_quality, score_quality
from clickwell.llm.resampling import resample
from clickwell.llm.sentencepiece_bpe import decode_ids, encode_text
from clickwell.llm.sharding import assign_shards
from clickwell.llm.token_files import read_token_files, write_token_files
from clickwell.session import new_work_dir

SHARDS = [f"shard-{i:03}" for i in range(256)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The third of all documents that models never learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, so that many readers get even shares of the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return assign_shards(docs, "doc_id", SHARDS)


def encode_sentencepiece(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = read_table(spark, tables_dir, "documents").select("doc_id", encode_text(F.col("text"), model).alias("ids"))
    return ids.withColumn("decoded", decode_ids(F.col("ids"), model)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs.where(~held_out(F.col("doc_id"))), read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def indexed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus to indexed token files and report each document from them."""
    folder = new_work_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), dtype="<u2") for x in batch.column(2)]
            lengths = pa.array([len(x) for x in ids], pa.int64())
            sums = pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), lengths, sums], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, folder).mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint against those of an edited copy and of the next document.

    In the edited copy, the start of the next document replaces the last quarter.
    """
    docs = with_next_text(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    length = F.char_length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = docs.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), length - quarter), F.substring(F.col("next_text"), F.lit(1), quarter)))
    marked = edited.withColumns({
        "marks": fingerprint(F.col("text"), F.col("anchors")),
        "next_marks": fingerprint(F.col("next_text"), F.col("next_anchors")),
        "edited_marks": fingerprint(F.col("edited"), spliced_anchors(F.col("edited"), length - quarter, F.col("anchors"), F.col("next_anchors"))),
    })
    return marked.select(
        F.col("id").alias("doc_id"),
        length.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most 2048 ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those whose words are like the benchmark's."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a language model learned from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_back = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = learn_language_model(docs.where(~held_back))
    return score_texts(docs, model).select(
        "doc_id", held_back.alias("held_out"), "n_tokens", "n_known", F.lit(int(model.words.total)).cast("long").alias("train_tokens"), "base_score", "score"
    )

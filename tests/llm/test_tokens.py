"""Encoding, packing and token files against the tokenizer libraries."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickwell.llm.packing import pack_documents, piece_lengths
from clickwell.llm.sentencepiece_bpe import decode_ids, encode_text, encoder, list_array
from clickwell.llm.token_files import PerfectHash, TokenIndex, look_up, read_token_files, write_token_files
from clickwell.llm.word_tokens import word_tokenizer
from tests.llm.conftest import tokenizer

PIECES, WORDS = tokenizer("piece_bpe_32k.model"), tokenizer("word_bpe_49k.json")
ATOMS = [*"abcdefghi .,'’!?-09 \t\n\r\x0b\x1c\x85\xa0éÉüßİΣς½٣日本한́̈▁", "</s>", "  ", "    ", "\0", "'s", "don't", "<|endoftext|>", "aaaa", "the ", " in", "ing", "😀"]


def made_up_texts(n):
    draw = random.Random(5)
    texts = ["".join(draw.choice(ATOMS) for _ in range(draw.choice((1, 3, 8, 30)))) for _ in range(n)]
    return [*texts, "", "a" * 999, "ab" * 500, "aab" * 333, " " * 77, "the" * 300]


def test_sentencepiece_ids_and_texts_equal_the_library():
    import sentencepiece

    library, own, texts = sentencepiece.SentencePieceProcessor(model_file=PIECES), encoder(PIECES), made_up_texts(3000)
    encoded = own.encode(texts)
    for text, ids, back in zip(texts, encoded, own.decode(list_array(encoded, pa.int32())).to_pylist()):
        assert ids.tolist() == [*library.encode(text), library.eos_id()], text
        assert back == library.decode(ids.tolist()), text


def test_decoding_parts_of_a_column():
    own = encoder(PIECES)
    arrays = pa.array([[own.end_id], None, own.encode(["two words"])[0].tolist(), []], pa.list_(pa.int32()))
    assert own.decode(arrays).to_pylist() == ["", None, "two words", ""]
    assert own.decode(arrays[1:3]).to_pylist() == [None, "two words"] and own.decode(arrays[:0]).to_pylist() == []


def test_sentencepiece_columns(spark, odd_docs, no_docs):
    ids = odd_docs.select("text", encode_text(F.col("text"), PIECES).alias("ids"))
    rows = ids.select("text", "ids", decode_ids(F.col("ids"), PIECES).alias("back")).collect()
    assert [r.back for r in rows] == [r.text or "" for r in rows]
    assert rows[0].ids == rows[1].ids == [2]
    assert no_docs.select(encode_text(F.col("text"), PIECES)).collect() == []


def test_word_ids_equal_the_library():
    own = word_tokenizer(WORDS)
    for text in made_up_texts(3000):
        assert np.frombuffer(own.encode(text), "<u2").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_piece_lengths():
    assert piece_lengths(2048 * 2 + 5) == [2048, 2048, 4, 1]
    for n in (*range(1, 300), 4095, 10_001):
        pieces = piece_lengths(n, 64)
        assert sum(pieces) == n and all(p & (p - 1) == 0 and p <= 64 for p in pieces)


def test_packing_covers_every_id_once(odd_docs, no_docs):
    library = word_tokenizer(WORDS).tokenizer
    rows = pack_documents(odd_docs, WORDS).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    for doc in odd_docs.collect():
        pieces = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert b"".join(r.ids for r in pieces) == ids.tobytes()
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(ids) for r in pieces)
    assert pack_documents(no_docs, WORDS).collect() == []
    with pytest.raises(ValueError):
        pack_documents(odd_docs, WORDS, max_length=100)


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000)
    assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(5000))
    lengths = np.arange(5000)
    index = TokenIndex.from_bytes(TokenIndex.build(keys, lengths).to_bytes())
    firsts, rows = index.find(keys)
    assert firsts.tolist() == list(range(5000)) and set(rows.tolist()) == {1}
    assert np.diff(index.offsets).tolist() == lengths.tolist()
    assert (index.find(keys + 1)[0] >= 0).sum() == 0
    assert TokenIndex.build(keys[:0], lengths[:0]).find(keys)[0].max() == -1


def test_token_files_round_trip(spark, scratch, odd_docs, no_docs):
    write_token_files(odd_docs.repartition(3), f"{scratch}/tokens", WORDS, end_id=2)
    rows = read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    texts, start = {r.doc_id: r.text for r in odd_docs.collect()}, 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        assert r.ids == word_tokenizer(WORDS).encode(texts[r.doc_id]) + b"\2\0" and r.start == start
        start += len(r.ids) // 2
    assert [x.tobytes() for x in look_up(spark, f"{scratch}/tokens", rows[4].doc_id)] == [rows[4].ids]
    assert look_up(spark, f"{scratch}/tokens", 777) == []
    write_token_files(no_docs, f"{scratch}/none", WORDS, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").collect() == []


def test_files_return_every_row_of_a_repeated_id(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one"), (1, "one and two and three"), (2, "four")], "doc_id long, text string").coalesce(1)
    write_token_files(docs, f"{tmp_path}/tokens", tokenizer("word_bpe_49k.json"), end_id=2)
    rows = sorted(read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 1, 2] and rows[0].ids != rows[1].ids
    assert [r.start for r in rows] == [0, len(rows[0].ids) // 2, (len(rows[0].ids) + len(rows[1].ids)) // 2]
    assert [x.tobytes() for x in look_up(spark, f"{tmp_path}/tokens", 1)] == [r.ids for r in rows[:2]]


def test_sequences_of_one_length_lie_together(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("one two "), (F.col("id") % 7).cast("int")).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = pack_documents(docs, WORDS).withColumn("task", F.spark_partition_id()).orderBy("sequence_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    changes = sum((a.task, a.length) != (b.task, b.length) for a, b in zip(rows, rows[1:])) + 1
    assert changes == len({(r.task, r.length) for r in rows}) and len({r.task for r in rows if r.length == 1}) > 3

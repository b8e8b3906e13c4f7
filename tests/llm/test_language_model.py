"""The language model against a plain one with dictionaries."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickwell.llm import hash_arrays, language_model
from clickwell.llm.language_model import END, discounts, learn_language_model, score_texts
from tests.conftest import data_dir


def plain_words(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in folded).split(" ") if w]


class PlainModel:
    def __init__(self, texts):
        sequences = [["", *plain_words(t), ""] for t in texts]
        self.words = Counter(w for s in sequences for w in s[1:])
        self.pairs = Counter(p for s in sequences for p in zip(s, s[1:]))
        self.begins, self.follows = Counter(), Counter(b for _, b in self.pairs)
        for (a, _), n in self.pairs.items():
            self.begins[a] += n
        off = lambda counts: discounts(tuple(sum(n == i for n in counts.values()) for i in range(1, 5)))
        self.off, self.off_alone = off(self.pairs), off(self.follows)

    def share(self, a, b):
        size = len(self.pairs)
        freed = sum(self.off_alone[min(n, 3)] for n in self.follows.values()) / size
        n = self.follows[b]
        alone = (n - self.off_alone[min(n, 3)]) / size + freed / (len(self.words) + 1)
        if not self.begins[a]:
            return alone
        spare = sum(self.off[min(n, 3)] for (x, _), n in self.pairs.items() if x == a) / self.begins[a]
        n = self.pairs[a, b]
        return (n - self.off[min(n, 3)]) / self.begins[a] + spare * alone


LINES = ["a b c a b", "A b\tc\nd", "a b é É", None, "", "b c a b c", "e f g h a b c d", "a b", "a b c d e"]


def test_against_plain_model(spark):
    plain = PlainModel(LINES)
    new = [*LINES, "a unknown b", "Unknown", "d\va"]
    docs = spark.createDataFrame([(t, "own") for t in LINES], "text string, score string").repartition(3)
    model = learn_language_model(docs)
    total, words = plain.words.total(), len(plain.words)
    assert (model.words.total, model.words.keys) == (total, words)
    for row in score_texts(spark.createDataFrame([(t, "own") for t in new], docs.schema), model).collect():
        tokens = [*plain_words(row.text), ""]
        assert row.n_tokens == len(tokens) and row.n_known == sum(t in plain.words for t in tokens)
        assert row.base_score == pytest.approx(sum(math.log10((plain.words[t] + 0.5) / (total + 0.5 * (words + 1))) for t in tokens))
        assert row.score == pytest.approx(sum(math.log10(plain.share(a, b)) for a, b in zip(["", *tokens], tokens)))


def test_shares_add_up_to_one(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    model = learn_language_model(docs)
    words = sorted({w for r in docs.select("text").collect() for w in plain_words(r.text)})
    hashes = np.array([END, 12345, *(xxh3_64_intdigest(w.encode()) for w in words)], dtype=np.uint64)
    for first in (END, 12345, int(hashes[2]), int(hashes[-1])):
        pairs = np.stack([np.full(len(hashes), first, dtype=np.uint64), hashes], axis=1).ravel()
        assert (10 ** model.score(pairs)[1][::2]).sum() == pytest.approx(1)


def test_unseen_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    model = learn_language_model(docs.where("doc_id % 5 <> 1"))
    row = score_texts(docs.where("doc_id % 5 = 1"), model).agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.avg((F.col("score") > F.col("base_score")).cast("int")).alias("better")).first()
    assert row.score > row.base and row.better > 0.9


def test_many_parts_blocks_and_pieces(spark, monkeypatch):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text")
    usual = learn_language_model(docs)
    monkeypatch.setattr(hash_arrays, "PART_KEYS", 500)
    model = learn_language_model(docs.repartition(5))
    assert len(model.pairs.parts) > 8 and (model.words.total, model.pairs.seen, model.neighbours.seen) == (usual.words.total, usual.pairs.seen, usual.neighbours.seen)
    texts = [r.text.encode() for r in docs.where("text IS NOT NULL").limit(50).collect()]
    whole = [w for _, w in language_model.word_blocks(texts)]
    monkeypatch.setattr(language_model, "BLOCK", 7)
    monkeypatch.setattr(language_model.text_pieces, "__defaults__", (100,))
    parts = list(language_model.word_blocks(texts))
    assert len(parts) > 100 and np.array_equal(np.concatenate(whole), np.concatenate([w for _, w in parts]))
    each = model.score(np.concatenate([[END], whole[0]]).astype(np.uint64))[1]
    assert np.allclose(each, usual.score(np.concatenate([[END], whole[0]]).astype(np.uint64))[1])


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    model = learn_language_model(no_docs)
    found = score_texts(odd_docs, model).collect()
    assert [r.n_known for r in found] == [0] * len(found) and all(math.isfinite(r.score) for r in found)
    model = learn_language_model(odd_docs)
    assert all(math.isfinite(r.score) and r.n_known == r.n_tokens for r in score_texts(odd_docs, model).collect())
    assert score_texts(no_docs, model).collect() == []

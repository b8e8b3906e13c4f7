"""Word-pair language model with interpolated, modified Kneser-Ney smoothing.

Spark counts words and pairs of neighbouring words.  The counts are stored as sorted hash arrays,
which the scoring workers map into memory.  A pair's share among those with the same first word
is lowered by a discount, and what that frees goes to words by the number of different words they
follow, and from there in equal parts to all words, the unknown one included.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickwell.llm.columns import free_name
from clickwell.llm.hash_arrays import HashArrays, write_hash_arrays
from clickwell.llm.text_pieces import text_pieces
from clickwell.llm.worker import held

#: Lower-cases A-Z and makes all ASCII white space one kind.
FOLD = bytes.maketrans(string.ascii_uppercase.encode() + b"\t\n\v\f\r", string.ascii_lowercase.encode() + b" " * 5)
#: The end of a text counts as a word, and as the one before the first word of the next text.
END = xxh3_64_intdigest(b"")
#: Words that are looked up together.
BLOCK = 400_000
#: Different keys that a task gathers before it hands on their counts.
GATHERED = 4_000_000
#: Multiplying by an odd number spreads keys evenly and can be undone.
SPREAD = 0x9E3779B97F4A7C15
GATHER = pow(SPREAD, -1, 1 << 64)
HALF = np.uint64(32)


def word_blocks(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashed words of all texts in order, each text followed by ``END``, with the number of each word's text."""
    numbers, sizes, hashes = [], [], []

    def out() -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(numbers, sizes), np.array(hashes, dtype=np.uint64)

    for number, text in enumerate(texts):
        for words in (*(p.split() for p in text_pieces(text, FOLD)), None):
            before = len(hashes)
            hashes.extend(map(xxh3_64_intdigest, words) if words is not None else (END,))
            numbers.append(number)
            sizes.append(len(hashes) - before)
            if len(hashes) >= BLOCK:
                yield out()
                numbers, sizes, hashes = [], [], []
    if hashes:
        yield out()


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of pairs of word numbers; a pair with an unknown word (-1) has a key of its own kind."""
    unknown = (first < 0) | (second < 0)
    keys = first.astype(np.uint64) << HALF | second.astype(np.uint64)
    return np.where(unknown, np.uint64((1 << 64) - 1), keys) * np.uint64(SPREAD)


def discounts(seen: tuple[int, ...]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many keys have a count of 1 to 4.

    Half of each count up to 3 goes where a small collection lacks some of these or gives no usable discount.
    """
    if all(seen):
        one, two, three, four = seen
        rest = one / (one + 2 * two)
        found = np.array([0, 1 - 2 * rest * two / one, 2 - 3 * rest * three / two, 3 - 4 * rest * four / three])
        if (found[1:] > 0).all():
            return found
    return np.array([0, 0.5, 1, 1.5])


@dataclass(frozen=True)
class LanguageModel:
    #: How often each word occurs, by its hash.
    words: HashArrays
    #: How often each pair occurs, by the numbers of its words.
    pairs: HashArrays
    #: By a word's number: the different words before it; all pairs that it begins; how many of these occur once, twice and more often.
    neighbours: HashArrays

    def score(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each hashed word but the first: its count, and the log10 of its probability after the one before it."""
        distinct, at = np.unique(words, return_inverse=True)
        number, (count,) = self.words.find(distinct)
        follows, begins, *kinds = self.neighbours.find(number.astype(np.uint64) * np.uint64(SPREAD))[1]
        discount, pair_discount = discounts(self.neighbours.seen), discounts(self.pairs.seen)

        def lowered(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
            return counts - by[np.minimum(counts, 3).astype(np.int64)]

        # Each different pair counts once here.  Every word follows another one or the end of a text.
        one, two, *_ = self.neighbours.seen
        freed = discount[1:] @ [one, two, self.words.keys - one - two] if self.words.keys else 1
        alone = (lowered(follows, discount) + freed / (self.words.keys + 1)) / max(1, self.neighbours.total)
        with np.errstate(divide="ignore", invalid="ignore"):
            spare = np.where(begins > 0, (pair_discount[1:] @ np.array(kinds)) / begins, 1)
        first, second = at[:-1], at[1:]
        (together,) = self.pairs.find(_pairs(number[first], number[second]))[1]
        share = lowered(together, pair_discount) / np.maximum(begins[first], 1) + spare[first] * alone[second]
        return count[second], np.log10(share)

def _gathered(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Add up equal keys as far as memory goes; Spark adds up the rest."""

    def out() -> Iterator[pa.RecordBatch]:
        order = np.argsort(keys)
        for i in range(0, len(keys), 1 << 16):
            part = order[i : i + (1 << 16)]
            yield pa.record_batch([keys[part].view(np.int64), counts[part]], names=["key", "n"])

    keys, counts, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for block in blocks:
        waiting.append(np.unique(block, return_counts=True))
        size += len(waiting[-1][0])
        if 2 * size < GATHERED:
            continue
        keys, counts = _merged([(keys, counts), *waiting])
        waiting, size = [], 0
        if len(keys) > GATHERED:
            yield from out()
            keys, counts = keys[:0], counts[:0]
    keys, counts = _merged([(keys, counts), *waiting])
    yield from out()


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes | None]:
    return (text.as_py() for batch in batches for text in batch.column(0))


def learn_language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count the words and pairs of all texts; a NULL text is an empty one, and repeated texts count each time.

    The model lies in the shared folder, where it must stay while it is used.
    """
    texts = docs.select(F.col(text_column).cast("binary"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _gathered(words for _, words in word_blocks(_texts(batches)))

    size = texts.agg(F.sum(F.length(text_column))).first()[0] or 0
    words = write_hash_arrays(texts.mapInArrow(count_words, "key long, n long"), "words", size // 100)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[np.ndarray]:
            last = np.array([END], dtype=np.uint64)
            for _, found in word_blocks(_texts(batches)):
                distinct, at = np.unique(np.concatenate([last, found]), return_inverse=True)
                number = words.find(distinct)[0][at]
                yield _pairs(number[:-1], number[1:])
                last = found[-1:]

        return _gathered(blocks())

    pairs = write_hash_arrays(texts.mapInArrow(count_pairs, "key long, n long"), "word-pairs", int(words.total / 2), "<f4")

    def read_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, keys in ((r["file"], r["keys"]) for b in batches for r in b.to_pylist()):
            stored, (counts,) = pairs.part(file, keys)
            for i in range(0, keys, 1 << 16):
                key = stored[i : i + (1 << 16)] * np.uint64(GATHER)
                yield pa.record_batch([(key >> HALF).astype(np.int64), (key & np.uint64((1 << 32) - 1)).astype(np.int64), counts[i : i + (1 << 16)].astype(np.int64)], names=["first", "second", "n"])

    spark = docs.sparkSession
    files = spark.createDataFrame([(file, keys) for _, file, keys, _ in pairs.parts], "file string, keys long").repartition(max(1, len(pairs.parts) // 4))
    own = files.mapInArrow(read_pairs, "first long, second long, n long")
    sides = F.array(
        F.struct(F.col("first").alias("word"), F.lit(0).alias("follows"), F.col("n").alias("begins"), *((F.col("n") == i).cast("int").alias(c) for i, c in ((1, "one"), (2, "two"))), (F.col("n") > 2).cast("int").alias("more")),
        F.struct(F.col("second").alias("word"), F.lit(1).alias("follows"), F.lit(0).cast("long").alias("begins"), *(F.lit(0).alias(c) for c in ("one", "two", "more"))),
    )
    columns = ("follows", "begins", "one", "two", "more")
    counted = own.select(F.explode(sides).alias("side")).select("side.*").groupBy("word").agg(*(F.sum(c).alias(c) for c in columns))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (batch.column(0).to_numpy().astype(np.uint64) * np.uint64(SPREAD)).view(np.int64)
            yield pa.record_batch([pa.array(keys), *batch.columns[1:]], names=["key", *columns])

    neighbours = write_hash_arrays(counted.mapInArrow(spread, "key long, " + ", ".join(f"{c} long" for c in columns)), "neighbours", words.keys)
    return LanguageModel(words, pairs, neighbours)


def score_texts(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with the model's view of each text, replacing columns of these names.

    ``n_tokens``: its words and its end; ``n_known``: those that the model has met; ``base_score``: the log10
    probability of all of them by their own frequency alone, each count raised by a half; ``score``: that by the
    model.  A text's perplexity is 10 to the power of ``-score / n_tokens``.  A NULL text is an empty one.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def score(texts: pa.Array) -> pa.Array:
        own = held(("language model", name), lambda: shared.value)
        total = np.log10(own.words.total + 0.5 * (own.words.keys + 1))
        sums = np.zeros((4, len(texts)))
        last = np.array([END], dtype=np.uint64)
        for number, words in word_blocks(t.as_py() for t in texts):
            count, logs = own.score(np.concatenate([last, words]))
            for row, values in zip(sums, (np.ones(len(words)), count > 0, np.log10(count + 0.5) - total, logs)):
                row += np.bincount(number, values, minlength=len(texts))
            last = words[-1:]
        return pa.StructArray.from_arrays([pa.array(row.astype(kind.to_pandas_dtype())) for row, kind in zip(sums, kinds.values())], names=list(kinds))

    docs = docs.drop(*kinds)
    found = free_name(docs, "found")
    scored = docs.withColumn(found, score(F.col(text_column).cast("binary")))
    return scored.withColumns({c: F.col(found)[c] for c in kinds}).drop(found)

"""Language identification by the length of a text's code under each language's model.

Each language has variable-order byte contexts with frozen counts, learned from the
words of labelled documents.  A byte costs what prediction by partial matching gives
it: its share in the longest known context, or else the price of an escape to the next
shorter one.  Contexts reach back to the start of the word.  The language with the
shortest code wins.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.llm.columns import free_name
from clickwell.llm.worker import held

#: The longest context, in bytes.
ORDER = 4
#: Words whose costs a worker keeps; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000
#: Texts whose new words are looked up together.
BATCH = 500
UNDETERMINED = "und"
#: A text is foreign to its language if a byte costs so many times what it does in the costliest hundredth of labelled texts.
FOREIGN = 2.5
#: Runs of letters.
WORD = regex.compile(r"\p{L}+")


def _grams(words: list[bytes], order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """For every byte of every word, with a space before and after it: the byte's word, and for
    each context length the context and the byte as one number, or -1 where the word is too short."""
    data = np.frombuffer(b" " + b"  ".join(words) + b" ", dtype=np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, value = [], data.copy()
    for length in range(order + 1):
        if length:
            value[length:] += data[:-length] << 8 * length
        grams.append(np.where(place >= length, value, -1))
    scored = place > 0
    return word[scored], [g[scored] for g in grams], scored


@dataclass
class LanguageModel:
    """Costs in bits of context escapes and of bytes in context, per language."""

    languages: list[str]
    #: By context length: sorted contexts, and a row of escape costs for each; 0 where a language lacks it.
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    #: By context length: sorted contexts with their next byte, and a row of costs; infinite where a language lacks it.
    bytes: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def costs(self, words: list[str]) -> np.ndarray:
        """A row for each word with its code length in bits under each language."""
        word, grams, _ = _grams([w.encode() for w in words], ORDER)
        total = np.zeros((len(word), len(self.languages)), dtype=np.float32)
        open_ = np.ones(total.shape, dtype=bool)
        for length in range(ORDER, -1, -1):
            keys, costs = self.bytes[length]
            if not len(keys):  # all learned words are shorter
                continue
            at = np.minimum(np.searchsorted(keys, grams[length]), len(keys) - 1)
            cost = np.where((keys[at] == grams[length])[:, None], costs[at], np.inf)
            known = open_ & np.isfinite(cost)
            total[known] += cost[known]
            open_ &= ~known
            keys, costs = self.contexts[length]
            context = np.where(grams[length] < 0, -1, grams[length] >> 8)
            at = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
            total += np.where(open_ & (keys[at] == context)[:, None], costs[at], 0)
        total[open_] += 8
        starts = np.searchsorted(word, np.arange(len(words)))
        return np.add.reduceat(total, starts, axis=0)


def _context_counts(words: list[str], languages: list[str], counts: list[int]) -> pa.Table:
    """How often each language has each context with its next byte, by context length."""
    names, number = np.unique(np.array(languages, dtype=object), return_inverse=True)
    word, grams, _ = _grams([w.encode() for w in words], ORDER)
    language, weight, parts = number[word], np.array(counts, dtype=np.int64)[word], []
    for length, gram in enumerate(grams):
        use = gram >= 0
        order = np.lexsort((gram[use], language[use]))
        who, what, times = language[use][order], gram[use][order], weight[use][order]
        if len(what):
            first = np.flatnonzero(np.append(True, (who[1:] != who[:-1]) | (what[1:] != what[:-1])))
            parts.append((who[first], np.full(len(first), length), what[first], np.add.reduceat(times, first)))
    who, length, what, times = map(np.concatenate, zip(*parts))
    return pa.table({"language": pa.array(names[who], pa.string()), "length": pa.array(length, pa.int32()), "gram": what, "count": times})


def fit_model(words: list[str], languages: list[str], counts: list[int]) -> LanguageModel:
    """Freeze the statistics of words counted by language; the three lists run in parallel."""
    return _freeze(_context_counts(words, languages, counts)) if words else LanguageModel([])


def _freeze(counted: pa.Table) -> LanguageModel:
    coded = counted.column("language").combine_chunks().dictionary_encode()
    names = coded.dictionary.to_pylist()
    model = LanguageModel(sorted(names))
    if not names:
        return model
    number = {name: i for i, name in enumerate(model.languages)}
    language = np.array([number[x] for x in names])[coded.indices.to_numpy()]
    lengths, grams, weight = (counted.column(c).to_numpy() for c in ("length", "gram", "count"))
    for length in range(ORDER + 1):
        use = lengths == length
        keys, at = np.unique(grams[use], return_inverse=True)
        seen = np.zeros((len(keys), len(number)))
        np.add.at(seen, (at, language[use]), weight[use])
        contexts, of = np.unique(keys >> 8, return_inverse=True)
        total, distinct = np.zeros((2, len(contexts), len(number)))
        np.add.at(total, of, seen)
        np.add.at(distinct, of, seen > 0)
        whole = total + distinct
        with np.errstate(divide="ignore", invalid="ignore"):
            model.bytes.append((keys, np.where(seen > 0, np.log2(whole[of] / seen), np.inf).astype(np.float32)))
            model.contexts.append((contexts, np.where(total > 0, np.log2(whole / distinct), 0).astype(np.float32)))
    return model


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """A model of every language in ``docs``, from all documents that have a text and a language.

    Words and then byte contexts are counted by Spark.  Only the counts of the different contexts come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _context_counts(*(batch.column(i).to_pylist() for i in range(3))).to_batches()

    named = docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).where("language IS NOT NULL")
    words = (
        named.select("language", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word <> ''").groupBy("language", "word").count().select("word", "language", "count")
    )
    contexts = words.mapInArrow(count, "language string, length int, gram long, count long")
    return _freeze(contexts.groupBy("language", "length", "gram").agg(F.sum("count").alias("count")).toArrow())


class _Costs:
    """A worker's memory of the costs of words."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows, self.table = model, {}, []

    def totals(self, texts: list[str | None]) -> list[tuple[np.ndarray, int] | None]:
        """The code lengths of each text and the bytes that they are for; None if it has no letter."""
        if len(self.rows) > REMEMBERED_WORDS:
            self.rows, self.table = {}, []
        words = [WORD.findall(t.lower()) if t else [] for t in texts]
        if new := list(set(chain.from_iterable(words)).difference(self.rows)):
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.table.append(self.model.costs(new))
            self.table = [np.concatenate(self.table)]
        place = self.rows.__getitem__
        bits = lambda w: self.table[0][np.fromiter(map(place, w), dtype=np.int64, count=len(w))].sum(axis=0, dtype=np.float64)
        return [(bits(w), len(" ".join(w).encode()) + 1) if w else None for w in words]


def predict_language(text: Column, model: LanguageModel, spark) -> Column:
    """A struct of ``lang_pred``, ``score``, the winner's share of the likelihood, and ``byte_bits``, its code length per byte.

    NULL texts and those without a letter are ``und`` with score 0 and no code length, as is every text if
    no language was learned.  Equal codes go to the first language by name.
    """
    shared, name = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.arrow_udf("struct<lang_pred:string,score:double,byte_bits:double>")
    def predict(texts: pa.Array) -> pa.Array:
        own, names, found = held(("languages", name), lambda: _Costs(shared.value)), shared.value.languages, []
        for i in range(0, len(texts), BATCH):
            part = texts.slice(i, BATCH).to_pylist()
            for coded in own.totals(part) if names else [None] * len(part):
                if coded is None:
                    found.append((UNDETERMINED, 0.0, None))
                else:
                    bits, size = coded
                    best = int(bits.argmin())
                    found.append((names[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), float(bits[best] / size)))
        kinds = {"lang_pred": pa.string(), "score": pa.float64(), "byte_bits": pa.float64()}
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))

    # Otherwise a filter on the result predicts again, in workers of its own that hold the model and the words once more.
    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``byte_bits``, replacing columns of these names."""
    docs = docs.drop("lang_pred", "score", "byte_bits")
    found = free_name(docs, "found")
    predicted = docs.withColumn(found, predict_language(F.col(text_column), model, docs.sparkSession))
    return predicted.withColumns({c: F.col(found)[c] for c in ("lang_pred", "score", "byte_bits")}).drop(found)


def byte_limits(docs: DataFrame, model: LanguageModel, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Each ``language`` with the highest ``byte_bits`` of its texts, ``limit``, from all ``docs`` that are labelled with it."""
    named = docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).where("language IS NOT NULL")
    usual = identify_languages(named, model).where("language = lang_pred").groupBy("language").agg(F.percentile_approx("byte_bits", 0.99).alias("usual"))
    return usual.select("language", (FOREIGN * F.col("usual")).alias("limit"))

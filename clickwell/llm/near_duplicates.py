"""Similarity join of documents on their word n-grams.

Documents get MinHash signatures, cut into bands so that a pair at the threshold
shares a band with the wanted probability.  Documents with equal n-gram sets are
handled as one.  Texts are shuffled on their band hashes, and those that meet there
are verified on the full n-gram sets; a pair that shares several bands counts in the
first of them.  Bands with many texts are cut into blocks, and each pair of blocks is a
task of its own.  Pairs are counted where they are found and never written out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.operators.graph import connected_components, stored
from clickwell.llm.worker import release

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
#: Hash functions at most; more rows to a band mean fewer false candidates.
HASHES = 100
#: A block's documents and n-grams, on average.
BLOCK_DOCUMENTS, BLOCK_GRAMS = 1_000, 2_000_000
#: Cells of a block's incidence matrix held at once.
CELLS = 16 << 20
WORD = re.compile(r"\w+")
PRIME = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows with which a pair at the threshold shares a band
    with probability ``recall``, using up to ``hashes`` hash functions."""
    best = None
    for rows in range(1, hashes + 1):
        same = threshold**rows
        bands = 1 if same >= recall else math.ceil(math.log(1 - recall) / math.log1p(-same))
        if bands * rows > hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{hashes} hash functions can't reach a recall of {recall} at {threshold}")
    return best


def gram_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct hashed n-grams of the lower-cased words; fewer words than n make one n-gram."""
    found = WORD.findall(text.lower()) if text else []
    if not found:
        return np.zeros(0, dtype=np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashed = np.fromiter(map(digest, found), dtype=np.uint64, count=len(found))
    size = min(words, len(hashed))
    grams = np.zeros(len(hashed) - size + 1, dtype=np.uint64)
    for i in range(size):
        grams = (grams ^ hashed[i : len(hashed) - size + 1 + i]) * PRIME
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _signature(grams: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the n-grams."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(grams), 1024):
        np.minimum(least, (grams[i : i + 1024, None] * factors + offsets).min(axis=0), out=least)
    return least


def sketch(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``id`` and ``text_hash``, the number of n-grams, a hash of the n-gram set and one for each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        draw = np.random.default_rng(7)
        factors = draw.integers(1 << 63, size=bands * rows, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
        offsets = draw.integers(1 << 63, size=bands * rows, dtype=np.uint64)
        for batch in batches:
            sets, counts, keys = [], [], []
            for text in batch.column(1):
                grams = gram_hashes(text.as_py(), words)
                counts.append(len(grams))
                if not len(grams):
                    sets.append(None)
                    keys.append(None)
                    continue
                sets.append(xxhash.xxh3_128_digest(grams.tobytes()))
                signature = _signature(grams, factors, offsets)
                keys.append([xxhash.xxh3_64_intdigest(signature[i * rows : (i + 1) * rows].tobytes(), seed=i) - (1 << 63) for i in range(bands)])
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], names=["id", "text_hash", "grams", "set_hash", "bands"])

    return docs.mapInArrow(run, "id long, text_hash long, grams long, set_hash binary, bands array<long>")


def shared_items(sets: list[np.ndarray], split: int | None = None) -> np.ndarray:
    """How many items each two sets have in common.  With ``split``, only for pairs of a set
    before that position and one from it on; the rest is 0."""
    items, at = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(at, minlength=len(items)) > 1  # the others are in no intersection
    place = np.cumsum(shared) - 1
    row, column = row[shared[at]], place[at[shared[at]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, CELLS // len(sets))
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), min(width, int(shared.sum()) - start)), dtype=np.float32)
        part[row[low:high], column[low:high] - start] = 1
        if split is None:
            common += part @ part.T
        else:
            across = part[:split] @ part[split:].T
            common[:split, split:] += across
            common[split:, :split] += across.T
    return common


def open_pairs(bands: list[np.ndarray], band: int, ids: np.ndarray, split: int | None) -> np.ndarray:
    """Which texts of a band have to be compared there: all pairs, but for those that share an earlier band.
    With ``split``, only pairs of a text before that position and one from it on."""
    pairs = shared_items([b[b < band] for b in bands], split) == 0
    pairs &= ids[:, None] != ids
    if split is not None:
        pairs[:split, :split] = pairs[split:, split:] = False
    return pairs


def alike(sets: list[np.ndarray], split: int | None, threshold: float) -> np.ndarray:
    """Which sets are at least ``threshold`` alike by Jaccard."""
    common = shared_items(sets, split)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-6


def _verify(words: int, threshold: float):
    """Links within the bands of a task, or between two blocks of one."""

    def links(rows: pa.Table, band: int, left: int, right: int) -> Iterator[tuple[int, int, int]]:
        split = None if left == right else int((rows.column("block").to_numpy() == left).sum())
        if len(rows) < 2 or split in (0, len(rows)):
            return
        ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
        pairs = open_pairs([np.array(b) for b in rows.column("bands").to_pylist()], band, ids, split)
        needed = np.flatnonzero(pairs.any(axis=1))
        if not len(needed):
            return
        split = None if split is None else int((needed < split).sum())
        pairs, ids, copies = pairs[np.ix_(needed, needed)], ids[needed], copies[needed]
        pairs &= alike([gram_hashes(t, words) for t in rows.column("text").take(needed).to_pylist()], split, threshold)
        root = np.arange(len(ids))
        linked = [(i, np.flatnonzero(pairs[i])) for i in np.flatnonzero(pairs.any(axis=1)).tolist()]
        for i, others in linked:
            joined = np.unique(root[np.append(others, i)])
            root[np.isin(root, joined)] = joined[0]
        for i, others in linked:
            yield int(ids[i]), int(ids[root[i]]), int(copies[others].sum())

    def run(table: pa.Table) -> pa.Table:
        release()
        place = ["band", "left", "right"]
        table = table.sort_by([(c, "ascending") for c in (*place, "block", "set_hash", "id")])
        keys, sets = np.stack([table.column(c).to_numpy() for c in place]), np.array(table.column("set_hash").to_pylist())
        new = np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]
        once = np.flatnonzero(new | np.r_[True, sets[1:] != sets[:-1]])  # rows may repeat an id with its text
        table, keys, starts = table.take(once), keys[:, once], np.flatnonzero(new[once])
        found = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(table)]):
            found += links(table.slice(start, end - start), *keys[:, start].tolist())
        a, b, n = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], names=["id", "linked", "links"])

    return run


def shared_bands(sets: DataFrame) -> DataFrame:
    """``band``, how many sets meet there, ``n``, and the ``blocks`` they are cut into.  Of bands
    where the same sets meet, only the first is listed."""
    places = sets.select("id", "set_hash", "grams", F.explode("bands").alias("band"))
    found = places.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("grams").alias("grams"),
        F.bit_xor(F.xxhash64("set_hash")).alias("members"),
        F.bit_xor(F.xxhash64(F.lit(1), "set_hash")).alias("members_again"),
    )
    found = found.where("n > 1").groupBy("n", "grams", "members", "members_again").agg(F.min("band").alias("band"))
    return found.select("band", "n", "grams", F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("grams") / BLOCK_GRAMS)).alias("blocks"))


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: ``id_column``, ``class_id`` and ``links``.

    ``links`` is the number of other documents whose n-gram sets are at least
    ``threshold`` alike by Jaccard; documents linked over any number of steps share the
    class, named by its smallest id.  NULL, empty and wordless texts link with nothing.
    Rows with a NULL id have a NULL class and no links; rows that repeat an id belong to
    one document, which has the links of all its texts.  The ids are whole numbers.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash")).where("id IS NOT NULL")
    sketches = stored(sketch(texts, words, bands, rows), "sketches")

    # Equal n-gram sets count as one, under their smallest id.
    sets = sketches.where("grams > 0").groupBy("set_hash").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min_by(F.struct("text_hash", "grams", "bands"), "id").alias("first")
    )
    sets = stored(sets.select("set_hash", "id", "copies", "first.*"), "sets")

    # A block meets every block of its band, itself included.  Small bands share tasks.
    buckets = stored(shared_bands(sets), "bands")
    total = buckets.agg(F.greatest(F.sum("n") / BLOCK_DOCUMENTS, F.sum("grams") / BLOCK_GRAMS)).first()[0] or 0
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band"), F.lit(4 * math.ceil(total) + 1))).otherwise(F.xxhash64("band", "left", "right"))
    places = (
        sets.select("set_hash", "id", "text_hash", "copies", "bands", F.explode("bands").alias("band"))
        .join(buckets.select("band", "blocks"), "band")
        .withColumn("block", F.pmod(F.xxhash64("set_hash"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .withColumn("task", task)
        .drop("blocks", "other")
    )
    # Candidates grow with the corpus, so the join with their texts never relies on a broadcast.
    links = texts.join(places.hint("merge"), ["id", "text_hash"]).groupBy("task").applyInArrow(_verify(words, threshold), "id long, linked long, links long")
    links = stored(links, "verified")

    classes = connected_components(links.select("id", "linked")).withColumnsRenamed({"node": "id", "component": "class_id"})
    found = (
        sets.select("set_hash", "id", "copies")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(classes, "id", "left")
        .select("set_hash", F.coalesce("class_id", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    nameless = docs.where(F.col(id_column).cast("long").isNull()).select(F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(0).cast("long"))
    return sketches.select("id", "set_hash").join(found, "set_hash", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0).cast("long")).alias("links")
    ).union(nameless)

"""Token ids of a corpus in binary files with constant-time access by document id.

A file holds the ids of consecutive documents, back to back, as little-endian
unsigned 16-bit integers, fit for memory mapping.  Beside it, an index maps a
document's id to the place of its ids through a minimal perfect hash: each key has
a slot of its own and no slot is empty.  A slot stores a fingerprint, by which ids
that the file doesn't hold are told apart, and which documents have the id.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.llm.word_tokens import word_tokenizer

MANIFEST = "manifest.parquet"
MANIFEST_SCHEMA = "file string, first_id long, last_id long, documents long, tokens long"
#: Bits in a hash level for each key that is still without a slot.
BITS_PER_KEY = 2
#: Token ids and documents that are read back together.
BATCH_IDS = 2 << 20
BATCH_DOCUMENTS = 10_000


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Distinct 64-bit keys to 0..n-1, one each.

    At each level the remaining keys are hashed to a bit array.  Keys that have a bit
    to themselves stay there, the others try the next level.  A key's slot is the
    number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x, dtype=np.int64) - 1 for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = BITS_PER_KEY * len(keys) + 1
            places = _mix(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1, or the slot of another key, for keys not built in."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = (_mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[places]
            found[left[hit]] = self.before[level] + self.ranks[level][places[hit]]
            left = left[~hit]
        return found


class TokenIndex:
    """Where a file has the ids of each of its documents."""

    def __init__(self, perfect_hash: PerfectHash, fingerprints: np.ndarray, firsts: np.ndarray, rows: np.ndarray, keys: np.ndarray, offsets: np.ndarray):
        #: By slot: the key's fingerprint, its first document and how many it has.
        self.hash, self.fingerprints, self.firsts, self.rows = perfect_hash, fingerprints, firsts, rows
        #: All keys, each once, in file order, and where each document begins, with the end of the last.
        self.keys, self.offsets = keys, offsets

    @classmethod
    def build(cls, keys: np.ndarray, lengths: np.ndarray) -> TokenIndex:
        """``keys`` in file order, repeated ones next to each other."""
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        distinct = keys[firsts]
        hashed = PerfectHash.build(distinct)
        slots = hashed.slots(distinct)
        columns = [np.empty(len(distinct), dtype=t) for t in (np.uint32, np.int64, np.int64)]
        for column, values in zip(columns, (_mix(distinct, -2 & 0xFF) >> np.uint64(32), firsts, np.diff(np.append(firsts, len(keys))))):
            column[slots] = values
        return cls(hashed, *columns, distinct, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's first document in the file and how many it has; -1 and 0 for keys not in the file."""
        if not len(self.keys):
            return np.full(len(keys), -1), np.zeros(len(keys), dtype=np.int64)
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == (_mix(keys, -2 & 0xFF) >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.firsts[slots], -1), np.where(known, self.rows[slots], 0)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        levels = {f"level{i:03}": np.packbits(x) for i, x in enumerate(self.hash.levels)}
        np.savez(out, level_sizes=[len(x) for x in self.hash.levels], fingerprints=self.fingerprints, firsts=self.firsts, rows=self.rows, keys=self.keys, offsets=self.offsets, **levels)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenIndex:
        with np.load(io.BytesIO(data)) as x:
            levels = [np.unpackbits(x[f"level{i:03}"], count=n).astype(bool) for i, n in enumerate(x["level_sizes"].astype(int).tolist())]
            return cls(PerfectHash(levels), x["fingerprints"], x["firsts"], x["rows"], x["keys"], x["offsets"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of all documents, in ascending id order over all files, and a manifest.

    ``folder`` is a new folder on storage that all machines share.  Each document ends
    with ``end_id``; NULL and empty texts have that id alone.  Rows with a NULL id can't
    be looked up and are refused.  Rows that repeat an id are all written, and a lookup
    finds them all.  A task that runs again writes new files; the manifest names only
    those of finished tasks.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_file), np.array([end_id], dtype="<u2").tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        name, keys, lengths, file = f"tokens-{uuid.uuid4().hex}", [], [], None
        for batch in batches:
            if file is None and batch.num_rows:
                store.create_dir(root)
                file = store.open_output_stream(f"{root}/{name}.ids")
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = tokenizer.encode(text.as_py()) + end
                file.write(data)
                keys.append(key)
                lengths.append(len(data) // 2)
        if file is None:
            return
        file.close()
        index = TokenIndex.build(np.array(keys, dtype=np.int64), np.array(lengths, dtype=np.int64))
        with store.open_output_stream(f"{root}/{name}.index") as out:
            out.write(index.to_bytes())
        yield pa.record_batch([[name], [keys[0]], [keys[-1]], [len(keys)], [sum(lengths)]], names=["file", "first_id", "last_id", "documents", "tokens"])

    key = F.coalesce(F.col(id_column).cast("long"), F.raise_error(F.lit(f"a document has no {id_column}")).cast("long"))
    rows = docs.select(key.alias("id"), F.col(text_column).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, MANIFEST_SCHEMA)
    files.write.parquet(f"{folder}/{MANIFEST}")


def _documents(store: fs.FileSystem, path: str, keys: np.ndarray | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Id, place in the file and token ids of the documents with ``keys``, or of all, as the index finds them.

    Documents that follow each other are read together and cut in memory.
    """
    with store.open_input_stream(f"{path}.index") as file:
        index = TokenIndex.from_bytes(file.read())
    keys = index.keys if keys is None else keys
    firsts, rows = index.find(keys)
    wanted = np.repeat(firsts - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
    names, offsets = np.repeat(keys, rows).tolist(), index.offsets
    with store.open_input_file(f"{path}.ids") as file:
        at = 0
        while at < len(wanted):
            begin = offsets[wanted[at]]
            # The run of neighbours that starts here, as far as a batch goes, or a single longer one.
            near = wanted[at : at + BATCH_DOCUMENTS]
            fits = (near == near[0] + np.arange(len(near))) & (offsets[near + 1] - begin <= BATCH_IDS)
            size = max(1, len(near) if fits.all() else int(fits.argmin()))
            data = file.read_at(2 * int(offsets[near[size - 1] + 1] - begin), 2 * int(begin))
            for name, start, end in zip(names[at : at + size], offsets[near[:size]].tolist(), offsets[near[:size] + 1].tolist()):
                yield name, start, data[2 * (start - begin) : 2 * (end - begin)]
            at += size


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of all files: ``doc_id``, its first id's place ``start`` in the whole
    corpus, and ``ids`` as little-endian unsigned 16-bit integers.  Rows that repeat an id come back once each.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name, before in ((r["file"], r["before"]) for b in batches for r in b.to_pylist()):
            rows, size = [], 0
            for key, start, ids in _documents(store, f"{root}/{name}"):
                rows.append((key, before + start, ids))
                size += len(ids) // 2
                if size > BATCH_IDS:
                    yield pa.record_batch(list(map(pa.array, zip(*rows))), names=["doc_id", "start", "ids"])
                    rows, size = [], 0
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows))), names=["doc_id", "start", "ids"])

    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    # One row per file, so a single task can add up what lies before each.
    earlier = Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def look_up(spark: SparkSession, folder: str, doc_id: int) -> list[np.ndarray]:
    """The token ids of each document with this id; none if there is no such document.

    The manifest tells which file can hold it.
    """
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    store, root = fs.FileSystem.from_uri(folder)
    names = [r.file for r in files.select("file").collect()]  # ranges of files don't overlap
    return [np.frombuffer(ids, dtype="<u2") for name in names for _, _, ids in _documents(store, f"{root}/{name}", np.array([doc_id], dtype=np.int64))]

"""Exact deduplication by partitioned hash tables over complete texts.

Each map task first folds the copies among its own rows, so a text that fills a
third of the corpus travels once per task.  What is left is dealt out by the hash
of the text, and each task finds the groups among its rows: texts go to an
open-addressing table that compares them in full, and when the table outgrows its
memory, the rows are partitioned by further bits of the hash to spill files, each
handled in the same way.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.llm.worker import release

#: Bytes of distinct texts that one table holds.
TABLE_BYTES = 64 << 20
FAN_OUT = 16
#: The hash has this many digits in base FAN_OUT.
LEVELS = 16
OVERHEAD = 200

#: hash and UTF-8 bytes of the text, smallest document id, number of rows
Record = tuple[int, bytes, "int | None", int]


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _smaller(a, b):
    return b if a is None else a if b is None else min(a, b)


class TextTable:
    """Open addressing with linear probing; equal hashes are settled by the texts."""

    def __init__(self):
        self.slots = [-1] * 1024
        self.entries: list[list] = []
        self.bytes = 0

    def add(self, record: Record) -> None:
        hashed, text, first, rows = record
        mask = len(self.slots) - 1
        slot = hashed & mask
        while (at := self.slots[slot]) >= 0:
            entry = self.entries[at]
            if entry[0] == hashed and entry[1] == text:
                entry[2] = _smaller(entry[2], first)
                entry[3] += rows
                return
            slot = slot + 1 & mask
        self.slots[slot] = len(self.entries)
        self.entries.append(list(record))
        self.bytes += len(text) + OVERHEAD
        if 2 * len(self.entries) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for at, entry in enumerate(self.entries):
            slot = entry[0] & mask
            while self.slots[slot] >= 0:
                slot = slot + 1 & mask
            self.slots[slot] = at


def _read(file) -> Iterator[Record]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def distinct_texts(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record per distinct text, with its smallest id and all its rows.

    Spill files belong to the running task and vanish with it.
    """
    table, files = TextTable(), None
    for record in records:
        if files:
            pickle.dump(record, files[record[0] >> 60 - 4 * level & FAN_OUT - 1])
            continue
        table.add(record)
        if table.bytes > table_bytes and len(table.entries) > 1 and level < LEVELS:
            files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
            for entry in table.entries:
                pickle.dump(tuple(entry), files[entry[0] >> 60 - 4 * level & FAN_OUT - 1])
            table = TextTable()
    yield from map(tuple, table.entries)
    for file in files or ():
        with file:
            yield from distinct_texts(_read(file), table_bytes, level + 1)


def _fold_own_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge copies within a task as far as its memory goes; later steps merge the rest."""

    def out(table: TextTable) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(table.entries), 2000):
            _, text, first, rows = zip(*table.entries[i : i + 2000])
            yield pa.record_batch([pa.array(text, pa.binary()), pa.array(first, pa.int64()), pa.array(rows, pa.int64())], names=["text", "keep_id", "group_size"])

    release()
    table = TextTable()
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = text.as_buffer().to_pybytes()
            table.add((xxhash.xxh3_64_intdigest(data), data, key, 1))
            if table.bytes > TABLE_BYTES:
                yield from out(table)
                table = TextTable()
    yield from out(table)


def _find_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[Record]:
        for batch in batches:
            for text, first, rows in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = text.as_buffer().to_pybytes()
                yield xxhash.xxh3_64_intdigest(data), data, first, rows

    found: list[tuple] = []

    def out() -> pa.RecordBatch:
        digest, first, rows = zip(*found)
        return pa.record_batch([pa.array(digest, pa.string()), pa.array(first, pa.int64()), pa.array(rows, pa.int64())], names=["text_sha256", "keep_id", "group_size"])

    for _, text, first, rows in distinct_texts(records()):
        if rows > 1:
            found.append((hashlib.sha256(text).hexdigest(), first, rows))
            if len(found) == 10_000:
                yield out()
                found.clear()
    if found:
        yield out()


def find_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the group of equal texts that each row belongs to.

    Texts are equal when they are identical after :func:`normalized`; NULL counts as
    empty.  Added columns, replacing any of the same name: ``keep_id``, the smallest
    id of the group; ``group_size``, its rows; ``kept``, whether the row has that id;
    ``text_sha256``, of the normalised text.  Ids are whole numbers; a NULL id comes
    after all others.  Rows that repeat both id and text are one document and share ``kept``.
    """
    text = normalized(F.col(text_column))
    groups = (
        docs.select(F.col(id_column).cast("long").alias("id"), text.cast("binary").alias("text"))
        .mapInArrow(_fold_own_copies, "text binary, keep_id long, group_size long")
        .repartition(F.xxhash64("text"))
        .mapInArrow(_find_groups, "text_sha256 string, keep_id long, group_size long")
    )
    own = docs.drop("keep_id", "group_size", "kept", "text_sha256").withColumn("text_sha256", F.sha2(text.cast("binary"), 256))
    return (
        own.join(groups, "text_sha256", "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col(id_column)).otherwise(F.col("keep_id")))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("keep_id")))
    )

"""Counts by hashed key in sorted arrays, which workers map into memory.

The keys are cut into parts by their highest bits.  A part is one file: its keys in
ascending order as 64-bit integers, then one array for each column of values.
"""

from __future__ import annotations

import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.session import new_work_dir

#: Keys in a part, on average, and the most bits that tell parts apart.
PART_KEYS = 2_000_000
MAX_PART_BITS = 16
#: Files that a worker has mapped at once.
MAPPED_FILES = 256
PARTS_SCHEMA = "part long, file string, keys long, total double, seen array<long>"


@lru_cache(maxsize=MAPPED_FILES)
def _mapped(path: str, keys: int, columns: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    store, source = fs.FileSystem.from_uri(path)
    if not isinstance(store, fs.LocalFileSystem):  # only local files can be mapped; this copy vanishes with its mapping
        with store.open_input_stream(source) as remote:
            source = tempfile.TemporaryFile()
            shutil.copyfileobj(remote, source)
            source.flush()
    return np.memmap(source, dtype="<u8", mode="r", shape=(keys,)), np.memmap(source, dtype=kind, mode="r", offset=8 * keys, shape=(columns, keys))


@dataclass(frozen=True)
class HashArrays:
    folder: str
    columns: int
    kind: str
    bits: int
    #: By part: its number, file, keys, and the keys in the parts before it.
    parts: tuple[tuple[int, str, int, int], ...]
    #: The sum of the first column, and how many keys have a 1, 2, 3 and 4 there.
    total: float
    seen: tuple[int, ...]

    @property
    def keys(self) -> int:
        return sum(p[2] for p in self.parts)

    def part(self, file: str, keys: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys of a part and their values, one row for each column."""
        return _mapped(f"{self.folder}/{file}", keys, self.columns, self.kind)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place among all keys, or -1, and its values, one row for each column; 0 for unknown keys."""
        order = np.argsort(wanted)
        sorted_ = wanted[order]
        places, values = np.full(len(wanted), -1, dtype=np.int64), np.zeros((self.columns, len(wanted)))
        numbers = np.array([p[0] for p in self.parts], dtype=np.uint64)
        high = sorted_ >> np.uint64(64 - self.bits)
        for (_, file, keys, before), start, end in zip(self.parts, np.searchsorted(high, numbers), np.searchsorted(high, numbers, "right")):
            if start == end:
                continue
            own, counts = self.part(file, keys)
            at = np.minimum(np.searchsorted(own, sorted_[start:end]), keys - 1)
            hit = own[at] == sorted_[start:end]
            found, at = order[start:end][hit], at[hit]
            places[found] = before + at
            values[:, found] = counts[:, at]
        return places, values


def write_hash_arrays(counts: DataFrame, purpose: str, expected_keys: int, kind: str = "<f8") -> HashArrays:
    """Add up the values of each key and store them; ``counts`` has a column ``key`` and columns of numbers.

    ``expected_keys`` sets the number of parts.  Keys have to be spread evenly, as hashes are.  A task that
    runs again writes a new file, and only those of finished tasks count.
    """
    folder = new_work_dir(counts.sparkSession, purpose)
    names = [c for c in counts.columns if c != "key"]
    bits = min(MAX_PART_BITS, max(1, math.ceil(math.log2(max(1, expected_keys / PART_KEYS)))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part = name = file = None
        held: list[np.ndarray] = []

        def finish() -> pa.RecordBatch:
            values = np.concatenate(held, axis=1)
            file.write(np.ascontiguousarray(values, dtype=kind).tobytes())
            file.close()
            seen = [int((values[0] == i).sum()) for i in range(1, 5)]
            return pa.record_batch([[part], [name], [values.shape[1]], [float(values[0].sum())], pa.array([seen], pa.list_(pa.int64()))], names=["part", "file", "keys", "total", "seen"])

        for batch in batches:
            numbers, keys, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if numbers[start] != part:
                    if file:
                        yield finish()
                    part, name, held = int(numbers[start]), f"{uuid.uuid4().hex}.bin", []
                    file = store.open_output_stream(f"{root}/{name}")
                file.write(keys[start:end].astype("<i8").tobytes())
                held.append(np.array([v[start:end] for v in values], dtype=np.float64))
        if file:
            yield finish()

    # Within a part, keys have the same sign, so their order as signed numbers is right.
    parted = counts.withColumn("part", F.shiftrightunsigned("key", 64 - bits)).repartition(1 << bits, "part")
    summed = parted.groupBy("part", "key").agg(*(F.sum(c).alias(c) for c in names)).sortWithinPartitions("part", "key")
    found = sorted(summed.mapInArrow(write, PARTS_SCHEMA).collect())  # one row per part
    parts, before = [], 0
    for row in found:
        parts.append((row.part, row.file, row["keys"], before))
        before += row["keys"]
    seen = tuple(sum(row.seen[i] for row in found) for i in range(4))
    return HashArrays(folder, len(names), kind, bits, tuple(parts), sum(row.total for row in found), seen)

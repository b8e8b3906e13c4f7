"""Placing documents on shards with a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by its own permutation.
The shards take turns, each claiming its most preferred free slot, until the
table is full.  A document's key is hashed to a slot and goes to that slot's
shard, so placement costs one array lookup.  Shares differ by at most one slot,
and adding or removing a shard moves few documents besides its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.llm.columns import long_array

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def _hash(name: str, purpose: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8, person=purpose).digest(), "little")


def lookup_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that owns it.

    ``table_size`` must be a prime of at least the number of shards; about a
    hundred slots per shard keep the shares within one percent of each other.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and distinct")
    if not _is_prime(table_size) or table_size < len(shards):
        raise ValueError(f"table_size must be a prime of at least {len(shards)}, not {table_size}")
    start = [_hash(s, b"start") % table_size for s in shards]
    step = [_hash(s, b"step") % (table_size - 1) + 1 for s in shards]
    tried = [0] * len(shards)
    owner = [-1] * table_size
    left = table_size
    while True:
        for shard in range(len(shards)):
            while True:
                slot = (start[shard] + tried[shard] * step[shard]) % table_size
                tried[shard] += 1
                if owner[slot] < 0:
                    break
            owner[slot] = shard
            left -= 1
            if not left:
                return owner


def slot_of(key: Column, table_size: int = TABLE_SIZE) -> Column:
    """The table slot of a key; a NULL key hashes like any other value."""
    return F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")


def assign_shards(
    docs: DataFrame,
    key: str,
    shards: Sequence[str],
    table_size: int = TABLE_SIZE,
    shard_column: str = "shard",
) -> DataFrame:
    """``docs`` with the name of each row's shard in ``shard_column``.

    Rows with equal keys, NULL included, go to the same shard; pick a key that is
    unique per document to keep shards even.  An existing column of that name is
    replaced.  The table travels with the plan as one constant array, whose size is
    ``table_size`` and does not depend on the data, so there is no shuffle.
    """
    owner = F.get(long_array(lookup_table(shards, table_size)), slot_of(F.col(key), table_size))
    return docs.withColumn(shard_column, F.get(F.array(*map(F.lit, shards)), owner.cast("int")))

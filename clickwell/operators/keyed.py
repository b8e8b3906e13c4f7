"""Keyed reductions and merges: the load rules of the warehouse.

* Users are overwritten by key: the last row offered wins and replaces the
  whole stored row (``upsert``).
* Events are immutable: a stored row always wins and, among new rows, the
  first offered wins (``insert_missing``).

"First" and "last" follow explicit ordering columns (such as export number
and line number), and then the other columns.  The reductions take the least or
greatest row, which Spark combines on the map side, so a key repeated many times
never gathers all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, key: str, order_by: Sequence[str], pick) -> DataFrame:
    first = [c for c in order_by if c != key]
    row = F.struct(*first, *[c for c in df.columns if c not in (key, *first)])
    return df.groupBy(key).agg(pick(row).alias("_row")).select(key, "_row.*").select(*df.columns)


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order_by`` values for each key, columns unchanged."""
    return _pick_per_key(df, key, order_by, F.min)


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` values for each key, columns unchanged."""
    return _pick_per_key(df, key, order_by, F.max)


def upsert(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert new keys and replace every column of matching keys; keep the rest.

    ``incoming`` must hold one row per key.  Nothing is merged column by
    column: a NULL or an older value in the incoming row overwrites.
    """
    kept = target.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def unseen(incoming: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key the target does not hold (only the key is read)."""
    return incoming.join(target.select(key), key, "left_anti")


def insert_missing(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Target rows unchanged plus incoming rows with unseen keys.

    ``incoming`` must hold one row per key; a stored row always wins.
    """
    return target.unionByName(unseen(incoming, target, key).select(*target.columns))


def ignored_rows(feed: DataFrame, stored: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """One row per feed row the RAW event load does not insert.

    ``reason`` is 'stored' when RAW already holds the id, else 'repeat' (an
    earlier feed row by ``order_by`` has it); ``differs`` compares
    user, type and time with the row kept, NULL equal to NULL.

    No step gathers all rows of one id: identical rows are first counted
    with a map-side aggregate, the few distinct rows per id are joined to the
    stored row and to the first offered row, and the ignored copies are
    expanded back from the counts.
    """
    values = ["user_id", "event_type", "event_ts"]
    copies = feed.groupBy("event_id", *order_by, *values).agg(F.count(F.lit(1)).alias("_n"))
    first = first_per_key(feed.select("event_id", *values, *order_by), "event_id", order_by).select(
        "event_id", *[F.col(c).alias(f"_f_{c}") for c in (*values, *order_by)])
    kept_stored = stored.select("event_id", *[F.col(c).alias(f"_s_{c}") for c in values],
                                F.lit(True).alias("_stored"))
    joined = copies.join(kept_stored, "event_id", "left").join(first, "event_id", "left")
    is_stored = F.col("_stored").isNotNull()

    def same_as(prefix, columns):
        cond = F.lit(True)
        for c in columns:
            cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        return cond

    is_first_row = same_as("_f_", (*values, *order_by))
    ignored = (F.when(is_stored, F.col("_n"))
               .when(is_first_row, F.col("_n") - 1)
               .otherwise(F.col("_n")))
    same_as_kept = F.when(is_stored, same_as("_s_", values)).otherwise(same_as("_f_", values))
    return (
        joined.withColumn("_ignored", ignored)
        .where(F.col("_ignored") > 0)
        .select(
            "event_id", "export_no", "line_no",
            F.when(is_stored, F.lit("stored")).otherwise(F.lit("repeat")).alias("reason"),
            (~same_as_kept).alias("differs"),
            F.explode(F.sequence(F.lit(1), F.col("_ignored").cast("int"))).alias("_copy"),
        )
        .drop("_copy")
    )

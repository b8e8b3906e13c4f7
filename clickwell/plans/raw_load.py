"""RAW load: merge user and event exports into the RAW layer, batch by batch.

Users are upserted (the last offered row per user_id replaces the stored
row); events are inserted only when their event_id is unseen (a stored row
always wins, and among new rows the first offered wins).  Each batch, an
export, is published on its own, so a stop keeps finished batches and a
restart under the same load name skips them.  Replaying a load adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.errors import ConstraintViolation
from clickwell.functions.columns import DEFAULT_MISSING_TOKENS
from clickwell.operators.constraints import enforce_primary_key
from clickwell.operators.keyed import first_per_key, last_per_key, unseen
from clickwell.plans.warehouse import Warehouse
from clickwell.schemas import RAW_EVENTS, RAW_USERS
from clickwell.sources.csv import POSITION, check_inputs_exist, read_events_export, read_users_export

Hook = Callable[[str], None]


def _no_hook(point: str) -> None:
    return None


@dataclass
class LoadMetrics:
    """Rows offered per table and batch, including rows the load ignores."""

    offered: list[tuple[str, str, int]] = field(default_factory=list)

    def add(self, table: str, batch: str, rows: int) -> None:
        self.offered.append((table, batch, rows))

    def total(self, table: str) -> int:
        return sum(n for t, _, n in self.offered if t == table)

    def rows(self) -> list[tuple[str, str | None, int]]:
        """``(table, batch, offered)`` per batch, then one total row per table with batch NULL."""
        tables = list(dict.fromkeys(["users", "events", *(t for t, _, _ in self.offered)]))
        return [*self.offered, *[(t, None, self.total(t)) for t in tables]]


@dataclass
class Batch:
    """One unit of a load: its key, its rows and, when known, how many rows it offers."""

    key: str
    rows: DataFrame
    offered: int | None = None
    bounds: tuple | None = None


def batches_by_column(df: DataFrame, column: str, key: str | None = None,
                      required: Sequence[str] = (), what: str = "feed") -> list[Batch]:
    """Split a feed into batches by the value of ``column``, ascending.

    One aggregation gives every batch value with its row count, the range of
    ``key`` and the NULL count of each ``required`` column; only those few
    rows (one per export) reach the driver.  A NULL in a required column
    fails here, before any batch is written.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    if key:
        aggs += [F.min(key).alias("_lo"), F.max(key).alias("_hi")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required]
    stats = sorted(df.groupBy(column).agg(*aggs).collect(), key=lambda r: r[column])
    nulls = {c: sum(r[f"_null_{c}"] for r in stats) for c in required}
    if any(nulls.values()):
        detail = ", ".join(f"{c}: {n}" for c, n in nulls.items() if n)
        raise ConstraintViolation(f"NULL in required columns of {what} ({detail})", list(nulls.items()))
    return [
        Batch(str(r[column]), df.where(F.col(column) == F.lit(r[column])), r["_n"],
              bounds=(r["_lo"], r["_hi"]) if key else None)
        for r in stats
    ]


def key_profile(rows: DataFrame, key: str):
    """One pass over a batch: key range, the most rows sharing a key, NULL keys and rows.

    Keys are counted with a map-side combined aggregate; one row reaches the driver.
    """
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.min(key).alias("lo"), F.max(key).alias("hi"),
        F.coalesce(F.max("_n"), F.lit(0)).alias("most"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
    ).first()


def stored_ids_between(stored: DataFrame, key: str, lo, hi) -> DataFrame:
    """Stored keys from ``lo`` to ``hi``; Parquet statistics skip row groups outside."""
    ids = stored.select(key)
    if lo is None:
        return ids.where(F.lit(False))
    return ids.where(F.col(key).between(lo, hi))


def load_user_batches(wh: Warehouse, batches: Sequence[Batch], load_name: str,
                      order_by: Sequence[str] | None = None, stop: Hook = _no_hook,
                      metrics: LoadMetrics | None = None, fold: bool = True) -> LoadMetrics:
    """Upsert each batch of users into ``raw.users`` and publish it on its own.

    With ``order_by`` the last row per user_id (by those columns) wins;
    without it a user_id repeated inside a batch is refused.  A batch writes only its
    own rows; with ``fold`` the whole table is written once, after the last batch.
    """
    metrics = metrics or LoadMetrics()
    done = wh.committed_batches(load_name)
    for batch in batches:
        key = f"users:{batch.key}"
        if key in done:
            continue
        rows = batch.rows
        if order_by:
            incoming = last_per_key(rows, "user_id", order_by)
        else:
            enforce_primary_key(rows, "user_id", "users export")
            incoming = rows
        pending = wh.write("raw.users", incoming.select(*RAW_USERS.names))
        offered = batch.offered if batch.offered is not None else rows.count()
        stop(f"{key}:written")
        wh.publish([pending], load_name, key)
        metrics.add("users", batch.key, offered)
        stop(f"{key}:committed")
    if fold and len(wh.locations("raw.users")) > 1:
        wh.compact("raw.users")
    return metrics


def load_event_batches(wh: Warehouse, batches: Sequence[Batch], load_name: str,
                       order_by: Sequence[str] | None = None, stop: Hook = _no_hook,
                       metrics: LoadMetrics | None = None) -> LoadMetrics:
    """Insert each batch's unseen events into ``raw.events``, publishing per batch.

    With ``order_by`` the first row per event_id wins inside a batch; without
    it a repeated event_id inside a batch is refused.  Only stored ids within
    the batch's id range are read for the anti-join.
    """
    metrics = metrics or LoadMetrics()
    done = wh.committed_batches(load_name)
    for batch in batches:
        key = f"events:{batch.key}"
        if key in done:
            continue
        rows = batch.rows
        known = order_by and batch.bounds is not None and batch.offered is not None
        profile = None if known else key_profile(rows, "event_id")
        if order_by:
            incoming = first_per_key(rows, "event_id", order_by)
        else:
            if profile["most"] > 1 or profile["null_keys"]:
                enforce_primary_key(rows, "event_id", "events export")
            incoming = rows
        lo, hi = batch.bounds if profile is None else (profile["lo"], profile["hi"])
        offered = batch.offered if batch.offered is not None else profile["rows"]
        incoming = incoming.select(*RAW_EVENTS.names)
        stored = stored_ids_between(wh.table("raw.events", refresh=False), "event_id", lo, hi)
        pending = wh.write("raw.events", unseen(incoming, stored, "event_id"))
        stop(f"{key}:written")
        wh.publish([pending], load_name, key)
        metrics.add("events", batch.key, offered)
        stop(f"{key}:committed")
    return metrics


def load_raw(wh: Warehouse, users: DataFrame, events: DataFrame, load_name: str,
             batch_col: str = "export_no", order_by: Sequence[str] = ("export_no", "line_no"),
             stop: Hook = _no_hook) -> LoadMetrics:
    """Load user and event feeds (already read) into RAW: users first, then events.

    A NULL user_id or event_id in a feed fails the load before any write.
    """
    user_batches = batches_by_column(users, batch_col, required=["user_id"], what="users feed")
    event_batches = batches_by_column(events, batch_col, key="event_id", required=["event_id", "user_id"],
                                      what="events feed")
    metrics = load_user_batches(wh, user_batches, load_name, order_by, stop)
    return load_event_batches(wh, event_batches, load_name, order_by, stop, metrics)


def load_raw_exports(wh: Warehouse, users_exports: Sequence[str], events_exports: Sequence[str],
                     load_name: str, stop: Hook = _no_hook, tokens=DEFAULT_MISSING_TOKENS) -> LoadMetrics:
    """Load headed CSV exports into RAW; each export path is one batch, in the order given.

    Both sets of exports must exist before anything is written.  If ids repeat inside
    an export, the last row of a user and the first row of an event win, by their
    place in the export.  ``tokens`` are read as NULL; None keeps every text as it is.
    """
    spark = wh.spark
    check_inputs_exist(spark, [*users_exports, *events_exports])
    user_batches = [Batch(str(i), read_users_export(spark, p, tokens, POSITION)) for i, p in enumerate(users_exports, 1)]
    event_batches = [Batch(str(i), read_events_export(spark, p, tokens, POSITION)) for i, p in enumerate(events_exports, 1)]
    metrics = load_user_batches(wh, user_batches, load_name, POSITION, stop)
    return load_event_batches(wh, event_batches, load_name, POSITION, stop, metrics)

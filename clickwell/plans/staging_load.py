"""Staging load: rebuild both staging tables from all of RAW in one run.

Users keep every row with trimmed profile text; events keep complete rows
with a normalised type.  Both carry the run's source label and one load
time.  Rows are written first, checked from the written columns (NOT NULL
and unique key) and only then published, replacing the previous staging
tables together; a refused write leaves staging as it was.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.functions.columns import ntz_literal
from clickwell.operators.constraints import apply_defaults, enforce_not_null, enforce_primary_key
from clickwell.operators.keyed import unseen
from clickwell.operators.staging import stage_events, stage_users
from clickwell.plans.warehouse import PendingWrite, Warehouse
from clickwell.schemas import STG_EVENTS_REQUIRED, STG_USERS_REQUIRED

# Source label given to staged rows when a write does not name one.
DEFAULT_SOURCE = "kaggle_retailrocket"


def checked_write(wh: Warehouse, table: str, df: DataFrame, required, key: str) -> PendingWrite:
    """Write ``df`` unpublished, then refuse it on NULL required columns or a bad key."""
    pending = wh.write(table, df)
    written = wh.read_pending(pending)
    enforce_not_null(written, required, table)
    enforce_primary_key(written, key, table)
    return pending


def load_staging(wh: Warehouse, source: str, load_ts, load_name: str,
                 stop: Callable[[str], None] = lambda point: None) -> None:
    """Replace ``stg.users`` and ``stg.events`` with this run's staged RAW.

    The publication records the last RAW event commit read, which lets the
    mart load find the staged events that can be new.
    """
    wh.commits(refresh=True)
    raw_upto = wh.last_seq("raw.events")
    users = stage_users(wh.table("raw.users", refresh=False), source, load_ts)
    events = stage_events(wh.table("raw.events", refresh=False), source, load_ts)
    w_users = checked_write(wh, "stg.users", users, STG_USERS_REQUIRED, "user_id")
    w_events = checked_write(wh, "stg.events", events, STG_EVENTS_REQUIRED, "event_id")
    stop("staging:written")
    wh.publish([w_users, w_events], load_name, "staging", replaces=True, watermark=raw_upto)


def stage_added_events(wh: Warehouse, source: str, load_ts, load_name: str) -> None:
    """Stage the RAW events added since the last staging load, and all users again.

    Events staged before aren't touched.  The RAW folders published since then hold
    the new events; if they can't be told (staging never loaded, RAW compacted), those are
    the events whose id isn't staged.
    """
    wh.commits(refresh=True)
    raw_upto, staged_upto = wh.last_seq("raw.events"), wh.watermark("stg.events")
    folders = None if staged_upto is None else wh.appended_between("raw.events", staged_upto, raw_upto)
    if folders is None:
        added = unseen(wh.table("raw.events", refresh=False), wh.table("stg.events", refresh=False), "event_id")
    else:
        added = wh.read("raw.events", folders)
    users = stage_users(wh.table("raw.users", refresh=False), source, load_ts)
    w_users = checked_write(wh, "stg.users", users, STG_USERS_REQUIRED, "user_id")
    w_events = checked_write(wh, "stg.events", stage_events(added, source, load_ts), STG_EVENTS_REQUIRED, "event_id")
    wh.publish([w_users, w_events], load_name, "staging", watermark=raw_upto)


def write_staged_with_defaults(wh: Warehouse, table: str, rows: DataFrame, load_name: str,
                               load_ts=None, source: str = DEFAULT_SOURCE) -> None:
    """Replace ``stg.users`` or ``stg.events`` by rows that may omit ``source`` and ``load_ts``.

    Omitted columns get the default label and one load time for the whole
    write (the session's current local time unless given); a column the
    write supplies is kept, so an explicit NULL is refused, not filled.
    """
    if load_ts is None:
        load_ts = current_local_time(wh)
    filled = apply_defaults(rows, {"source": F.lit(source), "load_ts": ntz_literal(load_ts)})
    required, key = {"stg.users": (STG_USERS_REQUIRED, "user_id"), "stg.events": (STG_EVENTS_REQUIRED, "event_id")}[table]
    wh.publish([checked_write(wh, table, filled, required, key)], load_name, table, replaces=True)


def current_local_time(wh: Warehouse) -> _dt.datetime:
    """The current wall-clock time in the session time zone, without a zone.

    Taken once per write, so every row of the write gets the same value.
    """
    return wh.spark.range(1).select(F.localtimestamp().alias("now")).first()["now"]

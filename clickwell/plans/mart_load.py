"""Mart load: merge staging into the user dimension and the event facts.

The dimension is overwritten by user_id (whole rows, nothing deleted, no
history); facts are appended for event_ids not yet stored, and a stored fact
always wins.  Both new versions are written first and then published in one
commit, so readers see the previous marts or the new ones, never a mix.

Staging is rebuilt from all of RAW on every run, but RAW rows never change
and every mart load appends all staged events it has not stored.  So once a
mart load has merged a staging snapshot built from RAW up to commit W, the
only staged events that can be new later are those whose RAW rows were
appended after W.  Each fact publication records that W (the watermark of
the staging snapshot it merged); the next load checks only staged events
whose ids occur in RAW folders appended since, instead of anti-joining all
events against all facts.  Without a recorded watermark (first load, or a
table adopted or compacted in between) every staged event is checked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.operators.keyed import unseen, upsert
from clickwell.plans.raw_load import stored_ids_between
from clickwell.plans.warehouse import Warehouse


def _id_range(events: DataFrame) -> tuple:
    """The smallest and largest event_id; only that column is read."""
    return tuple(events.agg(F.min("event_id"), F.max("event_id")).first())


def candidate_events(wh: Warehouse) -> tuple[DataFrame, tuple, int | None]:
    """Staged events that may be missing from the facts, the range of their ids, and the staging watermark."""
    staged = wh.table("stg.events", refresh=False)
    staged_upto = wh.watermark("stg.events")
    merged_upto = wh.watermark("dds.fact_events")
    if staged_upto is None or merged_upto is None or merged_upto > staged_upto:
        return staged, _id_range(staged), staged_upto
    new_raw = wh.appended_between("raw.events", merged_upto, staged_upto)
    if new_raw is None:
        return staged, _id_range(staged), staged_upto
    if not new_raw:
        return staged.where(F.lit(False)), (None, None), staged_upto
    new_ids = wh.spark.read.schema(wh.schema_of("raw.events")).parquet(*new_raw).select("event_id")
    bounds = _id_range(new_ids)
    if bounds[0] is None:
        return staged.where(F.lit(False)), bounds, staged_upto
    return staged.where(F.col("event_id").between(*bounds)).join(new_ids, "event_id", "left_semi"), bounds, staged_upto


def load_marts(wh: Warehouse, load_name: str,
               stop: Callable[[str], None] = lambda point: None) -> bool:
    """Merge ``stg.users`` into ``dds.dim_users`` and ``stg.events`` into ``dds.fact_events``.

    False if this load has already merged the present staging snapshot, and nothing is done.
    """
    done = wh.committed_batches(load_name)
    key = f"marts:{wh.last_seq('stg.users')}:{wh.last_seq('stg.events')}"
    if key in done:
        return False
    stg_users = wh.table("stg.users", refresh=False)
    candidates, bounds, staged_upto = candidate_events(wh)
    dim = upsert(wh.table("dds.dim_users", refresh=False), stg_users, "user_id")
    w_dim = wh.write("dds.dim_users", dim)
    stored = stored_ids_between(wh.table("dds.fact_events", refresh=False), "event_id", *bounds)
    w_facts = wh.write("dds.fact_events", unseen(candidates, stored, "event_id"))
    stop("marts:written")
    wh.publish([w_dim, w_facts], load_name, key, watermark=staged_upto)
    return True

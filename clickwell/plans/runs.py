"""End-to-end warehouse runs.

* ``run_from_clickstream``: prepare a clickstream into exports, load RAW from
  the exports, rebuild staging and merge the marts.
* ``run_incremental``: load new user and event feeds into an existing
  warehouse through RAW, staging and the marts.

Each step publishes its own commits; a rerun of a stopped run under the same
run name skips what was published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickwell.plans.checks import run_mart_checks, run_staging_checks
from clickwell.plans.mart_load import load_marts
from clickwell.plans.prepare import current_exports, prepare_exports
from clickwell.plans.raw_load import LoadMetrics, load_raw, load_raw_exports
from clickwell.plans.staging_load import load_staging
from clickwell.plans.warehouse import Warehouse


def _stage_and_merge(wh: Warehouse, source: str, load_ts, run_name: str, stop, checks: bool) -> None:
    load_staging(wh, source, load_ts, run_name, stop)
    if checks:
        run_staging_checks(wh, run_name)
    load_marts(wh, run_name, stop)
    if checks:
        run_mart_checks(wh, run_name)


def run_from_clickstream(wh: Warehouse, clicks: DataFrame, exports_dir: str, source: str,
                         load_ts, run_name: str,
                         stop: Callable[[str], None] = lambda point: None,
                         checks: bool = False, start=1) -> LoadMetrics:
    """Clickstream (with file positions) to facts and dimension, through every layer.

    Called again with the same ``exports_dir`` and ``run_name``, it goes on where a stopped
    run ended, from the exports that the run had made.
    Events are numbered from ``start``.  With ``checks`` the staging and mart reports are stored in the ``dq`` layer.
    """
    made = current_exports(wh.spark, exports_dir, run_name) or prepare_exports(clicks, exports_dir, start, run_name)
    metrics = load_raw_exports(wh, [made.users], [made.events], run_name, stop)
    _stage_and_merge(wh, source, load_ts, run_name, stop, checks)
    return metrics


def run_incremental(wh: Warehouse, user_feed: DataFrame, event_feed: DataFrame, source: str,
                    load_ts, run_name: str,
                    stop: Callable[[str], None] = lambda point: None,
                    checks: bool = False) -> LoadMetrics:
    """Load ordered feeds (``export_no``, ``line_no``) into RAW, then staging, then marts."""
    metrics = load_raw(wh, user_feed, event_feed, run_name, stop=stop)
    _stage_and_merge(wh, source, load_ts, run_name, stop, checks)
    return metrics

"""Data-quality checks of a run, stored as report tables in the ``dq`` layer.

The staging checks cover row counts, NULL counts in required event columns,
orphan events and the event-type distribution; the mart checks cover row
counts, orphan facts and the distribution.  Reports never stop a run: they
are written and published together so a dashboard can read the latest set.
"""

from __future__ import annotations

from clickwell.operators.quality import MartReport, StagingReport
from clickwell.plans.warehouse import Warehouse


def _publish(wh: Warehouse, prefix: str, frames: dict, load_name: str, key: str) -> None:
    writes = [wh.write(f"dq.{prefix}_{name}", df) for name, df in frames.items()]
    wh.publish(writes, load_name, key)


def run_staging_checks(wh: Warehouse, load_name: str) -> StagingReport:
    """Compute and publish the four staging reports; returns them."""
    report = StagingReport(wh.table("stg.users"), wh.table("stg.events"))
    _publish(wh, "stg", report.frames(), load_name, "staging-checks")
    return report


def run_mart_checks(wh: Warehouse, load_name: str) -> MartReport:
    """Compute and publish the three mart reports; returns them."""
    report = MartReport(wh.table("dds.dim_users"), wh.table("dds.fact_events"))
    _publish(wh, "dds", report.frames(), load_name, "mart-checks")
    return report

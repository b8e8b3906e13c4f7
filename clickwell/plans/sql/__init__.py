"""DuckDB statements that state, independently of Spark, what the jobs return.

Each ``.sql`` file here is named after the job in ``clickwell.plans.table_jobs``
whose result it describes; it reads the input tables as views named like
the Parquet tables.  Tests compare every job with its statement.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL text}`` for every statement in this folder."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out

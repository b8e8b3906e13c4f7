"""Physical layout of event tables for lookups by date, user and type.

Parquet has no secondary indexes; the equivalent is a layout.  A date filter skips the
folders of other dates.  Within a date, rows are sorted by type, then user and time, so a
busy day's files and row groups each cover few types, and a lookup by type skips the others
by their statistics.  A user's rows are spread over the types and dates; bloom filters tell
which row groups can hold them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SORT_COLS = ("event_type", "user_id", "event_ts")
#: The writer sizes each filter by the values it meets.
BLOOM_FILTERS = {"parquet.bloom.filter.enabled#user_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the calendar date of the zoneless ``event_ts``."""
    return df.withColumn("event_date", F.col("event_ts").cast("date"))


def clustered(df: DataFrame, partition_col: str = "event_date", sort_cols: Sequence[str] = SORT_COLS) -> DataFrame:
    """Rows range-partitioned and sorted for a date-partitioned write.

    Range partitioning on all columns spreads a busy day over several tasks
    instead of one task per date, and gives each of its files a range of its own.
    """
    keys = [partition_col, *sort_cols]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, path: str, partition_col: str = "event_date", sort_cols: Sequence[str] = SORT_COLS) -> None:
    """Write ``df`` under ``path`` partitioned by date, sorted by type, user and time.

    ``path`` must not exist yet; nothing is overwritten.
    """
    (clustered(df, partition_col, sort_cols)
     .write.mode("errorifexists")
     .options(**BLOOM_FILTERS)
     .partitionBy(partition_col)
     .parquet(path))

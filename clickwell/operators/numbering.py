"""Gap-free surrogate keys 1..N in a well-defined row order, at any partitioning.

A global ``row_number()`` without a partition key would pull every row into
one task.  Instead each row carries its position as (group, sequence) where
groups are files, file splits or range partitions.  One small aggregate gives
each group's size and first sequence number; a running sum over those few
rows gives each group's offset, which is joined back (broadcast when there
are few enough groups).  The id is then
``start + offset(group) + (sequence - first sequence in group)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwell.session import checkpoint_root

# Position columns attached by the sources: the file, the split of the file
# read by one task, and the row's sequence within that split.
SRC_FILE = "_src_file"
SRC_SPLIT = "_src_split"
SRC_SEQ = "_src_seq"
POSITION_COLS = (SRC_FILE, SRC_SPLIT, SRC_SEQ)

# Largest number of position groups whose offsets are broadcast; above it the
# offsets are joined with a shuffle.  One group is a few dozen bytes.
BROADCAST_GROUP_LIMIT = 200_000


def _offsets(df: DataFrame, group_cols: Sequence[str], seq_col: str) -> DataFrame:
    stats = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(seq_col).alias("_first"))
    before = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    return stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def _start(start) -> Column:
    return start if isinstance(start, Column) else F.lit(int(start))


def number_rows(df: DataFrame, id_col: str = "event_id", start=1,
                group_cols: Sequence[str] = (SRC_FILE, SRC_SPLIT), seq_col: str = SRC_SEQ,
                max_groups: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in (group, sequence) order.

    ``df`` must be stable: computing it twice must give the same positions
    (true for Parquet row indexes and for checkpointed frames).  ``max_groups``
    is an upper bound on the number of groups.  Without one, the offsets are
    computed first and counted.  They are broadcast when there are few enough.
    """
    group_cols = list(group_cols)
    offsets = _offsets(df, group_cols, seq_col).select(*group_cols, "_offset", "_first")
    if max_groups is None:
        checkpoint_root(df.sparkSession)
        offsets = offsets.checkpoint(eager=True)
        max_groups = offsets.count()
    if max_groups <= BROADCAST_GROUP_LIMIT:
        offsets = F.broadcast(offsets)
    numbered = df.join(offsets, group_cols)
    new_id = _start(start) + F.col("_offset") + (F.col(seq_col) - F.col("_first"))
    return numbered.withColumn(id_col, new_id.cast("bigint")).drop("_offset", "_first")


def number_in_file_order(df: DataFrame, id_col: str = "event_id", start=1,
                         max_groups: int | None = None) -> DataFrame:
    """Number rows by file path, then position in the file.

    ``df`` must carry the position columns a source in ``clickwell.sources``
    attaches at the scan, and no row may have been removed since.  The
    number of position groups is at most one per file plus one per scan task,
    which bounds the broadcast offsets table.
    """
    if max_groups is None:
        files = df.inputFiles()
        if files:
            max_groups = len(files) + df.rdd.getNumPartitions()
    return number_rows(df, id_col, start, max_groups=max_groups)


def number_by(df: DataFrame, order: Sequence[Column], id_col: str = "event_id", start=1) -> DataFrame:
    """Number rows 1..N (from ``start``) by an explicit total order.

    The rows are range-partitioned on the full order (so a heavy key is split
    between tasks), sorted inside each partition and checkpointed so that both
    passes see the same partitions.  The ordering must be total; include
    position columns to break ties.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_range_part": F.spark_partition_id(), "_range_seq": F.monotonically_increasing_id()})
    )
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    parts = ranged.rdd.getNumPartitions()
    numbered = number_rows(ranged, id_col, start, group_cols=["_range_part"], seq_col="_range_seq",
                           max_groups=parts)
    return numbered.drop("_range_part", "_range_seq")

"""Headed CSV exports: strict reading by column name and exact writing.

Reading rules
  * columns bind by header name, so order is free and extra columns are
    ignored; required columns are checked before any row is read; all files
    of one read must share the first file's header, which Spark checks file
    by file instead of binding later files by position;
  * every field is read as text, then converted; an empty field or one of
    the missing-value tokens becomes NULL, everything else is kept exactly,
    spaces included;
  * a line with too few or too many fields, or an id or time that does not
    parse, fails the job.

Writing rules
  * a header line, RFC 4180 quoting (embedded quotes doubled), no trimming
    of leading or trailing spaces, times with microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from clickwell.errors import MissingInputError
from clickwell.functions.columns import (
    DEFAULT_MISSING_TOKENS,
    missing_to_null,
    strict_long,
    to_id,
)
from clickwell.operators.constraints import missing_columns, require_columns
from clickwell.operators.numbering import SRC_FILE, SRC_SEQ, SRC_SPLIT
from clickwell.schemas import CLICKSTREAM_REQUIRED
from clickwell.session import checkpoint_root

#: Orders the rows of an export when named as extra columns.
POSITION = (SRC_FILE, SRC_SPLIT, SRC_SEQ)

READ_OPTIONS = {
    "header": "true",
    # With pruning, a line that lacks fields or has too many would go unnoticed.
    "columnPruning": "false",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "enforceSchema": "false",
    "encoding": "UTF-8",
}

#: Rows in one file of an export.  Files whose text may hold line breaks can't be split, so this bounds what one task reads.
ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    "header": "true",
    "maxRecordsPerFile": ROWS_PER_FILE,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def _paths(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def check_inputs_exist(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fail before any write when an input path does not exist.

    Only the file listing is consulted; no row is read.
    """
    for p in paths:
        try:
            spark.read.format("binaryFile").load(p).inputFiles()
        except AnalysisException as exc:
            raise MissingInputError(f"input not found: {p}") from exc


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of one CSV file or folder (reads one line)."""
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def missing_columns_per_file(spark: SparkSession, files: Sequence[str],
                             required: Sequence[str] = CLICKSTREAM_REQUIRED) -> list[tuple[str, str]]:
    """``(file, missing column)`` pairs, files in path order, names sorted."""
    out = []
    for f in sorted(files):
        out.extend((f, name) for name in missing_columns(header_of(spark, f), required))
    return out


def read_text_fields(spark: SparkSession, paths, required: Sequence[str],
                     with_position: bool = False, fixed: bool = True, multiline: bool = False) -> DataFrame:
    """Every field as text, bound by header name, with the required columns checked.

    With ``with_position`` each row carries (file, split start, sequence in
    split); the sequence comes from the scan task, so the required columns are
    checkpointed to keep positions fixed for later passes.  Without ``fixed`` it
    isn't: that is enough to order the rows within a single pass.  With ``multiline``
    quoted text may hold line breaks; each file is then read by one task.
    """
    paths = _paths(paths)
    check_inputs_exist(spark, paths)
    for p in paths:
        require_columns(header_of(spark, p), required, p)
    df = spark.read.options(**READ_OPTIONS, multiLine=multiline).csv(paths)
    if not with_position:
        return df
    positioned = df.select(
        "*",
        F.col("_metadata.file_path").alias(SRC_FILE),
        F.col("_metadata.file_block_start").alias(SRC_SPLIT),
        F.monotonically_increasing_id().alias(SRC_SEQ),
    )
    if not fixed:
        return positioned
    checkpoint_root(spark)
    return positioned.select(*required, *POSITION).checkpoint(eager=True)


def holds_line_breaks(spark: SparkSession, paths) -> bool:
    """Whether quoted text in CSV files holds line breaks.

    Then, and only then, a line has an odd number of quotes.  The lines are read in parallel, whatever
    the number of files.
    """
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"')))
    return not spark.read.text(_paths(paths)).where(quotes % 2 == 1).isEmpty()


def _read_export(spark: SparkSession, paths, required: Sequence[str], extra: Sequence[str]) -> DataFrame:
    """The text fields of an export.  Its files are split over many tasks unless their text holds line breaks."""
    check_inputs_exist(spark, _paths(paths))
    positioned = set(POSITION) <= set(extra)
    return read_text_fields(spark, paths, required, positioned, fixed=False, multiline=holds_line_breaks(spark, paths))


def _text(c: str, tokens) -> Column:
    field = F.col(f"`{c}`")
    return field if tokens is None else missing_to_null(field, tokens)


def read_clickstream_csv(spark: SparkSession, paths, tokens=DEFAULT_MISSING_TOKENS,
                         with_position: bool = True, multiline: bool = False) -> DataFrame:
    """The clickstream from headed CSV files, typed strictly, in file order.

    ``tokens`` are read as NULL, as is an empty field; None keeps every text as it is.
    ``multiline`` allows line breaks in quoted text, at the price of one task per file.
    """
    df = read_text_fields(spark, paths, CLICKSTREAM_REQUIRED, with_position, multiline=multiline)
    cols = [
        strict_long(_text("timestamp", tokens), "timestamp").alias("timestamp"),
        strict_long(_text("visitorid", tokens), "visitorid").alias("visitorid"),
        _text("event", tokens).alias("event"),
        strict_long(_text("itemid", tokens), "itemid").alias("itemid"),
        strict_long(_text("transactionid", tokens), "transactionid").alias("transactionid"),
    ]
    if with_position:
        cols += [SRC_FILE, SRC_SPLIT, SRC_SEQ]
    return df.select(*cols)


def _strict_ts(c: Column, what: str) -> Column:
    parsed = c.try_cast("timestamp_ntz")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a timestamp {what}: "), c))).otherwise(parsed)


def _required_id(c: Column, what: str) -> Column:
    parsed = to_id(c, what)
    return F.when(parsed.isNull(), F.raise_error(F.lit(f"missing {what}"))).otherwise(parsed)


USER_EXPORT_COLUMNS = ("user_id", "email", "country", "created_at", "updated_at")
EVENT_EXPORT_COLUMNS = ("event_id", "user_id", "event_type", "event_ts")


def read_users_export(spark: SparkSession, paths, tokens=DEFAULT_MISSING_TOKENS,
                      extra: Sequence[str] = ()) -> DataFrame:
    """Users as the RAW loader reads them: id as a 64-bit integer, times parsed.

    A missing user_id fails the job.  ``extra`` names more text columns to keep.
    """
    return users_from_text(_read_export(spark, paths, USER_EXPORT_COLUMNS, extra), tokens, extra)


def users_from_text(df: DataFrame, tokens=DEFAULT_MISSING_TOKENS, extra: Sequence[str] = ()) -> DataFrame:
    """Typed users from the text fields of an export."""
    return df.select(
        _required_id(_text("user_id", tokens), "user_id").alias("user_id"),
        _text("email", tokens).alias("email"),
        _text("country", tokens).alias("country"),
        _strict_ts(_text("created_at", tokens), "created_at").alias("created_at"),
        _strict_ts(_text("updated_at", tokens), "updated_at").alias("updated_at"),
        *[F.col(f"`{c}`") for c in extra],
    )


def read_events_export(spark: SparkSession, paths, tokens=DEFAULT_MISSING_TOKENS,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Events as the RAW loader reads them; a missing event_id or user_id fails the job."""
    return events_from_text(_read_export(spark, paths, EVENT_EXPORT_COLUMNS, extra), tokens, extra)


def events_from_text(df: DataFrame, tokens=DEFAULT_MISSING_TOKENS, extra: Sequence[str] = ()) -> DataFrame:
    """Typed events from the text fields of an export."""
    return df.select(
        _required_id(_text("event_id", tokens), "event_id").alias("event_id"),
        _required_id(_text("user_id", tokens), "user_id").alias("user_id"),
        _text("event_type", tokens).alias("event_type"),
        _strict_ts(_text("event_ts", tokens), "event_ts").alias("event_ts"),
        *[F.col(f"`{c}`") for c in extra],
    )


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV part files under ``path``, a new folder.

    Text is written exactly (padding kept, quotes doubled) and times keep
    microseconds.  The folder must not exist: each export goes to a fresh
    location and a newer export supersedes an older one.
    """
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path

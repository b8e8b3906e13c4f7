"""The three warehouse layers stored as Parquet, with atomic publication.

Plain Parquet offers no transactions, and overwriting a folder that the same
job reads destroys it.  So no table is ever rewritten in place:

* every write goes to a new folder under the table's folder;
* a write becomes visible only when a row naming its folder is appended to
  the commit log, a Parquet folder where each publication adds exactly one
  file (a single rename, so readers see all of it or none of it);
* a snapshot table (staged users, dimension) is its latest published
  folder; an append table (RAW and staged events, facts) is the union of its
  folders since the last publication that replaced them (``compact`` rewrites them into one);
* a keyed table (RAW users) is its last compaction with the changed rows published
  since, where the latest row of a key counts, so that a batch writes only its own rows;
* a load appends its new facts as they come, and ``compact`` stores all facts by event date, for lookups.

Several tables published in one log file change together, which gives the
mart load its all-or-nothing publication.  A stopped or failed load leaves
only unpublished folders behind; readers never see them and a retry writes
new ones.  The log also records which batches of a named load are done, so a
restarted load skips them.

The log is read again before each load and each publication.  A write whose table
has changed since the load read it is refused, so that no other load's rows are
lost.  Two publications at the very same moment are not told apart.

Existing Parquet tables can be adopted without copying: the log then names
their folder directly.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell import schemas
from clickwell.errors import StaleWriteError
from clickwell.operators.keyed import last_per_key, upsert
from clickwell.operators.layout import with_event_date, write_clustered
from clickwell.session import path_exists

SNAPSHOT = "snapshot"
APPEND = "append"
KEYED = "keyed"

TABLES = {
    "raw.users": (schemas.RAW_USERS, KEYED),
    "raw.events": (schemas.RAW_EVENTS, APPEND),
    "stg.users": (schemas.STG_USERS, SNAPSHOT),
    "stg.events": (schemas.STG_EVENTS, APPEND),
    "dds.dim_users": (schemas.DIM_USERS, SNAPSHOT),
    "dds.fact_events": (schemas.FACT_EVENTS, APPEND),
    **{name: (schema, SNAPSHOT) for name, schema in schemas.REPORTS.items()},
}

#: Stored by event date once they are compacted.
BY_DATE = {"dds.fact_events"}

COMMIT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("load_name", T.StringType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("replaces", T.BooleanType()),
    T.StructField("watermark", T.LongType()),
])


def rows_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small frame of literal rows, built on the JVM side (no Python workers).

    Meant for metadata-sized results such as commit rows and load counters.
    """
    def literal(value, dtype):
        if isinstance(value, _dt.datetime):
            return F.lit(value.isoformat(sep=" ")).cast(dtype)
        return F.lit(value).cast(dtype)

    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[literal(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


@dataclass(frozen=True)
class PendingWrite:
    """A table folder written but not yet published."""

    table: str
    location: str
    #: The table's last publication that the written rows may build on.
    based_on: int | None = None


class Warehouse:
    """RAW, STG and DDS tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._log_cache: list | None = None

    # -- commit log ---------------------------------------------------------

    def commits(self, refresh: bool = False) -> list:
        """All published log rows, oldest first (a small, metadata-sized list).

        Between reads of the log, all tables are seen as of one moment; ``refresh``
        reads it again.
        """
        if self._log_cache is None or refresh:
            rows = []
            if path_exists(self.spark, self.log_path):
                rows = [tuple(r) for r in self.spark.read.schema(COMMIT_LOG).parquet(self.log_path).collect()]
            self._log_cache = sorted(rows, key=lambda r: r[0])
        return [dict(zip(COMMIT_LOG.names, r)) for r in self._log_cache]

    def committed_batches(self, load_name: str) -> set[str]:
        """Batch keys already published by the named load; reads the log again."""
        return {r["batch_key"] for r in self.commits(refresh=True) if r["load_name"] == load_name}

    def publish(self, writes: list[PendingWrite], load_name: str, batch_key: str,
                replaces: bool = False, watermark: int | None = None) -> None:
        """Make ``writes`` visible together, recording ``batch_key`` as done.

        With ``replaces`` each write becomes the whole content of its table,
        also for an append table (used by ``compact``).  ``watermark`` records
        the last RAW event commit the written data was derived from.
        """
        commits = self.commits(refresh=True)
        for write in writes:
            if write.based_on is not None and self.last_seq(write.table) != write.based_on:
                raise StaleWriteError(f"{write.table} was changed by another load; run {load_name} again")
        seq = (commits[-1]["seq"] + 1) if commits else 1
        now = _dt.datetime.now().replace(tzinfo=None)
        rows = [(seq, load_name, batch_key, w.table, w.location, now, replaces, watermark) for w in writes]
        if not rows:
            rows = [(seq, load_name, batch_key, None, None, now, replaces, watermark)]
        self._rows_frame(rows, COMMIT_LOG).coalesce(1).write.mode("append").parquet(self.log_path)
        self._log_cache = self._log_cache + rows

    def _rows_frame(self, rows: list[tuple], schema: T.StructType) -> DataFrame:
        return rows_frame(self.spark, rows, schema)

    # -- tables -------------------------------------------------------------

    @staticmethod
    def schema_of(table: str) -> T.StructType:
        return TABLES[table][0]

    def locations(self, table: str) -> list[str]:
        """Published folders that make up ``table``."""
        mine: list[str] = []
        for r in self.commits():
            if r["table_name"] != table:
                continue
            if TABLES[table][1] == SNAPSHOT or r["replaces"]:
                mine = [r["location"]]
            else:
                mine.append(r["location"])
        return mine

    def last_seq(self, table: str) -> int:
        """Commit number of the latest publication of ``table`` (0 when never published)."""
        return max((r["seq"] for r in self.commits() if r["table_name"] == table), default=0)

    def watermark(self, table: str) -> int | None:
        """The RAW watermark recorded with the latest publication of ``table``."""
        rows = [r for r in self.commits() if r["table_name"] == table]
        return rows[-1]["watermark"] if rows else None

    def appended_between(self, table: str, after: int, upto: int) -> list[str] | None:
        """Folders appended to ``table`` by commits in ``(after, upto]``.

        ``None`` when a commit in that span replaced the table's content
        (compaction or adoption), since the span then no longer isolates new rows.
        """
        found = []
        for r in self.commits():
            if r["table_name"] != table or not after < r["seq"] <= upto:
                continue
            if r["replaces"]:
                return None
            found.append(r["location"])
        return found

    def table(self, table: str, refresh: bool = True, with_date: bool = False) -> DataFrame:
        """The published content of ``table``, by default the latest.

        Loads read with ``refresh=False``, as of their start or last publication.
        ``with_date`` adds ``event_date`` to a table stored by date; a filter on it skips
        the folders of other dates.
        """
        self.commits(refresh)
        schema = self.schema_of(table)
        locations = self.locations(table)
        if TABLES[table][1] == KEYED and len(locations) > 1:
            return self._latest_rows(table, locations)
        return self.read(table, locations).select(*schema.names, *(["event_date"] if with_date else []))

    def _latest_rows(self, table: str, locations: list[str]) -> DataFrame:
        """The first folder's rows with those of the later ones over them."""
        key = self.schema_of(table).names[0]
        stored, *changes = [self.read(table, [x]).withColumn("_nth", F.lit(i)) for i, x in enumerate(locations)]
        changed = reduce(DataFrame.unionByName, changes)
        if len(changes) > 1:
            changed = last_per_key(changed, key, ["_nth"])
        return upsert(stored, changed, key).drop("_nth")

    def read(self, table: str, locations: list[str]) -> DataFrame:
        """Rows of some of the table's folders, with ``event_date`` if it is stored by date."""
        schema = self.schema_of(table)
        if not locations:
            empty = self._rows_frame([], schema)
            return with_event_date(empty) if table in BY_DATE else empty
        if table not in BY_DATE:
            return self.spark.read.schema(schema).parquet(*locations)
        dated = T.StructType([*schema.fields, T.StructField("event_date", T.DateType())])
        # Compacted folders are read as partitions of their table; appended and adopted ones have no dates.
        below: dict[str, list[str]] = {}
        for location in locations:
            below.setdefault(location.rpartition("/load=")[0], []).append(location)
        parts = [
            self.spark.read.schema(dated).option("basePath", base).parquet(*paths).select(*dated.names)
            if base else with_event_date(self.spark.read.schema(schema).parquet(*paths))
            for base, paths in below.items()
        ]
        return reduce(DataFrame.unionByName, parts)

    def new_location(self, table: str, by_date: bool = False) -> str:
        layer, name = table.split(".")
        return f"{self.root}/{layer}/{name}/{'load=' if by_date else ''}w-{uuid.uuid4().hex}"

    def write(self, table: str, df: DataFrame, by_date: bool = False) -> PendingWrite:
        """Write ``df`` to a new, unpublished folder of ``table``, with a folder for each event date if ``by_date``."""
        schema = self.schema_of(table)
        location, based_on = self.new_location(table, by_date), self.last_seq(table)
        typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        if by_date:
            write_clustered(with_event_date(typed), location)
        else:
            typed.write.mode("errorifexists").parquet(location)
        return PendingWrite(table, location, based_on)

    def read_pending(self, write: PendingWrite) -> DataFrame:
        """Read back an unpublished write, for checks before publishing."""
        return self.read(write.table, [write.location]).select(*self.schema_of(write.table).names)

    def compact(self, table: str, files: int | None = None, load_name: str = "compact") -> None:
        """Rewrite the published folders of an append or keyed table into one and switch to it.

        Readers move from the many small folders of past loads to the new one
        in a single commit; the old folders are left in place, unread.  Facts are stored by date.
        ``files`` sets the number of output files (default: as Spark plans it), except
        for tables stored by date.
        """
        content = self.table(table)
        watermark = self.watermark(table)
        if files:
            content = content.repartition(files)
        self.publish([self.write(table, content, by_date=table in BY_DATE)], load_name, f"compact:{table}", replaces=True,
                     watermark=watermark)

    def create_layer(self, layer: str) -> None:
        """Publish empty tables for every table of ``layer`` not published yet.

        Tables that already hold data are left as they are.
        """
        present = {r["table_name"] for r in self.commits(refresh=True)}
        missing = [t for t in TABLES if t.split(".")[0] == layer and t not in present]
        if missing:
            writes = [self.write(t, self._rows_frame([], self.schema_of(t))) for t in missing]
            self.publish(writes, f"create:{layer}", "create")

    def adopt(self, tables: dict[str, str], load_name: str = "adopt") -> None:
        """Publish existing Parquet folders as the current content of tables."""
        writes = [PendingWrite(t, path) for t, path in tables.items()]
        self.publish(writes, load_name, "adopt", replaces=True)

"""A writable ledger: the tables jobs append to, under one folder.

Layout under ``root``:

* ``pay_txn``, ``pay_rate``   - staged tables, appended to, stored by business
  day and clustered by object and send time.
* ``raw_log``                 - the landed message log, appended to, stored by
  arrival day.
* ``mart``                    - the published mart, partitioned by day.
* ``load_cursors``            - cursor snapshots, partitioned by ``snapshot``;
  readers take the newest, writers add a new one and never rewrite files
  that may be being read.
* ``quarantine``              - rejected messages with their reason.
* ``released``                - ids of messages taken out of the quarantine.
* ``reports/<name>``          - check results jobs leave for operators.

A store can start from an immutable base folder of input tables: those
tables are read as base rows plus the rows this store appended, so no
copy is made. Tables that jobs overwrite must be seeded (copied) instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pyspark.sql import types as T

from fxledger.functions.values import day_range
from fxledger.session import cut_lineage
from fxledger.sources.layout import clustered
from fxledger.sources.tables import SCHEMAS, read_table

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_dttm", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

STORE_SCHEMAS = {
    **SCHEMAS,
    "mart": SCHEMAS["mart_published"],
    "quarantine": QUARANTINE_SCHEMA,
}

MAX_RECORDS_PER_FILE = 1_000_000

DAY_FOLDERS = {
    "raw_log": ("arrival_date", "msg_dttm", ["id"]),
    "pay_txn": ("business_date", "transaction_dt", ["object_id", "sent_dttm"]),
    "pay_rate": ("rate_date", "date_update", ["object_id", "sent_dttm"]),
}
"""Tables stored in one folder a day: the folder column, the time it is the date
of, and the keys that rows are clustered by inside a day."""


def stored_schema(name: str) -> T.StructType:
    """The columns of table ``name`` as stored, its folder column included."""
    fields = list(STORE_SCHEMAS[name].fields)
    if name in DAY_FOLDERS:
        fields.append(T.StructField(DAY_FOLDERS[name][0], T.DateType()))
    return T.StructType(fields)

INPUT_NAMES = {"mart": "mart_published"}
"""Store table names whose input table is named differently."""


class LedgerStore:
    """Tables of one ledger under ``root``, readable and appendable."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base: str | None = None
        self.base_tables: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def based_on(self, source_root: str, names: list[str]) -> "LedgerStore":
        """Read input tables ``names`` under ``source_root`` as this store's
        starting rows, without copying them; appends land in this store."""
        self.base = source_root
        self.base_tables = set(names)
        return self

    def _base_rows(self, name: str) -> DataFrame | None:
        input_name = INPUT_NAMES.get(name, name)
        if self.base is None or input_name not in self.base_tables:
            return None
        return read_table(self.spark, self.base, input_name)

    def _own_rows(self, name: str, start=None, end=None, days: list | None = None) -> DataFrame:
        schema = STORE_SCHEMAS.get(name)
        reader = self.spark.read.schema(stored_schema(name)) if name in DAY_FOLDERS else self.spark.read
        try:
            df = reader.parquet(self.path(name))
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)
        if schema is None:
            return df
        if name in DAY_FOLDERS and not (start is None and end is None):
            df = df.where(day_range(F.col(DAY_FOLDERS[name][0]).cast("timestamp_ntz"), start, end))
        if name in DAY_FOLDERS and days is not None:
            df = df.where(F.col(DAY_FOLDERS[name][0]).isin(days))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])

    def rows(self, name: str, schema) -> DataFrame:
        """A table that only one job uses, with the schema that it names; empty
        before the first write."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def write_snapshot(self, name: str, state: DataFrame, version: int) -> None:
        """Store ``state`` as the given version of a small table.

        Two folders take turns, so the version before stays readable until this
        one is complete, and the number of files never grows. Writing a version
        again replaces it.
        """
        held = state.withColumn("_held", F.lit(True))
        mark = self.spark.range(1).select(F.lit(False).alias("_held"))  # keeps the version of an empty state
        rows = held.unionByName(mark, allowMissingColumns=True).withColumn("_version", F.lit(version).cast("bigint"))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path(name)}/slot={version % 2}")

    def _newest(self, name: str, before: int | None = None) -> tuple[int, DataFrame] | None:
        try:
            rows = self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None
        wanted = rows if before is None else rows.where(F.col("_version") < before)
        version = wanted.agg(F.max("_version")).first()[0]
        return None if version is None else (version, rows.where((F.col("_version") == version) & F.col("_held")))

    def read_snapshot(self, name: str, before: int | None = None) -> tuple[int, DataFrame] | None:
        """The newest version of a small table, or the newest one below
        ``before``, with its number; None if there is none."""
        found = self._newest(name, before)
        # copied out, as a later version will replace the files that hold it
        return found and (found[0], cut_lineage(found[1].drop("_held", "_version", "slot")))

    def read(self, name: str, start=None, end=None, days: list | None = None) -> DataFrame:
        """Read a table: base rows, if any, plus this store's rows. A table
        never written reads as empty.

        A caller that needs only the days ``start..end`` or ``days`` of a table
        stored by day names them, and other days' folders are not opened. Base
        rows of other days may still be among the result.
        """
        own = self._own_rows(name, start, end, days)
        if name == "quarantine":
            own = own.join(self.rows("released", "id long"), "id", "left_anti").select(*own.columns)
        base = self._base_rows(name)
        return own if base is None else base.unionByName(own)

    def append(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, cluster_by: list[str] | None = None
    ) -> None:
        """Append ``df``; with ``cluster_by`` rows are clustered by key inside
        each partition. Tables in ``DAY_FOLDERS`` always get their own layout."""
        if name in DAY_FOLDERS:
            day, time_column, cluster_by = DAY_FOLDERS[name]
            partition_by = [day]
            df = df.withColumn(day, F.to_date(time_column))
        if partition_by and cluster_by:
            df = clustered(df, partition_by[0], cluster_by)
        writer = df.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def release(self, ids: DataFrame) -> None:
        """Take messages (column ``id``) out of the quarantine for good, even if
        they are put there again."""
        ids.select("id").write.mode("append").parquet(self.path("released"))

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df``."""
        if self._base_rows(name) is not None:
            raise ValueError(f"{name} is read from a base folder; seed it to overwrite partitions")
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def read_cursors(self) -> DataFrame:
        """The newest cursor snapshot (the base table before the first one)."""
        try:
            df = self.spark.read.parquet(self.path("load_cursors"))
        except AnalysisException:
            base = self._base_rows("load_cursors")
            if base is not None:
                return base
            return self.spark.createDataFrame([], SCHEMAS["load_cursors"])
        newest = df.agg(F.max("snapshot")).first()[0]
        return df.where(F.col("snapshot") == newest).select("workflow_key", "workflow_settings")

    def write_cursors(self, cursors: DataFrame) -> None:
        """Add a new cursor snapshot; earlier snapshots stay readable."""
        snapshot = time.time_ns()
        (
            cursors.select("workflow_key", "workflow_settings")
            .withColumn("snapshot", F.lit(snapshot))
            .coalesce(1)
            .write.mode("append")
            .partitionBy("snapshot")
            .parquet(self.path("load_cursors"))
        )

    def landing(self) -> tuple[int, list, DataFrame] | None:
        """How far the raw log is known to be landed: the highest ingest id, the
        arrival days that an unfinished batch may have written to, and the ranges
        of stream offsets (topic, partition, first, last). None before the first
        batch."""
        found = self.read_snapshot("landed")
        if found is None:
            return None
        mark = found[1].where("last_id is not null").first()
        return mark.last_id, list(mark.writing), found[1].where("last_id is null").drop("last_id", "writing")

    def set_landing(self, last_id: int, writing: list, ranges: DataFrame) -> None:
        """Replace what ``landing`` returns."""
        found = self._newest("landed")
        mark = self.spark.createDataFrame([(last_id, writing)], "last_id long, writing array<date>")
        self.write_snapshot("landed", ranges.unionByName(mark, allowMissingColumns=True), found[0] + 1 if found else 0)

    def seed(self, source_root: str, names: list[str]) -> "LedgerStore":
        """Start this ledger from copies of tables under ``source_root``."""
        for name in names:
            df = read_table(self.spark, source_root, name)
            if name == "load_cursors":
                self.write_cursors(df)
            elif name == "mart_published":
                self.append("mart", df, ["date_update"], ["currency_from"])
            else:
                self.append(name, df)
        return self

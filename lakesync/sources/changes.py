"""Where a run's change rows come from.

A change source pairs a file listing (one row per raw file: its id or path, dataset,
table folder and arrival time) with a way to read the rows of a chosen set of files.
Runs read only their own files: by file id (pushed into the Parquet scan as an IN
filter) for a change table that records its file, or by path for raw files on storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.plans.runs import Schedule, assign_runs
from lakesync.sources.raw import ENVELOPE_SCHEMA, read_changes, relative_path


# Column carrying when a row's file became visible.
ARRIVAL = "__arrival"


@dataclass
class ChangeSource:
    """Change rows that carry their file's id, plus the file listing."""

    rows: DataFrame
    listing: DataFrame
    schedule: Schedule
    file_key: str = "file_id"
    _runs: dict = field(default_factory=dict, init=False, repr=False)

    def files(self, dataset: str | None = None, table: str | None = None) -> DataFrame:
        df = assign_runs(self.listing, self.schedule)
        if dataset is not None:
            df = df.where(F.col("dataset") == dataset)
        if table is not None:
            df = df.where(F.col("table_name") == table)
        return df

    def plan(self, dataset: str | None = None, table: str | None = None) -> list[tuple]:
        """(run_at, [file ids]) for every run that takes a file, oldest first."""
        key = (dataset, table)
        if key not in self._runs:
            got = (self.files(dataset, table).groupBy("run_at")
                   .agg(F.sort_array(F.collect_list(self.file_key)).alias("files"))
                   .orderBy("run_at").collect())
            self._runs[key] = [(r["run_at"], list(r["files"])) for r in got]
        return self._runs[key]

    def read(self, files: Sequence) -> DataFrame:
        """Rows of the given files with their file's key and arrival."""
        arrivals = self.listing.select(self.file_key, F.col("arrived_at").alias(ARRIVAL))
        return self.rows.where(F.col(self.file_key).isin(list(files))).join(arrivals, self.file_key)

    def read_with_runs(self, files: Sequence) -> DataFrame:
        """Rows of the given files with the ``run_at`` of the run that takes each file."""
        runs = self.files().select(self.file_key, "run_at")
        return self.read(files).join(runs, self.file_key)

    def runs(self) -> list:
        """The runs that take at least one file, oldest first (one value per run)."""
        return [r[0] for r in self.files().select("run_at").distinct().orderBy("run_at").collect()]

    def read_runs(self, runs: Sequence) -> DataFrame:
        """Rows of every file the given runs take, with their ``run_at`` and arrival.

        The files are found by joining the listing, not by a list on the driver, so a
        backlog of any number of files costs one join (broadcast when the listing is
        small enough, sort-merge otherwise)."""
        taken = self.files().where(F.col("run_at").isin(list(runs))).select(
            self.file_key, "run_at", F.col("arrived_at").alias(ARRIVAL))
        return self.rows.join(taken, self.file_key)

    def changed_tables(self, runs: Sequence) -> DataFrame:
        """The tables that each run's files change, with the number of those files."""
        return (self.read_runs(runs).groupBy("run_at", "schema_name", "table_name")
                .agg(F.count_distinct(self.file_key).alias("n_files")))

    def table_rows(self, schema: str, table: str, runs: Sequence) -> DataFrame:
        """The changes of one table in the files the given runs take."""
        return self.read_runs(runs).where((F.col("schema_name") == schema) & (F.col("table_name") == table))


@dataclass
class RawFileSource(ChangeSource):
    """Change rows read from raw Parquet files under ``root``; ``file_key`` names the
    listing's relative-path column. ``rows`` is unused and may be the listing itself.

    Files are read with ``schema`` (the table's merged schema) so that files lacking a
    column or struct field read NULL for it.
    """

    root: str = ""
    schema: StructType | None = None

    def read(self, files: Sequence) -> DataFrame:
        paths = [f"{self.root}/{p}" for p in files]
        reader = self.listing.sparkSession.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths).select(
            "*", F.col("_metadata.file_modification_time").alias(ARRIVAL),
            relative_path("_metadata.file_path", self.root).alias("__path"))

    def read_with_runs(self, files: Sequence) -> DataFrame:
        """Rows of the given files with the ``run_at`` of the run that takes each file."""
        runs = self.files().select(F.col(self.file_key).alias("__path"), "run_at")
        return self.read(files).join(runs, "__path").drop("__path")


@dataclass
class RawLayer:
    """Change rows of the raw Parquet files under ``root``, a folder for each ``<schema>/<table>``.

    A file arrives at its modification time. Spark compares that with the wanted runs while it
    lists the folders, so files of other runs are never opened, and no list of files reaches
    the driver. ``schemas`` has the merged schema of each (schema, table).
    """

    spark: SparkSession
    root: str
    schedule: Schedule
    schemas: dict[tuple[str, str], StructType]

    def runs(self) -> list:
        """The runs that take at least one file, oldest first."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(self.root))
        return [r[0] for r in files.select(self.schedule.run_at("modificationTime").alias("run_at"))
                .distinct().orderBy("run_at").collect()]

    def _taken(self, rows: DataFrame, runs: Sequence) -> DataFrame:
        arrived = F.col("_metadata.file_modification_time")
        rows = rows.where(arrived <= F.lit(max(runs)))
        if min(runs).timestamp() > self.schedule.first_run.timestamp():
            # In UTC: a day before a run is another instant where clocks change.
            rows = rows.where(arrived > F.lit(min(runs).astimezone(timezone.utc) - self.schedule.every))
        return (rows.select("*", self.schedule.run_at(arrived).alias("run_at"), arrived.alias(ARRIVAL),
                            F.col("_metadata.file_path").alias("__path"))
                .where(F.col("run_at").isin(list(runs))))

    def changed_tables(self, runs: Sequence) -> DataFrame:
        """The tables that each run's files change, from a scan of the routing columns."""
        return (self._taken(read_changes(self.spark, self.root, ENVELOPE_SCHEMA), runs)
                .where("schema_name IS NOT NULL AND table_name IS NOT NULL")
                .groupBy("run_at", "schema_name", "table_name").agg(F.count_distinct("__path").alias("n_files")))

    def table_rows(self, schema: str, table: str, runs: Sequence) -> DataFrame:
        """The changes of one table in the files the given runs take."""
        rows = read_changes(self.spark, f"{self.root}/{schema}/{table}", self.schemas[(schema, table)])
        return (self._taken(rows, runs).drop("__path")
                .where((F.col("schema_name") == schema) & (F.col("table_name") == table)))

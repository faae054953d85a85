"""The table job: promote one raw catalog table into a processed keyed table.

Settings come from a table-job entry of the parameter store (key, ranking column,
source database and table, datasource). The target database is the source database
with its 'raw' token replaced by 'processed'; the table lives at
``<processed root>/<datasource>/<target database>/<table>`` and is published under
``<target database>.<table>``. Each run applies its batch with ranked deletes (a key's
top-ranked change wins and removes the key when it is a delete), publishes one version
and keeps the latest versions readable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakesync.plans.catalog import is_safe_name
from lakesync.plans.catchup import catch_up_keyed
from lakesync.plans.router import publish
from lakesync.plans.runs import is_due
from lakesync.plans.storage import Version, VersionedTable
from lakesync.plans.sync import TableSpec, event_time_run, keyed_run
from lakesync.sources.changes import ARRIVAL, ChangeSource


def side_by_side(spark: SparkSession, tasks: Iterable[Callable[[], Any]], at_once: int = 16) -> list:
    """Run functions that start Spark jobs in threads; return what each returned, or its exception.

    Each has a scheduler pool of its own, so that under fair scheduling a long one leaves the
    others their share of the cluster.
    """
    def run(task: Callable[[], Any], pool: str) -> Any:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", pool)
        try:
            return task()
        except Exception as error:
            return error

    with ThreadPoolExecutor(at_once) as threads:
        started = [threads.submit(inheritable_thread_target(spark)(run), task, f"side-by-side-{i}")
                   for i, task in enumerate(tasks)]
        return [each.result() for each in started]


@dataclass(frozen=True)
class TableJobEntry:
    """One parsed table-job entry (see :func:`lakesync.sources.configs.table_job_entries`)."""

    config_name: str
    source_database: str
    source_table: str
    key: str
    rank: str
    datasource: str
    target_database: str
    worker_count: int | None = None

    @property
    def source(self) -> str:
        return f"`{self.source_database}`.`{self.source_table}`"

    @property
    def target_path(self) -> str:
        return f"{self.datasource}/{self.target_database}/{self.source_table}"

    @classmethod
    def of(cls, source_database: str, source_table: str, datasource: str, key: str, rank: str) -> "TableJobEntry":
        """An entry from settings given as arguments; a missing or unsafe one is an error."""
        settings = locals().copy()
        missing = [name for name, value in settings.items() if name != "cls" and not value]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        target = "_".join("processed" if token == "raw" else token for token in source_database.split("_"))
        if target == source_database or not (is_safe_name(source_database) and is_safe_name(source_table)):
            raise ValueError(f"no table can be derived from {source_database!r}.{source_table!r}")
        return cls("arguments", source_database, source_table, key, rank, datasource, target)

    @classmethod
    def from_row(cls, row) -> "TableJobEntry":
        return cls(row["config_name"], row["source_database"], row["source_table"], row["key"],
                   row["rank"], row["datasource"], row["target_database"], row["worker_count"])


@dataclass
class TableJob:
    """Runs of one table job into its versioned target."""

    spark: SparkSession
    entry: TableJobEntry
    processed_root: str
    retain: int = 10
    width: int | None = None
    table: VersionedTable = field(init=False)

    def __post_init__(self):
        self.table = VersionedTable(self.spark, f"{self.processed_root}/{self.entry.target_path}", width=self.width)

    def spec(self, batch: DataFrame, ordering: str = "arrival") -> TableSpec:
        rank_is_text = isinstance(batch.schema[self.entry.rank].dataType, StringType)
        return TableSpec(self.entry.target_database, self.entry.source_table, key=self.entry.key,
                         rank=self.entry.rank, rank_is_text=rank_is_text, deletes="ranked",
                         drop=("file_id", ARRIVAL), first_copy=True)

    def set_aside(self, batch: DataFrame, spec: TableSpec) -> None:
        """Keep rows without a key, which are never applied, as a new version beside the table."""
        rejected = VersionedTable(self.spark, f"{self.table.location}/_without_key")
        rejected.commit(batch.where(F.col(spec.key).isNull()).drop(ARRIVAL, "run_at"), None)

    def run(self, batch: DataFrame, run_at: datetime | None = None, tag: str | None = None,
            ordering: str = "arrival") -> Version:
        """Apply one batch: NULL-key rows are set aside (never applied), the rest
        applied with ranked deletes (``ordering="event_time"`` keeps tombstones so the
        result does not depend on batch boundaries)."""
        spec = self.spec(batch)
        self.set_aside(batch, spec)
        if ordering == "event_time":
            version = event_time_run(self.table, batch, spec, run_at, tag)
        else:
            version = keyed_run(self.table, batch, spec, run_at, tag)
        self.table.expire(self.retain)
        publish(self.spark, self.table, self.entry.target_database, self.entry.source_table)
        return version

    def run_whole(self, run_at: datetime | None = None) -> Version:
        """The deployed mode: read the whole raw table by its catalog name as one batch."""
        raw = self.spark.table(self.entry.source)
        raw = raw.select("*", F.col("_metadata.file_modification_time").alias(ARRIVAL))
        return self.run(raw, run_at, tag="whole table")

    def run_incremental(self, source: ChangeSource, dataset: str, table: str,
                        stop_after: datetime | None = None, catch_up: bool = True,
                        now: datetime | None = None) -> list[Version]:
        """Daily runs over newly arrived files; the version log is the bookmark, so a run
        already published is skipped and a stopped sequence resumes where it ended. Runs
        after ``now`` (the clock's, if None) wait, as files may still arrive for them.

        With ``catch_up`` all pending runs are applied together, one version per run
        (:func:`lakesync.plans.catchup.catch_up_keyed`)."""
        last = self.table.last_run()
        plan = [(r, f) for r, f in source.plan(dataset, table) if (last is None or r > last) and is_due(r, now)]
        if stop_after is not None:
            plan = [(r, f) for r, f in plan if r <= stop_after]
        if not plan:
            return []
        if catch_up:
            rows = source.read_with_runs([f for _, files in plan for f in files])
            spec = self.spec(rows)
            self.set_aside(rows, spec)
            runs = [r for r, _ in plan]
            versions = catch_up_keyed(self.table, rows, runs, spec, [r.isoformat() for r in runs])
            self.table.expire(self.retain)
            publish(self.spark, self.table, self.entry.target_database, self.entry.source_table)
            return versions
        return [self.run(source.read(files), run_at, tag=run_at.isoformat()) for run_at, files in plan]

    def live(self, ordering: str = "arrival") -> DataFrame:
        rows = self.table.read()
        if ordering == "event_time":
            rows = rows.where(F.coalesce(F.col("Op") != F.lit("D"), F.lit(True)))
        return rows

"""Append-only tables: keyless change tables and JSON event files, with catalog updates."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.functions import utc_date
from lakesync.jobs.common import DAILY, FEBRUARY, change_time_sql
from lakesync.jobs.configs import classified_event_lines
from lakesync.jobs.lake import MEMBER_COLUMNS, change_source
from lakesync.plans.catchup import catch_up_append
from lakesync.plans.router import Router, publish
from lakesync.plans.runs import Schedule, assign_runs, is_due, runs_of
from lakesync.plans.storage import VersionedTable
from lakesync.plans.sync import TableSpec, append_run
from lakesync.session import new_work_dir
from lakesync.sources.changes import ARRIVAL, ChangeSource
from lakesync.sources.folder import read_table
from lakesync.sources.json_lines import classify_lines, invalid_lines, valid_lines
from lakesync.sources.raw import misfits, read_as_declared
from lakesync.sources.schemas import conflicting_files, merge_file_schemas

EVENT_COLUMNS = ["event_id", "ts", "member_id", "event_type", "page", "value", "props", "event_date"]


def append(spark: SparkSession, folder: str) -> DataFrame:
    """crm.members (no config) appended run by run; replaying the last run adds nothing."""
    source = change_source(spark, folder, "member_changes", ("crm", "members"))
    router = Router(spark, source, read_table(spark, folder, "table_configs"), new_work_dir(spark, "crm"))
    router.run_all()
    last_run, files = source.plan()[-1]
    table = router.tables["crm.members"]
    append_run(table, source.read(files), router.spec("crm", "members"), last_run, tag=last_run.isoformat())
    return table.read().select(*MEMBER_COLUMNS)


APPEND_SQL = f"""
SELECT change_seq, schema_name, {change_time_sql('update_ts_dms')} AS update_ts_dms, member_id, email,
       display_name, tier, points, opted_in
FROM member_changes WHERE schema_name = 'crm' AND table_name = 'members'
"""


def _events_table(spark: SparkSession, purpose: str) -> tuple[VersionedTable, TableSpec]:
    spec = TableSpec("web", "page_events", partition="event_date", rank_is_text=False, drop=())
    return VersionedTable(spark, new_work_dir(spark, purpose), spec.partition), spec


def _with_date(valid: DataFrame) -> DataFrame:
    return valid.withColumn("event_date", utc_date("ts"))


def _read_events(table: VersionedTable) -> DataFrame:
    return table.read().withColumn("event_date", F.col("event_date").cast("date"))


def append_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Valid event lines appended in two writes (January files, then the rest), partitioned
    by event_date; the second write adds rows and partitions without rewriting the first."""
    files = read_table(spark, folder, "raw_files", "file_id", "arrived_at")
    # Kept for both writes, so that each line is parsed once.
    valid = _with_date(valid_lines(classified_event_lines(spark, folder))).join(files, "file_id").persist(
        StorageLevel.MEMORY_AND_DISK)
    table, spec = _events_table(spark, "page-events")
    january = F.col("arrived_at") < F.lit(FEBRUARY)
    append_run(table, valid.where(january).drop("arrived_at"), spec, tag="january")
    append_run(table, valid.where(~january).drop("arrived_at"), spec, tag="later")
    valid.unpersist()
    publish(spark, table, "web", "page_events", appended=True)
    return _read_events(table).select("file_id", "line_no", *EVENT_COLUMNS)


def ingest_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Daily runs over newly arrived JSON event files: bad lines quarantined with file and
    line number, the rest appended partitioned by event_date and published."""
    lines = read_table(spark, folder, "web_event_lines")
    listing = read_table(spark, folder, "raw_files").where(
        (F.col("dataset") == "web") & (F.col("table_name") == "page_events"))
    source = ChangeSource(lines, listing, DAILY)
    table, spec = _events_table(spark, "page-events")
    quarantine = VersionedTable(spark, new_work_dir(spark, "page-events-quarantine"))
    last = table.last_run()
    runs = [r for r in source.runs() if (last is None or r > last) and is_due(r)]
    if runs:
        # All pending runs at once: every line classified once, then one commit and one
        # version per run in the events table and in the quarantine.
        tags = [r.isoformat() for r in runs]
        classified = classify_lines(source.read_runs(runs).drop(ARRIVAL))
        # Kept for both tables; only the quarantine needs the text.
        classified = classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).persist(
            StorageLevel.MEMORY_AND_DISK)
        bad = invalid_lines(classified).select("file_id", "line_no", "reason", "line", "run_at")
        catch_up_append(quarantine, bad, runs, TableSpec("web", "page_events_quarantine", drop=()), tags)
        catch_up_append(table, _with_date(valid_lines(classified)), runs, spec, tags)
        classified.unpersist()
        publish(spark, table, "web", "page_events", appended=True)
    return _read_events(table).select(*EVENT_COLUMNS)


def append_update_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """crm.members appended run by run while its catalog table gains new columns.

    Each run appends the rows of its non-conflicting files, typed by the schema merged
    from every file so far (envelope dropped, change time parsed); the catalog entry is
    created by the first run and widened by later ones. Conflicting files are reported
    in a rejection table and their rows are not appended.
    """
    cols = read_table(spark, folder, "file_columns")
    listing = read_table(spark, folder, "raw_files").where(
        (F.col("dataset") == "crm") & (F.col("table_name") == "members"))
    rejected = conflicting_files(spark, cols, listing, merge_file_schemas(cols, listing))
    work = new_work_dir(spark, "crm-catalog")
    rejected.write.parquet(f"{work}/rejected_files")
    bad = [r[0] for r in spark.read.parquet(f"{work}/rejected_files").select("file_id").distinct().collect()]
    rows = read_table(spark, folder, "member_changes").where(F.col("schema_name") == "crm")
    source = ChangeSource(rows, listing.where(~F.col("file_id").isin(bad)) if bad else listing, DAILY)
    table = VersionedTable(spark, f"{work}/table")
    spec = TableSpec("crm", "members")
    seen: list = []
    for run_at, files in source.plan():
        seen.extend(files)
        merged = merge_file_schemas(cols, listing.where(F.col("file_id").isin(seen)))[("crm", "members")]
        declared = merge_file_schemas(cols, listing.where(F.col("file_id").isin(files)))[("crm", "members")]
        typed = source.read(files).select(*[F.col(c).cast(merged.columns[c]).alias(c) for c in declared.columns])
        append_run(table, typed, spec, run_at, tag=run_at.isoformat())
        publish(spark, table, "crm", "members", appended=True)
    return spark.createDataFrame(
        [(c.name, c.dataType, i + 1) for i, c in enumerate(spark.catalog.listColumns("crm.members"))],
        "column_name string, data_type string, ordinal int")



def append_files(table: VersionedTable, spec: TableSpec, root: str, files: DataFrame, declared: DataFrame,
                 schema: StructType, schedule: Schedule = DAILY, now: datetime | None = None) -> VersionedTable:
    """Append the raw files of every pending run, whatever types they declare; return the misfits.

    ``files`` lists the table's files (file_id, path under ``root``, arrived_at) and ``declared``
    their columns (file_id, column_name, data_type, ordinal). A file with a column that doesn't fit
    ``schema`` is set aside whole: it is listed in the returned table with the column at fault, and
    counts as taken. Other files of its run are appended.
    """
    aside = VersionedTable(table.spark, f"{table.location}/_set_aside")
    faults = misfits(declared, schema)
    listed = assign_runs(files.select("file_id", "path", "arrived_at"), schedule)
    runs = [run_at for run_at in runs_of(listed) if is_due(run_at, now)]

    def pending(target: VersionedTable) -> list:
        last = target.last_run()
        return [run_at for run_at in runs if last is None or run_at > last]

    # The table comes last: its latest run is the one that is done.
    if new := pending(aside):
        found = (listed.where(F.col("run_at").isin(new)).join(faults, "file_id")
                 .select("run_at", "path", "column_name", "data_type"))
        catch_up_append(aside, found, new, TableSpec(spec.database, "set_aside", drop=(), rank_is_text=False),
                        [run_at.isoformat() for run_at in new])
    if new := pending(table):
        columns = declared.groupBy("file_id").agg(
            F.sort_array(F.collect_list(F.struct("ordinal", "column_name", "data_type"))).alias("columns"))
        fitting = (listed.where(F.col("run_at").isin(new)).join(faults, "file_id", "left_anti").join(columns, "file_id")
                   .withColumn("columns", F.transform("columns", lambda c: F.struct(c["column_name"], c["data_type"]))))
        rows = read_as_declared(table.spark, root, fitting, schema).join(fitting.select("path", "run_at"), "path").drop("path")
        catch_up_append(table, rows, new, spec, [run_at.isoformat() for run_at in new])
    return aside

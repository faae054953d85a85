"""Ratings table jobs: promotion of the raw ratings table, ranked applies, late changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.functions import is_delete
from lakesync.jobs.changes import RATING_COLUMNS
from lakesync.jobs.common import DAILY, FEBRUARY, RATINGS_DATASET, RATINGS_TABLE, RUN_AT_SQL
from lakesync.jobs.writes import MARCH, rows_between
from lakesync.operators import apply_changes, rank_order, replay, top_per_key
from lakesync.plans.runs import changes_with_runs
from lakesync.plans.storage import VersionedTable
from lakesync.plans.table_job import TableJob, TableJobEntry, side_by_side
from lakesync.session import new_work_dir
from lakesync.sources.changes import RawFileSource
from lakesync.sources.configs import table_job_entries
from lakesync.sources.folder import read_table


def rating_order():
    """Ranking of rating changes: ts (NULL last), change_seq, then the first file for copies."""
    return rank_order(["ts"], ["change_seq"]) + [F.col("arrived_at"), F.col("file_id")]

# The parameter-store entry of the deployed ratings job.
RATINGS_ENTRY = "etl-processed-personality"


def apply_changes_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """February's rating changes applied in one pass onto the January table: per userid
    the top change wins and removes the key when it is a delete."""
    keys = ["userid"]
    files = read_table(spark, folder, "raw_files", "file_id", "arrived_at")
    jan = rows_between(spark, folder, "rating_changes", None, FEBRUARY).where("userid IS NOT NULL").join(files, "file_id")
    feb = rows_between(spark, folder, "rating_changes", FEBRUARY, MARCH).where("userid IS NOT NULL").join(files, "file_id")
    table = VersionedTable(spark, new_work_dir(spark, "ratings"))
    table.commit(replay(jan, keys, rating_order()), None, tag="first load")
    stored = table.read()
    table.commit(apply_changes(stored, feb, keys, rating_order(), deletes="ranked"), None, tag="apply")
    return table.read().select(*RATING_COLUMNS)


_RATINGS_CTE = """
WITH r AS (SELECT * FROM rating_changes JOIN (SELECT file_id, arrived_at FROM raw_files) USING (file_id)
           WHERE userid IS NOT NULL),
jan AS (SELECT * FROM r WHERE file_id IN (SELECT file_id FROM raw_files WHERE arrived_at < TIMESTAMPTZ '2026-02-01 00:00:00+00')),
feb AS (SELECT * FROM r WHERE file_id IN (SELECT file_id FROM raw_files
        WHERE arrived_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND arrived_at < TIMESTAMPTZ '2026-03-01 00:00:00+00')),
stored AS (SELECT * FROM jan QUALIFY row_number() OVER (PARTITION BY userid
           ORDER BY ts DESC NULLS LAST, change_seq DESC, arrived_at, file_id) = 1 AND Op IS DISTINCT FROM 'D'),
win AS (SELECT * FROM feb QUALIFY row_number() OVER (PARTITION BY userid
        ORDER BY ts DESC NULLS LAST, change_seq DESC, arrived_at, file_id) = 1)
"""

APPLY_CHANGES_RANKED_SQL = _RATINGS_CTE + f"""
SELECT {', '.join(RATING_COLUMNS)} FROM stored WHERE userid NOT IN (SELECT userid FROM win)
UNION ALL SELECT {', '.join(RATING_COLUMNS)} FROM win WHERE Op IS DISTINCT FROM 'D'
"""


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose winning change for a userid replaced a stored row with a larger ts.

    Per (userid, run) the run's winner; the stored row before a run is the previous
    run's winner unless that was a delete. One row per (userid, run) is all the window
    over a key's runs sees, so a key with many changes costs no more than its runs.
    """
    files = read_table(spark, folder, "raw_files", "file_id", "arrived_at")
    rows = changes_with_runs(read_table(spark, folder, "rating_changes").where(F.col("userid").isNotNull()),
                             files, DAILY)
    winners = top_per_key(rows, ["userid", "run_at"], rating_order()).select(
        "userid", "run_at", "change_seq", "ts", "Op")
    w = Window.partitionBy("userid").orderBy("run_at")
    prev = winners.withColumn("prev_ts", F.lag("ts").over(w)).withColumn("prev_op", F.lag("Op").over(w)) \
        .withColumn("has_prev", F.lag(F.lit(True)).over(w))
    stored_live = F.coalesce(F.col("has_prev"), F.lit(False)) & ~is_delete("prev_op")
    return (prev.where(~is_delete("Op") & F.col("ts").isNotNull() & stored_live & (F.col("prev_ts") > F.col("ts")))
            .select("run_at", "userid", "change_seq", "ts", F.col("prev_ts").alias("stored_ts")))


LATE_CHANGES_SQL = f"""
WITH runs AS (SELECT file_id, arrived_at, {RUN_AT_SQL} AS run_at FROM raw_files),
w AS (SELECT r.userid, runs.run_at, r.change_seq, r.ts, r.Op FROM rating_changes r JOIN runs USING (file_id)
      WHERE r.userid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY r.userid, runs.run_at
              ORDER BY r.ts DESC NULLS LAST, r.change_seq DESC, arrived_at, r.file_id) = 1),
p AS (SELECT *, lag(ts) OVER (PARTITION BY userid ORDER BY run_at) AS prev_ts,
             lag(Op) OVER (PARTITION BY userid ORDER BY run_at) AS prev_op,
             lag(1) OVER (PARTITION BY userid ORDER BY run_at) AS has_prev FROM w)
SELECT run_at, userid, change_seq, ts, prev_ts AS stored_ts FROM p
WHERE Op IS DISTINCT FROM 'D' AND ts IS NOT NULL AND has_prev IS NOT NULL
  AND prev_op IS DISTINCT FROM 'D' AND prev_ts > ts
"""


# ---- table jobs over a raw layer on storage --------------------------------------------

def job_entries(configs: DataFrame) -> list:
    """Parsed table-job entries (one row per entry of the parameter store: a short list)."""
    return table_job_entries(configs).collect()


def ratings_job(spark: SparkSession, configs: DataFrame, processed_root: str) -> TableJob:
    """The ratings table job configured by its parameter-store entry."""
    for row in job_entries(configs):
        if row["config_name"] == RATINGS_ENTRY:
            if row["problem"] is not None:
                raise ValueError(f"{RATINGS_ENTRY} cannot run: {row['problem']}")
            return TableJob(spark, TableJobEntry.from_row(row), processed_root)
    raise KeyError(RATINGS_ENTRY)


def promote_ratings(spark: SparkSession, configs: DataFrame, processed_root: str) -> DataFrame:
    """Deployed mode: rebuild from the whole raw table read by catalog name."""
    job = ratings_job(spark, configs, processed_root)
    job.run_whole()
    return job.live().select(*RATING_COLUMNS)


def promote_table(spark: SparkSession, processed_root: str, source_database: str, source_table: str,
                  datasource: str, key: str, rank: str) -> DataFrame:
    """The table job with its settings as arguments: one current row per key of a raw table."""
    job = TableJob(spark, TableJobEntry.of(source_database, source_table, datasource, key, rank), processed_root)
    job.run_whole()
    return job.live()


def promote_ratings_incremental(spark: SparkSession, configs: DataFrame, listing: DataFrame,
                                raw_root: str, schema: StructType, processed_root: str,
                                ordering: str = "arrival") -> DataFrame:
    """Daily runs over newly arrived rating files, read by path with the merged schema."""
    job = ratings_job(spark, configs, processed_root)
    files = listing.where((F.col("dataset") == RATINGS_DATASET) & (F.col("table_name") == RATINGS_TABLE))
    source = RawFileSource(files, files, DAILY, file_key="path", root=raw_root, schema=schema)
    job.run_incremental(source, RATINGS_DATASET, RATINGS_TABLE)
    return job.live().select(*RATING_COLUMNS)


def promote_tables(spark: SparkSession, configs: DataFrame, processed_root: str) -> DataFrame:
    """Run the table job for every entry of the parameter store and report each outcome.

    Entries are validated first; a source table that is not in the catalog is reported
    as missing; one failing entry does not stop the others. Targets are written side by side,
    entries that share one in turn.
    """
    def outcome(row) -> tuple:
        status, live = None, None
        target_db, target_path = row["target_database"], row["target_path"]
        if row["problem"] == "invalid_config":
            status = "rejected_config"
        elif row["problem"] is not None:
            status = "rejected_name"
        if status is not None:
            target_db, target_path = None, None
        elif not spark.catalog.tableExists(f"{row['source_database']}.{row['source_table']}"):
            status = "source_missing"
        else:
            try:
                job = TableJob(spark, TableJobEntry.from_row(row), processed_root)
                live = job.run_whole().n_rows
                status = "written"
            except Exception as exc:
                status = f"failed: {type(exc).__name__}"
        return (row["config_name"], row["source_database"], row["source_table"], target_db,
                target_path, status, live)

    targets: dict = {}
    for row in job_entries(configs):
        targets.setdefault(row["target_path"], []).append(row)
    found = side_by_side(spark, [lambda rows=rows: list(map(outcome, rows)) for rows in targets.values()])
    for error in found:
        if isinstance(error, Exception):
            raise error
    out = [row for rows in found for row in rows]
    return spark.createDataFrame(out, "config_name string, source_database string, source_table string, "
                                      "target_database string, target_path string, status string, live_rows bigint")


def rebuild_tables(jobs: list[TableJob]) -> DataFrame:
    """Run table jobs over their whole raw tables, side by side; return the key and change_seq of every stored row.

    A job that fails leaves its target as it was and adds no row. ``_outcomes`` under its
    processed root has one row for each job of the latest rebuilds: how it went and why it failed.
    """
    spark = jobs[0].spark
    results = side_by_side(spark, [job.run_whole for job in jobs])
    stored, outcomes = [], []
    for job, result in zip(jobs, results):
        target = (job.entry.target_database, job.entry.source_table)
        if isinstance(result, Exception):
            outcomes.append((*target, "failed", f"{type(result).__name__}: {result}"[:1000], None))
            continue
        outcomes.append((*target, "written", None, result.n_rows))
        stored.append(job.live().select(
            F.lit(target[0]).alias("target_database"), F.lit(target[1]).alias("table_name"),
            F.col(job.entry.key).cast("string").alias("record_key"), F.col("change_seq").cast("long").alias("change_seq")))
    schema = "target_database string, table_name string, status string, reason string, n_rows bigint"
    (spark.createDataFrame(outcomes, schema).withColumn("at", F.current_timestamp()).coalesce(1)
     .write.mode("append").parquet(f"{jobs[0].processed_root}/_outcomes"))
    nothing = spark.createDataFrame([], "target_database string, table_name string, record_key string, change_seq long")
    return reduce(DataFrame.unionByName, stored, nothing)

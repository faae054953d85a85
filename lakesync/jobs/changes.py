"""Jobs over change rows: envelope handling, run reports, parsing and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import blank_to_null, parse_change_time, partition_label, record_key
from lakesync.jobs.common import (
    RATINGS_SOURCE,
    RUN_AT_SQL,
    change_time_sql,
    routed_changes,
    source_of,
    with_runs,
)
from lakesync.operators import (
    flag_changes,
    kind_counts,
    label_kinds,
    latest_per_key as latest_rows,
    redelivered,
    strip_envelope as strip,
)
from lakesync.plans.runs import assign_runs
from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table
from lakesync.jobs.common import DAILY

RATING_COLUMNS = ["change_seq", "Op", "userid", "ts", "openness", "conscientiousness",
                  "extraversion", "agreeableness", "neuroticism", "instrument", "answers",
                  "locale", "profile", "comment"]


def strip_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Order change rows without db, table_name and Op, repeats kept."""
    return strip(read_table(spark, folder, "order_changes"))


STRIP_ENVELOPE_SQL = "SELECT * EXCLUDE (db, table_name, Op) FROM order_changes"


def split_upserts_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed change row labelled upsert, delete or skipped."""
    return label_kinds(routed_changes(spark, folder)).select(
        "schema_name", "table_name", "change_seq", "file_id", "side")


SPLIT_UPSERTS_DELETES_SQL = """
SELECT schema_name, table_name, change_seq, file_id,
       CASE WHEN Op IS NULL THEN 'skipped' WHEN Op = 'D' THEN 'delete' ELSE 'upsert' END AS side
FROM (SELECT schema_name, table_name, change_seq, file_id, Op FROM order_changes
      UNION ALL SELECT schema_name, table_name, change_seq, file_id, Op FROM member_changes)
"""

_ROUTED_RUNS_SQL = f"""
WITH routed AS (
  SELECT schema_name, table_name, change_seq, file_id, Op FROM order_changes
  UNION ALL SELECT schema_name, table_name, change_seq, file_id, Op FROM member_changes),
runs AS (SELECT file_id, {RUN_AT_SQL} AS run_at FROM raw_files)
"""


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per run and changed table by kind: the guards that skip empty writes."""
    rows = with_runs(spark, folder, routed_changes(spark, folder))
    return kind_counts(rows, ["run_at", "schema_name", "table_name"])


BATCH_COUNTS_SQL = _ROUTED_RUNS_SQL + """
SELECT run_at, schema_name, table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE Op IS NOT NULL AND Op <> 'D') AS n_upserts,
       count(*) FILTER (WHERE Op = 'D') AS n_deletes,
       count(*) FILTER (WHERE Op IS NULL) AS n_skipped
FROM routed JOIN runs USING (file_id) GROUP BY ALL
"""


def changed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the distinct (schema_name, table_name) pairs among the files it takes."""
    rows = with_runs(spark, folder, routed_changes(spark, folder))
    return rows.select("run_at", "schema_name", "table_name").distinct()


CHANGED_TABLES_SQL = _ROUTED_RUNS_SQL + """
SELECT DISTINCT run_at, schema_name, table_name FROM routed JOIN runs USING (file_id)
"""


def changed_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the distinct schema names the run must ensure exist."""
    rows = with_runs(spark, folder, routed_changes(spark, folder))
    return rows.select("run_at", "schema_name").distinct()


CHANGED_DATABASES_SQL = _ROUTED_RUNS_SQL + """
SELECT DISTINCT run_at, schema_name FROM routed JOIN runs USING (file_id)
"""


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per userid, the rating change with the largest ts (then change_seq), deletes kept."""
    ratings = read_table(spark, folder, "rating_changes", *RATING_COLUMNS)
    return latest_rows(ratings.where(F.col("userid").isNotNull()), ["userid"], "ts", ["change_seq"])


LATEST_PER_KEY_SQL = f"""
SELECT {', '.join(RATING_COLUMNS)} FROM rating_changes WHERE userid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC NULLS LAST, change_seq DESC) = 1
"""


def change_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct change-time text with its parsed instant (NULL when unparseable)."""
    texts = routed_changes(spark, folder).select("update_ts_dms").where(
        F.col("update_ts_dms").isNotNull()).distinct()
    return texts.withColumn("change_time", parse_change_time("update_ts_dms"))


PARSE_CHANGE_TIME_SQL = f"""
SELECT update_ts_dms, {change_time_sql('update_ts_dms')} AS change_time
FROM (SELECT update_ts_dms FROM order_changes UNION SELECT update_ts_dms FROM member_changes)
WHERE update_ts_dms IS NOT NULL
"""


def partition_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order status with its 'order_status=value' directory label."""
    values = read_table(spark, folder, "order_changes", "order_status").distinct()
    return values.withColumn("label", partition_label("order_status"))


PARTITION_LABEL_SQL = """
SELECT DISTINCT order_status, 'order_status=' || order_status AS label FROM order_changes
"""


def record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order id with its record key text."""
    ids = read_table(spark, folder, "order_changes", "order_id").distinct()
    return ids.withColumn("record_key", record_key("order_id"))


RECORD_KEY_SQL = "SELECT DISTINCT order_id, CAST(order_id AS VARCHAR) AS record_key FROM order_changes"


def flagged_changes(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Problem rows of each change table, full rows plus ``source`` and ``reason``."""
    ratings = read_table(spark, folder, "rating_changes")
    orders = read_table(spark, folder, "order_changes")
    members = read_table(spark, folder, "member_changes")
    return {
        "rating_changes": flag_changes(ratings, F.lit(RATINGS_SOURCE), "userid", rank="ts"),
        "order_changes": flag_changes(orders, source_of(), "order_id", rank_text="update_ts_dms"),
        "member_changes": flag_changes(members, source_of(), "member_id", rank_text="update_ts_dms"),
    }


def validate_changes(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Rows with a missing key, bad operation or bad ranking value, one per change copy.

    The flagged rows are first written to a quarantine table (one folder per change
    table); the report is read back from it, so it reflects exactly what was set aside.
    """
    target = quarantine or new_work_dir(spark, "quarantine")
    reports = []
    for name, rows in flagged_changes(spark, folder).items():
        rows.write.parquet(f"{target}/{name}")
        reports.append(spark.read.parquet(f"{target}/{name}").select(
            "source", "change_seq", "file_id", "reason"))
    report = reports[0].unionByName(reports[1]).unionByName(reports[2])
    return report.groupBy("source", "change_seq", "file_id").agg(F.min("reason").alias("reason"))


_CHECK_TEXT = """CASE WHEN {key} IS NULL THEN 'null_key' WHEN Op IS NULL THEN 'null_op'
  WHEN Op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
  WHEN update_ts_dms IS NULL OR update_ts_dms = '' THEN 'null_rank'
  WHEN {parsed} IS NULL THEN 'bad_rank' END"""

VALIDATE_CHANGES_SQL = f"""
SELECT DISTINCT source, change_seq, file_id, reason FROM (
  SELECT '{RATINGS_SOURCE}' AS source, change_seq, file_id,
         CASE WHEN userid IS NULL THEN 'null_key' WHEN Op IS NULL THEN 'null_op'
              WHEN Op NOT IN ('I', 'U', 'D') THEN 'unknown_op' WHEN ts IS NULL THEN 'null_rank' END AS reason
  FROM rating_changes
  UNION ALL
  SELECT schema_name || '.' || table_name, change_seq, file_id,
         {_CHECK_TEXT.format(key='order_id', parsed=change_time_sql('update_ts_dms'))}
  FROM order_changes
  UNION ALL
  SELECT schema_name || '.' || table_name, change_seq, file_id,
         {_CHECK_TEXT.format(key='member_id', parsed=change_time_sql('update_ts_dms'))}
  FROM member_changes)
WHERE reason IS NOT NULL
"""


def file_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw file with the daily run that takes it."""
    files = read_table(spark, folder, "raw_files", "file_id", "dataset", "table_name", "arrived_at")
    return assign_runs(files, DAILY).drop("arrived_at")


FILE_BATCHES_SQL = f"SELECT file_id, dataset, table_name, {RUN_AT_SQL} AS run_at FROM raw_files"


def all_changes_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """(source, change_seq, file_id) of every change row of the three change tables."""
    ratings = read_table(spark, folder, "rating_changes", "change_seq", "file_id").select(
        F.lit(RATINGS_SOURCE).alias("source"), "change_seq", "file_id")
    routed = routed_changes(spark, folder).select(source_of().alias("source"), "change_seq", "file_id")
    return ratings.unionByName(routed)


def dedupe_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Changes delivered more than once, with copy and file counts and the first file."""
    files = read_table(spark, folder, "raw_files", "file_id", "arrived_at")
    return redelivered(all_changes_by_source(spark, folder), files)


DEDUPE_REDELIVERED_SQL = f"""
WITH c AS (
  SELECT '{RATINGS_SOURCE}' AS source, change_seq, file_id FROM rating_changes
  UNION ALL SELECT schema_name || '.' || table_name, change_seq, file_id FROM order_changes
  UNION ALL SELECT schema_name || '.' || table_name, change_seq, file_id FROM member_changes)
SELECT source, change_seq, count(*) AS n_copies, count(DISTINCT file_id) AS n_files,
       arg_min(c.file_id, (f.arrived_at, c.file_id)) AS first_file_id
FROM c LEFT JOIN raw_files f USING (file_id)
GROUP BY source, change_seq HAVING count(*) > 1
"""


def touched_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the shop.orders partitions its changes touch ('' and NULL as one, NULL)."""
    orders = read_table(spark, folder, "order_changes", "Op", "schema_name", "table_name",
                        "order_status", "file_id")
    rows = orders.where((F.col("schema_name") == "shop") & (F.col("table_name") == "orders")
                        & F.col("Op").isNotNull())
    return (with_runs(spark, folder, rows)
            .select("run_at", blank_to_null("order_status").alias("partition_value")).distinct())


TOUCHED_PARTITIONS_SQL = f"""
SELECT DISTINCT {RUN_AT_SQL} AS run_at, nullif(order_status, '') AS partition_value
FROM order_changes c JOIN raw_files USING (file_id)
WHERE c.schema_name = 'shop' AND c.table_name = 'orders' AND c.Op IS NOT NULL
"""


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw change file: its newest change time, when it became visible, and the lag.

    Late files are why arrival order and change order differ; a growing lag is the first
    sign of a replication task falling behind. Change times are the typed ts for ratings
    and the parsed update_ts_dms for routed tables (unparseable times are ignored).
    """
    ratings = read_table(spark, folder, "rating_changes", "file_id", "ts").select(
        "file_id", F.col("ts").alias("change_time"))
    routed = routed_changes(spark, folder).select(
        "file_id", parse_change_time("update_ts_dms").alias("change_time"))
    newest = ratings.unionByName(routed).groupBy("file_id").agg(F.max("change_time").alias("newest_change"))
    files = read_table(spark, folder, "raw_files", "file_id", "dataset", "table_name", "arrived_at")
    return newest.join(files, "file_id").select(
        "file_id", "dataset", "table_name", "newest_change", "arrived_at",
        ((F.unix_micros("arrived_at") - F.unix_micros("newest_change")) / F.lit(1_000_000))
        .cast("double").alias("lag_seconds"))


FILE_ARRIVAL_LAG_SQL = f"""
WITH c AS (SELECT file_id, ts AS change_time FROM rating_changes
           UNION ALL SELECT file_id, {change_time_sql('update_ts_dms')} FROM order_changes
           UNION ALL SELECT file_id, {change_time_sql('update_ts_dms')} FROM member_changes),
n AS (SELECT file_id, max(change_time) AS newest_change FROM c GROUP BY file_id)
SELECT file_id, dataset, table_name, newest_change, arrived_at,
       CAST((epoch_us(arrived_at) - epoch_us(newest_change)) / 1000000.0 AS DOUBLE) AS lag_seconds
FROM n JOIN raw_files USING (file_id)
"""

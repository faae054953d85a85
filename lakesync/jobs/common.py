"""Settings shared by the jobs: the run schedule, table names and the change tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.plans.runs import Schedule, changes_with_runs
from lakesync.sources.folder import read_table

# Daily runs at 07:35 UTC, the first on 2026-01-01.
DAILY = Schedule(first_run=datetime(2026, 1, 1, 7, 35, tzinfo=timezone.utc))

# Files arriving before this instant form the January load used by the single-write jobs.
FEBRUARY = datetime(2026, 2, 1, tzinfo=timezone.utc)

# The ratings table job's raw table (it carries no routing envelope).
RATINGS_DATASET = "personality_ratings"
RATINGS_TABLE = "personality"
RATINGS_SOURCE = f"{RATINGS_DATASET}.{RATINGS_TABLE}"

# DuckDB expression of the same schedule: the first 07:35 UTC run at or after arrived_at.
RUN_AT_SQL = ("make_timestamp(1767252900000000 + CAST(greatest(0, ceil((epoch_us(arrived_at)"
              " - 1767252900000000) / 86400000000.0)) AS BIGINT) * 86400000000)")

# DuckDB form of the strict change-time parse.
CHANGE_TIME_SQL = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}"
                   "(\\.\\d{{1,6}})?') THEN try_cast({c} AS TIMESTAMP) END")


def change_time_sql(column: str) -> str:
    return CHANGE_TIME_SQL.format(c=column)


def routed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Routed change rows of both envelope tables, in their common columns."""
    cols = ["change_seq", "Op", "schema_name", "table_name", "db", "update_ts_dms", "file_id"]
    orders = read_table(spark, folder, "order_changes", *cols)
    members = read_table(spark, folder, "member_changes", *cols)
    return orders.unionByName(members)


def with_runs(spark: SparkSession, folder: str, changes: DataFrame) -> DataFrame:
    """Change rows with the daily run that takes their file."""
    files = read_table(spark, folder, "raw_files", "file_id", "arrived_at")
    return changes_with_runs(changes, files, DAILY)


def source_of(schema: str = "schema_name", table: str = "table_name") -> Column:
    return F.concat_ws(".", F.col(schema), F.col(table))

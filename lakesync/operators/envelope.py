"""Operations on the change envelope: the columns a replication task adds to each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions import change_kind, parse_change_time

# Envelope columns removed before a row image is written (schema_name stays: the router
# routes on it but never drops it).
ENVELOPE_DROP = ("db", "table_name", "Op")

# The two columns that route a change row to its table.
ROUTING_COLUMNS = ("schema_name", "table_name")


def strip_envelope(df: DataFrame, drop: Sequence[str] = ENVELOPE_DROP) -> DataFrame:
    """Drop the envelope columns; names the input lacks are ignored."""
    return df.drop(*drop)


def label_kinds(df: DataFrame, op: str = "Op", name: str = "side") -> DataFrame:
    """Add the 'upsert' / 'delete' / 'skipped' split the router applies before writing."""
    return df.withColumn(name, change_kind(op))


def with_change_time(df: DataFrame, column: str = "update_ts_dms") -> DataFrame:
    """Replace the text change time by its parsed timestamp (NULL when unparseable)."""
    return df.withColumn(column, parse_change_time(column))


def routed_tables(df: DataFrame) -> DataFrame:
    """Distinct (schema_name, table_name) pairs, compared exactly."""
    return df.select(*ROUTING_COLUMNS).distinct()


def kind_counts(df: DataFrame, group: Sequence[str], op: str = "Op") -> DataFrame:
    """Rows per group split by kind, in one aggregate (partial before the shuffle)."""
    o = F.col(op)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(o.isNotNull() & (o != F.lit("D"))).alias("n_upserts"),
        F.count_if(o == F.lit("D")).alias("n_deletes"),
        F.count_if(o.isNull()).alias("n_skipped"),
    )

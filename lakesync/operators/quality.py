"""Checks run on change rows before they are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions import parse_change_time

# Reasons a change row is set aside, in the order they are checked (first match wins).
REASONS = ("null_key", "null_op", "unknown_op", "null_rank", "bad_rank")

# Operation codes a clean row may carry.
VALID_OPS = ("I", "U", "D")


def change_problems(key: str, op: str = "Op", rank: str | None = None,
                    rank_text: str | None = None) -> Column:
    """The first problem of a change row, or NULL when it is clean.

    ``rank`` names a typed ranking column (NULL is a problem); ``rank_text`` names a text
    change time (NULL or empty is ``null_rank``, unparseable is ``bad_rank``).
    """
    o = F.col(op)
    expr = (F.when(F.col(key).isNull(), F.lit("null_key"))
            .when(o.isNull(), F.lit("null_op"))
            .when(~o.isin(*VALID_OPS), F.lit("unknown_op")))
    if rank is not None:
        expr = expr.when(F.col(rank).isNull(), F.lit("null_rank"))
    if rank_text is not None:
        t = F.col(rank_text)
        expr = (expr.when(t.isNull() | (t == F.lit("")), F.lit("null_rank"))
                .when(parse_change_time(t).isNull(), F.lit("bad_rank")))
    return expr


def flag_changes(df: DataFrame, source: Column, key: str, op: str = "Op",
                 rank: str | None = None, rank_text: str | None = None) -> DataFrame:
    """Rows with a problem, tagged with their ``source`` table and ``reason``."""
    return (df.withColumn("source", source)
              .withColumn("reason", change_problems(key, op, rank, rank_text))
              .where(F.col("reason").isNotNull()))


def redelivered(changes: DataFrame, files: DataFrame) -> DataFrame:
    """Changes present in more than one row, per (source, change_seq).

    ``changes`` has ``source``, ``change_seq`` and ``file_id``; ``files`` has ``file_id``
    and ``arrived_at``. ``first_file_id`` is the copy's file that arrived first (then the
    smaller id). The aggregate is partial on the map side, so a change delivered many
    times moves as one partial row per task.
    """
    arrived = files.select("file_id", "arrived_at")
    return (changes.select("source", "change_seq", "file_id")
            .join(arrived, "file_id", "left")
            .groupBy("source", "change_seq")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.count_distinct("file_id").alias("n_files"),
                 F.min(F.struct(F.col("arrived_at"), F.col("file_id")))["file_id"].alias("first_file_id"))
            .where(F.col("n_copies") > 1))

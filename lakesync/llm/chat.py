"""Rendering logged conversations, without the snapshots that longer ones contain."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


@F.pandas_udf(ArrayType(StringType()))
def rolling_digests(turns: pd.Series) -> pd.Series:
    """SHA-256 digests of a list's beginnings: each covers the one before it and its turn."""
    def digests(rendered) -> list[str]:
        found, before = [], b""
        for turn in rendered:
            before = hashlib.sha256(before + turn.encode()).digest()
            found.append(before.hex())
        return found

    return turns.map(digests)


def render_turn(role: Column, text: Column) -> Column:
    """A turn between its markers; markers inside role or text lose their bar, so none is forged.

    A role is one line: its line breaks become spaces.
    """
    for marker in (TURN_START, TURN_END):
        role, text = (F.replace(part, F.lit(marker), F.lit(marker.replace("|", ""))) for part in (role, text))
    role = F.translate(role, "\r\n", "  ")
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END + "\n"))


def render_maximal(turns: DataFrame) -> DataFrame:
    """One rendered row per conversation that is not the beginning of another.

    A service that logs the whole history after every turn leaves each conversation many
    times, as ever longer snapshots. The rolling digests of every conversation's beginnings
    are compared: an anti-join drops a conversation whose last digest is a shorter beginning
    of any other, and of equal conversations the smallest ``conv_id`` stays.

    NULL role or text counts as empty, exact repeated rows count once, and turns with equal
    numbers are ordered by role and text. Turns without a number follow the numbered ones, in the
    same order. Rows without ``conv_id`` belong to no conversation and are left out. Other
    columns are ignored; no turns give no rows.
    """
    clean = (turns.where("conv_id IS NOT NULL")
             .select("conv_id", F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text")).distinct())
    path = new_work_dir(turns.sparkSession, "conversations")
    (clean.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("unnumbered", "turn", "role", "text"))).alias("turns"))
     .select("conv_id", F.transform("turns", lambda t: render_turn(t["role"], t["text"])).alias("turns"))
     .withColumn("digests", rolling_digests("turns")).write.parquet(path))
    logged = turns.sparkSession.read.parquet(path)
    ends = (logged.groupBy(F.element_at("digests", -1).alias("digest"))
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal")))
    shorter = (logged.select(F.explode(F.slice("digests", F.lit(1), F.size("digests") - 1)).alias("digest"))
               .distinct())
    kept = ends.join(shorter, "digest", "left_anti").select("conv_id", "n_equal")
    return (logged.join(kept, "conv_id")
            .select("conv_id", F.size("turns").alias("n_turns"), F.array_join("turns", "").alias("rendered"),
                    "n_equal"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All maximal conversations, rendered for training."""
    return render_maximal(read_table(spark, folder, "conversations", "conv_id", "turn", "role", "text"))

"""Jobs that use the tables kept from changes: norm scores and events with their member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions import parse_change_time
from lakesync.jobs.ratings import rating_order
from lakesync.operators import top_per_key
from lakesync.sources.folder import read_table
from lakesync.sources.json_lines import classify_lines, valid_lines

TRAITS = ("openness", "conscientiousness", "extraversion", "agreeableness", "neuroticism")


def trait_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's percentile per trait among all users of the same questionnaire.

    Users are counted per score first, so a questionnaire that most users took costs no more
    than its different scores.
    """
    changes = read_table(spark, folder, "rating_changes", "userid", "Op", "ts", "change_seq", "file_id",
                         "instrument", *TRAITS).where("userid IS NOT NULL")
    changes = changes.join(read_table(spark, folder, "raw_files", "file_id", "arrived_at"), "file_id")
    users = top_per_key(changes, ["userid"], rating_order()).where("NOT Op <=> 'D'").select("userid", "instrument", *TRAITS)
    out = users
    for trait in TRAITS:
        scores = (users.where(F.col("instrument").isNotNull() & F.col(trait).isNotNull() & ~F.isnan(trait))
                  .groupBy("instrument", trait).agg(F.count("*").alias("n")))
        same = Window.partitionBy("instrument")
        upto = same.orderBy(trait).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        shares = scores.select("instrument", trait, (F.sum("n").over(upto) / F.sum("n").over(same)).alias(f"{trait}_share"))
        out = out.join(shares, ["instrument", trait], "left")
    return out.select("userid", "instrument", *[F.col(f"{trait}_share").alias(trait) for trait in TRAITS])


TRAIT_PERCENTILES_SQL = f"""
WITH users AS (
  SELECT * FROM rating_changes JOIN (SELECT file_id, arrived_at FROM raw_files) USING (file_id) WHERE userid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC NULLS LAST, change_seq DESC, arrived_at, file_id) = 1)
SELECT userid, instrument, {', '.join(
    f"CASE WHEN instrument IS NOT NULL AND {t} IS NOT NULL AND NOT isnan({t}) THEN cume_dist() OVER ("
    f"PARTITION BY instrument, {t} IS NULL OR isnan({t}) ORDER BY {t}) END AS {t}" for t in TRAITS)}
FROM users WHERE Op IS DISTINCT FROM 'D'
"""


def enrich_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each web event once, with its member's state at the time of the event.

    Events and changes of a member are sorted together by time, and each event takes the last
    change before it: no event meets more than one change.
    """
    arrivals = read_table(spark, folder, "raw_files", "file_id", "arrived_at")
    lines = classify_lines(read_table(spark, folder, "web_event_lines")).join(arrivals, "file_id", "left")
    fields = ["event_id", "ts", "member_id", "event_type", "page", "value"]
    events = top_per_key(valid_lines(lines), ["event_id"],
                         [F.col("arrived_at").asc_nulls_last(), F.col("file_id"), F.col("line_no")]).select(*fields)
    state = F.struct(F.col("change_seq").alias("member_change_seq"), "tier", "points", "opted_in", "Op")
    changes = (read_table(spark, folder, "member_changes", "member_id", "schema_name", "Op", "update_ts_dms",
                          "change_seq", "file_id", "tier", "points", "opted_in")
               .where("schema_name = 'shop' AND Op IS NOT NULL AND member_id IS NOT NULL")
               .join(arrivals, "file_id", "left")
               .select("member_id", parse_change_time("update_ts_dms").alias("ts"), "change_seq", "arrived_at",
                       "file_id", state.alias("state")).where("ts IS NOT NULL"))
    # At one instant changes come before events, and the change that counts comes last.
    before = (Window.partitionBy("member_id")
              .orderBy("ts", F.col("event_id").isNotNull(), "change_seq", F.desc("arrived_at"), F.desc("file_id"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = events.where("member_id IS NOT NULL").unionByName(changes, allowMissingColumns=True)
    known = (timeline.withColumn("state", F.last("state", ignorenulls=True).over(before)).where("event_id IS NOT NULL")
             .withColumn("state", F.when(F.col("state.Op") != "D", F.col("state"))))
    rows = known.unionByName(events.where("member_id IS NULL"), allowMissingColumns=True)
    return rows.select(*fields, "state.member_change_seq", "state.tier", "state.points", "state.opted_in")

"""Norm scores against SQL, and event states against a search through all changes."""

from __future__ import annotations

from lakesync.functions import parse_change_time
from lakesync.jobs import analysis
from tests.conftest import rows_of


def test_trait_percentiles(spark, sf001, duck):
    assert (rows_of(analysis.trait_percentiles(spark, sf001).collect())
            == rows_of(duck.execute(analysis.TRAIT_PERCENTILES_SQL).fetchall()))


def test_events_take_the_last_change_before_them(spark, sf001):
    arrived = {r["file_id"]: r["arrived_at"] for r in spark.read.parquet(f"{sf001}/raw_files.parquet").collect()}
    history = {}
    for r in spark.read.parquet(f"{sf001}/member_changes.parquet").withColumn("at", parse_change_time("update_ts_dms")).collect():
        if r["schema_name"] == "shop" and r["Op"] is not None and r["at"] is not None:
            rank = (r["at"], r["change_seq"], -arrived[r["file_id"]].timestamp(), -r["file_id"])
            history.setdefault(r["member_id"], []).append((rank, r["Op"], r["change_seq"], r["points"]))
    events = analysis.enrich_web_events(spark, sf001).collect()
    assert events and len({e["event_id"] for e in events}) == len(events)
    for e in events:
        before = [c for c in history.get(e["member_id"], []) if c[0][0] <= e["ts"]] if e["member_id"] is not None else []
        _, op, seq, points = max(before, default=(None, "D", None, None))
        assert (e["member_change_seq"], e["points"]) == ((None, None) if op == "D" else (seq, points))

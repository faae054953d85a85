"""Merge modes against hand-written cases and against a plain-Python model."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakesync.operators import (
    apply_changes,
    event_time_state,
    latest_per_key,
    rank_order,
    replay_runs,
    top_per_key,
)
from lakesync.plans.batches import apply_batches

# Nine keys, each a case: batch 0 is the stored table, batch 1 the changes.
GOLDEN = [
    (0, 1, "I", 10, 1, "a"), (0, 2, "I", 10, 2, "b"), (0, 3, "I", 10, 3, "c"),
    (0, 4, "I", 10, 4, "d"), (0, 5, "I", 10, 5, "e"), (0, 9, "I", 10, 6, "z"),
    (1, 1, "U", 12, 7, "a2"), (1, 1, "U", 11, 8, "a1"),
    (1, 2, "D", 11, 9, "b"),
    (1, 3, "D", 11, 10, "c"), (1, 3, "I", 12, 11, "c2"),
    (1, 4, "U", 5, 12, "d0"),
    (1, 5, None, 11, 13, "e1"),
    (1, 6, "I", 11, 14, "f"),
    (1, 7, "D", 11, 15, "g"),
    (1, 8, "I", 11, 16, "h1"), (1, 8, "U", 11, 17, "h2"),
]
SCHEMA = "batch_id int, k int, Op string, ts int, seq int, v string"

RANKED_ARRIVAL = {1: "a2", 3: "c2", 4: "d0", 5: "e1", 6: "f", 8: "h2", 9: "z"}
DELETES_LAST = {1: "a2", 4: "d0", 5: "e", 6: "f", 8: "h2", 9: "z"}
RANKED_EVENT_TIME = {1: "a2", 3: "c2", 4: "d", 5: "e1", 6: "f", 8: "h2", 9: "z"}


def _values(df) -> dict:
    return {r["k"]: r["v"] for r in df.select("k", "v").collect()}


def _golden(spark):
    feed = spark.createDataFrame(GOLDEN, SCHEMA)
    stored = feed.where("batch_id = 0")
    batch = feed.where("batch_id = 1")
    return feed, stored, batch


def test_ranked_arrival(spark):
    _, stored, batch = _golden(spark)
    out = apply_changes(stored, batch, ["k"], rank_order(["ts"], ["seq"]), deletes="ranked")
    assert _values(out) == RANKED_ARRIVAL


def test_deletes_last(spark):
    _, stored, batch = _golden(spark)
    out = apply_changes(stored, batch, ["k"], rank_order(["ts"], ["seq"]), deletes="last")
    assert _values(out) == DELETES_LAST


def test_ranked_event_time_keeps_tombstones(spark):
    _, stored, batch = _golden(spark)
    state = event_time_state(stored, batch, ["k"], rank_order(["ts"], ["seq"]), skip_null_op=False)
    live = state.where(F.coalesce(F.col("Op") != "D", F.lit(True)))
    assert _values(live) == RANKED_EVENT_TIME
    tombstones = {r["k"] for r in state.where("Op = 'D'").collect()}
    assert tombstones == {2, 7}


def test_replay_of_whole_feed_equals_sequential_apply(spark):
    feed, _, _ = _golden(spark)
    for deletes, ordering, expected in [("ranked", "arrival", RANKED_ARRIVAL),
                                        ("last", "arrival", DELETES_LAST),
                                        ("ranked", "event_time", RANKED_EVENT_TIME)]:
        out = apply_batches(feed, ["k"], "batch_id", "ts", ["seq"], deletes=deletes, ordering=ordering)
        assert _values(out) == expected


def test_latest_per_key_null_rank_last(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 3, 1), (2, None, 1), (2, None, 2)],
                               "k int, ts int, seq int")
    got = {r["k"]: (r["ts"], r["seq"]) for r in latest_per_key(df, ["k"], "ts", ["seq"]).collect()}
    assert got == {1: (3, 1), 2: (None, 2)}


def test_top_per_key_groups_null_keys_together(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 1)], "p string, seq int")
    out = top_per_key(df, ["p"], [F.col("seq").desc()]).collect()
    assert sorted((r["p"] or "", r["seq"]) for r in out) == [("", 2), ("a", 1)]


# ---- property: closed-form replay equals a sequential dict model ------------------------

change = st.tuples(st.integers(0, 4), st.sampled_from(["I", "U", "D", "d", None]),
                   st.one_of(st.none(), st.integers(0, 5)))


def _model_deletes_last(batches):
    state = {}
    for rows in batches:
        touched = {}
        for k, op, ts, seq in rows:
            if op is None:
                continue
            touched.setdefault(k, []).append((op, ts, seq))
        for k, changes in touched.items():
            if any(op == "D" for op, _, _ in changes):
                state.pop(k, None)
            else:
                best = sorted(changes, key=lambda c: (c[1] is not None, c[1] or 0, c[2]), reverse=True)[0]
                state[k] = best[2]
    return state


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(change, max_size=6), min_size=1, max_size=3))
def test_replay_runs_matches_model(spark, batches):
    rows, seq = [], 0
    numbered = []
    for b, batch in enumerate(batches):
        plain = []
        for k, op, ts in batch:
            seq += 1
            rows.append((b, k, op, ts, seq))
            plain.append((k, op, ts, seq))
        numbered.append(plain)
    df = spark.createDataFrame(rows, "run int, k int, Op string, ts int, seq int")
    got = {r["k"]: r["seq"] for r in replay_runs(df, ["k"], "run", rank_order(["ts"], ["seq"])).collect()}
    assert got == _model_deletes_last(numbered)

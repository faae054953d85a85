"""Versioned tables: partition values, partition-scoped rewrites, versions and expiry."""

from __future__ import annotations

import glob
import os
import tempfile
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakesync.plans.router import publish
from lakesync.plans.storage import VersionedTable
from lakesync.plans.sync import TableSpec, keyed_run
from lakesync.plans.runs import Schedule
from lakesync.session import new_work_dir
from lakesync.sources.changes import RawLayer

# Partition values that do not survive a naive round trip: leading zeros, the empty
# string (one value with NULL), NULL and a value holding '='.
ROWS = [(1, "007"), (2, ""), (3, None), (4, "a=b"), (5, "x"), (6, "x")]


def _table(spark):
    return VersionedTable(spark, new_work_dir(spark, "test-table"), "p")


def test_partition_values_round_trip(spark):
    t = _table(spark)
    t.commit(spark.createDataFrame(ROWS, "id int, p string"))
    got = {r["id"]: r["p"] for r in t.read().collect()}
    assert got == {1: "007", 2: None, 3: None, 4: "a=b", 5: "x", 6: "x"}
    assert sorted(p.part or "" for p in t.version().pairs) == ["", "007", "a=b", "x"]


def test_touched_partition_rewrite_and_empty_partition_disappears(spark):
    t = _table(spark)
    t.commit(spark.createDataFrame(ROWS, "id int, p string"))
    first_pairs = {p.part: p.commit for p in t.version().pairs}
    t.commit(spark.createDataFrame([], "id int, p string"), touched=["x"])
    v = t.version()
    assert "x" not in v.partitions
    assert {p.part: p.commit for p in v.pairs} == {k: c for k, c in first_pairs.items() if k != "x"}
    assert sorted(r["id"] for r in t.read().collect()) == [1, 2, 3, 4]
    # Only the touched partition is read for a rewrite.
    assert sorted(r["id"] for r in t.read(partitions=["007"]).collect()) == [1]


def test_old_versions_readable_until_expired(spark):
    t = _table(spark)
    t.commit(spark.createDataFrame(ROWS, "id int, p string"))
    t.commit(spark.createDataFrame([(7, "y")], "id int, p string"), touched=["y"])
    t.commit(spark.createDataFrame([(8, "z")], "id int, p string"), touched=["z"])
    assert t.read(0).count() == 6 and t.read(2).count() == 8
    assert t.expire(keep=2) == 1
    with pytest.raises(ValueError):
        t.read(0)
    kept = {r["version"]: r["kept"] for r in t.retained().collect()}
    assert kept == {0: False, 1: True, 2: True}


def test_failed_write_leaves_previous_version(spark):
    t = _table(spark)
    t.commit(spark.createDataFrame(ROWS, "id int, p string"))
    broken = spark.createDataFrame([(9, "x")], "id int, p string").withColumn(
        "id", F.when(F.col("id") == 9, F.raise_error(F.lit("disk lost"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        t.commit(broken, touched=["x"])
    fresh = VersionedTable(spark, t.location, "p")
    assert fresh.version().number == 0
    assert fresh.read().count() == 6


def test_schema_grows_and_widens(spark):
    t = VersionedTable(spark, new_work_dir(spark, "test-table"))
    t.commit(spark.createDataFrame([(1, 10)], "id int, points int"))
    t.commit(spark.createDataFrame([(2, 20, "gold")], "id int, points bigint, tier string"), touched=[])
    schema = {f.name: f.dataType.simpleString() for f in t.version().schema.fields}
    assert schema == {"id": "int", "points": "bigint", "tier": "string"}
    got = sorted((r["id"], r["points"], r["tier"]) for r in t.read().collect())
    assert got == [(1, 10, None), (2, 20, "gold")]


def test_published_view_reads_every_partition(spark):
    from lakesync.plans.router import publish
    # Made-up partition values chosen to need escaping in SQL and in folder names.
    rows = [(1, "o'brien"), (2, "a=b"), (3, None), (4, ""), (5, "007"), (6, "back\\slash")]
    t = _table(spark)
    t.commit(spark.createDataFrame(rows, "id int, p string"))
    publish(spark, t, "storage_test", "t")
    assert sorted(r["id"] for r in spark.table("storage_test.t").collect()) == [1, 2, 3, 4, 5, 6]
    t.commit(spark.createDataFrame([(7, "a=b")], "id int, p string"), touched=["a=b"])
    publish(spark, t, "storage_test", "t")
    got = {r["id"]: r["p"] for r in spark.table("storage_test.t").collect()}
    assert got == {1: "o'brien", 7: "a=b", 3: None, 4: None, 5: "007", 6: "back\\slash"}


def test_free_deletes_only_what_expired_versions_read(spark):
    table = VersionedTable(spark, new_work_dir(spark, "free-test"), "part")
    table.commit(spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string"))
    for i in (3, 4):
        table.commit(spark.createDataFrame([(i, "a")], "id int, part string"), ["a"])
    table.expire(keep=1)
    assert table.free() == 2
    assert {r["id"] for r in table.read().collect()} == {4, 2}
    assert {tuple(r) for r in table.copies().collect()} == {("a", 2, 1, 1), ("b", 0, 1, 1)}


def test_published_table_lists_its_partitions(spark):
    table = VersionedTable(spark, new_work_dir(spark, "publish-test"), "part")
    table.commit(spark.createDataFrame([(1, "a"), (2, None)], "id int, part string"))
    publish(spark, table, "published_test", "t")
    table.commit(spark.createDataFrame([(3, "c d")], "id int, part string"), ["a", "c d"])
    publish(spark, table, "published_test", "t")
    assert spark.sql("SHOW PARTITIONS published_test.t").count() == 2
    assert {tuple(r) for r in spark.table("published_test.t").collect()} == {(2, None), (3, "c d")}


def test_appended_table_stays_readable_by_name(spark):
    table = VersionedTable(spark, new_work_dir(spark, "publish-test"), "day")
    for i in range(3):  # each run adds to the same partition
        table.commit(spark.createDataFrame([(i, "monday"), (10 + i, f"day {i}")], "id int, day string"), [])
        publish(spark, table, "published_test", "appended", appended=True)
        assert spark.table("published_test.appended").where("day = 'monday'").count() == i + 1
    # An entry of the other kind gives way.
    publish(spark, VersionedTable(spark, table.location, "day"), "published_test", "t", appended=True)
    assert spark.table("published_test.t").count() == 6


def files_of(table, version):
    return {row[0] for row in table.read(version).select(F.input_file_name()).distinct().collect()}


def test_a_small_batch_rewrites_few_buckets(spark):
    rows = spark.range(2000).selectExpr("CAST(id AS int) AS id", "'old' AS value")
    table = VersionedTable(spark, new_work_dir(spark, "bucket-test"), buckets=("id", 100))
    spec = TableSpec("d", "t", key="id", rank="value", rank_is_text=False, tiebreak=(), buckets=100)
    table.commit(rows)
    batch = spark.createDataFrame([(7, "new", "U"), (8, None, "D")], "id long, value string, Op string")
    keyed_run(VersionedTable(spark, table.location), batch, spec)  # the table knows its buckets
    again = VersionedTable(spark, table.location)
    before, after = files_of(again, 0), files_of(again, 1)
    assert len(before) == 100 and len(after - before) == 2 and len(before - after) == 2
    state = {r["id"]: r["value"] for r in again.read().collect()}
    assert again.read().columns == ["id", "value"]
    assert len(state) == 1999 and state[7] == "new" and 8 not in state
    publish(spark, again, "published_test", "bucketed")
    assert spark.table("published_test.bucketed").columns == ["id", "value"]
    assert spark.table("published_test.bucketed").count() == 1999


def test_runs_take_their_files_where_clocks_change(spark, monkeypatch):
    """A file that arrived a few minutes after the last run belongs to the next, also in spring."""
    first = datetime(2026, 3, 1, 7, 35, tzinfo=timezone.utc)
    folder = tempfile.mkdtemp(prefix="raw-layer-")
    rows = spark.createDataFrame([("I", "shop", "t", 1)], "Op string, schema_name string, table_name string, id long")
    rows.coalesce(1).write.parquet(f"{folder}/shop/t")
    arrived = datetime(2026, 3, 28, 7, 50, tzinfo=timezone.utc).timestamp()
    for path in glob.glob(f"{folder}/shop/t/*.parquet"):
        os.utime(path, (arrived, arrived))
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        layer = RawLayer(spark, folder, Schedule(first), {("shop", "t"): rows.schema})
        runs = layer.runs()
        assert [r.timestamp() for r in runs] == [datetime(2026, 3, 29, 7, 35, tzinfo=timezone.utc).timestamp()]
        assert layer.table_rows("shop", "t", runs).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()

"""What early starts, stopped writes and later columns must not do to versioned tables."""

from __future__ import annotations

import os
from datetime import timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakesync.jobs import lake
from lakesync.plans.catalog import is_safe_name, register_external
from lakesync.plans.storage import Pair, VersionedTable
from lakesync.plans.sync import MergeOnReadTable, TableSpec
from lakesync.session import new_work_dir
from tests.conftest import rows_of


def test_file_that_arrives_after_an_early_start_is_taken_once(spark, sf001):
    root = new_work_dir(spark, "early-test")
    straight = lake.orders_router(spark, sf001)
    (_, [late, *_]), (run_at, _) = straight.source.plan()[:2]

    def router(condition, **options):
        """Files as listed, but the first run's file arrives just before the second run."""
        made = lake.orders_router(spark, sf001, **options)
        arrival = F.when(F.col("file_id") == late, F.lit(run_at) - F.expr("INTERVAL 1 MINUTE"))
        made.source.listing = made.source.listing.where(condition).withColumn(
            "arrived_at", F.coalesce(arrival, "arrived_at"))
        return made

    straight = router("true")
    straight.run_all()
    early = router(f"file_id <> {late}", root=root)
    early.run_all(now=run_at.astimezone(timezone.utc) - timedelta(minutes=5))
    assert "shop.orders" not in early.tables
    later = router("true", root=root)
    later.run_all()
    columns = ["order_id", "order_status", "change_seq"]
    assert (rows_of(later.tables["shop.orders"].read().select(columns).collect())
            == rows_of(straight.tables["shop.orders"].read().select(columns).collect()))
    # Nothing is pending now: no run is due that isn't taken.
    assert router("true", root=root).run_all() == []


def test_version_of_thousands_of_pairs_can_be_read(spark):
    table = VersionedTable(spark, new_work_dir(spark, "pairs-test"), "part")
    version = table.commit(spark.createDataFrame([(1, "p1"), (2, None), (3, "p3"), (4, "=")], "id int, part string"))
    pairs = [Pair(0, f"p{i}", 1) for i in range(2, 5000)] + [Pair(0, None, 1)]
    assert {r["id"] for r in table._read_pairs(version.schema, pairs).collect()} == {2, 3}
    plan = table._read_pairs(version.schema, pairs[:3])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [concat_ws" in plan


def test_leftovers_of_a_stopped_write_never_count(spark):
    location = new_work_dir(spark, "leftover-test")
    table = VersionedTable(spark, location, "part")
    table.commit(spark.createDataFrame([(1, "a")], "id int, part string"))
    # A stopped attempt left data of another partition and a log folder without files.
    spark.createDataFrame([(9, "old")], "id int, part string").write.partitionBy("part").parquet(f"{location}/data/_commit=1")
    os.makedirs(f"{location}/_log/version=1")
    again = VersionedTable(spark, location, "part")
    again.commit(spark.createDataFrame([(2, "b")], "id int, part string"), ["b"])
    assert {r["id"] for r in VersionedTable(spark, location, "part").read().collect()} == {1, 2}


def test_unreadable_log_is_not_a_missing_table(spark):
    location = new_work_dir(spark, "log-test")
    table = VersionedTable(spark, location)
    table.commit(spark.createDataFrame([(1,)], "id int"))
    broken = VersionedTable(spark, "nofs://nowhere/table")
    with pytest.raises(Exception) as error:
        broken.exists()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_merge_on_read_keeps_columns_that_come_later(spark):
    spec = TableSpec("shop", "orders", key="id", rank="ts", rank_is_text=False, storage="MoR", drop=("Op",))
    table = MergeOnReadTable(spark, new_work_dir(spark, "columns-test"), spec)
    table.write_run(spark.createDataFrame([("I", 1, 1, 1)], "Op string, id int, ts int, change_seq int"))
    table.write_run(spark.createDataFrame([("I", 2, 1, 2)], "Op string, id int, ts int, change_seq int"))
    table.write_run(spark.createDataFrame([("U", 1, 2, 3, "new")], "Op string, id int, ts int, change_seq int, note string"))
    assert {(r["id"], r["note"]) for r in table.realtime().collect()} == {(1, "new"), (2, None)}
    table.compact(force=True)
    assert {(r["id"], r["note"]) for r in table.read_optimized().collect()} == {(1, "new"), (2, None)}


def test_catalog_entries_never_lose_columns(spark):
    location = new_work_dir(spark, "catalog-test")
    spark.range(1).selectExpr("1 AS a").write.parquet(location)
    first = spark.createDataFrame([], "a bigint, b string, s struct<x:int,y:int>").schema
    second = spark.createDataFrame([], "a int, s struct<x:int,z:int>, c int").schema
    register_external(spark, "keep_columns", "t", location, first)
    register_external(spark, "keep_columns", "t", location, second)
    types = dict(spark.table("keep_columns.t").dtypes)
    assert types == {"a": "bigint", "b": "string", "s": "struct<x:int,y:int,z:int>", "c": "int"}
    assert not is_safe_name("orders\n")

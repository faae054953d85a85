"""Plan shape: JVM-side expressions, partial top-one before the shuffle, partition pruning."""

from __future__ import annotations

from lakesync.operators import apply_changes, rank_order, top_per_key
from lakesync.plans.storage import VersionedTable
from lakesync.plans.sync import MergeOnReadTable, TableSpec
from lakesync.session import new_work_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_one_limits_before_shuffle(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/rating_changes.parquet")
    plan = _plan(top_per_key(rows, ["userid"], rank_order(["ts"], ["change_seq"])))
    assert plan.count("WindowGroupLimit") >= 2
    assert "Python" not in plan


def test_merge_plan_has_no_python(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/order_changes.parquet")
    stored = rows.where("Op = 'I'")
    merged = apply_changes(stored, rows, ["order_id", "order_status"],
                           rank_order(["update_ts_dms"], ["change_seq"]), deletes="last")
    plan = _plan(merged)
    assert "Python" not in plan and "LeftAnti" in plan


def test_partition_read_prunes(spark):
    table = VersionedTable(spark, new_work_dir(spark, "plan-test"), "p")
    table.commit(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, p string"))
    plan = table.read(partitions=["a"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "a" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from lakesync.jobs.changes import touched_partitions
    plan = _plan(touched_partitions(spark, sf001))
    scans = [line for line in plan.splitlines() if "order_changes" in line and "ReadSchema" in line]
    assert scans and all("items" not in s for s in scans)


def test_run_reads_push_the_file_filter_into_the_scan(spark, sf001):
    from lakesync.jobs.lake import change_source
    source = change_source(spark, sf001, "order_changes", ("shop", "orders"))
    run_at, files = source.plan()[0]
    plan = _plan(source.read(files))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "In(file_id" in pushed or "EqualTo(file_id" in pushed


def test_realtime_view_leaves_the_base_where_it_is(spark):
    spec = TableSpec("d", "t", key="id", rank="seq", rank_is_text=False, tiebreak=("seq",), storage="MoR")
    table = MergeOnReadTable(spark, new_work_dir(spark, "plan-test"), spec)
    table.write_run(spark.range(1000).selectExpr("id", "1L AS seq", "'I' AS Op"))
    table.write_run(spark.createDataFrame([(1, 2, "U"), (2, 2, "D"), (5000, 2, "I")], "id long, seq long, Op string"))
    table.write_run(spark.createDataFrame([(1, 3, "D"), (2, 3, "I")], "id long, seq long, Op string"))
    view = table.realtime()
    found = {r["id"]: r["seq"] for r in view.collect()}
    assert len(found) == 1000 and 1 not in found and found[2] == 3 and found[5000] == 2
    lines = _plan(view).split("Final Plan")[-1].split("Initial Plan")[0].splitlines()
    base = next(i for i, line in enumerate(lines) if "_commit=" in line or "/base/" in line)
    join = max(i for i, line in enumerate(lines[:base]) if "LeftAnti" in line)
    assert "BroadcastHashJoin" in lines[join]
    assert not any("Exchange hashpartitioning" in line for line in lines[join:base])

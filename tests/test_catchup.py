"""Catching up several runs at once publishes what the run-by-run path publishes."""

from __future__ import annotations

import glob
from dataclasses import replace
from datetime import datetime, timezone

import pytest

from lakesync.jobs import lake
from lakesync.plans import catchup
from lakesync.plans.catchup import catch_up_event_time, catch_up_keyed, catch_up_merge_on_read
from lakesync.plans.storage import VersionedTable
from lakesync.plans.sync import MergeOnReadTable, TableSpec, event_time_run
from lakesync.session import new_work_dir
from tests.conftest import rows_of

ORDERS = TableSpec("shop", "orders", key="order_id", partition="order_status")
COLS = ["order_id", "order_status", "change_seq", "Op"]


def _source(spark, data_root):
    return lake.change_source(spark, f"{data_root}/sf0.01", "order_changes", ("shop", "orders"))


def test_event_time_versions(spark, data_root):
    source = _source(spark, data_root)
    plan = source.plan()
    one = VersionedTable(spark, new_work_dir(spark, "catchup-test"), "order_status")
    for run_at, files in plan:
        event_time_run(one, source.read(files), ORDERS, run_at, run_at.isoformat())
    together = VersionedTable(spark, new_work_dir(spark, "catchup-test"), "order_status")
    runs = [r for r, _ in plan]
    catch_up_event_time(together, source.read_with_runs([f for _, fs in plan for f in fs]), runs, ORDERS,
                        [r.isoformat() for r in runs])
    assert one.version().number == together.version().number
    for n in range(one.version().number + 1):
        assert rows_of(one.read(n).select(*COLS).collect()) == rows_of(together.read(n).select(*COLS).collect())


def test_merge_on_read_with_compactions(spark, data_root):
    spec = replace(ORDERS, storage="MoR", compact_after=2)
    source = _source(spark, data_root)
    plan = source.plan()
    one = MergeOnReadTable(spark, new_work_dir(spark, "catchup-test"), spec)
    for run_at, files in plan:
        one.write_run(source.read(files), run_at)
        one.compact(run_at)
    together = MergeOnReadTable(spark, new_work_dir(spark, "catchup-test"), spec)
    catch_up_merge_on_read(together, source.read_with_runs([f for _, fs in plan for f in fs]),
                           [r for r, _ in plan])
    cols = ["order_id", "order_status", "change_seq"]
    assert one.counters() == together.counters()
    assert rows_of(one.compactions().collect()) == rows_of(together.compactions().collect())
    assert rows_of(one.realtime().select(*cols).collect()) == rows_of(together.realtime().select(*cols).collect())
    assert rows_of(one.read_optimized().select(*cols).collect()) == \
        rows_of(together.read_optimized().select(*cols).collect())
    log = ["commit_no", "order_id", "order_status", "change_seq", "_is_delete"]
    assert rows_of(one.delta_log().select(*log).collect()) == rows_of(together.delta_log().select(*log).collect())


def test_reprocess_versions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    one = lake.orders_router(spark, folder, reprocess=True)
    one.run_all(catch_up=False)
    together = lake.orders_router(spark, folder, reprocess=True)
    together.run_all(catch_up=True)
    a, b = one.tables["shop.orders"], together.tables["shop.orders"]
    assert a.version().number == b.version().number
    cols = ["order_id", "order_status", "change_seq"]
    for n in range(a.version().number + 1):
        assert rows_of(a.read(n).select(*cols).collect()) == rows_of(b.read(n).select(*cols).collect())


def test_reprocess_resumed_after_a_stop(spark, data_root):
    folder = f"{data_root}/sf0.01"
    straight = lake.orders_router(spark, folder, reprocess=True)
    straight.run_all()
    plan = straight.source.plan()
    root = new_work_dir(spark, "catchup-test")
    lake.orders_router(spark, folder, reprocess=True, root=root).run_all(until=plan[2][0])
    resumed = lake.orders_router(spark, folder, reprocess=True, root=root)
    resumed.run_all()
    cols = ["order_id", "order_status", "change_seq"]
    a, b = straight.tables["shop.orders"], resumed.tables["shop.orders"]
    assert a.version().number == b.version().number
    assert rows_of(a.read().select(*cols).collect()) == rows_of(b.read().select(*cols).collect())


def test_only_readable_versions_are_written(spark, data_root):
    source = _source(spark, data_root)
    runs = source.runs()
    cols = ["order_id", "order_status", "change_seq"]
    tags = [r.isoformat() for r in runs]
    tables = []
    for retain in (len(runs), 2):
        table = VersionedTable(spark, new_work_dir(spark, "catchup-test"), "order_status")
        catch_up_keyed(table, source.read_runs(runs), runs, replace(ORDERS, retain=retain), tags)
        tables.append(table)
    whole, short = tables
    assert rows_of(whole.versions().collect()) == rows_of(short.versions().collect())
    for n in (len(runs) - 2, len(runs) - 1):
        assert rows_of(whole.read(n).select(*cols).collect()) == rows_of(short.read(n).select(*cols).collect())
    with pytest.raises(ValueError, match="expired"):
        short.read(0)
    assert spark.read.parquet(short.data_path).count() < spark.read.parquet(whole.data_path).count()


def test_compaction_keeps_commits_of_an_earlier_call(spark, data_root):
    spec = replace(ORDERS, storage="MoR", compact_after=3)
    source = _source(spark, data_root)
    runs = source.runs()
    cols = ["order_id", "order_status", "change_seq"]
    states = []
    for calls in ([runs], [runs[:3], runs[3:]]):
        table = MergeOnReadTable(spark, new_work_dir(spark, "catchup-test"), spec)
        for part in calls:
            catch_up_merge_on_read(table, source.read_runs(part), part)
        states.append((rows_of(table.realtime().select(*cols).collect()),
                       rows_of(table.read_optimized().select(*cols).collect())))
    assert states[0] == states[1]


def test_copies_come_from_stored_states(spark, monkeypatch):
    """Rows are moved once, not once for each version that keeps them."""
    plans = []

    def written(table, rows, schema, write=catchup._written):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(table, rows, schema)

    monkeypatch.setattr(catchup, "_written", written)
    runs = [datetime(2026, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)]
    changes = spark.createDataFrame(
        [(1, "I", 1, "paid", "2026-01-01 00:00:00", runs[0]), (2, "I", 2, "paid", "2026-01-01 00:00:00", runs[0]),
         (3, "I", 3, None, "2026-01-02 00:00:00", runs[1]), (4, "D", 1, "paid", "2026-01-02 00:00:00", runs[1]),
         (5, "U", 2, "paid", "2026-01-03 00:00:00", runs[2])],
        "change_seq long, Op string, order_id long, order_status string, update_ts_dms string, run_at timestamp")
    table = VersionedTable(spark, new_work_dir(spark, "catchup-test"), "order_status")
    catch_up_keyed(table, changes, runs, ORDERS, ["1", "2", "3"])
    found = [sorted(r[0] for r in table.read(n).select("change_seq").collect()) for n in range(3)]
    assert found == [[1, 2], [2, 3], [3, 5]]
    assert plans and not any("Exchange" in plan for plan in plans)
    assert not glob.glob(f"{table.location.removeprefix('file:')}/_staging/*")

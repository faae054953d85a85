"""Router and table-job runs: restart after a stop, replays, retention, verbatim first load."""

from __future__ import annotations

from lakesync.jobs import lake
from lakesync.session import new_work_dir
from tests.conftest import rows_of


def _state(router):
    return rows_of(router.tables["shop.orders"].read().select("order_id", "order_status", "change_seq").collect())


def test_restart_resumes_after_last_published_run(spark, sf001):
    root = new_work_dir(spark, "router-test")
    straight = lake.orders_router(spark, sf001)
    straight.run_all()
    plan = straight.source.plan()
    assert len(plan) >= 2
    first = lake.orders_router(spark, sf001, root=root)
    first.run_all(until=plan[len(plan) // 2 - 1][0])
    resumed = lake.orders_router(spark, sf001, root=root)
    resumed.run_all()
    assert _state(resumed) == _state(straight)
    versions = resumed.tables["shop.orders"].version().number + 1
    assert versions == len(plan)


def test_published_run_is_not_applied_twice(spark, sf001):
    router = lake.orders_router(spark, sf001)
    router.run_all()
    table = router.tables["shop.orders"]
    before = (table.version().number, _state(router))
    run_at, files = router.source.plan()[-1]
    assert router.run_once(run_at, files) == []
    assert (table.version().number, _state(router)) == before


def test_crash_before_publish_is_redone(spark, sf001):
    root = new_work_dir(spark, "router-test")
    plan = lake.orders_router(spark, sf001).source.plan()
    router = lake.orders_router(spark, sf001, root=root)
    router.run_once(*plan[0])
    try:
        router.run_once(*plan[1], stop_before_publish="shop.orders")
    except RuntimeError:
        pass
    restarted = lake.orders_router(spark, sf001, root=root)
    restarted.run_all()
    straight = lake.orders_router(spark, sf001)
    straight.run_all()
    assert _state(restarted) == _state(straight)


def test_verbatim_first_load_keeps_deletes_and_repeats(spark, sf001):
    router = lake.Router(spark, lake.change_source(spark, sf001, "order_changes", ("shop", "orders")),
                         spark.read.parquet(f"{sf001}/table_configs.parquet"),
                         new_work_dir(spark, "router-test"), first_load="verbatim")
    first_run, files = router.source.plan()[0]
    router.run_once(first_run, files)
    batch = router.source.read(files).where("schema_name = 'shop' AND table_name = 'orders'")
    assert router.tables["shop.orders"].read().count() == batch.count()


def test_catch_up_publishes_the_same_versions_as_sequential_runs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sequential = lake.orders_router(spark, folder)
    sequential.run_all(catch_up=False)
    together = lake.orders_router(spark, folder)
    together.run_all(catch_up=True)
    a, b = sequential.tables["shop.orders"], together.tables["shop.orders"]
    assert a.version().number == b.version().number
    for n in range(a.version().number + 1):
        assert a.version(n).n_rows == b.version(n).n_rows
        cols = ["order_id", "order_status", "change_seq"]
        assert rows_of(a.read(n).select(*cols).collect()) == rows_of(b.read(n).select(*cols).collect())
    assert sequential.report == together.report


def test_buckets_do_not_change_the_rows(spark, sf001):
    def members(buckets, catch_up):
        source = lake.change_source(spark, sf001, "member_changes", ("shop", "members"))
        router = lake.Router(spark, source, spark.read.parquet(f"{sf001}/table_configs.parquet"),
                             new_work_dir(spark, "router-test"), only={("shop", "members")}, buckets=buckets)
        runs = [run_at for run_at, _ in source.plan()][:6]
        router.run_all(until=runs[len(runs) // 2 - 1], catch_up=catch_up)
        router.run_all(until=runs[-1], catch_up=catch_up)
        return router.tables["shop.members"]
    plain, together, single = members(0, True), members(8, True), members(8, False)
    assert together.buckets == single.buckets == ("member_id", 8)
    assert rows_of(plain.read().collect()) == rows_of(together.read().collect()) == rows_of(single.read().collect())
    assert plain.version().n_rows == together.version().n_rows == single.version().n_rows

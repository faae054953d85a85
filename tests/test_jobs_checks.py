"""Jobs whose result no single SQL states: checked against brute force or round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakesync.jobs import appends, lake, schemas
from lakesync.session import new_work_dir
from tests.conftest import rows_of

EVENT_COLUMNS = ["file_id", "line_no", "event_id", "ts", "member_id", "event_type", "page", "value", "props"]


def test_discover_equals_full_merge_when_under_sample_size(spark, sf001):
    full = {(r["dataset"], r["table_name"], r["column_name"]): r["data_type"]
            for r in schemas.evolve_schema(spark, sf001).collect()}
    sampled = schemas.discover_tables(spark, sf001).collect()
    assert {(r["dataset"], r["table_name"], r["column_name"]): r["data_type"] for r in sampled} == full
    files = spark.read.parquet(f"{sf001}/raw_files.parquet").where("format = 'parquet'")
    per_table = {(r[0], r[1]): r[2] for r in files.groupBy("dataset", "table_name").count().collect()}
    assert all(r["n_sampled"] == per_table[(r["dataset"], r["table_name"])] for r in sampled)


def test_catalog_columns_after_appends(spark, sf001):
    got = [(r["column_name"], r["data_type"]) for r in appends.append_update_catalog(spark, sf001).orderBy("ordinal").collect()]
    assert got == [("change_seq", "bigint"), ("schema_name", "string"), ("update_ts_dms", "timestamp"),
                   ("member_id", "bigint"), ("email", "string"), ("display_name", "string"),
                   ("tier", "string"), ("points", "bigint"), ("opted_in", "boolean")]


def test_versions_and_time_travel_match_runs_cut_short(spark, sf001, duck):
    versions = {r["version"]: r for r in lake.retain_versions(spark, sf001).collect()}
    newest = max(versions)
    assert sorted(versions) == list(range(newest + 1))
    assert sorted(v for v, r in versions.items() if r["kept"]) == list(range(max(0, newest - 9), newest + 1))
    target = max(0, newest - 4)
    cut = versions[target]["run_at"].strftime("%Y-%m-%d %H:%M:%S")
    sql = lake.SYNC_ORDERS_SQL.replace("WHERE o.schema_name = 'shop'",
                                       f"WHERE r.run_at <= TIMESTAMP '{cut}' AND o.schema_name = 'shop'")
    expected = rows_of((r[3], r[4], r[0]) for r in duck.execute(sql).fetchall())
    assert rows_of(lake.snapshot_as_of(spark, sf001).collect()) == expected
    assert versions[newest]["live_rows"] == lake.sync_orders(spark, sf001).count()


def test_published_tables_match_router_rows(spark, sf001):
    live = lake.route_changes(spark, sf001)
    counts = {(r[0], r[1]): r[2] for r in live.groupBy("schema_name", "table_name").count().collect()}
    for r in lake.publish_tables(spark, sf001).collect():
        assert r["n_rows"] == counts[(r["database"], r["table_name"])]
        assert r["location"] == f"{r['database']}/{r['table_name']}"


def test_merge_on_read_views(spark, sf001):
    rows = lake.route_changes_mor(spark, sf001)
    cow = lake.route_changes(spark, sf001).where("table_name IN ('orders', 'members') AND schema_name = 'shop'")
    rt = rows.where("view = 'rt'").drop("view")
    assert rows_of(rt.collect()) == rows_of(cow.collect())
    pend = {(r[0], r[1]): r for r in lake.pending_compaction(spark, sf001).collect()}
    for (schema, table), r in pend.items():
        if r["last_compacted"] is None:
            assert rows.where(f"view = 'ro' AND table_name = '{table}'").count() > 0


def test_open_history_states_are_the_current_table(spark, sf001):
    history = lake.order_history(spark, sf001).where("valid_to IS NULL")
    current = lake.sync_orders(spark, sf001)
    cols = ["order_id", "order_status", "change_seq"]
    assert rows_of(history.select(*cols).collect()) == rows_of(current.select(*cols).collect())


def test_crawl_merges_the_schemas_that_files_declare(spark):
    root = new_work_dir(spark, "crawl-test")
    spark.sql("SELECT 1 AS id, 'x' AS name").write.parquet(f"{root}/crawled/t/a")
    spark.sql("SELECT 2L AS id, 1.5D AS extra").write.parquet(f"{root}/crawled/t/b")
    paths = [r[0].split("/crawled/")[1] for r in spark.read.option("recursiveFileLookup", "true").parquet(root)
             .select("_metadata.file_path").distinct().orderBy("file_path").collect()]
    files = spark.createDataFrame([(i, "crawled", "t", f"crawled/{path}") for i, path in enumerate(paths)],
                                  "file_id bigint, dataset string, table_name string, path string"
                                  ).selectExpr("*", "timestamp_seconds(file_id) AS arrived_at")
    found = {(r["column_name"], r["data_type"]) for r in schemas.crawl(spark, files, root).collect()}
    assert found == {("id", "bigint"), ("name", "string"), ("extra", "double")}
    assert spark.table("crawled_raw.t").count() == 2

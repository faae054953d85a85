"""Bookmarked ingestion: late files, stops and runs without new files, on files the test writes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from lakesync.jobs import appends
from lakesync.jobs.appends import append_files
from lakesync.plans.runs import Schedule
from lakesync.plans.storage import VersionedTable
from lakesync.plans.sync import TableSpec
from lakesync.session import new_work_dir
from lakesync.sources.raw import file_row_counts

FIRST = datetime(2026, 1, 1, 7, 35, tzinfo=timezone.utc)
NOW = FIRST + timedelta(days=30)


def test_files_of_other_types_are_set_aside_whole(spark):
    root, location = new_work_dir(spark, "raw"), new_work_dir(spark, "append-test")
    schema = spark.createDataFrame([], "id long, points long, note string").schema
    contents = {  # the first file to arrive has a column of another type
        "a": ("id string, note string", [("x", "n")]), "b": ("id long, points int", [(1, 2), (1, 2)]),
        "c": ("note string, id long, points long", [("n", 3, 2**40)])}
    files, declared = [], []
    for i, (name, (kind, rows)) in enumerate(contents.items()):
        frame = spark.createDataFrame(rows, kind)
        frame.coalesce(1).write.parquet(f"{root}/{name}")
        file = spark.read.parquet(f"{root}/{name}").selectExpr("_metadata.file_name").first()[0]
        files.append((i, f"{name}/{file}", FIRST + timedelta(days=i // 2)))
        declared += [(i, f.name, f.dataType.simpleString(), n) for n, f in enumerate(frame.schema.fields, 1)]
    files = spark.createDataFrame(files, "file_id long, path string, arrived_at timestamp")
    declared = spark.createDataFrame(declared, "file_id long, column_name string, data_type string, ordinal int")
    table = VersionedTable(spark, location)
    for _ in range(2):  # the second call finds nothing new
        aside = append_files(table, TableSpec("d", "t", rank_is_text=False, drop=()), root, files, declared, schema,
                             Schedule(FIRST), NOW)
    assert sorted(map(tuple, table.read().collect())) == [(1, 2, None), (1, 2, None), (3, 2**40, "n")]
    assert [(r["path"][0], r["column_name"], r["data_type"]) for r in aside.read().collect()] == [("a", "id", "string")]
    assert table.version().number == aside.version().number == 1


def test_many_files_are_looked_up_by_few_tasks(spark):
    most, raw = 4 * spark.sparkContext.defaultParallelism, new_work_dir(spark, "many")
    spark.range(2 * most + 40).repartitionByRange(2 * most + 40, "id").write.parquet(raw)
    paths = [row[0] for row in spark.read.parquet(raw).select("_metadata.file_name").distinct().collect()]
    assert len(paths) > most
    spark.sparkContext.setJobGroup("many-files", "")
    try:
        counts = file_row_counts(spark, raw, paths)
        status = spark.sparkContext.statusTracker()
        stages = [stage for job in status.getJobIdsForGroup("many-files") for stage in status.getJobInfo(job).stageIds]
        assert stages and max(status.getStageInfo(stage).numTasks for stage in stages) <= most
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {row["path"]: row["n_rows"] for row in counts.collect()} == {path: 1 for path in paths}


def test_event_lines_are_parsed_once_for_all_writes(spark, tmp_path, monkeypatch):
    # Made-up events and files.
    line = '{"event_id": "e%d", "ts": "2026-0%d-03T10:00:00Z", "event_type": "view", "page": "/"}'
    spark.createDataFrame([(1, 1, line % (1, 1)), (1, 2, "{broken"), (2, 1, line % (2, 2))],
                          "file_id bigint, line_no int, line string").write.parquet(f"{tmp_path}/web_event_lines.parquet")
    (spark.createDataFrame([(1, "2026-01-03 11:00:00"), (2, "2026-02-03 11:00:00")], "file_id bigint, at string")
     .selectExpr("file_id", "'web' AS dataset", "'page_events' AS table_name", "concat(file_id, '.json') AS path",
                 "'json' AS format", "CAST(at AS TIMESTAMP) AS arrived_at").write.parquet(f"{tmp_path}/raw_files.parquet"))
    written = []

    def watched(write, place):
        def call(*args, **options):
            written.append(args[place]._jdf.queryExecution().optimizedPlan().toString())
            return write(*args, **options)
        return call

    monkeypatch.setattr(appends, "append_run", watched(appends.append_run, 1))
    monkeypatch.setattr(appends, "catch_up_append", watched(appends.catch_up_append, 1))
    for job in (appends.append_partitioned, appends.ingest_web_events):
        assert sorted(r["event_id"] for r in job(spark, str(tmp_path)).collect()) == ["e1", "e2"]
    assert len(written) == 4 and all("InMemoryRelation" in plan for plan in written)

"""Table jobs side by side, the width of writes, and the size of the version log."""

from __future__ import annotations

import glob
import threading

from pyspark.sql.types import StructType

from lakesync.jobs.ratings import rebuild_tables
from lakesync.plans.storage import Pair, Version, VersionedTable
from lakesync.plans.table_job import TableJob, TableJobEntry, side_by_side
from lakesync.session import new_work_dir


def test_a_slow_or_failed_task_leaves_the_others_alone(spark):
    done = threading.Event()

    def slow():
        assert done.wait(60)  # ends only once the last task has run beside it
        return spark.range(3).count()

    def quick():
        done.set()
        return spark.range(4).count()

    first, second, third = side_by_side(spark, [slow, lambda: spark.table("no_such_table").count(), quick])
    assert (first, third) == (3, 4)
    assert "no_such_table" in str(second)


def test_rebuilt_tables_and_outcomes(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS rebuild_raw")
    root = new_work_dir(spark, "rebuild-test")
    rows = [(1, "I", "a"), (2, "U", "a"), (3, "I", "b"), (4, "D", "b"), (5, "I", None)]
    spark.createDataFrame(rows, "change_seq long, Op string, k string").write.option(
        "path", f"{root}/raw").mode("overwrite").saveAsTable("rebuild_raw.things")

    def job(table, width=None):
        return TableJob(spark, TableJobEntry.of("rebuild_raw", table, "test", "k", "change_seq"), root, width=width)

    found = rebuild_tables([job("things", 2), job("absent")])
    assert [tuple(r) for r in found.collect()] == [("rebuild_processed", "things", "a", 2)]
    outcomes = {r["table_name"]: (r["status"], r["reason"]) for r in spark.read.parquet(f"{root}/_outcomes").collect()}
    assert outcomes["things"] == ("written", None)
    assert outcomes["absent"][0] == "failed" and "absent" in outcomes["absent"][1]
    assert spark.table("rebuild_processed.things").count() == 1


def test_width_sets_the_tasks_that_write(spark):
    table = VersionedTable(spark, new_work_dir(spark, "width-test"), width=3)
    table.commit(spark.range(1000).toDF("id"))
    assert len(glob.glob(f"{table.data_path.removeprefix('file:')}/_commit=0/*.parquet")) == 3
    assert table.read().count() == 1000


def test_log_of_many_appends_stays_small(spark):
    table = VersionedTable(spark, new_work_dir(spark, "log-size-test"), "p")
    pairs, rows = [], 0
    for n in range(4096):
        pairs.append(Pair(n, "x", 1))
        rows += len(table.log_rows(Version(n, list(pairs), StructType())))
    assert rows <= 4096 * 7  # all live pairs of every version would be 8 million rows


def test_versions_are_put_together_from_their_changes(spark):
    location = new_work_dir(spark, "log-test")
    expected = {}
    for n in range(11):
        # Each write is a process of its own, which knows only the stored log.
        table = VersionedTable(spark, location, "p")
        parts = ["a"] if n % 3 else [f"p{n}", "b"]
        gone = ["a"] if n == 7 else []
        rows = [(n, part) for part in parts if part not in gone]
        table.commit(spark.createDataFrame(rows, "id int, p string"), parts)
        expected[n] = {part: value for part, value in expected.get(n - 1, {}).items() if part not in parts} | {
            part: value for value, part in rows}
    reader = VersionedTable(spark, location, "p")
    for n in range(11):
        assert {r["p"]: r["id"] for r in reader.read(n).collect()} == expected[n]
    assert {r["version"]: r["live_rows"] for r in reader.versions().collect()} == {n: len(e) for n, e in expected.items()}

"""Scalar expressions of the change envelope."""

from __future__ import annotations

from lakesync.functions import change_kind, parse_change_time, partition_label, record_key

TIMES = [
    ("2026-01-02 03:04:05", True), ("2026-01-02 03:04:05.1", True),
    ("2026-01-02 03:04:05.123456", True), ("2026-01-02 03:04:05.1234567", False),
    ("2026-02-30 00:00:00", False), ("0000-00-00 00:00:00", False), ("2026/01/02 03:04:05", False),
    ("n/a", False), ("", False), (" 2026-01-02 03:04:05", False), ("2026-01-02T03:04:05", False),
]


def test_parse_change_time(spark):
    df = spark.createDataFrame(TIMES, "s string, ok boolean")
    for row in df.select("ok", parse_change_time("s").alias("t")).collect():
        assert (row["t"] is not None) == row["ok"]


def test_labels_keys_and_kinds(spark):
    df = spark.createDataFrame([("paid", 7, "D"), ("", 10, "d"), (None, 1, None)],
                               "s string, k bigint, Op string")
    got = df.select(partition_label("order_status", "s").alias("l"), record_key("k").alias("r"),
                    change_kind("Op").alias("c")).collect()
    assert [tuple(r) for r in got] == [("order_status=paid", "7", "delete"),
                                       ("order_status=", "10", "upsert"), (None, "1", "skipped")]

"""Column expressions shared by the operators: all built-in, JVM-side Spark functions."""

from lakesync.functions.expressions import (
    CHANGE_TIME_FORMAT,
    OP_DELETE,
    blank_to_null,
    change_kind,
    is_delete,
    is_upsert,
    parse_change_time,
    parse_iso_instant,
    partition_label,
    record_key,
    rank_desc,
    utc_date,
)

__all__ = [
    "CHANGE_TIME_FORMAT",
    "OP_DELETE",
    "blank_to_null",
    "change_kind",
    "is_delete",
    "is_upsert",
    "parse_change_time",
    "parse_iso_instant",
    "partition_label",
    "record_key",
    "rank_desc",
    "utc_date",
]

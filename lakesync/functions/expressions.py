"""Scalar expressions of the change envelope.

A change row carries an operation code ``Op`` ('D' deletes; anything else that is not
NULL writes the row image), a ranking value, a record key and optionally a partition
value. These helpers turn those into typed, comparable columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation code that marks a delete; matched exactly (a lower-case 'd' is an upsert).
OP_DELETE = "D"

# Text form of the replication tool's change time: seconds, then an optional fraction
# of 1 to 6 digits. Parsing is strict: no trimming, real calendar dates only.
CHANGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# ISO-8601 instant with a zone designator, as written by JSON event producers.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_change_time(c: str | Column) -> Column:
    """Change time text, read as UTC whatever the session time zone, to a timestamp;
    NULL for anything unparseable."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(CHANGE_TIME_FORMAT + " XX"))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def parse_iso_instant(c: str | Column) -> Column:
    """ISO-8601 instant text (for example ``2026-01-01T01:02:03.456Z``) to a timestamp."""
    return F.try_to_timestamp(_col(c), F.lit(ISO_INSTANT_FORMAT))


def blank_to_null(c: str | Column) -> Column:
    """Partition values: the empty string and NULL are one value, kept as NULL."""
    return F.nullif(_col(c), F.lit(""))


def partition_label(name: str, c: str | Column | None = None) -> Column:
    """The ``name=value`` directory label of a partition value; NULL stays NULL."""
    value = _col(c if c is not None else name)
    return F.concat(F.lit(name + "="), value.cast("string"))


def record_key(c: str | Column) -> Column:
    """The text form a record key is matched by (decimal text for integers)."""
    return _col(c).cast("string")


def is_delete(op: str | Column = "Op") -> Column:
    """True only for the exact delete code; NULL operations are neither."""
    return F.coalesce(_col(op) == F.lit(OP_DELETE), F.lit(False))


def is_upsert(op: str | Column = "Op") -> Column:
    """True for a non-NULL operation other than the exact delete code."""
    o = _col(op)
    return o.isNotNull() & (o != F.lit(OP_DELETE))


def change_kind(op: str | Column = "Op") -> Column:
    """'delete', 'skipped' (NULL operation) or 'upsert' for every other value."""
    o = _col(op)
    return (F.when(o.isNull(), F.lit("skipped"))
            .when(o == F.lit(OP_DELETE), F.lit("delete"))
            .otherwise(F.lit("upsert")))


def rank_desc(*cols: str | Column) -> list[Column]:
    """Sort keys for 'largest first, NULL last' on every column given."""
    return [_col(c).desc_nulls_last() for c in cols]

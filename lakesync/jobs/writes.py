"""Single writes into keyed and append tables: bulk loads, upserts, deletes, one-pass applies.

Each job loads a stored table from the January files (a first load), then applies one
later batch and publishes the result as the next version. Outputs are read back from
the published versions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import blank_to_null, parse_change_time
from lakesync.jobs.common import FEBRUARY, change_time_sql
from lakesync.jobs.lake import MEMBER_COLUMNS, ORDER_COLUMNS
from lakesync.operators import (
    apply_changes,
    delete_keys as remove_keys,
    deletes_of,
    rank_order,
    replay,
    strip_envelope,
    top_per_key,
    upserts_of,
)
from lakesync.operators.merge import anti_join, union_rows
from lakesync.plans.router import publish
from lakesync.plans.storage import VersionedTable
from lakesync.plans.sync import touched_values
from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table

FEBRUARY_8 = datetime(2026, 2, 8, tzinfo=timezone.utc)
MARCH = datetime(2026, 3, 1, tzinfo=timezone.utc)


def routed_order():
    """Ranking of routed changes: parsed change time (NULL last), then change_seq, then
    the later file for copies of one change."""
    return rank_order(["update_ts_dms"], ["change_seq"]) + [F.col("file_id").desc()]


def rows_between(spark: SparkSession, folder: str, table: str, start: datetime | None,
                 end: datetime) -> DataFrame:
    """Rows of ``table`` from files that arrived in [start, end)."""
    files = read_table(spark, folder, "raw_files", "file_id", "arrived_at")
    cond = F.col("arrived_at") < F.lit(end)
    if start is not None:
        cond = cond & (F.col("arrived_at") >= F.lit(start))
    return read_table(spark, folder, table).join(files.where(cond).select("file_id"), "file_id", "left_semi")


def typed(df: DataFrame, partition: str | None = None) -> DataFrame:
    """Change time parsed; a partition column's '' read as NULL."""
    out = df.withColumn("update_ts_dms", parse_change_time("update_ts_dms"))
    if partition:
        out = out.withColumn(partition, blank_to_null(partition))
    return out


def first_load_state(rows: DataFrame, identity: list[str]) -> DataFrame:
    """Per identity the top row among non-NULL operations, absent when it is a delete."""
    return replay(rows.where(F.col("Op").isNotNull()), identity, routed_order())


def _store(spark: SparkSession, purpose: str, state: DataFrame, partition: str | None,
           drop=("db", "table_name", "Op", "file_id"), buckets: tuple[str, int] | None = None) -> VersionedTable:
    table = VersionedTable(spark, new_work_dir(spark, purpose), partition, buckets)
    table.commit(strip_envelope(state, drop), None, tag="first load")
    return table


# ---- bulk loads ------------------------------------------------------------------------

def bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load of shop.members: the January rows written as given, nothing ranked."""
    rows = rows_between(spark, folder, "member_changes", None, FEBRUARY).where(F.col("schema_name") == "shop")
    table = _store(spark, "shop-members", typed(rows), None)
    publish(spark, table, "shop", "members")
    return table.read().select(*MEMBER_COLUMNS)


_JANUARY_SQL = "(SELECT file_id FROM raw_files WHERE arrived_at < TIMESTAMPTZ '2026-02-01 00:00:00+00')"

BULK_LOAD_SQL = f"""
SELECT change_seq, schema_name, {change_time_sql('update_ts_dms')} AS update_ts_dms, member_id, email,
       display_name, tier, points, opted_in
FROM member_changes WHERE schema_name = 'shop' AND file_id IN {_JANUARY_SQL}
"""


def bulk_load_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """First load of shop.orders, one directory per order_status value ('' and NULL share one)."""
    rows = rows_between(spark, folder, "order_changes", None, FEBRUARY)
    table = _store(spark, "shop-orders", typed(rows, "order_status"), "order_status")
    publish(spark, table, "shop", "orders")
    return table.read().select(*ORDER_COLUMNS)


BULK_LOAD_PARTITIONED_SQL = f"""
SELECT change_seq, schema_name, {change_time_sql('update_ts_dms')} AS update_ts_dms, order_id,
       nullif(order_status, '') AS order_status, customer_id, amount_cents, currency, items, ship_to, coupon_code
FROM order_changes WHERE file_id IN {_JANUARY_SQL}
"""


# ---- upserts and deletes ---------------------------------------------------------------

# Hash buckets of the unpartitioned members table: a batch reads and rewrites those it touches.
BUCKETS = 16


def _members_stored(spark, folder):
    jan = typed(rows_between(spark, folder, "member_changes", None, FEBRUARY).where(F.col("schema_name") == "shop"))
    batch = typed(rows_between(spark, folder, "member_changes", FEBRUARY, FEBRUARY_8)
                  .where(F.col("schema_name") == "shop"))
    table = _store(spark, "shop-members", first_load_state(jan, ["member_id"]), None, buckets=("member_id", BUCKETS))
    return table, batch


def _orders_stored(spark, folder, end=FEBRUARY_8):
    jan = typed(rows_between(spark, folder, "order_changes", None, FEBRUARY), "order_status")
    batch = typed(rows_between(spark, folder, "order_changes", FEBRUARY, end), "order_status")
    identity = ["order_id", "order_status"]
    table = _store(spark, "shop-orders", first_load_state(jan, identity), "order_status")
    return table, batch


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a February batch into shop.members: matching keys replaced, the rest inserted."""
    table, batch = _members_stored(spark, folder)
    winners = strip_envelope(top_per_key(upserts_of(batch), ["member_id"], routed_order()),
                             ("db", "table_name", "Op", "file_id"))
    touched = touched_values(table.with_bucket(winners), table.partition)
    stored = table.read(partitions=touched)
    table.commit(union_rows(anti_join(stored, winners, ["member_id"]), winners), touched, tag="upsert")
    return table.read().select(*MEMBER_COLUMNS)


_MEMBERS_CTE = f"""
WITH m AS (SELECT * EXCLUDE (update_ts_dms), {change_time_sql('update_ts_dms')} AS update_ts_dms
           FROM member_changes WHERE schema_name = 'shop'),
jan AS (SELECT * FROM m WHERE file_id IN {_JANUARY_SQL}),
batch AS (SELECT * FROM m WHERE file_id IN (SELECT file_id FROM raw_files
          WHERE arrived_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND arrived_at < TIMESTAMPTZ '2026-02-08 00:00:00+00')),
stored AS (SELECT * FROM jan WHERE Op IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY update_ts_dms DESC NULLS LAST,
                                      change_seq DESC, file_id DESC) = 1 AND Op <> 'D')
"""

UPSERT_SQL = _MEMBERS_CTE + f""",
ups AS (SELECT * FROM batch WHERE Op IS NOT NULL AND Op <> 'D'
        QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY update_ts_dms DESC NULLS LAST,
                                   change_seq DESC, file_id DESC) = 1)
SELECT {', '.join(MEMBER_COLUMNS)} FROM stored WHERE member_id NOT IN (SELECT member_id FROM ups)
UNION ALL SELECT {', '.join(MEMBER_COLUMNS)} FROM ups
"""


def upsert_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a February batch into shop.orders within partitions, rewriting only touched ones."""
    identity = ["order_id", "order_status"]
    table, batch = _orders_stored(spark, folder)
    winners = strip_envelope(top_per_key(upserts_of(batch), identity, routed_order()),
                             ("db", "table_name", "Op", "file_id"))
    touched = touched_values(winners, "order_status")
    stored = table.read(partitions=touched)
    table.commit(union_rows(anti_join(stored, winners, identity), winners), touched, tag="upsert")
    return table.read().select(*ORDER_COLUMNS)


_ORDERS_CTE = f"""
WITH o AS (SELECT * EXCLUDE (update_ts_dms, order_status), {change_time_sql('update_ts_dms')} AS update_ts_dms,
                  nullif(order_status, '') AS order_status FROM order_changes),
jan AS (SELECT * FROM o WHERE file_id IN {_JANUARY_SQL}),
batch AS (SELECT * FROM o WHERE file_id IN (SELECT file_id FROM raw_files
          WHERE arrived_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND arrived_at < TIMESTAMPTZ '{{end}} 00:00:00+00')),
stored AS (SELECT * FROM jan WHERE Op IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id, order_status ORDER BY update_ts_dms DESC NULLS LAST,
                                      change_seq DESC, file_id DESC) = 1 AND Op <> 'D')
"""

UPSERT_PARTITIONED_SQL = _ORDERS_CTE.replace("{end}", "2026-02-08") + f""",
ups AS (SELECT * FROM batch WHERE Op IS NOT NULL AND Op <> 'D'
        QUALIFY row_number() OVER (PARTITION BY order_id, order_status ORDER BY update_ts_dms DESC NULLS LAST,
                                   change_seq DESC, file_id DESC) = 1)
SELECT {', '.join(ORDER_COLUMNS)} FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM ups u WHERE u.order_id = s.order_id AND u.order_status IS NOT DISTINCT FROM s.order_status)
UNION ALL SELECT {', '.join(ORDER_COLUMNS)} FROM ups
"""


def delete_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Remove shop.members rows whose key a February batch deletes."""
    table, batch = _members_stored(spark, folder)
    deletes = deletes_of(batch)
    touched = touched_values(table.with_bucket(deletes), table.partition)
    table.commit(remove_keys(table.read(partitions=touched), deletes, ["member_id"]), touched, tag="delete")
    return table.read().select(*MEMBER_COLUMNS)


DELETE_KEYS_SQL = _MEMBERS_CTE + f"""
SELECT {', '.join(MEMBER_COLUMNS)} FROM stored
WHERE member_id NOT IN (SELECT member_id FROM batch WHERE Op = 'D')
"""


def delete_keys_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Remove shop.orders rows by key within the partition each delete names."""
    identity = ["order_id", "order_status"]
    table, batch = _orders_stored(spark, folder)
    deletes = deletes_of(batch)
    touched = touched_values(deletes, "order_status")
    kept = remove_keys(table.read(partitions=touched), deletes, identity)
    table.commit(kept, touched, tag="delete")
    return table.read().select(*ORDER_COLUMNS)


DELETE_KEYS_PARTITIONED_SQL = _ORDERS_CTE.replace("{end}", "2026-02-08") + f"""
SELECT {', '.join(ORDER_COLUMNS)} FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.Op = 'D' AND b.order_id = s.order_id
                  AND b.order_status IS NOT DISTINCT FROM s.order_status)
"""


def apply_changes_deletes_last(spark: SparkSession, folder: str) -> DataFrame:
    """Apply February's orders as upserts first and deletes after, in one version.

    NULL-operation rows are skipped; their count is recorded in the version's tag.
    """
    identity = ["order_id", "order_status"]
    table, batch = _orders_stored(spark, folder, end=MARCH)
    skipped = batch.where(F.col("Op").isNull()).count()
    changes = batch.where(F.col("Op").isNotNull())
    touched = touched_values(changes, "order_status")
    stored = table.read(partitions=touched)
    result = strip_envelope(apply_changes(stored, changes, identity, routed_order(), deletes="last"),
                            ("db", "table_name", "Op", "file_id"))
    table.commit(result, touched, tag=f"upserts and deletes; skipped NULL Op rows: {skipped}")
    return table.read().select(*ORDER_COLUMNS)


APPLY_CHANGES_DELETES_LAST_SQL = _ORDERS_CTE.replace("{end}", "2026-03-01") + f""",
net AS (SELECT * FROM batch WHERE Op IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id, order_status ORDER BY (Op = 'D') DESC,
                                   update_ts_dms DESC NULLS LAST, change_seq DESC, file_id DESC) = 1)
SELECT {', '.join(ORDER_COLUMNS)} FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM net n WHERE n.order_id = s.order_id AND n.order_status IS NOT DISTINCT FROM s.order_status)
UNION ALL SELECT {', '.join(ORDER_COLUMNS)} FROM net WHERE Op <> 'D'
"""

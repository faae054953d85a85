"""Router jobs over the change tables: daily runs into versioned processed tables.

The change tables hold every raw row with the id of its file, and ``raw_files`` lists
the files with their arrival times, so a run reads exactly the rows of the files it
takes. Each job builds its processed tables under a fresh folder of the session's
shared root and returns DataFrames read back from the published versions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions import is_delete, record_key
from lakesync.jobs.changes import batch_counts
from lakesync.jobs.common import DAILY, RUN_AT_SQL, change_time_sql
from lakesync.operators import DELETE_FLAG, top_per_key
from lakesync.plans.catchup import catch_up_event_time
from lakesync.plans.router import Router, table_specs
from lakesync.plans.storage import VersionedTable
from lakesync.plans.sync import TableSpec, deletes_dropped, prepare
from lakesync.session import new_work_dir
from lakesync.sources.changes import ChangeSource, RawLayer
from lakesync.sources.configs import storage_type
from lakesync.sources.folder import read_table

ORDER_COLUMNS = ["change_seq", "schema_name", "update_ts_dms", "order_id", "order_status",
                 "customer_id", "amount_cents", "currency", "items", "ship_to", "coupon_code"]
MEMBER_COLUMNS = ["change_seq", "schema_name", "update_ts_dms", "member_id", "email",
                  "display_name", "tier", "points", "opted_in"]


def change_source(spark: SparkSession, folder: str, table: str, *folders: tuple[str, str]) -> ChangeSource:
    """Rows of one change table, with the listing narrowed to the given (dataset, table) folders."""
    listing = read_table(spark, folder, "raw_files")
    if folders:
        cond = None
        for dataset, name in folders:
            c = (F.col("dataset") == dataset) & (F.col("table_name") == name)
            cond = c if cond is None else cond | c
        listing = listing.where(cond)
    return ChangeSource(read_table(spark, folder, table), listing, DAILY)


def routed_source(spark: SparkSession, folder: str) -> ChangeSource:
    """Both envelope change tables behind one listing of their folders."""
    orders = read_table(spark, folder, "order_changes")
    members = read_table(spark, folder, "member_changes")
    rows = orders.unionByName(members, allowMissingColumns=True)
    listing = read_table(spark, folder, "raw_files").where(
        F.col("dataset").isin("shop", "crm") & F.col("table_name").isin("orders", "members"))
    return ChangeSource(rows, listing, DAILY)


def orders_router(spark: SparkSession, folder: str, storage: str = "CoW", reprocess: bool = False,
                  root: str | None = None) -> Router:
    """A router over the shop/orders folder only (shop.orders, keyed and partitioned)."""
    source = change_source(spark, folder, "order_changes", ("shop", "orders"))
    configs = read_table(spark, folder, "table_configs")
    return Router(spark, source, configs, root or new_work_dir(spark, "orders"), storage=storage,
                  reprocess=reprocess)


# Routers already run in this process, per (application, folder, job): the input folder is
# read-only and published versions never change, so jobs that read the same pipeline's
# tables share one build.
_BUILT: dict[tuple, Router] = {}


def _session_key(spark: SparkSession) -> str:
    """Identity of the running Spark application (a new context never reuses it)."""
    return spark.sparkContext.applicationId


def _built(spark: SparkSession, folder: str, kind: str, make) -> Router:
    key = (_session_key(spark), folder, kind)
    if key not in _BUILT:
        router = make()
        router.run_all()
        _BUILT[key] = router
    return _BUILT[key]


def synced_orders(spark: SparkSession, folder: str, storage: str = "CoW") -> Router:
    """The orders router after every daily run (built once per session and folder)."""
    return _built(spark, folder, f"orders-{storage}", lambda: orders_router(spark, folder, storage))


def configured_storage(spark: SparkSession, folder: str) -> str:
    """The router's storage type from the parameter store ('CoW' when absent)."""
    got = storage_type(read_table(spark, folder, "table_configs")).collect()
    return got[0][0] if got and got[0][0] in ("CoW", "MoR") else "CoW"


def synced_lake(spark: SparkSession, folder: str, storage: str | None = None) -> Router:
    """The router over both envelope tables (shop.orders, shop.members, crm.members),
    with the storage type the parameter store names unless one is given."""
    storage = storage or configured_storage(spark, folder)

    def make():
        return Router(spark, routed_source(spark, folder), read_table(spark, folder, "table_configs"),
                      new_work_dir(spark, "lake"), storage=storage)
    return _built(spark, folder, f"lake-{storage}", make)


def sync_orders(spark: SparkSession, folder: str) -> DataFrame:
    """shop.orders after every daily run: keyed by order_id, partitioned by order_status."""
    router = synced_orders(spark, folder)
    return router.tables["shop.orders"].read().select(*ORDER_COLUMNS)


# Final state in closed form: the last run that touches an identity decides it; in that
# run any delete removes it, otherwise its top upsert is stored.
_ORDER_RUNS_SQL = f"""
WITH runs AS (SELECT file_id, arrived_at, {RUN_AT_SQL} AS run_at FROM raw_files),
c AS (
  SELECT o.* EXCLUDE (update_ts_dms, order_status),
         {change_time_sql('o.update_ts_dms')} AS update_ts_dms,
         nullif(o.order_status, '') AS order_status, r.arrived_at, r.run_at
  FROM order_changes o JOIN runs r USING (file_id)
  WHERE o.schema_name = 'shop' AND o.table_name = 'orders' AND o.Op IS NOT NULL)
"""

SYNC_ORDERS_SQL = _ORDER_RUNS_SQL + f"""
SELECT {', '.join(ORDER_COLUMNS)} FROM c
QUALIFY row_number() OVER (PARTITION BY order_id, order_status
        ORDER BY run_at DESC, (Op = 'D') DESC, update_ts_dms DESC NULLS LAST, change_seq DESC, arrived_at DESC, file_id DESC) = 1
    AND Op <> 'D'
"""


def _members(router: Router) -> DataFrame:
    shop = router.tables["shop.members"].read().select(*MEMBER_COLUMNS)
    crm = router.tables["crm.members"].read().select(*MEMBER_COLUMNS)
    return shop.unionByName(crm)


def sync_members(spark: SparkSession, folder: str) -> DataFrame:
    """shop.members (keyed by member_id) and crm.members (append-only, no config)."""
    def make():
        source = change_source(spark, folder, "member_changes", ("shop", "members"), ("crm", "members"))
        return Router(spark, source, read_table(spark, folder, "table_configs"), new_work_dir(spark, "members"))
    return _members(_built(spark, folder, "members", make))


SYNC_MEMBERS_SQL = f"""
WITH runs AS (SELECT file_id, {RUN_AT_SQL} AS run_at FROM raw_files),
c AS (
  SELECT m.* EXCLUDE (update_ts_dms), {change_time_sql('m.update_ts_dms')} AS update_ts_dms, r.run_at
  FROM member_changes m JOIN runs r USING (file_id))
SELECT {', '.join(MEMBER_COLUMNS)} FROM c
WHERE schema_name = 'shop' AND table_name = 'members' AND Op IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id
        ORDER BY run_at DESC, (Op = 'D') DESC, update_ts_dms DESC NULLS LAST, change_seq DESC, file_id DESC) = 1
    AND Op <> 'D'
UNION ALL
SELECT {', '.join(MEMBER_COLUMNS)} FROM c WHERE schema_name = 'crm' AND table_name = 'members'
"""


def route_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every live row of every routed table after all daily runs (copy-on-write)."""
    return synced_lake(spark, folder).live_rows()


ROUTE_CHANGES_SQL = f"""
WITH runs AS (SELECT file_id, {RUN_AT_SQL} AS run_at FROM raw_files),
c AS (
  SELECT o.schema_name, o.table_name, o.change_seq, o.Op, o.file_id, CAST(o.order_id AS VARCHAR) AS record_key,
         nullif(o.order_status, '') AS partition_value,
         {change_time_sql('o.update_ts_dms')} AS ts, r.run_at
  FROM order_changes o JOIN runs r USING (file_id)
  UNION ALL
  SELECT m.schema_name, m.table_name, m.change_seq, m.Op, m.file_id, CAST(m.member_id AS VARCHAR), NULL,
         {change_time_sql('m.update_ts_dms')}, r.run_at
  FROM member_changes m JOIN runs r USING (file_id))
SELECT schema_name, table_name, change_seq, record_key, partition_value FROM c
WHERE Op IS NOT NULL AND ((schema_name = 'shop' AND table_name IN ('orders', 'members')))
QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, record_key, partition_value
        ORDER BY run_at DESC, (Op = 'D') DESC, ts DESC NULLS LAST, change_seq DESC, file_id DESC) = 1 AND Op <> 'D'
UNION ALL
SELECT schema_name, table_name, change_seq, NULL, NULL FROM c
WHERE schema_name = 'crm' AND table_name = 'members'
"""


def load_mode_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and changed table, the write the router chose and the batch's row count.

    Read from the router's own report of a full sequence of runs, so it is the decision
    actually taken from config and table state.
    """
    router = synced_lake(spark, folder, storage="CoW")
    report = spark.createDataFrame(
        [(r["run_at"], r["schema_name"], r["table_name"], r["mode"]) for r in router.report],
        "run_at timestamp, schema_name string, table_name string, mode string")
    counts = batch_counts(spark, folder).select("run_at", "schema_name", "table_name", "n_rows")
    return report.join(counts, ["run_at", "schema_name", "table_name"], "left")


LOAD_MODE_PER_TABLE_SQL = f"""
WITH runs AS (SELECT file_id, {RUN_AT_SQL} AS run_at FROM raw_files),
c AS (SELECT schema_name, table_name, run_at FROM order_changes JOIN runs USING (file_id)
      UNION ALL SELECT schema_name, table_name, run_at FROM member_changes JOIN runs USING (file_id)),
g AS (SELECT run_at, schema_name, table_name, count(*) AS n_rows FROM c GROUP BY ALL),
keyed AS (SELECT regexp_extract(substr(param_name, 12), '^(.*)\\.([^.]*)$', 1) AS schema_name,
                 regexp_extract(substr(param_name, 12), '^(.*)\\.([^.]*)$', 2) AS table_name
          FROM table_configs WHERE starts_with(param_name, 'lake-table-') AND json_valid(param_value)
            AND param_value::JSON->>'primaryKey' IS NOT NULL)
SELECT run_at, schema_name, table_name,
       CASE WHEN k.table_name IS NULL THEN 'append'
            WHEN run_at = min(run_at) OVER (PARTITION BY schema_name, table_name) THEN 'bulk_load'
            ELSE 'upsert_delete' END AS mode, n_rows
FROM g LEFT JOIN keyed k USING (schema_name, table_name)
"""


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog entries the router published, with partitions and live rows."""
    router = synced_lake(spark, folder)
    rows = []
    for name, target in sorted(router.tables.items()):
        db, table = name.split(".", 1)
        # Point the catalog entries at this router's latest versions before reading them.
        router.publish(router.spec(db, table))
        v = target.version()
        parts = {p.part for p in v.pairs if p.n_rows > 0}
        live = spark.table(f"`{db}`.`{table}`").count()
        rows.append((db, table, f"{db}/{table}", target.partition,
                     len(parts) if target.partition else 1, live))
    return spark.createDataFrame(rows, "database string, table_name string, location string, "
                                       "partition_column string, n_partitions bigint, n_rows bigint")


def discover_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions of the published shop.orders table with their row counts.

    Read through the catalog: the data table's partitions are registered and the view
    reads them with the table's current schema.
    """
    router = synced_orders(spark, folder)
    router.publish(router.spec("shop", "orders"))
    published = spark.table("`shop`.`orders`")
    return published.groupBy(F.col("order_status").alias("partition_value")).agg(
        F.count(F.lit(1)).alias("n_rows"))


DISCOVER_PARTITIONS_SQL = f"""
SELECT order_status AS partition_value, count(*) AS n_rows FROM ({SYNC_ORDERS_SQL}) GROUP BY 1
"""


def partition_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with live copies in more than one partition after their status changed."""
    final = sync_orders(spark, folder).select("order_id", "order_status", "change_seq")
    copies = final.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)
    return final.join(copies, "order_id").select("order_id", "order_status", "change_seq", "n_copies")


PARTITION_MOVES_SQL = f"""
SELECT order_id, order_status, change_seq, count(*) OVER (PARTITION BY order_id) AS n_copies
FROM ({SYNC_ORDERS_SQL}) QUALIFY n_copies > 1
"""


def retain_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of shop.orders with its run time, live rows and kept flag."""
    table = synced_orders(spark, folder).tables["shop.orders"]
    return table.retained().select("version", "run_at", "live_rows", "kept")


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """shop.orders as of the fifth-newest version (time travel to a kept version)."""
    table = synced_orders(spark, folder).tables["shop.orders"]
    newest = table.version().number
    return table.read(max(0, newest - 4)).select("order_id", "order_status", "change_seq")


def read_changes_since(spark: SparkSession, folder: str) -> DataFrame:
    """Net changes of shop.orders from the fifth-newest version to the newest, for downstream jobs.

    Partition copies that both versions share are not read. One shuffle by identity compares
    the rest: each version has at most one row per identity.
    """
    table = synced_orders(spark, folder).tables["shop.orders"]
    newest = table.version()
    older = table.version(max(0, newest.number - 4))
    keys = ["order_id", "order_status"]
    sides = []
    for version, other in ((older, newest), (newest, older)):
        own = [p for p in version.pairs if p not in other.pairs]
        sides.append(table._read_pairs(version.schema, own).select(
            *keys, "change_seq", F.lit(version is newest).alias("new")))
    both = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.max(F.when(F.col("new"), F.col("change_seq"))).alias("change_seq"),
        F.max(F.when(~F.col("new"), F.col("change_seq"))).alias("previous_change_seq"))
    change = (F.when(F.col("previous_change_seq").isNull(), "insert")
              .when(F.col("change_seq").isNull(), "delete").otherwise("update"))
    return (both.where(~F.col("change_seq").eqNullSafe(F.col("previous_change_seq")))
            .select(*keys, change.alias("change"), "change_seq", "previous_change_seq"))


def free_expired_files(spark: SparkSession, folder: str) -> DataFrame:
    """What shop.orders keeps on storage once data that only expired versions read is freed."""
    table = synced_orders(spark, folder).tables["shop.orders"]
    table.free()
    return table.copies()


def published_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every table the router published, read back by its catalog name alone."""
    out = None
    for storage, endings in (("CoW", [""]), ("MoR", ["_ro", "_rt"])):
        router = synced_lake(spark, folder, storage)
        for name in sorted(router.tables):
            spec = router.spec(*name.split(".", 1))
            if storage == "MoR" and not spec.keyed:
                continue
            # Other jobs of the session may have published tables of the same name.
            router.publish(spec)
            for ending in endings:
                key = record_key(spec.key) if spec.keyed else F.lit(None).cast("string")
                part = F.col(spec.partition) if spec.partition else F.lit(None).cast("string")
                rows = spark.table(f"`{spec.database}`.`{spec.table}{ending}`").select(
                    F.lit(spec.database).alias("database"), F.lit(spec.table + ending).alias("entry_name"),
                    "change_seq", key.alias("record_key"), part.alias("partition_value"))
                out = rows if out is None else out.unionByName(rows)
    return out


def route_in_calls(spark: SparkSession, source: ChangeSource | RawLayer, configs: DataFrame, root: str,
                   calls: list[datetime | None]) -> DataFrame:
    """Call the router on one target at each of the given times (None: now); list what it did.

    One row per run and changed table: the call that did it, the version it published, the
    files it took and the table's rows after it.
    """
    published: dict[str, int] = {}
    out = None
    for number, now in enumerate(calls, 1):
        router = Router(spark, source, configs, root)
        router.run_all(now=now)
        for name, table in sorted(router.tables.items()):
            database, short = name.split(".", 1)
            rows = (table.versions().where(F.col("version") > published.get(name, -1))
                    .where(F.col("version") <= table.version().number)
                    .select("run_at", F.lit(database).alias("schema_name"), F.lit(short).alias("table_name"),
                            F.lit(number).alias("call_no"), "version", "live_rows"))
            published[name] = table.version().number
            out = rows if out is None else out.unionByName(rows)
    files = source.changed_tables(source.runs())
    return out.join(files, ["run_at", "schema_name", "table_name"]).select(
        "run_at", "schema_name", "table_name", "call_no", "version", "n_files", "live_rows")


def reprocess_all_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Router without bookmarks: each run re-applies every file so far; the last run is
    applied a second time to show that repeating a run leaves the table unchanged."""
    router = orders_router(spark, folder, reprocess=True)
    router.run_all()
    plan = router.source.plan()
    router.run_once(plan[-1][0], [f for _, files in plan for f in files])
    return router.tables["shop.orders"].read().select("order_id", "order_status", "change_seq")


REPROCESS_ALL_ORDERS_SQL = f"""
WITH c AS (
  SELECT order_id, nullif(order_status, '') AS order_status, change_seq, Op, file_id,
         {change_time_sql('update_ts_dms')} AS ts
  FROM order_changes WHERE schema_name = 'shop' AND table_name = 'orders' AND Op IS NOT NULL)
SELECT order_id, order_status, change_seq FROM c
QUALIFY row_number() OVER (PARTITION BY order_id, order_status
        ORDER BY (Op = 'D') DESC, ts DESC NULLS LAST, change_seq DESC, file_id DESC) = 1 AND Op <> 'D'
"""


def event_time_merge(spark: SparkSession, folder: str) -> DataFrame:
    """shop.orders by event time across daily runs, deletes kept as tombstones."""
    def build():
        source = change_source(spark, folder, "order_changes", ("shop", "orders"))
        spec = TableSpec("shop", "orders", key="order_id", partition="order_status")
        table = VersionedTable(spark, new_work_dir(spark, "orders-event-time"), spec.partition)
        runs = source.runs()
        catch_up_event_time(table, source.read_runs(runs), runs, spec, [r.isoformat() for r in runs])
        return table

    key = (_session_key(spark), folder, "orders-event-time")
    if key not in _BUILT:
        _BUILT[key] = build()
    return deletes_dropped(_BUILT[key].read()).select(*ORDER_COLUMNS)


EVENT_TIME_MERGE_SQL = _ORDER_RUNS_SQL + f"""
SELECT {', '.join(ORDER_COLUMNS)} FROM c
QUALIFY row_number() OVER (PARTITION BY order_id, order_status
        ORDER BY update_ts_dms DESC NULLS LAST, change_seq DESC, arrived_at, file_id) = 1 AND Op <> 'D'
"""


# ---- merge-on-read ---------------------------------------------------------------------

def mor_orders(spark: SparkSession, folder: str):
    """Merge-on-read shop.orders after every daily run."""
    return synced_orders(spark, folder, storage="MoR").tables["shop.orders"]


def log_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every delta commit of merge-on-read shop.orders."""
    table = mor_orders(spark, folder)
    runs = table.state().where(F.col("kind") == "delta").select("commit_no", "run_at")
    return table.delta_log().join(runs, "commit_no").select(
        "commit_no", "run_at", "order_id", "order_status", "change_seq",
        F.col("_is_delete").alias("is_delete"))


# Delta commit k is the k-th run with shop.orders rows after the first (which loads the base).
_MOR_RUNS_SQL = f"""
WITH runs AS (SELECT file_id, arrived_at, {RUN_AT_SQL} AS run_at FROM raw_files),
all_rows AS (SELECT o.*, r.arrived_at, r.run_at FROM order_changes o JOIN runs r USING (file_id)
             WHERE o.schema_name = 'shop' AND o.table_name = 'orders'),
numbered AS (SELECT run_at, CAST(row_number() OVER (ORDER BY run_at) - 1 AS INTEGER) AS commit_no
             FROM (SELECT DISTINCT run_at FROM all_rows)),
c AS (SELECT a.* EXCLUDE (update_ts_dms, order_status), {change_time_sql('a.update_ts_dms')} AS update_ts_dms,
             nullif(a.order_status, '') AS order_status, n.commit_no
      FROM all_rows a JOIN numbered n USING (run_at) WHERE a.Op IS NOT NULL),
base_cut AS (SELECT max(commit_no) // 20 * 20 AS k FROM numbered)
"""

LOG_CHANGES_SQL = _MOR_RUNS_SQL + """
SELECT commit_no, run_at, order_id, order_status,
       CASE WHEN any_d THEN max_seq ELSE change_seq END AS change_seq, any_d AS is_delete
FROM (SELECT *, bool_or(Op = 'D') OVER w AS any_d, max(change_seq) OVER w AS max_seq FROM c
      WINDOW w AS (PARTITION BY commit_no, order_id, order_status))
WHERE commit_no > 0
QUALIFY row_number() OVER (PARTITION BY commit_no, order_id, order_status
                           ORDER BY update_ts_dms DESC NULLS LAST, change_seq DESC) = 1
"""


def realtime_view(spark: SparkSession, folder: str) -> DataFrame:
    """Merge-on-read shop.orders, real-time view: base merged with pending delta commits."""
    return mor_orders(spark, folder).realtime().select(*ORDER_COLUMNS)


REALTIME_VIEW_SQL = SYNC_ORDERS_SQL


def read_optimized_view(spark: SparkSession, folder: str) -> DataFrame:
    """Merge-on-read shop.orders, read-optimized view: the base alone."""
    return mor_orders(spark, folder).read_optimized().select(*ORDER_COLUMNS)


READ_OPTIMIZED_VIEW_SQL = _MOR_RUNS_SQL + f"""
SELECT {', '.join(ORDER_COLUMNS)} FROM c WHERE commit_no <= (SELECT k FROM base_cut)
QUALIFY row_number() OVER (PARTITION BY order_id, order_status
        ORDER BY commit_no DESC, (Op = 'D') DESC, update_ts_dms DESC NULLS LAST, change_seq DESC, arrived_at DESC, file_id DESC) = 1
    AND Op <> 'D'
"""


def compact(spark: SparkSession, folder: str) -> DataFrame:
    """One row per compaction of merge-on-read shop.orders: commit, run time, base rows."""
    return mor_orders(spark, folder).compactions()


COMPACT_SQL = _MOR_RUNS_SQL + """,
cuts AS (SELECT commit_no AS cut, run_at FROM numbered WHERE commit_no > 0 AND commit_no % 20 = 0),
states AS (
  SELECT cuts.cut, cuts.run_at, c.Op FROM cuts JOIN c ON c.commit_no <= cuts.cut
  QUALIFY row_number() OVER (PARTITION BY cuts.cut, c.order_id, c.order_status
          ORDER BY c.commit_no DESC, (c.Op = 'D') DESC, c.update_ts_dms DESC NULLS LAST, c.change_seq DESC) = 1)
SELECT cut AS commit_no, run_at, count(*) FILTER (WHERE Op <> 'D') AS base_rows FROM states GROUP BY cut, run_at
"""


def pending_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Per merge-on-read keyed table: delta commits, last compaction point, pending commits."""
    router = synced_lake(spark, folder, storage="MoR")
    rows = []
    for name in ("shop.orders", "shop.members"):
        target = router.tables[name]
        commits, through = target.counters()
        db, table = name.split(".")
        rows.append((db, table, commits, through, commits - (through or 0)))
    return spark.createDataFrame(rows, "schema_name string, table_name string, delta_commits int, "
                                       "last_compacted int, pending int")


PENDING_COMPACTION_SQL = f"""
WITH runs AS (SELECT file_id, {RUN_AT_SQL} AS run_at FROM raw_files),
t AS (SELECT schema_name, table_name, run_at FROM order_changes JOIN runs USING (file_id)
      UNION ALL SELECT schema_name, table_name, run_at FROM member_changes JOIN runs USING (file_id)),
d AS (SELECT schema_name, table_name, CAST(count(DISTINCT run_at) - 1 AS INTEGER) AS delta_commits FROM t
      WHERE schema_name = 'shop' AND table_name IN ('orders', 'members') GROUP BY ALL)
SELECT schema_name, table_name, delta_commits,
       CASE WHEN delta_commits >= 20 THEN CAST(delta_commits // 20 * 20 AS INTEGER) END AS last_compacted,
       CAST(delta_commits - delta_commits // 20 * 20 AS INTEGER) AS pending
FROM d
"""


def route_changes_mor(spark: SparkSession, folder: str) -> DataFrame:
    """Merge-on-read router: live rows of the rt and ro views of each keyed table."""
    router = synced_lake(spark, folder, storage="MoR")
    out = None
    for name in ("shop.orders", "shop.members"):
        target = router.tables[name]
        spec = target.spec
        part = F.col(spec.partition).cast("string") if spec.partition else F.lit(None).cast("string")
        for view, df in (("rt", target.realtime()), ("ro", target.read_optimized())):
            rows = df.select(F.lit(view).alias("view"), F.lit(spec.database).alias("schema_name"),
                             F.lit(spec.table).alias("table_name"), "change_seq",
                             F.col(spec.key).cast("string").alias("record_key"), part.alias("partition_value"))
            out = rows if out is None else out.unionByName(rows)
    return out


def route_changes_verbatim_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """The router with verbatim first loads: each keyed table's first batch is written as
    given (delete rows and repeated keys become live rows); later runs upsert and delete."""
    def make():
        return Router(spark, routed_source(spark, folder), read_table(spark, folder, "table_configs"),
                      new_work_dir(spark, "lake-verbatim"), first_load="verbatim")
    return _built(spark, folder, "lake-verbatim", make).live_rows()


def run_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and keyed routed table: identities inserted, updated and deleted, and
    deletes of identities that were not stored (which change nothing).

    The stored state before a run is the previous run's net change of the identity, so
    one window over each identity's runs (at most one row per run) classifies them.
    """
    source = routed_source(spark, folder)
    specs = {k: v for k, v in table_specs(read_table(spark, folder, "table_configs")).items()
             if isinstance(v, TableSpec) and v.keyed}
    rows = source.read_runs(source.runs())
    out = None
    for (schema, table), spec in sorted(specs.items()):
        batch = rows.where((F.col("schema_name") == schema) & (F.col("table_name") == table))
        net = batch_net_per_run(batch, spec)
        w = Window.partitionBy(*spec.identity).orderBy("run_at")
        prev = net.withColumn("stored", F.coalesce(~F.lag(DELETE_FLAG).over(w), F.lit(False)))
        summary = prev.groupBy("run_at").agg(
            F.count_if(~F.col(DELETE_FLAG) & ~F.col("stored")).alias("n_inserted"),
            F.count_if(~F.col(DELETE_FLAG) & F.col("stored")).alias("n_updated"),
            F.count_if(F.col(DELETE_FLAG) & F.col("stored")).alias("n_deleted"),
            F.count_if(F.col(DELETE_FLAG) & ~F.col("stored")).alias("n_ignored_deletes"))
        summary = summary.select("run_at", F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"),
                                 "n_inserted", "n_updated", "n_deleted", "n_ignored_deletes")
        out = summary if out is None else out.unionByName(summary)
    return out


def batch_net_per_run(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Net change per identity and run (deletes last), as each run applies it."""
    rows = prepare(batch, spec).where(F.col(spec.key).isNotNull() & F.col("Op").isNotNull())
    order = [is_delete("Op").desc(), *spec.order(), F.col("file_id").desc()]
    top = top_per_key(rows, [*spec.identity, "run_at"], order)
    return top.select(*spec.identity, "run_at", is_delete("Op").alias(DELETE_FLAG))


RUN_CHANGE_SUMMARY_SQL = f"""
WITH runs AS (SELECT file_id, {RUN_AT_SQL} AS run_at FROM raw_files),
c AS (SELECT o.schema_name, o.table_name, CAST(o.order_id AS BIGINT) AS k, nullif(o.order_status, '') AS p,
             o.Op, runs.run_at FROM order_changes o JOIN runs USING (file_id)
      WHERE o.schema_name = 'shop' AND o.table_name = 'orders' AND o.Op IS NOT NULL
      UNION ALL
      SELECT m.schema_name, m.table_name, m.member_id, NULL, m.Op, runs.run_at FROM member_changes m JOIN runs USING (file_id)
      WHERE m.schema_name = 'shop' AND m.table_name = 'members' AND m.Op IS NOT NULL),
n AS (SELECT schema_name, table_name, k, p, run_at, bool_or(Op = 'D') AS d FROM c GROUP BY ALL),
s AS (SELECT *, coalesce(NOT lag(d) OVER (PARTITION BY schema_name, table_name, k, p ORDER BY run_at), false) AS stored
      FROM n)
SELECT run_at, schema_name, table_name,
       count(*) FILTER (WHERE NOT d AND NOT stored) AS n_inserted,
       count(*) FILTER (WHERE NOT d AND stored) AS n_updated,
       count(*) FILTER (WHERE d AND stored) AS n_deleted,
       count(*) FILTER (WHERE d AND NOT stored) AS n_ignored_deletes
FROM s GROUP BY ALL
"""


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state shop.orders identities have held: the change that set it, the run it
    became current and the run that replaced or deleted it (NULL while current).

    Each run's net change per identity (deletes last) starts a state unless it is a delete;
    a state ends at the identity's next touching run. One window over each identity's runs
    (at most one row per run) gives the intervals.
    """
    source = change_source(spark, folder, "order_changes", ("shop", "orders"))
    spec = TableSpec("shop", "orders", key="order_id", partition="order_status")
    rows = prepare(source.read_runs(source.runs()), spec).where(
        F.col(spec.key).isNotNull() & F.col("Op").isNotNull())
    order = [is_delete("Op").desc(), *spec.order(), F.col("file_id").desc()]
    net = top_per_key(rows, [*spec.identity, "run_at"], order)
    w = Window.partitionBy(*spec.identity).orderBy("run_at")
    states = net.withColumn("valid_to", F.lead("run_at").over(w)).where(~is_delete("Op"))
    return states.select("order_id", "order_status", "change_seq", F.col("run_at").alias("valid_from"),
                         "valid_to")


ORDER_HISTORY_SQL = _ORDER_RUNS_SQL + """
, n AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id, order_status, run_at
        ORDER BY (Op = 'D') DESC, update_ts_dms DESC NULLS LAST, change_seq DESC, file_id DESC) = 1)
SELECT order_id, order_status, change_seq, valid_from, valid_to FROM (
  SELECT *, run_at AS valid_from, lead(run_at) OVER (PARTITION BY order_id, order_status ORDER BY run_at) AS valid_to
  FROM n) WHERE Op <> 'D'
"""

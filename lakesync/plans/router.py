"""The router: each run finds the tables its files change and syncs each by its config.

For every run (oldest first) the router reads only the files the run takes, lists the
distinct (schema_name, table_name) pairs among their rows, and hands each table its
batch: keyed tables get an upsert-with-deletes (copy-on-write) or a delta commit
(merge-on-read), tables without a primary key are appended. Progress is each table's own
version log, which is written last: a restart resumes after the last published run of
each (database, table) and never applies a run twice, and a run that stopped before
publishing is redone in full.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from lakesync.functions import record_key
from lakesync.operators import strip_envelope
from lakesync.plans.catalog import (
    add_partitions,
    drop_entry,
    ensure_databases,
    is_safe_name,
    qualified,
    register_external,
    replace_view,
    sql_literal,
)
from lakesync.plans.catchup import (
    catch_up_append,
    catch_up_keyed,
    catch_up_merge_on_read,
    catch_up_reprocess,
)
from lakesync.plans.runs import is_due
from lakesync.plans.storage import COMMIT, VersionedTable
from lakesync.plans.sync import MergeOnReadTable, TableSpec, append_run, keyed_run, prepare
from lakesync.sources.changes import ChangeSource, RawLayer
from lakesync.sources.configs import router_configs


def table_specs(configs: DataFrame, storage: str = "CoW", buckets: int = 0) -> dict[tuple[str, str], TableSpec | str]:
    """Router config per (schema, table); 'error' for an entry that cannot be used."""
    specs: dict[tuple[str, str], TableSpec | str] = {}
    for r in router_configs(configs).collect():
        if r["mode"] == "error":
            specs[(r["schema_name"], r["table_name"])] = "error"
        else:
            specs[(r["schema_name"], r["table_name"])] = TableSpec(
                r["schema_name"], r["table_name"], key=r["primary_key"],
                partition=r["partition_key"], storage=storage if r["primary_key"] else "CoW", buckets=buckets)
    return specs


def data_table_sql(table: VersionedTable, database: str, name: str) -> str:
    """The SELECT behind a published view: the version's live (commit, partition) pairs."""
    v = table.version()
    cols = ", ".join(f"`{name}`" for name in table.columns(v.schema))
    if not v.pairs:
        return f"SELECT {cols} FROM `{database}`.`{name}__data` WHERE false"
    conds = []
    for p in v.pairs:
        c = f"`{COMMIT}` = {p.commit}"
        if table.partition:
            c += f" AND `{table.partition}` <=> {sql_literal(p.part)}"
        conds.append(f"({c})")
    return f"SELECT {cols} FROM `{database}`.`{name}__data` WHERE {' OR '.join(conds)}"


def publish_partitions(spark: SparkSession, table: VersionedTable, database: str, name: str) -> None:
    """Register ``database.name`` with one catalog partition for each partition of the version.

    The entry is completed under another name and then takes the old one's place, so no
    reader sees partitions of two versions.
    """
    v = table.version()
    columns = [f for f in v.schema.fields if f.name != table.partition] + [v.schema[table.partition]]
    new = f"{name}__new"
    drop_entry(spark, database, new)
    register_external(spark, database, new, table.location, StructType(columns), [table.partition], recover=False)
    add_partitions(spark, database, new, [{table.partition: p.part} for p in v.pairs],
                   [table.copy_path(p) for p in v.pairs])
    drop_entry(spark, database, name)
    spark.sql(f"ALTER TABLE {qualified(database, new)} RENAME TO {qualified(database, name)}")


def publish(spark: SparkSession, table: VersionedTable, database: str, name: str, appended: bool = False) -> None:
    """Make the current version readable as ``database.name``.

    A table whose partitions each lie in one folder becomes a catalog table with partitions.
    Others, and all ``appended`` ones, become a view over ``<name>__data``, the registered data
    folder: an appended table's partitions have more folders after each run, and its entry stays of
    one kind. Older files read NULL for columns that came later.
    """
    v = table.version()
    if v is None:
        return
    if table.partition and not table.buckets and not appended and len(set(v.partitions)) == len(v.pairs):
        publish_partitions(spark, table, database, name)
        return
    fields = [f for f in v.schema.fields if f.name != table.partition]
    fields.append(StructField(COMMIT, IntegerType()))
    parts = [COMMIT]
    if table.partition:
        fields.append(v.schema[table.partition])
        parts.append(table.partition)
    register_external(spark, database, f"{name}__data", table.data_path, StructType(fields), parts,
                      recover=False)
    # Only the version's live (commit, partition) pairs are registered.
    add_partitions(spark, database, f"{name}__data",
                   [{COMMIT: p.commit, **({table.partition: p.part} if table.partition else {})}
                    for p in v.pairs])
    replace_view(spark, database, name, data_table_sql(table, database, name))


@dataclass
class Router:
    """Sync every routed table of a raw layer into ``root/<schema>/<table>``.

    ``first_load="rules"`` applies a keyed table's first batch like any other (to an
    empty table); ``"verbatim"`` writes it as given, deletes and repeated keys included,
    after which upserts replace every stored row of a key they touch.

    ``buckets`` keeps new copy-on-write tables that have a key but no partition column in so many
    hash buckets of the key. A run then rewrites the buckets that it touches, not the whole
    table; choose it so that a bucket is about as large as a file should be.
    """

    spark: SparkSession
    source: ChangeSource | RawLayer
    configs: DataFrame
    root: str
    storage: str = "CoW"
    reprocess: bool = False
    first_load: str = "rules"
    publish_tables: bool = True
    only: set | None = None
    buckets: int = 0
    specs: dict = field(init=False)
    tables: dict = field(default_factory=dict, init=False)
    report: list = field(default_factory=list, init=False)

    def __post_init__(self):
        in_buckets = not self.reprocess and self.first_load == "rules"
        self.specs = table_specs(self.configs, self.storage, self.buckets if in_buckets else 0)

    def spec(self, schema: str, table: str) -> TableSpec | str:
        got = self.specs.get((schema, table))
        if got is None:
            return TableSpec(schema, table)
        return got

    def store(self, spec: TableSpec):
        if spec.name not in self.tables:
            location = f"{self.root}/{spec.database}/{spec.table}"
            if spec.keyed and spec.storage == "MoR":
                self.tables[spec.name] = MergeOnReadTable(self.spark, location, spec)
            else:
                buckets = (spec.key, spec.buckets) if spec.keyed and spec.buckets and not spec.partition else None
                self.tables[spec.name] = VersionedTable(self.spark, location, spec.partition, buckets)
        return self.tables[spec.name]

    def published(self, spec: TableSpec, run_at: datetime) -> bool:
        """Whether ``run_at`` is already applied: the table's own log is the bookmark,
        written last, so a run counts as done exactly when its version was published."""
        last = self.store(spec).last_run()
        return last is not None and run_at <= last

    def mode_of(self, spec: TableSpec) -> str:
        if not spec.keyed:
            return "append"
        return "upsert_delete" if self.store(spec).exists() else "bulk_load"

    def run_once(self, run_at: datetime, files: list, stop_before_publish: str | None = None) -> list[dict]:
        """Apply one run. ``stop_before_publish`` names a table at which to stop as a crash would."""
        rows = self.source.read(files)
        pairs = [(r[0], r[1]) for r in rows.select("schema_name", "table_name").distinct().collect()]
        ensure_databases(self.spark, [p[0] for p in pairs])
        done = []
        for schema, table in sorted(pairs):
            if self.only is not None and (schema, table) not in self.only:
                continue
            spec = self.spec(schema, table)
            if not self.reprocess and isinstance(spec, TableSpec) and self.published(spec, run_at):
                continue
            if spec == "error" or not (is_safe_name(schema) and is_safe_name(table)):
                done.append({"run_at": run_at, "schema_name": schema, "table_name": table, "mode": "rejected"})
                continue
            if stop_before_publish == spec.name:
                raise RuntimeError(f"stopped before publishing {spec.name} for run {run_at}")
            batch = rows.where((F.col("schema_name") == schema) & (F.col("table_name") == table))
            mode = self.mode_of(spec)
            target = self.store(spec)
            tag = run_at.isoformat()
            if isinstance(target, MergeOnReadTable):
                target.write_run(batch, run_at)
                target.compact(run_at)
            elif spec.keyed and mode == "bulk_load" and self.first_load == "verbatim":
                # The first load writes its batch as given: deletes and repeated keys
                # become rows, as a bulk insert without key lookup does.
                target.commit(strip_envelope(prepare(batch, spec), spec.drop), None, run_at, tag)
                target.expire(spec.retain)
            elif spec.keyed:
                keyed_run(target, batch, spec, run_at, tag)
                target.expire(spec.retain)
            else:
                append_run(target, batch, spec, run_at, tag)
                target.expire(spec.retain)
            if self.publish_tables:
                self.publish(spec)
            done.append({"run_at": run_at, "schema_name": schema, "table_name": table, "mode": mode})
        self.report.extend(done)
        return done

    def publish(self, spec: TableSpec) -> None:
        target = self.store(spec)
        if isinstance(target, MergeOnReadTable):
            publish(self.spark, target.base, spec.database, f"{spec.table}_ro")
            replace_view_df(self.spark, spec.database, f"{spec.table}_rt", target)
        else:
            publish(self.spark, target, spec.database, spec.table, appended=not spec.keyed)

    def _bookmark(self) -> VersionedTable | None:
        """The last run that every table took: its files need not be looked at again."""
        if self.reprocess or self.only is not None:
            return None
        return VersionedTable(self.spark, f"{self.root}/_runs")

    def run_all(self, until: datetime | None = None, catch_up: bool = True,
                now: datetime | None = None) -> list[dict]:
        """Every pending run in order (all runs so far each time when ``reprocess``).

        A run is taken once its time has come (by ``now``, or the clock): until then files
        may still arrive for it. Only files of runs after the last complete one are read.

        With ``catch_up`` the pending runs of each copy-on-write or append table are
        applied together (:mod:`lakesync.plans.catchup`): the same versions, one per run,
        in a few Spark jobs instead of a few per run.
        """
        bookmark = self._bookmark()
        last = bookmark.last_run() if bookmark else None
        runs = [r for r in self.source.runs()
                if (until is None or r <= until) and (last is None or r > last) and is_due(r, now)]
        if not runs:
            self._open_tables()
            return self.report
        if catch_up:
            self.catch_up(runs)
        else:
            seen: list = []
            for run_at, files in self.source.plan():
                seen.extend(files)
                if run_at in runs:
                    self.run_once(run_at, list(seen) if self.reprocess else files)
            for table in self.tables.values():
                if isinstance(table, VersionedTable):
                    table.free()
        self._open_tables()
        if bookmark:
            done = self.spark.createDataFrame([(runs[-1],)], "run_at timestamp")
            bookmark.commit(done, None, runs[-1], runs[-1].isoformat())
        return self.report

    def _open_tables(self) -> None:
        """Know the configured tables that exist, also those without new files."""
        for spec in self.specs.values():
            if isinstance(spec, TableSpec) and (self.only is None or (spec.database, spec.table) in self.only):
                if spec.name not in self.tables and not self.store(spec).exists():
                    del self.tables[spec.name]

    def catch_up(self, all_runs: list) -> None:
        """Apply every pending run of every table, table by table."""
        found = self.source.changed_tables(all_runs).select("schema_name", "table_name", "run_at").collect()
        by_table: dict[tuple[str, str], list] = {}
        for r in found:
            by_table.setdefault((r[0], r[1]), []).append(r[2])
        ensure_databases(self.spark, [s for s, _ in by_table])
        for (schema, table), runs in sorted(by_table.items()):
            if self.only is not None and (schema, table) not in self.only:
                continue
            runs = sorted(runs)
            spec = self.spec(schema, table)
            if spec == "error" or not (is_safe_name(schema) and is_safe_name(table)):
                self.report.extend({"run_at": r, "schema_name": schema, "table_name": table, "mode": "rejected"}
                                   for r in runs)
                continue
            target = self.store(spec)
            last = target.last_run()
            if self.reprocess:
                # Every run re-reads all files so far, so from the table's first file on,
                # each run applies to it, with or without new rows for it.
                runs = sorted({r for r in all_runs if r >= runs[0] and (last is None or r > last)})
            else:
                runs = [r for r in runs if last is None or r > last]
            if not runs:
                continue
            batch = self.source.table_rows(schema, table, all_runs if self.reprocess else runs).where(
                F.col("run_at") <= runs[-1])
            if isinstance(target, MergeOnReadTable):
                modes = ["upsert_delete"] * len(runs) if target.exists() else (
                    ["bulk_load"] + ["upsert_delete"] * (len(runs) - 1))
                catch_up_merge_on_read(target, batch, runs)
                self.report.extend({"run_at": r, "schema_name": schema, "table_name": table, "mode": m}
                                   for r, m in zip(runs, modes))
            else:
                modes = ["append"] * len(runs) if not spec.keyed else (
                    ["upsert_delete"] * len(runs) if target.exists() else ["bulk_load"] + ["upsert_delete"] * (len(runs) - 1))
                tags = [r.isoformat() for r in runs]
                if self.reprocess and spec.keyed:
                    catch_up_reprocess(target, batch, runs, spec, tags)
                elif self.reprocess:
                    # Without bookmarks an append table takes every file again each run.
                    for i, run_at in enumerate(runs):
                        append_run(target, batch.where(F.col("run_at") <= run_at).drop("run_at"),
                                   spec, run_at, tags[i])
                elif spec.keyed and self.first_load == "verbatim" and not target.exists():
                    first = batch.where(F.col("run_at") == runs[0]).drop("run_at")
                    target.commit(strip_envelope(prepare(first, spec), spec.drop), None, runs[0], tags[0])
                    if len(runs) > 1:
                        catch_up_keyed(target, batch.where(F.col("run_at") != runs[0]), runs[1:], spec, tags[1:])
                elif spec.keyed:
                    catch_up_keyed(target, batch, runs, spec, tags)
                else:
                    catch_up_append(target, batch, runs, spec, tags)
                target.expire(spec.retain)
                self.report.extend({"run_at": r, "schema_name": schema, "table_name": table, "mode": m}
                                   for r, m in zip(runs, modes))
            if self.publish_tables:
                self.publish(spec)

    def live_rows(self) -> DataFrame:
        """One row per live row of every synced table: change_seq, record key, partition."""
        out = None
        for name, target in sorted(self.tables.items()):
            spec = target.spec if isinstance(target, MergeOnReadTable) else self._spec_by_name(name)
            df = target.realtime() if isinstance(target, MergeOnReadTable) else target.read()
            part = F.col(spec.partition).cast("string") if spec.partition else F.lit(None).cast("string")
            key = record_key(spec.key) if spec.keyed else F.lit(None).cast("string")
            rows = df.select(F.lit(spec.database).alias("schema_name"), F.lit(spec.table).alias("table_name"),
                             "change_seq", key.alias("record_key"), part.alias("partition_value"))
            out = rows if out is None else out.unionByName(rows)
        return out

    def _spec_by_name(self, name: str) -> TableSpec:
        schema, table = name.split(".", 1)
        return self.spec(schema, table)


def replace_view_df(spark: SparkSession, database: str, view: str, target: MergeOnReadTable) -> None:
    """Publish the real-time view of a merge-on-read table: the base view merged with the
    pending delta commits (registered as ``<table>__deltas``), newest commit first."""
    base_view = f"`{database}`.`{target.spec.table}_ro`"
    schema = target.base.version().schema
    cols = ", ".join(f"`{c}`" for c in schema.fieldNames())
    pending = target.pending()
    if not pending:
        replace_view(spark, database, view, f"SELECT {cols} FROM {base_view}")
        return
    deltas = f"{target.spec.table}__deltas"
    # Columns that came after the last compaction are NULL in the base.
    added = [f for f in target.realtime().schema.fields if f.name not in schema.fieldNames()]
    base_cols = ", ".join([cols, *(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in added)])
    cols = ", ".join([cols, *(f"`{f.name}`" for f in added)])
    delta_schema = StructType(list(schema.fields) + added + [StructField("_is_delete", BooleanType()),
                                                     StructField("commit_no", IntegerType())])
    register_external(spark, database, deltas, f"{target.location}/deltas", delta_schema, ["commit_no"],
                      recover=False)
    folders = {k: at for k, at in target.delta_folders().items() if k in pending}
    add_partitions(spark, database, deltas, [{"commit_no": k} for k in folders], list(folders.values()))
    ident = ", ".join(f"`{c}`" for c in target.spec.identity)
    same = " AND ".join(f"base.`{c}` <=> newest.`{c}`" for c in target.spec.identity)
    select = (f"WITH newest AS (SELECT * FROM (SELECT {cols}, _is_delete, row_number() OVER (PARTITION BY {ident} "
              f"ORDER BY commit_no DESC) AS _rn FROM `{database}`.`{deltas}` "
              f"WHERE commit_no BETWEEN {pending[0]} AND {pending[-1]}) WHERE _rn = 1) "
              f"SELECT {base_cols} FROM {base_view} AS base LEFT ANTI JOIN newest ON {same} "
              f"UNION ALL SELECT {cols} FROM newest WHERE NOT _is_delete")
    replace_view(spark, database, view, select)

"""Catching up many pending runs in a few Spark jobs, with one version per run.

Applying runs one after another costs a handful of Spark jobs per run. When several runs
are pending (after downtime, in a backfill, or when a job first starts on a raw layer),
the same versions can be computed declaratively:

1. each run's net change per identity (a top-one window over identity and run);
2. each identity's states form intervals over runs: a state written by run ``j`` lasts
   until the next run that touches the identity (a window over the identity's own
   changes, at most one row per run, so a hot key costs no more than its runs);
3. the content of run ``r``'s commit is, for every partition ``r`` touches, the states
   whose interval covers ``r``; their number follows from where states begin and end;
4. only what a version that stays readable holds is written, by one job partitioned by
   (commit, partition), and the version logs of all runs are written by one more job.

The versions and their row counts are the same as those of the sequential runs; versions
that expire at once are logged without files. A failure before the log job leaves none of
the catch-up's versions visible, and a restart redoes them.
"""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.functions import is_delete
from lakesync.operators import DELETE_FLAG, apply_net, strip_envelope, top_per_key
from lakesync.plans.storage import COMMIT, LOG_SCHEMA, Pair, Version, VersionedTable
from lakesync.plans.sync import MOR_STATE_SCHEMA, TableSpec, prepare

RUN = "__run"
NEXT = "__next"


def _run_numbers(spark, runs: list[datetime]) -> DataFrame:
    """run_at -> 1-based position among the pending runs (one row per run)."""
    return spark.createDataFrame([(r, i + 1) for i, r in enumerate(runs)], f"run_at timestamp, {RUN} int")


def _write_commits(table: VersionedTable, rows: DataFrame, schema: StructType) -> None:
    """Write rows carrying ``_commit`` in one job."""
    parts = [COMMIT] + ([table.partition] if table.partition else [])
    _written(table, rows.hint("rebalance", *parts), schema)


def _written(table: VersionedTable, rows: DataFrame, schema: StructType) -> None:
    """Write rows carrying ``_commit`` as they are dealt."""
    parts = [COMMIT] + ([table.partition] if table.partition else [])
    cols = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    out = rows.select(*cols, F.col(COMMIT).cast("int").alias(COMMIT))
    out.write.mode("append").partitionBy(*parts).parquet(table.data_path)


def _write_copies(table: VersionedTable, states: DataFrame, schema: StructType, wanted: dict[str | None, list[int]],
                  first: int) -> None:
    """Write the partition copies that the ``wanted`` runs of each partition value make.

    A state is in every copy made while it lasts. States are gathered by partition and stored once;
    each copy is taken from there, so that the data moved doesn't grow with the number of copies.
    """
    if table.partition:
        part = F.col(table.partition).cast("string")
        copies = table.spark.createDataFrame(list(wanted.items()), "__part string, __copies array<int>")
        states = states.join(F.broadcast(copies), part.eqNullSafe(F.col("__part"))).drop("__part")
    else:
        states = states.withColumn("__copies", F.array(*map(F.lit, wanted[None])))

    def lasts(at: Column) -> Column:
        return (at >= F.col(RUN)) & (F.col(NEXT).isNull() | (at < F.col(NEXT)))

    states = states.where(F.exists("__copies", lasts))
    if table.partition:
        states = states.hint("rebalance", table.partition)
    most = max(map(len, wanted.values()))
    staging = f"{table.location}/_staging/{uuid4().hex[:12]}"
    if most > 1:
        states.write.parquet(staging)
        states = table.spark.read.schema(states.schema).parquet(staging)
    rows = None
    for i in range(most):
        copy = states.withColumn("__at", F.get("__copies", F.lit(i))).where(lasts(F.col("__at")))
        rows = copy if rows is None else rows.union(copy)
    _written(table, rows.withColumn(COMMIT, F.col("__at") + F.lit(first - 1)), schema)
    if most > 1:
        path, files = table._folder(staging)
        files.delete(path, True)


def _count_commits(table: VersionedTable, schema: StructType,
                   commits: list[int]) -> dict[tuple[int, str | None], int]:
    """Rows per (commit, partition), from the footers of the written files.

    A commit without rows has left no folder."""
    folders = [f"{table.data_path}/{COMMIT}={c}" for c in commits]
    folders = [folder for folder in folders if (found := table._folder(folder))[1].exists(found[0])]
    if not folders:
        return {}
    written = (table.spark.read.schema(table._file_schema(schema)).option("basePath", table.data_path)
               .parquet(*folders))
    keys = [COMMIT] + ([table.partition] if table.partition else [])
    counts = written.groupBy(*keys).count().collect()
    return {(r[0], r[1] if table.partition else None): r[-1] for r in counts}


def _publish_versions(table: VersionedTable, versions: list[Version]) -> None:
    """Write the log entries of several versions in one job (all become visible together)."""
    rows = [row for v in versions for row in table.log_rows(v)]
    (table.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append")
     .partitionBy("version").parquet(table.log_path))
    table._latest, table._loaded = versions[-1], True
    if table._tags is not None:
        table._tags.update(v.tag for v in versions)


def _next_versions(table: VersionedTable, schema: StructType, runs: list[datetime], touched: dict,
                   counts: dict, base: Version | None, tags: list[str], first_commit: int,
                   dead: dict | None = None) -> list[Version]:
    pairs = list(base.pairs) if base else []
    first = (base.number + 1) if base else 0
    versions = []
    for i, run_at in enumerate(runs):
        number = first + i
        replaced = touched.get(i + 1)
        if replaced is None:
            kept = pairs
        else:
            kept = [p for p in pairs if p.part not in replaced]
        new = [Pair(c, part, n, (dead or {}).get((c, part), 0))
               for (c, part), n in counts.items() if c == first_commit + i and n > 0]
        pairs = sorted(kept + new, key=lambda p: (p.part is None, p.part or "", p.commit))
        versions.append(Version(number, pairs, schema, run_at, tags[i]))
    return versions


def _write_states(table: VersionedTable, states: DataFrame, schema: StructType, touched: dict[int, set],
                  runs: list[datetime], spec: TableSpec, base: Version | None, tags: list[str],
                  dead: Column | None = None) -> list[Version]:
    """Publish one version per run from states that last from ``RUN`` until before ``NEXT``.

    Each run makes a new copy of the partitions it touches. A copy is written only if one of
    the ``spec.retain`` latest versions reads it: if no later run replaces it before those.
    """
    first = table.next_commit()
    oldest = max(1, len(runs) - spec.retain + 1)
    part = F.col(table.partition).cast("string") if table.partition else F.lit(None).cast("string")
    ends = F.array(F.struct(F.col(RUN).alias("run"), F.lit(1).alias("n")),
                   F.struct(F.col(NEXT).alias("run"), F.lit(-1).alias("n")))
    steps = (states.select(part.alias("part"), (F.lit(False) if dead is None else dead).cast("int").alias("dead"),
                           F.inline(ends)).where("run IS NOT NULL")
             .groupBy("part", "run").agg(F.sum("n"), F.sum(F.col("n") * F.col("dead"))).collect())
    growth: dict = {}
    for part_value, run, *n in steps:
        growth.setdefault(part_value, {})[run] = n

    counts, marks, wanted = {}, {}, {}
    for value in set().union(*touched.values()):
        making = sorted(run for run, parts in touched.items() if value in parts)
        for run, following in zip(making, [*making[1:], len(runs) + 1]):
            for total, i in ((counts, 0), (marks, 1)):
                total[(first + run - 1, value)] = sum(n[i] for at, n in growth.get(value, {}).items() if at <= run)
            if following > oldest:
                wanted.setdefault(value, []).append(run)
    if wanted:
        _write_copies(table, states, schema, wanted, first)
    versions = _next_versions(table, schema, runs, touched, counts, base, tags, first, marks)
    for i, version in enumerate(versions[:oldest - 1]):
        version.stored, version.commit = False, first + i
    _publish_versions(table, versions)
    table._made.update(Pair(first + run - 1, value, counts[(first + run - 1, value)], marks[(first + run - 1, value)])
                       for value, making in wanted.items() for run in making)
    return versions


def _table_schema(table: VersionedTable, base: Version | None, payload: StructType) -> StructType:
    return table._merged_schema(base.schema if base else None, payload)


def catch_up_keyed(table: VersionedTable, changes: DataFrame, runs: list[datetime], spec: TableSpec,
                   tags: list[str]) -> list[Version]:
    """Apply pending runs of a keyed copy-on-write table (rules of :func:`keyed_run`).

    ``changes`` holds every pending run's rows with a ``run_at`` column; ``runs`` lists the
    pending runs in order, one version each (a run in the list without rows publishes
    the previous content again).
    """
    spark = changes.sparkSession
    base = table.version()
    rows = prepare(changes, spec).where(F.col(spec.key).isNotNull())
    rows = rows.join(F.broadcast(_run_numbers(spark, runs)), "run_at").drop("run_at")
    order = spec.order()
    order = order + spec.copies(rows.columns)
    if spec.deletes == "last":
        rows = rows.where(F.col("Op").isNotNull())
        order = [is_delete("Op").desc(), *order]
    net = top_per_key(rows, [*spec.identity, RUN], order).withColumn(DELETE_FLAG, is_delete("Op"))
    # The pending runs' net changes feed both the touched-partition list and the write;
    # kept once (recomputed from the raw files if an executor is lost).
    net = table.with_bucket(strip_envelope(net, spec.drop)).persist(StorageLevel.MEMORY_AND_DISK)
    payload = StructType([f for f in net.schema.fields if f.name not in (DELETE_FLAG, RUN)])
    schema = _table_schema(table, base, payload)

    if table.partition:
        got = net.select(RUN, F.col(table.partition).cast("string")).distinct().collect()
        touched: dict[int, set] = {}
        for r in got:
            touched.setdefault(r[0], set()).add(r[1])
    else:
        touched = {r[0]: {None} for r in net.select(RUN).distinct().collect()}
    all_touched = set().union(*touched.values()) if touched else set()

    events = net
    if base is not None and all_touched:
        stored = table.with_bucket(table.read(partitions=list(all_touched) if table.partition else None))
        events = stored.withColumn(RUN, F.lit(0)).withColumn(DELETE_FLAG, F.lit(False)).unionByName(
            net, allowMissingColumns=True)
    # A state lasts until the first later run that touches its identity (a range frame, so
    # repeated stored rows of one identity, as a verbatim first load leaves, all last).
    later = Window.partitionBy(*spec.identity).orderBy(RUN).rangeBetween(1, Window.unboundedFollowing)
    live = events.withColumn(NEXT, F.min(RUN).over(later)).where(~F.col(DELETE_FLAG))

    versions = _write_states(table, live, schema, touched, runs, spec, base, tags)
    net.unpersist()
    return versions


def catch_up_append(table: VersionedTable, changes: DataFrame, runs: list[datetime], spec: TableSpec,
                    tags: list[str], keep_run_at: bool = False) -> list[Version]:
    """Append pending runs' rows, one commit and one version per run (``run_at`` is kept
    as a column when it is part of the appended data)."""
    spark = changes.sparkSession
    base = table.version()
    first = table.next_commit()
    rows = strip_envelope(prepare(changes, spec), spec.drop)
    rows = rows.join(F.broadcast(_run_numbers(spark, runs)), "run_at")
    if not keep_run_at:
        rows = rows.drop("run_at")
    rows = rows.withColumn(COMMIT, F.col(RUN) + F.lit(first - 1)).drop(RUN)
    payload = StructType([f for f in rows.schema.fields if f.name != COMMIT])
    schema = _table_schema(table, base, payload)
    _write_commits(table, rows, schema)
    counts = _count_commits(table, schema, [first + i for i in range(len(runs))])
    versions = _next_versions(table, schema, runs, {}, counts, base, tags, first)
    _publish_versions(table, versions)
    return versions


def catch_up_merge_on_read(mor, changes: DataFrame, runs: list[datetime]) -> None:
    """Apply pending runs to a merge-on-read table: the first run ever loads the base, each
    later run is one delta commit, and a compaction follows every ``compact_after``-th
    pending commit. Delta commits are written by one job, each compaction writes one base
    version, and the state entries that publish them all are written last, in one job."""
    spec = mor.spec
    spark = changes.sparkSession
    if not mor.base.exists():
        first = changes.where(F.col("run_at") == F.lit(runs[0]))
        catch_up_keyed(mor.base, first, runs[:1], spec, ["base"])
        changes = changes.where(F.col("run_at") != F.lit(runs[0]))
        runs = runs[1:]
    if not runs:
        return
    commits, through = mor.counters()
    rows = prepare(changes, spec).where(F.col(spec.key).isNotNull() & F.col("Op").isNotNull())
    rows = rows.join(F.broadcast(_run_numbers(spark, runs)), "run_at").drop("run_at")
    order = [is_delete("Op").desc(), *spec.order(), *spec.copies(rows.columns)]
    seq = spec.tiebreak[0]
    keys = [*spec.identity, RUN]
    net = top_per_key(rows, keys, order).withColumn(DELETE_FLAG, is_delete("Op"))
    last = rows.groupBy(*keys).agg(F.max(seq).alias("__last_seq"))
    match = None
    for k in keys:
        c = net[k].eqNullSafe(last[k])
        match = c if match is None else match & c
    net = (net.join(last, match, "left").select(*[net[c] for c in net.columns], last["__last_seq"])
           .withColumn(seq, F.when(F.col(DELETE_FLAG), F.col("__last_seq")).otherwise(F.col(seq)))
           .drop("__last_seq"))
    net = strip_envelope(net, spec.drop).persist(StorageLevel.MEMORY_AND_DISK)
    deltas = net.withColumn("commit_no", (F.col(RUN) + F.lit(commits)).cast("int")).drop(RUN)
    folder = mor.write_deltas(deltas)
    numbers = [commits + i + 1 for i in range(len(runs))]
    sizes = {r[0]: r[1] for r in deltas.groupBy("commit_no").count().collect()}
    entries = [("delta", k, runs[i], sizes.get(k, 0), None, None, folder) for i, k in enumerate(numbers)]

    pending_from, merged = through or 0, 0
    # All that was published before these runs: the base and its pending commits.
    stored = mor.realtime()
    for i, k in enumerate(numbers):
        if k - pending_from < spec.compact_after:
            continue
        since = net.where((F.col(RUN) > merged) & (F.col(RUN) <= i + 1))
        newest = top_per_key(since, spec.identity, [F.col(RUN).desc()]).drop(RUN)
        version = mor.base.commit(apply_net(stored, newest, spec.identity), None, runs[i], tag=f"compaction-{k}")
        entries.append(("compaction", k, runs[i], version.n_rows, version.number, k, None))
        pending_from, merged, stored = k, i + 1, mor.base.read(version.number)
    net.unpersist()
    (spark.createDataFrame(entries, MOR_STATE_SCHEMA)
     .coalesce(1).write.mode("append").parquet(mor.state_path))


def _better_first_key(order_cols: list[str], arrival: list[str]):
    """A struct key that is larger for the change that wins under event-time ordering:
    larger rank (NULL lowest), larger tie-breaks, then earlier arrival (stored rows, with
    no arrival, first), then stored rows before new ones."""
    parts = []
    for c in order_cols:
        parts += [F.col(c).isNotNull(), F.col(c)]
    for c in arrival:
        parts += [F.col(c).isNull(), -F.col(c).cast("double")]
    parts.append(-F.col("__origin"))
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def catch_up_event_time(table: VersionedTable, changes: DataFrame, runs: list[datetime], spec: TableSpec,
                        tags: list[str]) -> list[Version]:
    """Apply pending runs to event-time state with tombstones (rules of :func:`event_time_run`).

    Per identity a change becomes the state at its run only if it beats every earlier
    change and the stored row; those state changes form intervals over runs, joined with
    the (run, partition) pairs each run touches, as for keyed tables.
    """
    spark = changes.sparkSession
    base = table.version()
    skip_null_op = spec.deletes == "last"
    rows = prepare(changes, spec).where(F.col(spec.key).isNotNull())
    if skip_null_op:
        rows = rows.where(F.col("Op").isNotNull())
    arrival = [c for c in spec.arrival if c in rows.columns]
    rows = rows.join(F.broadcast(_run_numbers(spark, runs)), "run_at").drop("run_at")
    order = spec.order() + spec.copies(rows.columns, first=True)
    net = top_per_key(rows, [*spec.identity, RUN], order)
    net = strip_envelope(net, tuple(c for c in spec.drop if c not in ("Op", *arrival)))
    net = net.withColumn("__origin", F.lit(1)).persist(StorageLevel.MEMORY_AND_DISK)
    payload = StructType([f for f in net.schema.fields if f.name not in (RUN, "__origin", *arrival)])
    schema = _table_schema(table, base, payload)

    if spec.partition:
        touched: dict[int, set] = {}
        for r in net.select(RUN, F.col(spec.partition).cast("string")).distinct().collect():
            touched.setdefault(r[0], set()).add(r[1])
    else:
        touched = {r[0]: {None} for r in net.select(RUN).distinct().collect()}
    all_touched = set().union(*touched.values()) if touched else set()

    events = net
    if base is not None and all_touched:
        stored = table.read(partitions=list(all_touched) if spec.partition else None)
        events = (stored.withColumn(RUN, F.lit(0)).withColumn("__origin", F.lit(0))
                  .unionByName(net, allowMissingColumns=True))
    key = _better_first_key([spec.rank, *spec.tiebreak], arrival)
    so_far = Window.partitionBy(*spec.identity).orderBy(RUN).rowsBetween(Window.unboundedPreceding, 0)
    changes_of_state = (events.withColumn("__key", key).withColumn("__best", F.max("__key").over(so_far))
                        .where(F.col("__key") == F.col("__best")).drop("__key", "__best"))
    later = Window.partitionBy(*spec.identity).orderBy(RUN).rangeBetween(1, Window.unboundedFollowing)
    states = changes_of_state.withColumn(NEXT, F.min(RUN).over(later))

    versions = _write_states(table, states, schema, touched, runs, spec, base, tags, is_delete("Op"))
    net.unpersist()
    return versions


def catch_up_reprocess(table: VersionedTable, changes: DataFrame, runs: list[datetime], spec: TableSpec,
                       tags: list[str]) -> list[Version]:
    """Apply pending runs in reprocess mode, where every run re-applies all files so far.

    After run ``r`` an identity is absent if any of its rows up to ``r`` is a delete, and
    otherwise holds its best upsert up to ``r`` (rank, sequence, later file); each run
    rewrites every partition seen so far. States change only when a better upsert or the
    first delete arrives, so the interval join applies unchanged.
    """
    spark = changes.sparkSession
    base = table.version()
    rows = prepare(changes, spec).where(F.col(spec.key).isNotNull() & F.col("Op").isNotNull()
                                        & (F.col("run_at") <= F.lit(runs[-1])))
    # Rows of runs published before belong to every pending run's batch: number them 1.
    rows = (rows.join(F.broadcast(_run_numbers(spark, runs)), "run_at", "left")
            .withColumn(RUN, F.coalesce(F.col(RUN), F.lit(1))).drop("run_at"))
    order = spec.order() + spec.copies(rows.columns)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    seen = rows.select(RUN, F.col(spec.partition).cast("string")) if spec.partition else rows.select(RUN)
    first_seen: dict = {}
    for r in seen.distinct().collect():
        part = r[1] if spec.partition else None
        first_seen[part] = min(first_seen.get(part, r[0]), r[0])
    touched = {i + 1: {p for p, j in first_seen.items() if j <= i + 1} for i in range(len(runs))}

    deletes = rows.where(is_delete("Op")).groupBy(*spec.identity).agg(F.min(RUN).alias("__gone"))
    key_cols = []
    for c in [spec.rank, *spec.tiebreak]:
        key_cols += [F.col(c).isNotNull(), F.col(c)]
    key_cols += [F.col(c) for c in spec.arrival if c in rows.columns]
    so_far = Window.partitionBy(*spec.identity).orderBy(RUN).rowsBetween(Window.unboundedPreceding, 0)
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(key_cols)])
    # Keep the arrival column until the key is built; it is not part of the table.
    ups_keyed = top_per_key(rows.where(~is_delete("Op")), [*spec.identity, RUN], order).withColumn("__key", key)
    better = (ups_keyed.withColumn("__best", F.max("__key").over(so_far))
              .where(F.col("__key") == F.col("__best")).drop("__key", "__best"))
    better = strip_envelope(better, spec.drop)
    payload = StructType([f for f in better.schema.fields if f.name != RUN])
    schema = _table_schema(table, base, payload)
    match = None
    for k in spec.identity:
        c = better[k].eqNullSafe(deletes[k])
        match = c if match is None else match & c
    states = (better.join(deletes, match, "left").select(*[better[c] for c in better.columns], deletes["__gone"])
              .where(F.col("__gone").isNull() | (F.col(RUN) < F.col("__gone"))))
    later = Window.partitionBy(*spec.identity).orderBy(RUN).rangeBetween(1, Window.unboundedFollowing)
    states = states.withColumn(NEXT, F.min(RUN).over(later))
    states = states.withColumn(NEXT, F.least(F.col(NEXT), F.col("__gone"))).drop("__gone")

    versions = _write_states(table, states, schema, touched, runs, spec, base, tags)
    rows.unpersist()
    return versions

"""Syncing one table from a batch of change rows: keyed copy-on-write, append, merge-on-read.

A run hands each changed table its batch. Keyed tables apply the batch's net change per
identity and publish one version; only the partitions the batch touches are read and
rewritten. Append tables add a commit. Merge-on-read tables log the net changes and fold
them into the base every ``compact_after`` delta commits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.functions import blank_to_null, is_delete, parse_change_time
from lakesync.operators import (
    DELETE_FLAG,
    ENVELOPE_DROP,
    apply_net,
    event_time_state,
    net_changes,
    rank_order,
    strip_envelope,
    top_per_key,
)
from lakesync.operators.merge import identity_match
from lakesync.plans.storage import Version, VersionedTable, is_missing
from lakesync.sources.changes import ARRIVAL


@dataclass(frozen=True)
class TableSpec:
    """How one table is kept.

    ``key`` None means append-only. ``rank`` orders a key's changes (largest wins, NULL
    last), then ``tiebreak``. ``rank_is_text`` parses the rank from change-time text.
    ``deletes`` is 'last' (any delete in a batch removes the identity; NULL-Op rows are
    skipped) or 'ranked' (the top row's own Op decides). ``storage`` is 'CoW' or 'MoR'.
    ``arrival`` names columns ordering files by arrival, used only to choose between
    copies of one change in a batch: the last to arrive stays, or with ``first_copy`` the first.
    ``buckets`` keeps a keyed copy-on-write table without partitions in that many hash buckets.
    """

    database: str
    table: str
    key: str | None = None
    partition: str | None = None
    rank: str = "update_ts_dms"
    tiebreak: tuple = ("change_seq",)
    rank_is_text: bool = True
    deletes: str = "last"
    storage: str = "CoW"
    drop: tuple = ENVELOPE_DROP + ("file_id", ARRIVAL)
    retain: int = 10
    compact_after: int = 20
    arrival: tuple = (ARRIVAL, "file_id")
    first_copy: bool = False
    buckets: int = 0

    @property
    def keyed(self) -> bool:
        return self.key is not None

    @property
    def identity(self) -> list[str]:
        return [self.key] + ([self.partition] if self.partition else [])

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"

    def order(self):
        return rank_order([self.rank], list(self.tiebreak))

    def copies(self, columns: list[str], first: bool = False) -> list[Column]:
        """Order among copies of one change, the one to keep first."""
        found = [F.col(c) for c in self.arrival if c in columns]
        return [c.asc_nulls_first() if first or self.first_copy else c.desc() for c in found]


def prepare(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed change rows: change time parsed, '' partition values as NULL."""
    df = batch
    if spec.rank_is_text and spec.rank in df.columns:
        df = df.withColumn(spec.rank, parse_change_time(spec.rank))
    if spec.partition and spec.partition in df.columns:
        df = df.withColumn(spec.partition, blank_to_null(F.col(spec.partition).cast("string")))
    return df


def batch_net(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Per identity the batch touches: its winning row image and ``_is_delete``."""
    rows = prepare(batch, spec).where(F.col(spec.key).isNotNull())
    order = spec.order() + spec.copies(rows.columns)
    net = net_changes(rows, spec.identity, order, deletes=spec.deletes)
    return strip_envelope(net, spec.drop)


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct partition values of a batch: a short list."""
    return [r[0] for r in df.select(column).distinct().collect()]


def empty_like(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def keyed_run(table: VersionedTable, batch: DataFrame, spec: TableSpec,
              run_at: datetime | None = None, tag: str | None = None) -> Version:
    """Apply a batch to a keyed copy-on-write table and publish one version.

    The first run applies the same rules to an empty table. Only partitions (or hash buckets)
    that the batch touches are read and rewritten; a touched partition left empty disappears.
    """
    net = batch_net(batch, spec)
    keyed = table.with_bucket(net)
    touched = touched_values(keyed, table.partition) if table.partition else None
    payload = StructType([f for f in net.schema.fields if f.name != DELETE_FLAG])
    if table.exists():
        stored = table.read(partitions=touched)
    else:
        stored = empty_like(net.sparkSession, payload)
    return table.commit(apply_net(stored, net, spec.identity), touched, run_at, tag)


def append_run(table: VersionedTable, batch: DataFrame, spec: TableSpec,
               run_at: datetime | None = None, tag: str | None = None) -> Version | None:
    """Append every row of a batch (deletes and repeats too) as one new commit.

    A batch whose ``tag`` is already in the log is not appended again, so replaying a
    run or a micro-batch is harmless.
    """
    if tag is not None and has_tag(table, tag):
        return None
    rows = strip_envelope(prepare(batch, spec), spec.drop)
    return table.commit(rows, [], run_at, tag)


def has_tag(table: VersionedTable, tag: str) -> bool:
    return table.has_tag(tag)


# ---- merge-on-read ---------------------------------------------------------------------

MOR_STATE_SCHEMA = ("kind string, commit_no int, run_at timestamp, n_entries bigint, "
                    "base_version int, compacted_through int, folder string")


@dataclass
class MergeOnReadTable:
    """A base table plus a log of delta commits, folded in by :meth:`compact`.

    ``base`` is a versioned table. Each delta commit is a folder ``commit_no=<k>``
    with one entry per touched identity (its row image and ``_is_delete``); a state log
    entry, written after the folder, publishes it. Readers of the real-time view merge
    the base with the published commits after the last compaction.
    """

    spark: SparkSession
    location: str
    spec: TableSpec
    base: VersionedTable = field(init=False)

    def __post_init__(self):
        self.base = VersionedTable(self.spark, f"{self.location}/base", self.spec.partition)

    @property
    def state_path(self) -> str:
        return f"{self.location}/_state"

    def state(self) -> DataFrame:
        try:
            return self.spark.read.schema(MOR_STATE_SCHEMA).parquet(self.state_path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], MOR_STATE_SCHEMA)

    def _append_state(self, row: tuple) -> None:
        (self.spark.createDataFrame([row], MOR_STATE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.state_path))

    def counters(self) -> tuple[int, int | None]:
        """(delta commits published, delta commit the last compaction followed)."""
        got = self.state().agg(
            F.max(F.when(F.col("kind") == "delta", F.col("commit_no"))),
            F.max(F.when(F.col("kind") == "compaction", F.col("compacted_through")))).collect()[0]
        return (got[0] or 0), got[1]

    def base_version(self) -> int:
        """The base that the last published compaction wrote (0, the first load, before any)."""
        return self.state().agg(F.max("base_version")).collect()[0][0] or 0

    def exists(self) -> bool:
        return self.base.exists()

    def last_run(self):
        """Run time of the latest base load or delta commit, or None."""
        if not self.base.exists():
            return None
        got = self.state().agg(F.max("run_at")).collect()[0][0]
        base = self.base.version(0).run_at
        return max(x for x in (got, base) if x is not None)

    def write_run(self, batch: DataFrame, run_at: datetime | None = None) -> dict:
        """First run: load the base. Later runs: one delta commit of net changes."""
        if not self.base.exists():
            keyed_run(self.base, batch, self.spec, run_at, tag="base")
            return {"kind": "base", "commit_no": 0}
        net = batch_net(batch, self.spec)
        net = self._delete_entries_carry_last_seq(batch, net)
        commits, _ = self.counters()
        k = commits + 1
        folder = self.write_deltas(net.withColumn("commit_no", F.lit(k)))
        self._append_state(("delta", k, run_at, self.spark.read.parquet(folder).count(), None, None, folder))
        return {"kind": "delta", "commit_no": k}

    def _delete_entries_carry_last_seq(self, batch: DataFrame, net: DataFrame) -> DataFrame:
        """A delete entry carries the largest change_seq among its identity's rows."""
        seq = self.spec.tiebreak[0]
        rows = prepare(batch, self.spec).where(F.col("Op").isNotNull() & F.col(self.spec.key).isNotNull())
        last = rows.groupBy(*self.spec.identity).agg(F.max(seq).alias("__last_seq"))
        joined = net.join(last, identity_match(net, last, self.spec.identity), "left")
        out = joined.select(*[net[c] for c in net.columns], last["__last_seq"])
        return out.withColumn(seq, F.when(F.col(DELETE_FLAG), F.col("__last_seq")).otherwise(F.col(seq))).drop("__last_seq")

    def write_deltas(self, entries: DataFrame) -> str:
        """Write entries, which have their ``commit_no``, into a folder of their own; return it.

        What a stopped attempt left in another folder never counts."""
        folder = f"{self.location}/deltas/write={uuid4().hex[:12]}"
        entries.write.partitionBy("commit_no").parquet(folder)
        return folder

    def delta_folders(self) -> dict[int, str]:
        """The folder of each published delta commit that has entries."""
        rows = self.state().where("kind = 'delta' AND n_entries > 0").select("commit_no", "folder").collect()
        return {r[0]: f"{r[1]}/commit_no={r[0]}" for r in rows}

    def pending(self) -> list[int]:
        commits, through = self.counters()
        return list(range((through or 0) + 1, commits + 1))

    def deltas(self, commit_nos: list[int]) -> DataFrame | None:
        folders = self.delta_folders() if commit_nos else {}
        paths = [folders[k] for k in commit_nos if k in folders]
        if not paths:
            return None
        return (self.spark.read.option("basePath", f"{self.location}/deltas")
                .option("mergeSchema", "true").parquet(*paths).drop("write"))

    def delta_log(self) -> DataFrame:
        """Every entry of every delta commit, compacted or not."""
        commits, _ = self.counters()
        got = self.deltas(list(range(1, commits + 1)))
        return got

    def read_optimized(self) -> DataFrame:
        """The base alone: the state after the last compaction (or the first load)."""
        return self.base.read(self.base_version())

    def realtime(self) -> DataFrame:
        """The base merged with every pending delta commit, newest commit first.

        The deltas are reduced to one row per identity, which the base is compared with: few
        deltas are broadcast, and the base stays where it is.
        Columns that first came with a delta commit are kept, NULL in older rows."""
        base = self.read_optimized()
        delta = self.deltas(self.pending())
        if delta is None:
            return base
        cols = base.columns + [c for c in delta.columns if c not in {*base.columns, "commit_no", DELETE_FLAG}]
        newest = top_per_key(delta, self.spec.identity, [F.col("commit_no").desc()]).drop("commit_no")
        return apply_net(base, newest, self.spec.identity).select(*cols)

    def compact(self, run_at: datetime | None = None, force: bool = False) -> dict | None:
        """Write the real-time state as a new base once ``compact_after`` commits are pending.

        The new base is a new version of the base table, written before the state entry
        that clears the pending commits, so readers see either the old base with its
        deltas or the new base, never a half-written one.
        """
        pend = self.pending()
        if not pend or (len(pend) < self.spec.compact_after and not force):
            return None
        version = self.base.commit(self.realtime(), None, run_at, tag=f"compaction-{pend[-1]}")
        self._append_state(("compaction", pend[-1], run_at, version.n_rows, version.number, pend[-1], None))
        return {"commit_no": pend[-1], "run_at": run_at, "base_rows": version.n_rows}

    def compactions(self) -> DataFrame:
        return self.state().where(F.col("kind") == "compaction").select(
            "commit_no", "run_at", F.col("n_entries").alias("base_rows"))


def deletes_dropped(df: DataFrame, op: str = "Op") -> DataFrame:
    return df.where(~is_delete(op))


def event_time_run(table: VersionedTable, batch: DataFrame, spec: TableSpec,
                   run_at: datetime | None = None, tag: str | None = None, n_files: int | None = None) -> Version:
    """Merge a batch into event-time state and publish one version.

    The state keeps one row per identity including deletes (tombstones, with their Op),
    and a stored row is replaced only by a change that ranks higher, so the state is
    the same for any split of the changes into batches. Of copies of one change the first
    to arrive stays. Rows with a NULL Op are skipped when ``spec.deletes`` is 'last' and applied as upserts when 'ranked'.
    Read live rows with :func:`deletes_dropped`.
    """
    skip_null_op = spec.deletes == "last"
    rows = prepare(batch, spec).where(F.col(spec.key).isNotNull())
    if skip_null_op:
        rows = rows.where(F.col("Op").isNotNull())
    arrival = [c for c in spec.arrival if c in rows.columns]
    rows = strip_envelope(rows, tuple(c for c in spec.drop if c not in ("Op", *arrival)))
    touched = touched_values(rows, spec.partition) if spec.partition else None
    if table.exists():
        stored = table.read(partitions=touched)
    else:
        stored = empty_like(rows.sparkSession, rows.drop(*arrival).schema)
    # Copies of one change (equal rank) keep the one that arrived first: stored rows have
    # no file and sort first.
    order = spec.order() + spec.copies(rows.columns, first=True)
    state = event_time_state(stored, rows, spec.identity, order, skip_null_op=skip_null_op)
    return table.commit(state.drop(*arrival), touched, run_at, tag, is_delete("Op"), n_files)

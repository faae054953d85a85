"""Versioned Parquet tables: one writer, atomic versions, partition-scoped rewrites.

Layout under a table's location::

    data/_commit=<n>/[<p>=<v>/]part-*.parquet   rows written by commit n (touched partitions only)
    _log/version=<n>/part-*.parquet             the (commit, partition) pairs that came and went, written last
                                                (one row in all for a version that expired unwritten)
    _retention/part-*.parquet                   oldest readable version, appended by expiry

A version exists once its log folder is committed (Spark's output committer moves the
files into place at job commit, and folders starting with '_' stay invisible until
then), so a crash mid-write leaves the previous version as the current one. A commit
rewrites only the partitions a batch touches; the other partitions of the new version
point at the commits that last wrote them. A keyed table without partitions may be kept in
hash buckets of its key, a partition column of its own that readers do not see, so that a
small batch rewrites few files. Reading a version lists only the commit
folders it uses and filters to its (commit, partition) pairs, which Spark turns into
partition pruning.

The log entry of version n tells what changed since version n & (n - 1), which is n without its
lowest set bit. Any version is thus put together from a few entries, and the log of a table that
grows by one pair a version holds about n * log2(n) / 2 rows after n versions.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lakesync.functions import blank_to_null
from lakesync.sources.schemas import merge_types

COMMIT = "_commit"
BUCKET = "_bucket"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its folder does not exist (any other failure is real)."""
    return error.getCondition() == "PATH_NOT_FOUND"


LOG_SCHEMA = ("version int, commit int, part string, n_rows bigint, run_at timestamp, "
              "schema_json string, tag string, stored boolean, since int, gone boolean, n_dead bigint, "
              "live_rows bigint, n_files bigint")


@dataclass(frozen=True)
class Pair:
    commit: int
    part: str | None
    n_rows: int
    # Rows that only mark deleted keys.
    n_dead: int = 0


@dataclass
class Version:
    number: int
    pairs: list[Pair]
    schema: StructType
    run_at: datetime | None = None
    tag: str | None = None
    # A version that expired as it was made has one log entry: its own commit and all its rows.
    stored: bool = True
    commit: int | None = None
    n_files: int | None = None

    @property
    def n_rows(self) -> int:
        return sum(p.n_rows for p in self.pairs)

    @property
    def live_rows(self) -> int:
        return sum(p.n_rows - p.n_dead for p in self.pairs)

    @property
    def partitions(self) -> list[str | None]:
        return [p.part for p in self.pairs]


def chain(number: int) -> list[int]:
    """The versions whose log entries make up a version, from the first to itself."""
    found = [number]
    while number:
        number &= number - 1
        found.append(number)
    return found[::-1]


@dataclass
class VersionedTable:
    """A table whose every write publishes a new, immutable version."""

    spark: SparkSession
    location: str
    partition: str | None = None
    # Key and number of hash buckets; a table that exists already keeps its own.
    buckets: tuple[str, int] | None = None
    # Tasks that write a version (each writes a file per partition it has rows of); Spark chooses if None.
    width: int | None = None
    _latest: Version | None = field(default=None, init=False, repr=False)
    _loaded: bool = field(default=False, init=False, repr=False)
    _oldest: int | None = field(default=None, init=False, repr=False)
    _tags: set | None = field(default=None, init=False, repr=False)
    _made: set = field(default_factory=set, init=False, repr=False)
    # Pairs of the versions that later log entries build on, by version and (commit, partition).
    _pairs: dict = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self):
        if self.buckets:
            self.partition = BUCKET

    @property
    def data_path(self) -> str:
        return f"{self.location}/data"

    @property
    def log_path(self) -> str:
        return f"{self.location}/_log"

    # ---- reading the log -------------------------------------------------------------

    def history(self) -> DataFrame:
        """The version log: at least one row per version, for each pair that came or went."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def log_rows(self, version: Version) -> list[tuple]:
        """Log entries of a version that follows the latest one, in the order of ``LOG_SCHEMA``."""
        about = (version.run_at, json.dumps(version.schema.jsonValue()), version.tag, version.stored)
        totals = (version.live_rows, version.n_files)
        if not version.stored:
            self._pairs.pop(version.number, None)
            return [(version.number, version.commit, None, version.n_rows, *about, None, False, 0, *totals)]
        now = {(p.commit, p.part): p for p in version.pairs}
        since = next((n for n in chain(version.number)[-2:-1] if n in self._pairs), None)
        before = {} if since is None else self._pairs[since]
        changes = [(p, False) for at, p in now.items() if at not in before]
        changes += [(p, True) for at, p in before.items() if at not in now]
        self._pairs = {n: self._pairs[n] for n in chain(version.number)[:-1] if n in self._pairs} | {version.number: now}
        return [(version.number, p.commit, p.part, p.n_rows, *about, since, gone, p.n_dead, *totals)
                for p, gone in changes or [(Pair(None, None, 0), False)]]

    def _from_log(self, log: DataFrame, number: int) -> tuple[Version | None, dict]:
        """A version, and the pairs of all versions that its log entry builds on."""
        entries: dict[int, list] = {}
        for row in log.where(F.col("version").isin(chain(number))).collect():
            entries.setdefault(row["version"], []).append(row)
        found: dict[int, dict] = {}
        for n in chain(number):
            rows = entries.get(n)
            if not rows or rows[0]["stored"] is False:
                continue
            pairs = {} if rows[0]["since"] is None else dict(found[rows[0]["since"]])
            for r in rows:
                if r["gone"]:
                    del pairs[(r["commit"], r["part"])]
                elif r["commit"] is not None:
                    pairs[(r["commit"], r["part"])] = Pair(r["commit"], r["part"], r["n_rows"], r["n_dead"] or 0)
            found[n] = pairs
        if number not in entries:
            return None, found
        return self._version(entries[number][0], list(found.get(number, {}).values())), found

    def _version(self, first, pairs: list[Pair]) -> Version:
        """A version from any of its log rows and its pairs."""
        pairs.sort(key=lambda p: (p.part is None, p.part or "", p.commit))
        schema = StructType.fromJson(json.loads(first["schema_json"]))
        kept = schema[BUCKET].metadata if BUCKET in schema.fieldNames() else None
        if kept or self.buckets:
            self.buckets = (kept["key"], kept["buckets"]) if kept else None
            self.partition = BUCKET if kept else None
        return Version(first["version"], pairs, schema, first["run_at"], first["tag"], first["stored"] is not False,
                       n_files=first["n_files"])

    def version(self, number: int | None = None) -> Version | None:
        """A version's pairs and schema (the latest when ``number`` is None)."""
        if number is None and self._loaded:
            return self._latest
        log = self.history()
        if number is None:
            top = log.agg(F.max("version")).collect()[0][0]
            self._loaded = True
            if top is None:
                self._latest = None
                return None
            self._latest, self._pairs = self._from_log(log, top)
            return self._latest
        self._check_readable(number)
        found, _ = self._from_log(log, number)
        if found is None:
            raise ValueError(f"{self.location} has no version {number}")
        if not found.stored:
            raise ValueError(f"version {number} of {self.location} has expired")
        return found

    def exists(self) -> bool:
        return self.version() is not None

    def last_run(self):
        """Run time of the latest version (the table's bookmark), or None."""
        v = self.version()
        return None if v is None else v.run_at

    def versions(self) -> DataFrame:
        """One row per version: number, run time, live rows, tag and the files it took, if counted."""
        return (self.history().groupBy("version")
                .agg(*[F.first(name).alias(name) for name in ("run_at", "live_rows", "tag", "n_files")]))

    def oldest_readable(self) -> int:
        """Oldest version still readable (this writer's own expiries are remembered)."""
        if self._oldest is None:
            try:
                got = (self.spark.read.schema("min_version int").parquet(f"{self.location}/_retention")
                       .agg(F.max("min_version")).collect()[0][0])
            except AnalysisException as error:
                if not is_missing(error):
                    raise
                got = None
            self._oldest = got or 0
        return self._oldest

    def has_tag(self, tag: str) -> bool:
        """Whether a published version carries ``tag`` (a run or micro-batch identity)."""
        if self._tags is None:
            self._tags = {r[0] for r in self.history().select("tag").distinct().collect()}
        return tag in self._tags

    def _check_readable(self, number: int) -> None:
        if number < self.oldest_readable():
            raise ValueError(f"version {number} of {self.location} has expired")

    # ---- reading data ----------------------------------------------------------------

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """The rows with the bucket of their key, if the table is kept in buckets."""
        self.version()
        if not self.buckets:
            return rows
        key, number = self.buckets
        # As text, a key has one bucket whichever integer type a file declares for it.
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(number)).cast("string"))

    def columns(self, schema: StructType) -> list[str]:
        """The columns that readers see."""
        return [name for name in schema.fieldNames() if name != BUCKET or not self.buckets]

    def _file_schema(self, schema: StructType) -> StructType:
        fields = [f for f in schema.fields if f.name != self.partition]
        fields.append(StructField(COMMIT, IntegerType()))
        if self.partition:
            fields.append(StructField(self.partition, StringType()))
        return StructType(fields)

    def _pair_filter(self, pairs: list[Pair]) -> Column:
        """One flat membership test over partition columns, however many pairs are live."""
        if not self.partition:
            return F.col(COMMIT).isin(sorted({p.commit for p in pairs}))
        # concat_ws leaves out a NULL partition: "3" is its pair, "3=" that of an empty one.
        return F.concat_ws("=", F.col(COMMIT).cast("string"), F.col(self.partition)).isin(
            [str(p.commit) if p.part is None else f"{p.commit}={p.part}" for p in pairs])

    def read(self, number: int | None = None, partitions: list | None = None) -> DataFrame:
        """Rows of a version, optionally only of some partition values (NULL included)."""
        v = self.version(number)
        if v is None:
            raise ValueError(f"{self.location} has no versions")
        pairs = v.pairs
        if partitions is not None:
            wanted = set(partitions)
            pairs = [p for p in pairs if p.part in wanted]
        return self._read_pairs(v.schema, pairs)

    def _read_pairs(self, schema: StructType, pairs: list[Pair]) -> DataFrame:
        cols = self.columns(schema)
        if not pairs:
            return self.spark.createDataFrame([], schema).select(*cols)
        paths = [f"{self.data_path}/{COMMIT}={c}" for c in sorted({p.commit for p in pairs})]
        df = (self.spark.read.schema(self._file_schema(schema))
              .option("basePath", self.data_path).parquet(*paths))
        return df.where(self._pair_filter(pairs)).select(*cols)

    # ---- writing ---------------------------------------------------------------------

    def _folder(self, location: str):
        """A Hadoop path and its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def next_commit(self) -> int:
        """A commit number whose folder does not exist yet.

        Every attempt to write gets folders of its own, so what a stopped attempt left
        behind is never part of a version.
        """
        path, files = self._folder(self.data_path)
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return max((int(n.partition("=")[2]) + 1 for n in names if n.startswith(f"{COMMIT}=")), default=0)

    def commit(self, rows: DataFrame, touched: list | None = None, run_at: datetime | None = None,
               tag: str | None = None, dead: Column | None = None, n_files: int | None = None) -> Version:
        """Publish a new version.

        New columns are appended to the table schema and integer columns widen (int to
        bigint); older files read NULL for columns they lack. ``touched=None`` replaces the whole table with ``rows``. Otherwise ``rows`` holds
        the complete new content of the ``touched`` partition values; partitions not
        listed keep their current files, and a touched partition left with no rows
        disappears from the new version. ``dead`` tells rows that only mark deleted keys, which
        don't count as live; ``n_files`` is kept with the version.
        """
        current = self.version()
        number = 0 if current is None else current.number + 1
        commit_no = self.next_commit()
        if self.buckets:
            rows = self.with_bucket(rows)
        elif self.partition:
            rows = rows.withColumn(self.partition, blank_to_null(F.col(self.partition).cast("string")))
        schema = self._merged_schema(current.schema if current else None, rows.schema)
        out = f"{self.data_path}/{COMMIT}={commit_no}"
        writer = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in schema.fields])
        # Rows per partition are counted while writing when the partitions are known in
        # advance; otherwise they are read back from the new files' footers.
        known = [] if not self.partition else (list(touched) if touched else None)
        observation = Observation(f"commit-{commit_no}") if known is not None else None
        if observation is not None:
            metrics = [F.count(F.lit(1)).alias("rows")]
            metrics += [F.count_if(F.col(self.partition).eqNullSafe(F.lit(v))).alias(f"p{i}")
                        for i, v in enumerate(known)]
            if dead is not None:
                metrics.append(F.count_if(dead).alias("dead"))
                metrics += [F.count_if(F.col(self.partition).eqNullSafe(F.lit(v)) & dead).alias(f"d{i}")
                            for i, v in enumerate(known)]
            writer = writer.observe(observation, *metrics)
        if self.width:
            writer = writer.repartition(self.width)
        elif self.partition:
            writer = writer.hint("rebalance", self.partition)
        if self.partition:
            writer.write.partitionBy(self.partition).parquet(out)
        else:
            writer.write.parquet(out)
        got = None
        if observation is not None:
            try:
                got = observation.get
            except Exception:
                # An input Spark proves empty is optimized away with its metrics.
                got = None
        if got:
            if self.partition:
                written = [Pair(commit_no, v, got[f"p{i}"], got.get(f"d{i}", 0))
                           for i, v in enumerate(known) if got[f"p{i}"] > 0]
            else:
                written = [Pair(commit_no, None, got["rows"], got.get("dead", 0))] if got["rows"] > 0 else []
        else:
            written = self._count_written(schema, commit_no, dead)
        kept: list[Pair] = []
        if current is not None and touched is not None:
            replaced = set(touched)
            kept = [p for p in current.pairs if p.part not in replaced]
        pairs = sorted(kept + written, key=lambda p: (p.part is None, p.part or "", p.commit))
        version = Version(number, pairs, schema, run_at, tag, n_files=n_files)
        self._write_log(version)
        self._made.update(written)
        self._latest, self._loaded = version, True
        if self._tags is not None:
            self._tags.add(tag)
        return version

    def _merged_schema(self, old: StructType | None, new: StructType) -> StructType:
        if old is None:
            fields = list(new.fields)
        else:
            incoming = {f.name: f.dataType for f in new.fields}
            fields = []
            for f in old.fields:
                wider = merge_types(f.dataType, incoming[f.name]) if f.name in incoming else None
                fields.append(StructField(f.name, wider, True) if wider is not None else f)
            known = {f.name for f in old.fields}
            fields += [f for f in new.fields if f.name not in known]
        if self.partition:
            about = {"key": self.buckets[0], "buckets": self.buckets[1]} if self.buckets else None
            fields = [StructField(f.name, StringType(), metadata=about) if f.name == self.partition else f for f in fields]
        return StructType(fields)

    def _count_written(self, schema: StructType, commit_no: int, dead: Column | None = None) -> list[Pair]:
        """Rows per partition of a finished commit, from Parquet footers (no column data but that of ``dead``)."""
        out = f"{self.data_path}/{COMMIT}={commit_no}"
        file_schema = StructType([f for f in self._file_schema(schema).fields if f.name != COMMIT])
        df = self.spark.read.schema(file_schema).parquet(out)
        part = F.col(self.partition) if self.partition else F.lit(None).cast("string")
        rows = df.groupBy(part).agg(F.count(F.lit(1)), F.lit(0) if dead is None else F.count_if(dead)).collect()
        return [Pair(commit_no, *r) for r in rows]

    def _write_log(self, version: Version) -> None:
        (self.spark.createDataFrame(self.log_rows(version), LOG_SCHEMA).drop("version").coalesce(1)
         # A stopped attempt may have left the folder without a committed file.
         .write.mode("append").parquet(f"{self.log_path}/version={version.number}"))

    # ---- retention -------------------------------------------------------------------

    def expire(self, keep: int = 10) -> int:
        """Keep the ``keep`` newest versions readable; return the oldest kept number.

        Expired versions stop being readable; :meth:`free` deletes what only they use.
        """
        current = self.version()
        if current is None:
            return 0
        oldest = max(0, current.number - keep + 1)
        if oldest > self.oldest_readable():
            (self.spark.createDataFrame([(oldest,)], "min_version int")
             .write.mode("append").parquet(f"{self.location}/_retention"))
            self._oldest = oldest
        return oldest

    def kept_versions(self) -> list[Version]:
        """Every readable version, oldest first (a short list)."""
        current = self.version()
        return [] if current is None else [self.version(n) for n in range(self.oldest_readable(), current.number)
                                           ] + [current]

    def copy_path(self, pair: Pair) -> str:
        """The folder that holds one commit's rows of one partition."""
        path = f"{self.data_path}/{COMMIT}={pair.commit}"
        if not self.partition:
            return path
        names = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        return f"{path}/{names.getPartitionPathString(self.partition, pair.part)}"

    def free(self) -> int:
        """Delete the partition copies that no readable version uses; return their number.

        Only folders that this object wrote are deleted: what an earlier process left stays.
        """
        used = {(p.commit, p.part) for v in self.kept_versions() for p in v.pairs}
        gone = [p for p in self._made if (p.commit, p.part) not in used]
        for pair in gone:
            path, files = self._folder(self.copy_path(pair))
            files.delete(path, True)
        self._made.difference_update(gone)
        return len(gone)

    def copies(self) -> DataFrame:
        """The partition copies that readable versions use: the version that wrote each, its
        rows and how many versions read it."""
        uses = Counter(p for v in self.kept_versions() for p in v.pairs)
        written = {r[0]: r[1] for r in self.history().where("commit IS NOT NULL").groupBy("commit")
                   .agg(F.min("version")).collect()}
        return self.spark.createDataFrame(
            [(p.part, written[p.commit], p.n_rows, n) for p, n in uses.items()],
            "partition_value string, written_version int, n_rows bigint, n_kept int")

    def retained(self, keep: int = 10) -> DataFrame:
        """Every version with its run time, live rows and whether it is still readable."""
        oldest = self.oldest_readable()
        return self.versions().select(
            "version", "run_at", "live_rows", (F.col("version") >= F.lit(oldest)).alias("kept"))

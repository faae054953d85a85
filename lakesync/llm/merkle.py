"""A Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows are the leaves of one tree per group (such as a source); the roots of these trees are the
leaves of a top tree. Sixteen consecutive nodes make a run, whose digest is a node of the next
level. All digests are SHA-256 in lower-case hex.

Proofs are made by pointer jumping. Every run knows its ancestor and the path to it: the runs it
passes and its place in each. A join of the runs with themselves appends the ancestor's path, which
doubles the distance, until every run reaches the root. Leaves of a run share its path, so that
the joins move a small part of the proofs' size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table

FANOUT = 16
TOP = -1


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: '-' for each NULL, else the value's length in bytes, ':' and the value."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def _digest(nodes: Column) -> Column:
    return F.sha2(F.concat_ws("", nodes).cast("binary"), 256)


def _stored(frame: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """The rows with ``number``, their place in their group from 0, and ``size``, the group's rows.

    Rows are dealt by ranges of group and order, so a large group spreads over many tasks; a
    second look at the stored ranges' sizes makes the numbers. Rows that tie get any order.
    """
    task = F.shiftright("_at", 33)
    sorted_rows = rows.repartitionByRange(F.col(group), *map(F.col, order)).sortWithinPartitions(group, *order)
    stored = _stored(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (stored.groupBy(group, task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .select(F.col(group).alias("_group"), "_task", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                      F.sum("_n").over(Window.partitionBy(group)).alias("size")))
    return (stored.join(ranges, (task == F.col("_task")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("number", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_task", "_first", "_before", "_group"))


def _above(level: Column, trees: int) -> list[Column]:
    """Ancestor and place in it of a node with tree, number and size (the nodes of its level).

    A tree's last node goes on in the top tree; the top tree's last node is the root.
    """
    def run(tree: Column, height: Column, number: Column) -> Column:
        return F.concat_ws("/", tree, height, F.floor(number / FANOUT))

    inside, last = F.col("size") > 1, (F.col("tree") != TOP) & F.lit(trees > 1)
    return [F.when(inside, run(F.col("tree"), level + 1, F.col("number")))
            .when(last, run(F.lit(TOP), F.lit(1), F.col("tree"))).alias("above"),
            F.when(inside, F.col("number") % FANOUT).when(last, F.col("tree") % FANOUT).cast("int").alias("place")]


def _runs(nodes: DataFrame, trees: int) -> list[DataFrame]:
    """Every run of the trees over ``nodes`` (tree, number, size, digest), one table per level."""
    levels: list[DataFrame] = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        level = len(levels) + 1
        members = F.sort_array(F.collect_list(F.struct("number", "digest")))["digest"]
        nodes = _stored(nodes.where("size > 1").groupBy("tree", F.floor(F.col("number") / FANOUT).alias("number"), "size")
                        .agg(members.alias("nodes"))
                        .select(F.concat_ws("/", "tree", F.lit(level), "number").alias("run"), "tree", "number",
                                F.ceil(F.col("size") / FANOUT).alias("size"), "nodes", _digest(F.col("nodes")).alias("digest"))
                        .select("*", *_above(F.lit(level), trees)), "merkle-level")
        levels.append(nodes)
        largest = -(-largest // FANOUT)
    return levels


def _paths(runs: DataFrame) -> DataFrame:
    """``run`` and its ``path`` to the root: the nodes of each run on it and the place of the next.

    Each round joins the runs with their ancestors' paths, so distances double. Upper runs have
    many descendants, but are few: adaptive execution broadcasts them after measuring them.
    """
    step = F.struct("nodes", F.col("place").alias("next"), (F.col("tree") == TOP).alias("top"))
    found = _stored(runs.select("run", "above", F.array(step).alias("path")), "merkle-paths")
    while found.where("above IS NOT NULL").limit(1).count():
        further = found.select(F.col("run").alias("above"), F.col("above").alias("_above"), F.col("path").alias("_path"))
        found = _stored(found.join(further, "above", "left")
                        .select("run", F.col("_above").alias("above"),
                                F.concat("path", F.coalesce("_path", F.slice("path", 1, 0))).alias("path")), "merkle-paths")
    return found.select("run", "path")


def with_proofs(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Every row of ``leaves`` with ``subroot`` (of its group), ``root`` and ``proof``.

    ``leaves`` has a digest in column ``leaf``; its other columns are kept, but those named like a
    result are replaced. Leaves of a group lie in the order of ``order`` (NULL first), then of
    their digests, so repeated rows are leaves of their own and any order of input gives the
    same root. Groups are ordered by their UTF-8 bytes, NULL first. An empty table stays empty.

    ``proof`` has one step per level: ``before`` and ``after``, the digests of the other nodes of
    the run, in order. See ``folded`` for its use.
    """
    kept = [c for c in leaves.columns if c not in {"subroot", "root", "proof"}]
    inner = {name: f"_c{i}" for i, name in enumerate(kept)}
    rows = numbered(leaves.select(*(F.col(f"`{c}`").alias(inner[c]) for c in kept)), inner[group], inner[order], inner["leaf"])
    rows = _stored(rows, "merkle-leaves")
    groups = numbered(rows.select(F.col(inner[group]).alias("member")).distinct().withColumn("all", F.lit(0)), "all", "member")
    groups = _stored(groups.select("member", F.col("number").alias("tree")), "merkle-groups")
    trees = groups.count()
    rows = _stored(rows.join(groups, F.col(inner[group]).eqNullSafe(F.col("member")))
                   .select(*inner.values(), "size", "number", "tree", *_above(F.lit(0), trees)), "merkle-leaves")
    nodes = rows.select("tree", "number", "size", F.col(inner["leaf"]).alias("digest"))
    levels = _runs(nodes, trees)
    last = nodes.where("size = 1")
    for level in levels:
        last = last.union(level.where("size = 1").select("tree", "number", "size", "digest"))
    tops = _stored(last.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("number"),
                               F.lit(trees).cast("long").alias("size"), "digest"), "merkle-subroots")
    levels += _runs(tops, trees)
    names = [F.col(inner[c]).alias(c) for c in kept]
    if not levels:  # no row, or a single one
        return rows.select(*names, F.col(inner["leaf"]).alias("subroot"), F.col(inner["leaf"]).alias("root"),
                           F.expr("array_repeat(struct(array('') AS before, array('') AS after), 0)").alias("proof"))
    runs = levels[0]
    for level in levels[1:]:
        runs = runs.union(level)
    paths = _paths(runs)
    # Places in the runs of a path: the leaf's own, then those of the runs below.
    own = F.transform("path", lambda step, i: F.struct(
        step["nodes"].alias("nodes"), step["top"].alias("top"),
        F.when(i == 0, F.col("place")).otherwise(F.get("path", i - 1)["next"]).alias("place")))
    root = _digest(F.element_at("path", -1)["nodes"])
    first_top = F.get(F.filter("steps", lambda step: step["top"]), F.lit(0))
    siblings = F.transform("steps", lambda step: F.struct(
        F.slice(step["nodes"], 1, step["place"]).alias("before"),
        F.slice(step["nodes"], step["place"] + 2, FANOUT).alias("after")))
    return (rows.join(paths, F.col("above") == F.col("run")).withColumn("steps", own)
            .select(*names, F.coalesce(F.get(first_top["nodes"], first_top["place"]), root).alias("subroot"),
                    root.alias("root"), siblings.alias("proof")))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof give; a changed row gives another root."""
    return F.aggregate(proof, leaf, lambda digest, step: _digest(F.concat(step["before"], F.array(digest), step["after"])))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, tried on a copy in which every fifth text was put in lower case."""
    documents = read_table(spark, folder, "documents", "doc_id", "source", "lang", "n_chars", "text")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest(*fields, F.col("text"))
    proven = with_proofs(documents.select("doc_id", "source", leaf.alias("leaf"),
                                          F.when(changed, row_digest(*fields, lower)).alias("copied")))
    siblings = F.flatten(F.transform("proof", lambda step: F.concat(step["before"], step["after"])))
    return (proven.select("doc_id", "leaf", "subroot", "root", _digest(siblings).alias("proof_sha256"),
                          folded(F.coalesce("copied", "leaf"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))

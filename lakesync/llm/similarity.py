"""Near-duplicate documents: an exact Jaccard join on word shingles.

The join works on different sets of shingles, so copies of a text count once.

1. Every set gets a 64-bit key; ``members`` holds each document's key and set size.
2. A table of fixed size estimates how many sets hold a shingle. Each set is ordered rarest
   first, and its prefix is kept: similar sets share a shingle of their prefixes.
3. Sets that share a prefix shingle are first compared with the one that holds it earliest,
   the likely original. That joins a group of near copies without looking at all its pairs.
4. Pairs that share a prefix shingle and are still in different components are compared too,
   so no link that would join components is missed. The length and positional filters depend on
   set size and place alone, so they are first settled between the sizes and places of a shingle.
   Pages that share boilerplate, but too little of it, then never meet.

Pairs must pass length and positional filters on their way, then a suffix filter on the sizes
of fixed parts of both sets; what is left is compared once on the whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.components import connected_components
from lakesync.llm.key_bitmap import key_bitmap, may_hold
from lakesync.llm.word_hashes import hashed_words, windows
from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH_BITS = 18
PARTS = 32
# A shingle of more sets than this is dealt to several tasks.
SETS_PER_TASK = 50_000


def shingle_sets(texts: list[str]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Number, UTF-8 bytes and sorted shingle hashes of each text."""
    for number, data, words, _, _ in hashed_words(texts):
        yield number, data, np.unique(windows(words, SHINGLE_WORDS))


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit digest of a set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def members(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, ``n_shingles`` and ``parts``, the sizes of fixed parts of the set.

    An empty set has no key.
    """
    @F.pandas_udf("key long, n_shingles long, parts binary")
    def summarize(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for _, _, shingles in shingle_sets(texts.tolist()):
            parts = np.bincount((shingles >> np.uint64(59)).astype(int), minlength=PARTS).astype("<u4")
            rows.append((set_key(shingles), len(shingles), parts.tobytes()))
        return pd.DataFrame(rows, columns=["key", "n_shingles", "parts"])

    found = documents.select(F.col("doc_id").cast("long"), summarize("text").alias("set"))
    return found.select("doc_id", F.when(F.col("set.n_shingles") > 0, F.col("set.key")).alias("key"),
                        "set.n_shingles", "set.parts")


def shingle_frequencies(documents: DataFrame) -> np.ndarray:
    """Estimated number of texts per shingle, by the shingle's first ``SKETCH_BITS`` bits."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SKETCH_BITS, "int64")
        for batch in batches:
            for _, _, shingles in shingle_sets(batch["text"].tolist()):
                # A set rarely has two shingles in a cell; it then counts once.
                total[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(int)] += 1
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells.astype("int32"), "n": total[cells]})

    cells = (documents.select("text").mapInPandas(count, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(1 << SKETCH_BITS, "int64")
    out[cells["cell"]] = cells["n"]
    return out


def prefixes(documents: DataFrame, frequencies: np.ndarray, percent: int, per_task: int) -> DataFrame:
    """The rarest shingles of each set: ``shingle``, ``deal``, ``key``, ``size``, ``place``.

    ``deal`` splits the sets of a very frequent shingle; it is -1 for all others.
    """
    # What a cell holds beyond the usual belongs to few frequent shingles.
    usual = np.median(frequencies)
    deals = np.maximum(1, np.ceil((frequencies - usual) / per_task)).astype("int64")
    shared = documents.sparkSession.sparkContext.broadcast((np.minimum(frequencies, (1 << 24) - 1).astype("uint64"), deals))

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rank, deals = shared.value
        seen: set[int] = set()
        for batch in batches:
            found = []
            for _, _, shingles in shingle_sets(batch["text"].tolist()):
                n = len(shingles)
                if not n or (key := set_key(shingles)) in seen:
                    continue
                seen.add(key)
                cells = (shingles >> np.uint64(64 - SKETCH_BITS)).astype(int)
                # Every text orders shingles alike: by cell, then by hash.
                order = np.argsort(rank[cells] << np.uint64(40) | shingles & np.uint64((1 << 40) - 1), kind="stable")
                order = order[:n - -(-percent * n // 100) + 1]
                found.append((shingles[order].view("int64"),
                              np.where(deals[cells[order]] > 1, key % deals[cells[order]], -1).astype("int32"),
                              np.full(len(order), key), np.full(len(order), n, "int32"),
                              np.arange(len(order), dtype="int32")))
            if found:
                yield pd.DataFrame(dict(zip(("shingle", "deal", "key", "size", "place"), map(np.concatenate, zip(*found)))))

    return documents.select("text").mapInPandas(emit, "shingle long, deal int, key long, size int, place int")


def may_reach(percent: int, a: str, b: str) -> str:
    """SQL for the length and positional filters of two prefix rows that share a shingle."""
    # Smallest overlap that reaches the threshold.
    least = f"ceil({percent} * ({a}.size + {b}.size) / {100 + percent})"
    return (f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size)"
            f" AND {a}.size - {a}.place >= {least} AND {b}.size - {b}.place >= {least}")


def open_classes(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes whose sets may reach the threshold and lie in different components.

    A class is the sets of one size that hold a shingle at one place of their prefix. Only sets
    that consist largely of a shingle's frequent surroundings have it in their prefix, so a
    shingle's number of classes depends on the length of that passage, not on how many share it.
    """
    classes = rows.groupBy("shingle", "size", "place").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    left, right = classes.alias("l"), classes.alias("r")
    return (left.join(right, F.expr("l.shingle = r.shingle AND (l.size, l.place) <= (r.size, r.place) AND "
                                    "least(l.low, r.low) < greatest(l.high, r.high) AND " + may_reach(percent, "l", "r")))
            .selectExpr("l.shingle", "l.size", "l.place", "r.size AS other_size", "r.place AS other_place"))


def pairs_across(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a prefix shingle and pass both filters.

    ``rows`` hold ``shingle``, ``key``, ``size``, ``place`` and ``root``, the set's component.
    """
    others = rows.selectExpr("shingle", "size AS other_size", "place AS other_place", "key AS b", "root AS other_root")
    return (rows.join(open_classes(rows, percent), ["shingle", "size", "place"])
            .join(others, ["shingle", "other_size", "other_place"])
            .where("root <> other_root AND (size <> other_size OR place <> other_place OR key < b)")
            .selectExpr("key AS a", "b"))


def parts_may_reach(percent: int):
    """The suffix filter: the overlap is at most the sum of the smaller size of each part."""
    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left, right = (np.frombuffer(b"".join(x), "<u4").reshape(-1, PARTS).astype("int64") for x in (a, b))
        most = np.minimum(left, right).sum(axis=1)
        return pd.Series(100 * most >= percent * (left.sum(axis=1) + right.sum(axis=1) - most))

    return check


def reaches(percent: int):
    """Whether two compressed texts have a Jaccard similarity of ``percent`` or more."""
    @F.pandas_udf("boolean")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        out, step = [], 256
        for start in range(0, len(a), step):
            pairs = list(zip(a.iloc[start:start + step], b.iloc[start:start + step]))
            packed = list({text for pair in pairs for text in pair})
            sets = {packed[i]: shingles for i, _, shingles in
                    shingle_sets([zlib.decompress(text).decode() for text in packed])}
            for x, y in pairs:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                out.append(100 * both >= percent * (len(sets[x]) + len(sets[y]) - both))
        return pd.Series(out, dtype=bool)

    return compare


def compare_texts(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with ``similar``, decided on the whole texts of both sets."""
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    wanted = documents.sparkSession.sparkContext.broadcast(key_bitmap(keys))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for _, data, shingles in shingle_sets(batch["text"].tolist()):
                if not len(shingles) or (key := set_key(shingles)) in seen:
                    continue
                if may_hold(wanted.value, np.array([key]).astype("uint64"))[0]:
                    seen.add(key)
                    rows.append((key, zlib.compress(data, 1)))
            yield pd.DataFrame(rows, columns=["key", "text"])

    path = new_work_dir(documents.sparkSession, "compared-texts")
    (documents.select("text").mapInPandas(fetch, "key long, text binary").dropDuplicates(["key"])
     .write.parquet(path))
    texts = documents.sparkSession.read.parquet(path)
    return (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", reaches(percent)("text_a", "text_b").alias("similar")))


def near_duplicates(documents: DataFrame, percent: int = PERCENT, per_task: int = SETS_PER_TASK) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of five-word shingles (A-Z in lower case; all words as
    one shingle where there are fewer) have at least ``percent`` of their union in common.
    The component is the smallest doc_id that links reach. A text that is NULL or has no words
    is linked with nothing. Rows that share a doc_id are linked through their own texts, and a
    NULL doc_id never names a component that has another. Repeated rows repeat; other columns
    are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "near-duplicates")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sets = kept(members(documents), "members")
    summary = sets.where("key IS NOT NULL").groupBy("key").agg(F.min("parts").alias("parts"))
    frequencies = shingle_frequencies(documents)

    dealt = Window.partitionBy("shingle", "deal")
    origin = F.min(F.struct("place", "key", "size")).over(dealt)
    # Shingles that only one set holds go; a dealt shingle is known to have many.
    shared = kept(prefixes(documents, frequencies, percent, per_task)
                  .withColumn("origin", origin)
                  .withColumn("last_key", F.max("key").over(dealt)).withColumn("first_key", F.min("key").over(dealt))
                  .where("first_key <> last_key OR deal >= 0").drop("first_key", "last_key"), "shared")

    def screened(pairs: DataFrame) -> DataFrame:
        """Different pairs (a < b) that pass the suffix filter."""
        different = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return (different.join(summary.withColumnsRenamed({"key": "a", "parts": "parts_a"}), "a")
                .join(summary.withColumnsRenamed({"key": "b", "parts": "parts_b"}), "b")
                .where(parts_may_reach(percent)("parts_a", "parts_b")).select("a", "b"))

    rows = shared.alias("x")
    with_origin = rows.where(f"x.key <> x.origin.key AND {may_reach(percent, 'x', 'x.origin')}").selectExpr(
        "x.key AS a", "x.origin.key AS b")
    # The origins of a shingle's deals are compared with the earliest of them all.
    origins = shared.where("deal >= 0").select("shingle", "origin").distinct()
    overall = origins.withColumn("top", F.min("origin").over(Window.partitionBy("shingle"))).alias("y")
    between = overall.where(f"y.origin.key <> y.top.key AND {may_reach(percent, 'y.origin', 'y.top')}").selectExpr(
        "y.origin.key AS a", "y.top.key AS b")
    candidates = kept(screened(with_origin.union(between)), "candidates")
    compared = kept(compare_texts(candidates, documents, percent), "compared")
    roots = kept(connected_components(compared.where("similar")), "roots")

    placed = (shared.select("shingle", "key", "size", "place").join(roots.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("root", F.coalesce("root", "key")))
    apart = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    open_rows = kept(placed.join(apart.select("shingle"), "shingle", "left_semi"), "open")
    remaining = kept(screened(pairs_across(open_rows, percent)).join(compared.select("a", "b"), ["a", "b"], "left_anti"), "remaining")
    late = kept(compare_texts(remaining, documents, percent), "compared-late")
    # Stars of the first components and the late links span everything.
    spanning = roots.selectExpr("node AS a", "root AS b").union(late.where("similar").select("a", "b"))
    final = kept(connected_components(spanning), "components")

    labelled = (sets.drop("parts").join(final.withColumnRenamed("node", "key"), "key", "left")
                .withColumn("root", F.coalesce("root", "key")))
    smallest = labelled.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (labelled.join(smallest, "root", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the smallest document that near-duplicate links reach."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))

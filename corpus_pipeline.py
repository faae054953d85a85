"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last returns token pieces with their place in a sequence. Every result is written
to the session's shared folder, so a stage can be looked at, or repeated, by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.decontamination import find_leaks
from lakesync.llm.key_bitmap import without_keys
from lakesync.llm.language import UNDETERMINED, fit, held_out, predict_language
from lakesync.llm.packing import packed_pieces
from lakesync.llm.personal_data import redact
from lakesync.llm.similarity import near_duplicates
from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table


def _stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """The frame written and read back, so that joins know its size."""
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def _unused(frame: DataFrame, name: str) -> str:
    """The name with as many underscores before it as make it new among the frame's columns."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without text or letters go. A missing ``lang`` is filled in.

    Repeated rows stay, other columns too, and an empty table stays empty.
    """
    found = _unused(docs, "found")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    known = docs.withColumn(found, predict_language(F.col("text"), model)["lang_pred"]).where(F.col(found) != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id, if any has one.

    Rows get a key of their own, so different texts that share a doc_id, or have none, all stay.
    """
    row = _unused(docs, "row")
    stored = _stored(spark, docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    rows = stored.select(F.col(row).alias("_row"), "doc_id", "text")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = _stored(spark, found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
                     .join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = (groups.groupBy("_group").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
            .select("_group", F.col("first._row").alias("_kept")))
    copy = _unused(stored, "copy")
    copies = _stored(spark, groups.join(kept, "_group").where("_row <> _kept").select(F.col("_row").alias(copy)), "copies")
    return without_keys(stored, F.col(row), copies).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark; each text is judged by itself."""
    digest = F.sha2("text", 256)
    leaks = find_leaks(docs.select(digest.alias("doc_id"), "text"),
                       read_table(spark, sf_dir, "benchmark", "item_id", "text"))
    name = _unused(docs, "leaked")
    leaked = _stored(spark, leaks.select(F.col("doc_id").alias(name)).distinct(), "leaked")
    return without_keys(docs, digest, leaked)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into training sequences.

    A NULL or empty text gives one piece, repeated rows give repeated pieces, and an empty table none.
    """
    return packed_pieces(docs.select("doc_id", "text"))


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _stored(spark, stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs

"""Readers of the raw layer on storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.operators.envelope import ROUTING_COLUMNS

# Only the two routing columns are read when scanning the whole lake, so files of any
# shape can be read together and nothing but those columns leaves the Parquet reader.
ENVELOPE_SCHEMA = "schema_name string, table_name string"


def read_changes(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Every Parquet file under ``path`` at any depth.

    With ``schema`` (the table's merged schema) files lacking a column or struct field
    read NULL for it; without one, Spark merges the file schemas itself.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


@contextmanager
def many_paths(spark: SparkSession) -> Iterator[None]:
    """Long lists of paths are looked up by a few tasks for each core; Spark starts up to 10,000."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def misfits(declared: DataFrame, schema: StructType) -> DataFrame:
    """Columns that keep a file out of a table: ``declared`` rows (``column_name``, ``data_type`` and
    others) whose type is neither the table's nor an int where the table has a bigint."""
    known = [F.lit(part) for f in schema.fields for part in (f.name, f.dataType.simpleString())]
    expected = F.try_element_at(F.create_map(*known), F.col("column_name"))
    return declared.where(~(expected.eqNullSafe(F.col("data_type")) | (
        (F.col("data_type") == "int") & expected.eqNullSafe(F.lit("bigint")))))


def read_as_declared(spark: SparkSession, root: str, files: DataFrame, schema: StructType) -> DataFrame:
    """Rows of files whose schemas differ, in the table's ``schema``, with their file's ``path``.

    ``files`` has a ``path`` under ``root`` and ``columns``, the declared (name, type) pairs in
    order. Files that declare the same columns are read together; a column that a file lacks is NULL.
    """
    out = spark.createDataFrame([], schema).withColumn("path", F.lit(""))
    for row in files.groupBy("columns").agg(F.collect_list("path").alias("paths")).collect():
        names = [name for name, _ in row["columns"]]
        with many_paths(spark):
            found = spark.read.schema(", ".join(f"`{name}` {kind}" for name, kind in row["columns"])).parquet(
                *[f"{root}/{path}" for path in row["paths"]])
        out = out.union(found.select(
            *[(F.col(f"`{f.name}`") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields],
            relative_path("_metadata.file_path", root)))
    return out


def scan_envelope(spark: SparkSession, root: str) -> DataFrame:
    """The routing columns of every Parquet file under ``root`` plus the file path."""
    rows = (spark.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(root))
    return rows.select(*ROUTING_COLUMNS, F.col("_metadata.file_path").alias("file_path"))


def envelope_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and files per routed (schema_name, table_name); files without the envelope
    columns form the NULL pair."""
    return (scan_envelope(spark, root).groupBy(*ROUTING_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_path").alias("n_files")))


def file_row_counts(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Rows per file (relative ``path``), from the Parquet footers: no column data is read."""
    with many_paths(spark):
        rows = spark.read.schema("__none string").parquet(*[f"{root}/{p}" for p in paths])
    counts = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(relative_path("file", root).alias("path"), "n_rows")


def relative_path(column: str, root: str):
    """A file URI from ``_metadata.file_path`` made relative to ``root``."""
    import re
    base = root.rstrip("/") + "/"
    if base.startswith("file:"):
        base = base[len("file:"):]
    no_scheme = F.regexp_replace(F.col(column), "^file:(//)?", "")
    return F.regexp_replace(no_scheme, "^" + re.escape(base), "")

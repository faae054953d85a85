"""Schema jobs: additive evolution, conflicts, sampled discovery and the crawler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakesync.plans.catalog import ensure_databases, register_external
from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table
from lakesync.sources.json_lines import json_object
from lakesync.sources.schemas import (
    MergedTable,
    conflicting_files,
    footer_columns,
    merge_file_schemas,
    merged_columns,
    plain_type,
    sample_files,
    variant_type,
)

# Raw folders nest files by date (<table>/<yyyy>/<mm>/<dd>/...), so raw tables list
# their files recursively; JSON files that share a folder are never read as Parquet.
RAW_TABLE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, folder, "raw_files").where(F.col("format") == "parquet")
    return read_table(spark, folder, "file_columns"), files


def evolve_schema(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Each Parquet raw table's schema merged additively from its files in arrival order.

    Files whose declared types conflict are written to a report table (``report``, or a
    fresh folder under the shared root) so they can be rejected.
    """
    cols, files = _inputs(spark, folder)
    tables = merge_file_schemas(cols, files)
    conflicting_files(spark, cols, files, tables).write.parquet(
        report or new_work_dir(spark, "schema-conflicts"))
    return merged_columns(spark, tables)


def schema_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files whose declared column type cannot merge into their table's schema."""
    cols, files = _inputs(spark, folder)
    return conflicting_files(spark, cols, files, merge_file_schemas(cols, files))


def discover_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's schema inferred from at most 249 sampled files per folder."""
    cols, files = _inputs(spark, folder)
    sample = sample_files(files)
    sampled = sample.groupBy("dataset", "table_name").agg(F.count(F.lit(1)).alias("n_sampled"))
    merged = merged_columns(spark, merge_file_schemas(cols, sample))
    return merged.join(sampled, ["dataset", "table_name"]).select(
        "dataset", "table_name", "column_name", "data_type", "n_sampled")


def register_raw_tables(spark: SparkSession, tables: dict[tuple[str, str], MergedTable],
                        raw_root: str) -> DataFrame:
    """Register merged schemas as ``<dataset>_raw.<table_name>`` at ``<raw_root>/<dataset>/<table_name>``.

    An existing entry only gains columns. Returns the columns as the catalog now holds them.
    """
    ensure_databases(spark, [f"{d}_raw" for d, _ in tables])
    rows = []
    for (dataset, table), merged in sorted(tables.items()):
        database = f"{dataset}_raw"
        register_external(spark, database, table, f"{raw_root}/{dataset}/{table}", merged.schema(),
                          options=RAW_TABLE_OPTIONS)
        for c in spark.catalog.listColumns(f"{database}.{table}"):
            rows.append((database, table, c.name, c.dataType))
    return spark.createDataFrame(rows, "database string, table_name string, column_name string, data_type string")


def crawl(spark: SparkSession, files: DataFrame, raw_root: str) -> DataFrame:
    """Register each Parquet folder with the schema that the footers of sampled files declare."""
    sample = sample_files(files)
    return register_raw_tables(spark, merge_file_schemas(footer_columns(sample, raw_root), sample), raw_root)


def crawl_json(spark: SparkSession, path: str, database: str, table: str) -> DataFrame:
    """Infer the schema of a folder of JSON lines from all its content and register it.

    Lines that are not one complete JSON object are ignored. Each field's types are merged over
    all lines: whole and other numbers to double, structs by field, any other mix to text.
    """
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
            .option("lineSep", "\n").text(path))
    # A line without an object has no fields. A filter would parse every line once more.
    objects = text.select(json_object(F.col("value")).alias("object"))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("object").outer()))
    found = fields.groupBy("key").agg(F.count(F.lit(1)).alias("n_lines"),
                                      F.schema_of_variant_agg("value").alias("type")).orderBy("key").collect()
    columns = [(r["key"], plain_type(variant_type(r["type"])), r["n_lines"]) for r in found]
    register_external(spark, database, table, path, StructType([StructField(n, t) for n, t, _ in columns]),
                      options={"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}, file_format="json")
    return spark.createDataFrame([(n, t.simpleString(), k) for n, t, k in columns],
                                 "column_name string, data_type string, n_lines bigint")

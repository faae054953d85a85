"""Additive schema evolution of raw tables from the schema each file declares.

Files are merged in arrival order: the first file gives the columns in its order, later
files append unseen columns (and unseen struct fields at the end of their struct), int
widens to bigint, and no column is ever removed. Any other type difference is a
conflict: the table keeps its type and the file is reported.

The per-file column rows (one per file and column, growing with the data) are reduced
in Spark to the distinct (table, column, type) variants with their first appearance.
That list is bounded by how many different schemas exist, not by how many files, and
the merge folds over it on the driver: a variant's verdict is the same for every file
that declares it, because merged types only ever widen. Conflicting files are then
found by joining the conflicting variants back onto the per-file rows in Spark.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Files sampled per table folder when inferring a schema, as the crawler's sample size sets.
SAMPLE_FILES = 249

_INTEGERS = (IntegerType, LongType)


@lru_cache(maxsize=4096)
def parse_type(ddl: str) -> DataType:
    return DataType.fromDDL(ddl)


def merge_types(table: DataType, file: DataType) -> DataType | None:
    """The merged type, or None when the file's type conflicts with the table's."""
    if table == file:
        return table
    if isinstance(table, _INTEGERS) and isinstance(file, _INTEGERS):
        return LongType()
    if isinstance(table, StructType) and isinstance(file, StructType):
        fields = list(table.fields)
        index = {f.name: i for i, f in enumerate(fields)}
        for f in file.fields:
            if f.name in index:
                merged = merge_types(fields[index[f.name]].dataType, f.dataType)
                if merged is None:
                    return None
                fields[index[f.name]] = StructField(f.name, merged, True)
            else:
                index[f.name] = len(fields)
                fields.append(StructField(f.name, f.dataType, True))
        return StructType(fields)
    if isinstance(table, ArrayType) and isinstance(file, ArrayType):
        merged = merge_types(table.elementType, file.elementType)
        return None if merged is None else ArrayType(merged, True)
    if isinstance(table, MapType) and isinstance(file, MapType):
        k = merge_types(table.keyType, file.keyType)
        v = merge_types(table.valueType, file.valueType)
        return None if k is None or v is None else MapType(k, v, True)
    return None


@dataclass
class MergedTable:
    """Result of merging one table's file schemas."""

    dataset: str
    table_name: str
    columns: dict = field(default_factory=dict)      # name -> DataType, in merged order
    timeline: list = field(default_factory=list)     # (column, arrived_at, file_id, type after)
    conflicts: list = field(default_factory=list)    # (column, data_type) variants rejected

    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns.items()])


def file_variants(file_columns: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (dataset, table, column, type) with the first file declaring it.

    ``files`` has file_id, dataset, table_name and arrived_at. The aggregate is partial
    on the map side, so the per-file rows never gather in one task.
    """
    rows = file_columns.join(files.select("file_id", "dataset", "table_name", "arrived_at"), "file_id")
    first = F.min(F.struct("arrived_at", "file_id", "ordinal"))
    return (rows.groupBy("dataset", "table_name", "column_name", "data_type")
            .agg(first.alias("first")))


def merge_variants(variants: list) -> dict[tuple[str, str], MergedTable]:
    """Fold collected variant rows into merged tables (see module docstring)."""
    tables: dict[tuple[str, str], MergedTable] = {}
    ordered = sorted(variants, key=lambda r: (r["dataset"], r["table_name"], r["first"]["arrived_at"],
                                              r["first"]["file_id"], r["first"]["ordinal"]))
    for r in ordered:
        key = (r["dataset"], r["table_name"])
        t = tables.setdefault(key, MergedTable(*key))
        name, ddl = r["column_name"], r["data_type"]
        dtype = parse_type(ddl)
        if name not in t.columns:
            t.columns[name] = dtype
            t.timeline.append((name, r["first"]["arrived_at"], r["first"]["file_id"], dtype.simpleString()))
            continue
        merged = merge_types(t.columns[name], dtype)
        if merged is None:
            t.conflicts.append((name, ddl))
        elif merged != t.columns[name]:
            t.columns[name] = merged
            t.timeline.append((name, r["first"]["arrived_at"], r["first"]["file_id"], merged.simpleString()))
    return tables


def merge_file_schemas(file_columns: DataFrame, files: DataFrame) -> dict[tuple[str, str], MergedTable]:
    """Merged schema of every table whose files appear in both inputs."""
    return merge_variants(file_variants(file_columns, files).collect())


def merged_columns(spark: SparkSession, tables: dict[tuple[str, str], MergedTable]) -> DataFrame:
    """One row per merged column: dataset, table_name, column_name, data_type, ordinal."""
    rows = [(t.dataset, t.table_name, name, dtype.simpleString(), i + 1)
            for t in tables.values() for i, (name, dtype) in enumerate(t.columns.items())]
    return spark.createDataFrame(rows, "dataset string, table_name string, column_name string, "
                                       "data_type string, ordinal int")


def conflicting_files(spark: SparkSession, file_columns: DataFrame, files: DataFrame,
                      tables: dict[tuple[str, str], MergedTable]) -> DataFrame:
    """Files whose declared type conflicts, with the table's type when each arrived."""
    bad = [(t.dataset, t.table_name, c, ddl) for t in tables.values() for c, ddl in t.conflicts]
    steps = [(t.dataset, t.table_name, c, at, fid, ddl)
             for t in tables.values() for c, at, fid, ddl in t.timeline]
    bad_df = spark.createDataFrame(bad, "dataset string, table_name string, column_name string, data_type string")
    steps_df = spark.createDataFrame(
        steps, "dataset string, table_name string, column_name string, step_at timestamp, "
               "step_file bigint, table_type string")
    hits = (file_columns.join(files.select("file_id", "path", "dataset", "table_name", "arrived_at"), "file_id")
            .join(bad_df, ["dataset", "table_name", "column_name", "data_type"], "left_semi"))
    earlier = (F.struct(F.col("step_at"), F.col("step_file")) < F.struct(F.col("arrived_at"), F.col("file_id")))
    joined = hits.join(steps_df, ["dataset", "table_name", "column_name"]).where(earlier)
    return (joined.groupBy("file_id", "path", "column_name", "data_type")
            .agg(F.max(F.struct("step_at", "step_file", "table_type"))["table_type"].alias("table_type"))
            .select("file_id", "path", "column_name", F.col("data_type").alias("file_type"), "table_type"))


def sample_files(files: DataFrame, n: int = SAMPLE_FILES) -> DataFrame:
    """Up to ``n`` files per (dataset, table_name), spread over time by a hash of the id.

    ``row_number() <= n`` plans as a per-task limit before the shuffle, so a folder with
    millions of files sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("dataset", "table_name").orderBy(F.xxhash64("file_id"), "file_id")
    return files.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= n).drop("__n")


def footer_columns(files: DataFrame, root: str) -> DataFrame:
    """The columns that each Parquet file's footer declares: file_id, column_name, data_type, ordinal."""
    def read(batches):
        import pandas as pd
        from pyarrow import fs, parquet
        from pyspark.sql.pandas.types import from_arrow_schema
        for batch in batches:
            rows = []
            for file_id, path in zip(batch["file_id"], batch["path"]):
                place = f"{root}/{path}"
                if place.startswith("file:"):
                    place = "/" + place[len("file:"):].lstrip("/")
                system, place = fs.FileSystem.from_uri(place)
                declared = from_arrow_schema(parquet.read_schema(place, filesystem=system))
                rows += [(file_id, f.name, f.dataType.simpleString(), i) for i, f in enumerate(declared, 1)]
            yield pd.DataFrame(rows, columns=["file_id", "column_name", "data_type", "ordinal"])

    return files.select("file_id", "path").mapInPandas(
        read, "file_id bigint, column_name string, data_type string, ordinal int")


def variant_type(text: str) -> DataType:
    """The type that Spark's schema of a VARIANT describes."""
    return DataType.fromDDL(re.sub(r"`(?:[^`]|``)*`|\bOBJECT\b", lambda m: "STRUCT" if m[0] == "OBJECT" else m[0],
                                   text))


def plain_type(found: DataType) -> DataType:
    """A column type for values found in JSON: text where nothing, or a mix, was found."""
    if isinstance(found, StructType) and found.fields:
        fields = sorted(found.fields, key=lambda f: f.name)
        return StructType([StructField(f.name, plain_type(f.dataType)) for f in fields])
    if isinstance(found, ArrayType):
        return ArrayType(plain_type(found.elementType))
    if isinstance(found, (DecimalType, DoubleType)):
        return DoubleType()
    return found if isinstance(found, (LongType, BooleanType)) else StringType()

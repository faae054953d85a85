"""Additive schema merging against a file-by-file fold written out in plain Python."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakesync.sources.schemas import conflicting_files, merge_file_schemas, merge_types, merged_columns


def test_merge_types():
    t = DataType.fromDDL
    assert merge_types(t("int"), t("bigint")).simpleString() == "bigint"
    assert merge_types(t("bigint"), t("int")).simpleString() == "bigint"
    assert merge_types(t("bigint"), t("string")) is None
    merged = merge_types(t("struct<a:string,b:int>"), t("struct<b:bigint,c:string>"))
    assert merged.simpleString() == "struct<a:string,b:bigint,c:string>"
    assert merge_types(t("struct<a:string>"), t("struct<a:int>")) is None
    assert merge_types(t("array<struct<a:int>>"), t("array<struct<a:int,b:int>>")).simpleString() == \
        "array<struct<a:int,b:int>>"


def _fold(files, columns):
    """Merge file by file in arrival order, exactly as the rules read."""
    tables, conflicts = {}, set()
    for f in sorted(files, key=lambda r: (r["arrived_at"], r["file_id"])):
        key = (f["dataset"], f["table_name"])
        merged = tables.setdefault(key, {})
        for c in sorted(columns.get(f["file_id"], []), key=lambda c: c[0]):
            _, name, ddl = c
            if name not in merged:
                merged[name] = DataType.fromDDL(ddl)
                continue
            wider = merge_types(merged[name], DataType.fromDDL(ddl))
            if wider is None:
                conflicts.add((f["file_id"], name, ddl, merged[name].simpleString()))
            else:
                merged[name] = wider
    return tables, conflicts


def test_evolve_matches_fold(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/sf0.01"):
        files_df = spark.read.parquet(f"{folder}/raw_files.parquet").where(F.col("format") == "parquet")
        cols_df = spark.read.parquet(f"{folder}/file_columns.parquet")
        columns = {}
        for r in cols_df.collect():
            columns.setdefault(r["file_id"], []).append((r["ordinal"], r["column_name"], r["data_type"]))
        expected, expected_conflicts = _fold(files_df.collect(), columns)
        merged = merge_file_schemas(cols_df, files_df)
        got = {}
        for r in merged_columns(spark, merged).collect():
            got.setdefault((r["dataset"], r["table_name"]), []).append((r["ordinal"], r["column_name"], r["data_type"]))
        for key, cols in expected.items():
            assert sorted(got[key]) == [(i + 1, n, t.simpleString()) for i, (n, t) in enumerate(cols.items())]
        conflicts = {(r["file_id"], r["column_name"], r["file_type"], r["table_type"])
                     for r in conflicting_files(spark, cols_df, files_df, merged).collect()}
        assert conflicts == expected_conflicts

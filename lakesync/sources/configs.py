"""The parameter store: router table configs and table-job entries, parsed in Spark.

Entries are JSON text. Missing config and broken config are different things: a table
without an entry is append-only, while an entry that does not parse is an error and is
never silently treated as append-only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Safe database and table names: lower-case letter first, then letters, digits, '_'.
NAME_PATTERN = "^[a-z][a-z0-9_]*$"

ROUTER_PREFIX = "lake-table-"
TABLE_JOB_PREFIX = "etl-processed-"
STORAGE_TYPE_PARAM = "lake-storage-type"

# Fields every table-job entry must carry.
TABLE_JOB_FIELDS = ("duplicate_ranking_column", "primary_key_column", "catalog_source_database",
                    "catalog_source_table", "catalog_source_datasource", "worker_count")


def safe_name(c: Column) -> Column:
    return F.coalesce(c.rlike(NAME_PATTERN), F.lit(False))


def json_object(text: Column) -> Column:
    """The text as a VARIANT when it is one JSON object, else NULL."""
    v = F.try_parse_json(text)
    t = F.trim(text)
    whole = t.startswith("{") & t.endswith("}")
    return F.when(whole & F.schema_of_variant(v).startswith("OBJECT"), v)


def router_configs(configs: DataFrame) -> DataFrame:
    """One row per router entry: schema_name, table_name, primary_key, partition_key, mode.

    ``mode`` is 'keyed' with a primaryKey, 'append' for an object without one, and
    'error' for invalid JSON or an unsafe name (keys are then NULL).
    """
    rows = configs.where(F.col("param_name").startswith(ROUTER_PREFIX))
    rest = F.substring(F.col("param_name"), len(ROUTER_PREFIX) + 1, 1 << 20)
    schema = F.regexp_extract(rest, r"^(.*)\.([^.]*)$", 1)
    table = F.regexp_extract(rest, r"^(.*)\.([^.]*)$", 2)
    v = json_object(F.col("param_value"))
    pk = F.try_variant_get(v, "$.primaryKey", "string")
    part = F.try_variant_get(v, "$.partitionKey", "string")
    ok = v.isNotNull() & safe_name(schema) & safe_name(table)
    return rows.select(
        schema.alias("schema_name"), table.alias("table_name"),
        F.when(ok, pk).alias("primary_key"), F.when(ok, part).alias("partition_key"),
        F.when(~ok, F.lit("error")).when(pk.isNotNull(), F.lit("keyed"))
         .otherwise(F.lit("append")).alias("mode"))


def target_database(source: Column) -> Column:
    """Replace each '_'-separated token 'raw' by 'processed' (drawings_raw -> drawings_processed)."""
    tokens = F.split(source, "_")
    return F.array_join(F.transform(tokens, lambda t: F.when(t == "raw", F.lit("processed")).otherwise(t)), "_")


def table_job_entries(configs: DataFrame) -> DataFrame:
    """One row per table-job entry with its parsed settings, target and ``problem``.

    ``problem`` is NULL for a runnable entry, else 'invalid_config' (bad JSON or a
    missing field), 'unsafe_name' or 'unchanged_name' (no 'raw' token to replace).
    """
    rows = configs.where(F.col("param_name").startswith(TABLE_JOB_PREFIX))
    v = json_object(F.col("param_value"))
    get = {f: F.try_variant_get(v, f"$.{f}", "string") for f in TABLE_JOB_FIELDS}
    complete = v.isNotNull()
    for f in TABLE_JOB_FIELDS:
        complete = complete & get[f].isNotNull()
    src_db = get["catalog_source_database"]
    src_table = get["catalog_source_table"]
    tgt_db = target_database(src_db)
    problem = (F.when(~complete, F.lit("invalid_config"))
               .when(~(safe_name(src_db) & safe_name(src_table) & safe_name(tgt_db)), F.lit("unsafe_name"))
               .when(tgt_db == src_db, F.lit("unchanged_name")))
    return rows.select(
        F.col("param_name").alias("config_name"),
        src_db.alias("source_database"), src_table.alias("source_table"),
        get["primary_key_column"].alias("key"), get["duplicate_ranking_column"].alias("rank"),
        get["catalog_source_datasource"].alias("datasource"),
        F.try_variant_get(v, "$.worker_count", "int").alias("worker_count"),
        F.when(problem.isNull(), tgt_db).alias("target_database"),
        F.when(problem.isNull(), F.concat_ws("/", get["catalog_source_datasource"], tgt_db, src_table))
         .alias("target_path"),
        problem.alias("problem"))


def storage_type(configs: DataFrame) -> DataFrame:
    """The router's storage type entry ('CoW' or 'MoR'), one row at most."""
    return configs.where(F.col("param_name") == STORAGE_TYPE_PARAM).select(
        F.col("param_value").alias("storage_type"))

"""Catalog work: databases, external tables, partitions, additive columns and views.

Names reach SQL only after they match the safe-name pattern, and are always quoted, so
a value read from the data can never inject a statement.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from lakesync.sources.configs import NAME_PATTERN
from lakesync.sources.schemas import merge_types

_SAFE = re.compile(NAME_PATTERN)


def is_safe_name(name: str | None) -> bool:
    return bool(name) and _SAFE.fullmatch(name) is not None


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    if not (is_safe_name(database) and is_safe_name(table)):
        raise ValueError(f"unsafe table name {database!r}.{table!r}")
    return f"{quote(database)}.{quote(table)}"


def ensure_databases(spark: SparkSession, names: Iterable[str]) -> dict[str, str]:
    """Create each safe database once; unsafe names are rejected without any statement."""
    status = {}
    for name in sorted(set(names)):
        if is_safe_name(name):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}")
            status[name] = "created"
        else:
            status[name] = "rejected"
    return status


def column_ddl(schema: StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def register_external(spark: SparkSession, database: str, table: str, location: str,
                      schema: StructType, partition_cols: Sequence[str] = (),
                      options: dict[str, str] | None = None, recover: bool = True,
                      file_format: str = "parquet") -> None:
    """Create or widen an external table; its files are never touched.

    An existing entry keeps all its columns: new top-level columns are added; when a
    nested field is new the entry is re-registered with the merged schema.
    """
    name = qualified(database, table)
    ensure_databases(spark, [database])
    if spark.catalog.tableExists(f"{database}.{table}") and spark.catalog.getTable(
            f"{database}.{table}").tableType == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    if spark.catalog.tableExists(f"{database}.{table}"):
        current = spark.table(name).schema
        given = {f.name: f.dataType for f in schema.fields}
        new = [f for f in schema.fields if f.name not in current.fieldNames()]
        # Registered columns and struct fields stay, and types only get wider.
        kept = [StructField(f.name, merge_types(f.dataType, given.get(f.name, f.dataType)) or f.dataType)
                for f in current.fields]
        changed = [f for f in kept if f.dataType != current[f.name].dataType]
        if not changed and table_location(spark, name) == location.rstrip("/"):
            if new:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({column_ddl(StructType(new))})")
            return
        partitions = [f for f in [*kept, *new] if f.name in partition_cols]
        schema = StructType([f for f in [*kept, *new] if f.name not in partition_cols] + partitions)
        spark.sql(f"DROP TABLE {name}")
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_cols)})" if partition_cols else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {name} ({column_ddl(schema)}) USING {file_format}{opts}{parts} "
              f"LOCATION '{location}'")
    if partition_cols and recover:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def sql_literal(value) -> str:
    """A SQL literal for a partition value read from the data (quotes escaped)."""
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def add_partitions(spark: SparkSession, database: str, table: str, specs: list[dict],
                   locations: list[str] | None = None) -> None:
    """Register the given partitions (column -> value) if missing, at their ``locations`` or
    where their names say: work proportional to the partitions named, not to every folder."""
    if not specs:
        return
    places = [f" LOCATION {sql_literal(at)}" for at in locations] if locations else [""] * len(specs)
    clauses = " ".join(
        "PARTITION (" + ", ".join(f"{quote(c)}={sql_literal(v)}" for c, v in spec.items()) + ")" + place
        for spec, place in zip(specs, places))
    spark.sql(f"ALTER TABLE {qualified(database, table)} ADD IF NOT EXISTS {clauses}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location a catalog table is registered at."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Location":
            loc = row[1].rstrip("/")
            return loc[len("file:"):] if loc.startswith("file:") and not loc.startswith("file://") else loc
    return None


def drop_entry(spark: SparkSession, database: str, name: str) -> None:
    """Remove a view or external table from the catalog; its files stay."""
    if spark.catalog.tableExists(f"{database}.{name}"):
        kind = "VIEW" if spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {qualified(database, name)}")


def replace_view(spark: SparkSession, database: str, view: str, select_sql: str) -> None:
    """Point a view at a new definition in one catalog call (readers switch atomically).

    A table of that name, as a keyed table leaves it, gives way first.
    """
    ensure_databases(spark, [database])
    if (spark.catalog.tableExists(f"{database}.{view}")
            and spark.catalog.getTable(f"{database}.{view}").tableType != "VIEW"):
        drop_entry(spark, database, view)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, view)} AS {select_sql}")

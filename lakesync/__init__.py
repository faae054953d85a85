"""lakesync: keep current-state data-lake tables from raw change-data-capture files.

The package turns files of inserts, updates and deletes (a raw layer) into keyed or
append-only Parquet tables (a processed layer), with versioned publishing, merge-on-read
storage, schema evolution and incremental (bookmarked or streaming) ingestion. Every
step is a Spark DataFrame plan; nothing is collected but lists of tables, partitions
and versions.

Layout:
  functions/  column expressions (time parsing, keys, partition labels)
  operators/  DataFrame -> DataFrame merge, ranking and data-quality operators
  sources/    raw readers: recursive Parquet, JSON lines, configs, schema merging
  plans/      daily runs, versioned tables, catalog publishing, routers, table jobs
  streaming/  Structured Streaming forms of the routers and table jobs
  jobs/       ready-made jobs over a folder of tables, with reference SQL
"""

__version__ = "0.1.0"

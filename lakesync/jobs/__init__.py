"""Ready-made jobs over a folder of tables.

Each ``(spark, folder)`` function reads the tables it needs as
``<folder>/<name>.parquet`` and returns a DataFrame. Reference SQL constants beside them
state the same result for DuckDB over the same tables.
"""

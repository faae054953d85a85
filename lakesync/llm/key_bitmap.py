"""A set of 64-bit keys as a bitmap of fixed size, to skip most rows that no join will match."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 23


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """Packed bitmap (1 MB however many keys) of the first ``BITS`` bits of column ``key``.

    A set bit only says that a key may be there: rows that pass still meet the keys in a join.
    """
    cell = F.shiftrightunsigned("key", 64 - BITS)
    words = (keys.groupBy(F.shiftright(cell, 5).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITS}) & 31 AS int))")).alias("bits"))
             .toPandas())
    out = np.zeros(1 << BITS - 5, "<u4")
    out[words["word"].to_numpy("int64")] = words["bits"].to_numpy("int64").astype("uint32")
    return np.packbits(np.unpackbits(out.view("u1"), bitorder="little"))


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each (unsigned) key may be in the set."""
    cells = (keys >> np.uint64(64 - BITS)).astype("int64")
    return (bitmap[cells >> 3] >> (7 - (cells & 7)).astype("u1") & 1).astype(bool)


def split_by_keys(rows: DataFrame, column: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` is surely not in the only column of ``keys``, and all others."""
    column = column.cast(keys.schema[0].dataType)  # a number's hash depends on its type
    shared = rows.sparkSession.sparkContext.broadcast(key_bitmap(keys.select(F.xxhash64(keys.columns[0]).alias("key"))))

    @F.pandas_udf("boolean")
    def found(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, hashes.to_numpy("int64").view("uint64")))

    maybe = found(F.xxhash64(column))
    return rows.where(~maybe), rows.where(maybe)


def without_keys(rows: DataFrame, column: Column, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is not in the only column of ``keys``; NULL is in none.

    Only rows that may be among the keys are moved to meet them, however many keys there are. The
    name of the keys' column must be new to the rows, which are read twice.
    """
    others, candidates = split_by_keys(rows, column, keys)
    return others.union(candidates.join(keys, column == F.col(keys.columns[0]), "left_anti"))

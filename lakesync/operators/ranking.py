"""Top-one-per-group ranking, the heart of every merge mode.

``row_number() == 1`` over a key window plans as a ``WindowGroupLimit`` before and after
the shuffle, so each map task keeps one row per key before anything moves. A key that
holds a large share of the rows therefore costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__lakesync_rn"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_per_key(df: DataFrame, keys: Sequence[str | Column],
                order: Sequence[Column]) -> DataFrame:
    """Keep, per distinct ``keys`` value (NULLs forming one group), the first row by ``order``.

    ``order`` must end with a unique tie-break if the choice among equal rows matters.
    """
    window = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(window)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], rank: str | Column,
                   tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """Of the rows sharing a key, the one with the largest rank (NULL ranks last),
    ties going to the largest tie-break values. Deletes are kept like other rows."""
    order = [(F.col(rank) if isinstance(rank, str) else rank).desc_nulls_last()]
    order += [c.desc_nulls_last() for c in _cols(tiebreak)]
    return top_per_key(df, keys, order)

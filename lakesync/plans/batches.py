"""Applying a numbered sequence of change batches to a keyed table.

When the whole sequence is at hand (a backfill or a replay), applying batch 0, then 1,
then 2 is equivalent to keeping, per identity, the first row under one total order and
dropping it when it is a delete. That is one shuffle instead of one per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions import is_delete
from lakesync.operators import replay


def batch_order(batch: str, rank: str | Column, tiebreak: Sequence[str | Column] = (),
                deletes: str = "ranked", ordering: str = "arrival", op: str = "Op") -> list[Column]:
    """Total order (newest first) that decides each identity.

    ``ordering="arrival"``: a later batch always wins; within a batch the largest rank,
    then tie-break. ``deletes="last"`` puts a batch's deletes before its upserts.
    ``ordering="event_time"``: the largest rank wins across batches (deletes stay as
    tombstones), the batch number only breaking ties.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    ties = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in tiebreak]
    if ordering == "arrival":
        order = [F.col(batch).desc()]
        if deletes == "last":
            order.append(is_delete(op).desc())
        elif deletes != "ranked":
            raise ValueError(f"deletes must be 'ranked' or 'last', not {deletes!r}")
        return [*order, r.desc_nulls_last(), *ties]
    if ordering == "event_time":
        if deletes != "ranked":
            raise ValueError("event-time ordering ranks deletes like other rows")
        return [r.desc_nulls_last(), F.col(batch).desc(), *ties]
    raise ValueError(f"ordering must be 'arrival' or 'event_time', not {ordering!r}")


def apply_batches(feed: DataFrame, keys: Sequence[str], batch: str, rank: str | Column,
                  tiebreak: Sequence[str | Column] = (), deletes: str = "ranked",
                  ordering: str = "arrival", op: str = "Op",
                  record_key: str | None = None) -> DataFrame:
    """Final table after applying every batch of ``feed`` in batch order.

    Rows whose record key (``record_key``, default the first key) is NULL are never
    applied; NULL partition values are a value of their own.
    """
    key = record_key or keys[0]
    rows = feed.where(F.col(key).isNotNull())
    if deletes == "last":
        rows = rows.where(F.col(op).isNotNull())
    return replay(rows, keys, batch_order(batch, rank, tiebreak, deletes, ordering, op), op)

"""Keyed merges: upsert, delete, ranked apply, deletes-last apply and event-time state.

All are plain DataFrame plans. A stored table meets a batch through a left-anti join on
the identity (record key plus partition value), NULL-safe so that a NULL partition value
matches itself. The batch side is usually far smaller than the table, so adaptive
execution broadcasts it after measuring it and falls back to a sort-merge join when it is
large; the stored table is never shuffled for a small batch.

Every mode reduces to "first row per identity under an ordering, dropped when it is a
delete"; only the ordering differs:

- ranked:        rank desc, tie-break desc                   (the winner's own Op decides)
- deletes last:  has a delete first, then rank, tie-break   (any delete in the batch wins)
- event time:    rank over stored and new rows together, stored deletes kept as tombstones
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions import is_delete, is_upsert
from lakesync.operators.ranking import top_per_key

DELETE_FLAG = "_is_delete"
_ORIGIN = "__lakesync_origin"


def identity_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """NULL-safe equality of ``keys`` between two DataFrames."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def anti_join(stored: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` whose identity does not occur in ``other`` (NULLs match)."""
    probe = other.select(*keys)
    return stored.join(probe, identity_match(stored, probe, keys), "left_anti")


def union_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union by column name; columns missing on one side read NULL."""
    out = first
    for other in others:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def rank_order(rank: Sequence[str | Column], tiebreak: Sequence[str | Column] = ()) -> list[Column]:
    """Largest first, NULL last, for the rank columns and then the tie-breaks."""
    cols = [F.col(c) if isinstance(c, str) else c for c in [*rank, *tiebreak]]
    return [c.desc_nulls_last() for c in cols]


def upserts_of(batch: DataFrame, op: str = "Op") -> DataFrame:
    """Rows that write their image: a non-NULL operation other than the exact 'D'."""
    return batch.where(is_upsert(op))


def deletes_of(batch: DataFrame, op: str = "Op") -> DataFrame:
    """Rows whose operation is exactly 'D'."""
    return batch.where(F.col(op) == F.lit("D"))


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: Sequence[Column]) -> DataFrame:
    """Replace stored rows whose identity the batch upserts; insert the rest.

    Per identity only the batch's first upsert by ``order`` is written, whatever the
    stored row's rank (arrival order decides between batches).
    """
    winners = top_per_key(batch, keys, order)
    return union_rows(anti_join(stored, winners, keys), winners)


def delete_keys(stored: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove stored rows whose identity appears among ``deletes``; unknown keys do nothing."""
    return anti_join(stored, deletes, keys)


def net_changes(batch: DataFrame, keys: Sequence[str], order: Sequence[Column],
                deletes: str = "ranked", op: str = "Op") -> DataFrame:
    """One row per identity a batch touches, with ``_is_delete`` telling its net effect.

    ``deletes="ranked"``: the first row by ``order`` wins and is a delete if its own Op is
    'D'; a NULL Op counts as an upsert. ``deletes="last"``: NULL-Op rows are skipped and
    any 'D' for the identity makes the net effect a delete (it is applied after the
    upserts); otherwise the first upsert wins.
    """
    if deletes == "ranked":
        top = top_per_key(batch, keys, order)
    elif deletes == "last":
        flagged = batch.where(F.col(op).isNotNull())
        top = top_per_key(flagged, keys, [is_delete(op).desc(), *order])
    else:
        raise ValueError(f"deletes must be 'ranked' or 'last', not {deletes!r}")
    return top.withColumn(DELETE_FLAG, is_delete(op))


def apply_net(stored: DataFrame, net: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply per-identity net changes: touched identities are replaced or removed."""
    live = net.where(~F.col(DELETE_FLAG)).drop(DELETE_FLAG)
    return union_rows(anti_join(stored, net, keys), live)


def apply_changes(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[Column], deletes: str = "ranked", op: str = "Op") -> DataFrame:
    """Apply a mixed batch in one pass (see :func:`net_changes` for the two delete modes)."""
    return apply_net(stored, net_changes(batch, keys, order, deletes, op), keys)


def replay(changes: DataFrame, keys: Sequence[str], order: Sequence[Column],
           op: str = "Op") -> DataFrame:
    """Final state of a change log whose total order is ``order`` (newest first).

    The first row per identity wins and the identity is absent when that row is a
    delete. With ``order`` led by a batch number this is "batches applied one after
    another"; led by the change time it is event-time state with tombstones.
    """
    top = top_per_key(changes, keys, order)
    return top.where(~is_delete(op))


def replay_runs(changes: DataFrame, keys: Sequence[str], run: str, order: Sequence[Column],
                deletes: str = "last", op: str = "Op") -> DataFrame:
    """Final state after applying each run's batch in run order, in one shuffle.

    The last run that touches an identity decides it, so the state is the net change
    of that run. ``deletes`` as in :func:`net_changes`.
    """
    if deletes == "last":
        flagged = changes.where(F.col(op).isNotNull())
        top = top_per_key(flagged, keys, [F.col(run).desc(), is_delete(op).desc(), *order])
    elif deletes == "ranked":
        top = top_per_key(changes, keys, [F.col(run).desc(), *order])
    else:
        raise ValueError(f"deletes must be 'ranked' or 'last', not {deletes!r}")
    return top.where(~is_delete(op))


def event_time_state(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: Sequence[Column], op: str = "Op", skip_null_op: bool = True) -> DataFrame:
    """Merge a batch into event-time state that keeps deletes as tombstones.

    ``stored`` holds one row per identity, deletes included (the tombstones). A batch
    row replaces it only when it ranks higher, so a late, older update never revives a
    deleted identity. Rows with a NULL Op are not applied unless ``skip_null_op`` is
    False (then they write their image like any upsert). Returns the new state,
    tombstones included; filter ``~is_delete`` to read the live rows.
    """
    incoming = batch.where(F.col(op).isNotNull()) if skip_null_op else batch
    touched = top_per_key(incoming, keys, order)
    # On equal rank the stored row stays: it arrived first.
    held = semi_join(stored, touched, keys).withColumn(_ORIGIN, F.lit(0))
    contenders = union_rows(held, touched.withColumn(_ORIGIN, F.lit(1)))
    winners = top_per_key(contenders, keys, [*order, F.col(_ORIGIN).asc()]).drop(_ORIGIN)
    return union_rows(anti_join(stored, touched, keys), winners)


def semi_join(stored: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` whose identity occurs in ``other`` (NULLs match)."""
    probe = other.select(*keys)
    return stored.join(probe, identity_match(stored, probe, keys), "left_semi")

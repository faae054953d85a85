"""DataFrame-to-DataFrame operators: envelope handling, ranking, merges and checks."""

from lakesync.operators.envelope import (
    ENVELOPE_DROP,
    kind_counts,
    label_kinds,
    routed_tables,
    strip_envelope,
    with_change_time,
)
from lakesync.operators.merge import (
    DELETE_FLAG,
    anti_join,
    apply_changes,
    apply_net,
    delete_keys,
    deletes_of,
    event_time_state,
    net_changes,
    rank_order,
    replay,
    replay_runs,
    semi_join,
    union_rows,
    upsert,
    upserts_of,
)
from lakesync.operators.quality import change_problems, flag_changes, redelivered
from lakesync.operators.ranking import latest_per_key, top_per_key

__all__ = [
    "DELETE_FLAG",
    "ENVELOPE_DROP",
    "anti_join",
    "apply_changes",
    "apply_net",
    "change_problems",
    "delete_keys",
    "deletes_of",
    "event_time_state",
    "flag_changes",
    "kind_counts",
    "label_kinds",
    "latest_per_key",
    "net_changes",
    "rank_order",
    "redelivered",
    "replay",
    "replay_runs",
    "routed_tables",
    "semi_join",
    "strip_envelope",
    "top_per_key",
    "union_rows",
    "upsert",
    "upserts_of",
    "with_change_time",
]

"""Reusable DataFrame operators with no domain names in them."""

from alfaflow.operators.joins import (
    broadcast_if_small,
    join_case_insensitive,
    merge_update,
    orphans,
    rows_at_max,
)
from alfaflow.operators.decode import decode_codes
from alfaflow.operators.reshape import unpivot_years, stack_levels, require_not_null
from alfaflow.operators.ranking import latest_per_key, top_k
from alfaflow.operators.aggregates import (
    duplicate_keys,
    status_row,
    weighted_share_parts,
    finish_weighted_share,
    reconcile_levels,
)

__all__ = [
    "broadcast_if_small",
    "merge_update",
    "orphans",
    "rows_at_max",
    "decode_codes",
    "unpivot_years",
    "stack_levels",
    "require_not_null",
    "latest_per_key",
    "top_k",
    "duplicate_keys",
    "status_row",
    "weighted_share_parts",
    "finish_weighted_share",
    "reconcile_levels",
    "join_case_insensitive",
]

"""Reusable relational operators: DataFrame in, DataFrame out."""

from .aggregates import (
    collect_values, one_hot, pivot, profile_dimensions, ratio_of_sums, share_of_total, unpivot,
)
from .joins import (
    broadcast_if_small, compare_to_group, decode, flag_exists, is_small, join_anti, join_any_key, join_asof,
    join_during, join_effective, join_semi, join_snapshot, longest_prefix, match_identity, resolve_ids,
)
from .quality import (
    check_unique, null_profile,
)
from .sets import (
    union_all, union_distinct, union_prefer,
)
from .windows import (
    cap_per_group, fill_nearest, first_by, first_last, global_positions, group_positions, latest_and_previous,
    latest_with_ties, neighbours, ntile_groups, order_columns, parse_order, percent_rank_global, percentile_buckets,
    pick_per_key, sequence_rank,
)

__all__ = [name for name in dir() if not name.startswith("_")]

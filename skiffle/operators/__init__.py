"""Reusable DataFrame-to-DataFrame operators."""

from skiffle.operators.aggregates import (
    column_stats,
    count_where,
    global_max,
    group_count,
    group_count_nested,
    group_mean,
    group_percent,
    labelled_count,
    row_count,
    series_stats,
)
from skiffle.operators.labels import entity_label
from skiffle.operators.relational import (
    bind_columns,
    derived_table,
    filter_equals,
    filter_map,
    filter_like,
    filter_not_equals,
    filter_year,
    holdout_by_key,
    natural_join,
    project_alias,
    rename_all,
    rows_at_max,
    select_positions,
    sort_desc,
    top_k,
    union_all,
)
from skiffle.operators.reshape import (
    apply_columns,
    melt,
    series_points,
    share_of_total,
    stacked_shares,
    standardize,
    standardize_bounded,
    zscore_columns,
)
from skiffle.operators.versions import latest_version

__all__ = [
    "column_stats", "count_where", "global_max", "group_count", "group_count_nested", "group_mean",
    "group_percent", "labelled_count", "row_count", "series_stats", "entity_label", "bind_columns", "derived_table", "filter_map", "holdout_by_key",
    "filter_equals", "filter_like", "filter_not_equals", "filter_year", "natural_join", "project_alias",
    "rename_all", "rows_at_max", "select_positions", "sort_desc", "top_k", "union_all", "apply_columns",
    "melt", "series_points", "share_of_total", "stacked_shares", "standardize", "standardize_bounded", "zscore_columns",
    "latest_version",
]

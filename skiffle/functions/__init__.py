"""Column expressions used across the jobs; every one is a native Spark expression."""

from skiffle.functions.names import canonical_key, contains_ignore_case, matches_ignore_case, trimmed
from skiffle.functions.scalar import (
    binary_encode,
    cast_columns,
    fill_missing,
    is_integer_text,
    is_number_text,
    percent_label,
    relative_move,
    round_half_up,
    seeded_bucket,
    signed_move_percent,
    truncate_places,
    year_of,
)

__all__ = [
    "canonical_key",
    "contains_ignore_case",
    "matches_ignore_case",
    "trimmed",
    "binary_encode",
    "cast_columns",
    "fill_missing",
    "is_integer_text",
    "is_number_text",
    "percent_label",
    "relative_move",
    "round_half_up",
    "seeded_bucket",
    "signed_move_percent",
    "truncate_places",
    "year_of",
]

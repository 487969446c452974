"""Structured Streaming jobs: monthly means, latest-version upserts, running counts and peak moves."""

from skiffle.streaming.jobs import (
    largest_move_result,
    largest_move_stream,
    latest_readings_stream,
    monthly_means_result,
    monthly_means_stream,
    race_counts_result,
    race_counts_stream,
    read_stream,
)

__all__ = [
    "largest_move_result", "largest_move_stream", "latest_readings_stream", "monthly_means_result",
    "monthly_means_stream", "race_counts_result", "race_counts_stream", "read_stream",
]

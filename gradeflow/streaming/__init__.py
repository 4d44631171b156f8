"""Structured Streaming jobs over feedback form rows."""

from gradeflow.streaming.ratings import (
    read_late_alerts,
    read_merged_ratings,
    start_late_alerts,
    start_rating_upsert,
)

__all__ = ["start_rating_upsert", "read_merged_ratings", "start_late_alerts", "read_late_alerts"]

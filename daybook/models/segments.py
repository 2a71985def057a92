"""Listener segmentation by time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import hour_of_day
from daybook.models.clustering import with_cluster
from daybook.runtime import materialize

# The four six-hour buckets of a UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def day_part_shares(facts: DataFrame) -> DataFrame:
    """Return the share of each user's plays that started in each day part."""
    day_part = F.floor(hour_of_day("played_at") / 6)
    shares = (
        (F.count_if(day_part == index) / F.count("*")).alias(name)
        for index, name in enumerate(DAY_PARTS)
    )
    return facts.groupBy("user_id").agg(*shares)


def segment_listeners(facts: DataFrame, num_segments: int = 8) -> DataFrame:
    """Cluster users by their ``day_part_shares``. Users are weighted equally, regardless of play count."""
    return with_cluster(
        materialize(day_part_shares(facts)),
        "user_id",
        F.array(*DAY_PARTS),
        num_segments,
        "segment",
    )

"""Small tables joined to large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """`df` marked for broadcast when it holds at most `max_rows` rows.

    The count runs on `df` itself, so pass a materialised (checkpointed or
    stored) table. Beyond the bound the join is left to the planner, which
    shuffles both sides and splits skewed partitions adaptively.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

"""Join helpers: broadcasting a side only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Counting costs one cheap job on a small side; above the bound the join is left to
    the planner (sort-merge, with adaptive skew splitting), so a side that grows with the
    data is never shipped whole to every executor.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

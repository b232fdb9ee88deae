"""Counting keys in time windows, for tables and streams alike.

One function serves both: Spark's ``window`` expression works on a batch DataFrame and on
a streaming one, so the trending-tag job and its stream share this code path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def window_counts(
    df: DataFrame,
    ts: str,
    key: str,
    size: str,
    slide: str | None = None,
    more_than: int | None = None,
    count_name: str = "n",
) -> DataFrame:
    """Occurrences of ``key`` per time window, as ``window_start, window_end, key, n``.

    Windows are half-open ``[start, start + size)`` with starts at whole multiples of
    ``slide`` since the epoch (UTC), so with ``slide < size`` each row lands in
    ``size / slide`` windows. Rows with a NULL time fall in no window. ``more_than``
    keeps only counts strictly above it (a HAVING clause).

    The count is combinable, so Spark aggregates partially before the shuffle: a hot
    key (one tag in a third of all rows) costs one partial row per task, not a skewed
    reduce.
    """
    w = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    counted = df.groupBy(w.alias("window"), F.col(key)).agg(F.count(F.lit(1)).alias(count_name))
    if more_than is not None:
        counted = counted.where(F.col(count_name) > F.lit(more_than))
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col(key),
        F.col(count_name),
    )


def top_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_name``.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)

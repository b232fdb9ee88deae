"""Intervals of time per key: merging those close together, and counting overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def merge_close(intervals: DataFrame, by: list[str], gap: int) -> DataFrame:
    """Merge a key's intervals until each starts ``gap`` microseconds or more after any earlier one.

    Rows have the columns ``by``, ``first`` and ``last`` (timestamps) and ``n``, which is added
    up. The result can be merged again with other intervals, in any order and grouping.
    """
    order = Window.partitionBy(*by).orderBy("first")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.unix_micros("first") - F.unix_micros(reached) >= gap).cast("long"), F.lit(1))
    run = F.sum("starts").over(order)
    return (
        intervals.withColumn("starts", starts).withColumn("run", run).groupBy(*by, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("run")
    )


def sessions(events: DataFrame, key: str, at: str, gap: int, width: int = 86_400) -> DataFrame:
    """Runs of events of a key with pauses under ``gap`` microseconds: ``key, first, last, n``.

    Events without key or time are left out. Those of a key are first merged within slices of
    ``width`` seconds, so that a very active one is spread over many tasks; only the slices'
    few runs come together.
    """
    single = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, F.floor(F.unix_micros(at) / (width * MICROS)).alias("slice"),
        F.col(at).alias("first"), F.col(at).alias("last"), F.lit(1).cast("long").alias("n"),
    )
    return merge_close(merge_close(single, [key, "slice"], gap).drop("slice"), [key], gap)


def with_overlaps(intervals: DataFrame, first: str, last: str, width: int = 60) -> DataFrame:
    """Distinct intervals with ``overlapping``: how many others share an instant with each.

    Both ends belong to an interval. Those that overlap it are all that start before it is over,
    but for those that end before it starts. Both numbers are running counts over the sorted
    ends, so no pair of intervals is ever formed. Ends are sorted in slices of ``width``
    seconds; the totals of earlier slices are one small row each.
    """
    columns = intervals.columns
    ends = intervals.select(F.struct(*columns).alias("interval"), F.inline(F.array(
        F.struct(F.col(first).alias("at"), F.lit(0).alias("ends")),
        F.struct(F.col(last).alias("at"), F.lit(1).alias("ends")),
    ))).withColumn("slice", F.floor(F.unix_micros("at") / (width * MICROS)))
    started, ended = F.sum(1 - F.col("ends")), F.sum("ends")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = ends.groupBy("slice").agg(started.alias("s"), ended.alias("e")).select(
        "slice", F.coalesce(F.sum("s").over(before), F.lit(0)).alias("started"),
        F.coalesce(F.sum("e").over(before), F.lit(0)).alias("ended"),
    )
    # At the same time starts come first: touching ends are enough.
    so_far = Window.partitionBy("slice").orderBy("at", "ends").rangeBetween(Window.unboundedPreceding, 0)
    counted = ends.select("*", started.over(so_far).alias("s"), ended.over(so_far).alias("e")).join(totals, "slice")
    share = F.when(F.col("ends") == 1, F.col("started") + F.col("s")).otherwise(-F.col("ended") - F.col("e"))
    return counted.groupBy("interval").agg((F.sum(share) - 1).alias("overlapping")).select("interval.*", "overlapping")

"""As-of join: to every row the latest earlier row of another table with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_before(left: DataFrame, right: DataFrame, key: str, at: str, width: int = 86_400) -> DataFrame:
    """Every row of ``left`` as ``row``, with the latest row of ``right`` before it as ``last``.

    Both tables have the columns ``key`` and ``at``. The time of the match is strictly earlier;
    among several with the latest time the one whose other columns are greatest wins, compared in
    their order, with NULL lowest. ``last`` is NULL if there is none, or if the key or time of
    the left row is NULL.

    Rows are put in order within slices of ``width`` seconds, so one key may hold a large share
    of them. What a slice starts with is the greatest row of the slices before it: one small row
    per key and slice, not a look back.
    """
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    kind = F.struct(at, *(c for c in right.columns if c != at))
    slot = F.floor(F.unix_micros(at) / (width * 1_000_000))
    rows = left.select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct("*").alias("row"), usable.alias("usable"), slot.alias("slot"))
    events = right.where(usable).select(F.col(key).alias("key"), F.col(at).alias("at"), kind.alias("last"), slot.alias("slot"))
    both = rows.where("usable").drop("usable").unionByName(events, allowMissingColumns=True)

    earlier = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy("key", "slot").agg(F.max("last").alias("last"))
        .select("key", "slot", F.max("last").over(earlier).alias("last")).where("last IS NOT NULL")
    )
    # What is carried comes first in its slice; a left row comes before events of the same time.
    order = Window.partitionBy("key", "slot").orderBy(F.asc_nulls_first("at"), F.col("row").isNull(), "last")
    joined = (
        both.unionByName(carried, allowMissingColumns=True)
        .select("row", F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("last"))
        .where("row IS NOT NULL")
    )
    return joined.unionByName(rows.where("NOT usable").select("row"), allowMissingColumns=True)

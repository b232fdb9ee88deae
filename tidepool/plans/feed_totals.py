"""Posts and likes per day, kept up to date from a live feed that repeats some of its posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import scratch_path
from tidepool.sources.tables import load_table
from tidepool.streaming.files import read_batches, run_portions, store_batch

FEED_DAILY_TOTALS_SQL = """
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS posts, sum(likes)::BIGINT AS likes
FROM (SELECT tweet_id, any_value(created_at) AS created_at, any_value(likes) AS likes FROM tweets GROUP BY tweet_id)
WHERE created_at IS NOT NULL GROUP BY 1
"""


def daily_totals(posts: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
    return posts.groupBy(day.alias("day")).agg(F.count("*").alias("posts"), F.sum("likes").alias("likes"))


def feed_daily_totals(
    spark: SparkSession, data_dir: str, work: str | None = None, waves: int = 2, copies_within: str | None = None,
) -> DataFrame:
    """Posts and likes per UTC day, counting each post once although the feed repeats some.

    The stream remembers which posts it has seen, across restarts as well. Each micro-batch
    stores its own totals per day, and reading adds them up. By default a post is remembered for
    good, however late its copies arrive. For an endless feed ``copies_within`` (such as ``"7
    days"``) bounds the memory: ids are then forgotten that long after the post's time, and
    posts that arrive later than that are dropped.
    """
    work = work or scratch_path(spark, "feed-totals")
    tweets = load_table(spark, data_dir, "tweets", ["tweet_id", "created_at", "likes"]).where("created_at IS NOT NULL")

    def writer(stream: DataFrame):
        once = (
            stream.withWatermark("created_at", copies_within).dropDuplicatesWithinWatermark(["tweet_id"])
            if copies_within else stream.dropDuplicates(["tweet_id"])
        )
        return once.writeStream.foreachBatch(store_batch(f"{work}/totals", daily_totals))

    run_portions(tweets, work, waves, writer)
    totals = read_batches(spark, f"{work}/totals", "day date, posts long, likes long")
    return totals.groupBy("day").agg(F.sum("posts").alias("posts"), F.sum("likes").alias("likes"))

"""Hashtag jobs over the tweet feed: tag occurrences, windowed counts and trends.

Every job starts from ``tweet_tags``: one row per comma-separated item of ``hashtags``,
kept exactly as written (no trimming, no case folding; an empty item is the tag '').
Windows are half-open and aligned to the epoch in UTC; a 60-minute window sliding by 30
minutes puts every post in two windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import split_literal
from tidepool.operators.windows import top_per_group, window_counts
from tidepool.sources.shards import file_row_counts, write_shards
from tidepool.sources.tables import load_table
from tidepool.session import scratch_path

# The trending-tag parameters: hour-long windows every
# half hour, and a tag trends when used more than 100 times in one window.
WINDOW_SIZE = "60 minutes"
WINDOW_SLIDE = "30 minutes"
TREND_THRESHOLD = 100
DAY = "1 day"
TOP_K = 10


def explode_tags(
    df: DataFrame, tags: str = "hashtags", id_col: str = "tweet_id", ts: str = "created_at"
) -> DataFrame:
    """One row per tag occurrence: ``tweet_id, created_at, tag``. NULL tag lists drop."""
    return df.where(F.col(tags).isNotNull()).select(
        F.col(id_col).alias("tweet_id"),
        F.col(ts).alias("created_at"),
        F.explode(split_literal(tags, ",")).alias("tag"),
    )


def tweet_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag occurrence of the feed with its post id and time."""
    tweets = load_table(spark, data_dir, "tweets", ["tweet_id", "created_at", "hashtags"])
    return explode_tags(tweets)


def tag_counts_per_window(
    tags: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE,
    more_than: int | None = None,
) -> DataFrame:
    return window_counts(tags, "created_at", "tag", size, slide, more_than)


def tag_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every tag in every 60-minute window sliding by 30 minutes."""
    return tag_counts_per_window(tweet_tags(spark, data_dir))


def trending_tags(
    spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
    more_than: int = TREND_THRESHOLD,
) -> DataFrame:
    """Tags used more than ``more_than`` times in a sliding window, by window then count."""
    counts = tag_counts_per_window(tweet_tags(spark, data_dir), size, slide, more_than)
    return counts.orderBy("window_start", "n", "tag")


def trending_tags_tumbling(
    spark: SparkSession, data_dir: str, more_than: int = TREND_THRESHOLD
) -> DataFrame:
    """Tags used more than ``more_than`` times in one UTC calendar day."""
    counts = tag_counts_per_window(tweet_tags(spark, data_dir), DAY, None, more_than)
    return counts.orderBy("window_start", "n", "tag")


def top_tags_per_window(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most used tags of each sliding window; ties go to the smaller tag."""
    counts = tag_window_counts(spark, data_dir)
    ranked = top_per_group(counts, ["window_start"], [F.col("n").desc(), F.col("tag")], k)
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "tag", "n"
    ).orderBy("window_start", "rank")


def tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each tag over the whole feed, most used first."""
    counts = tweet_tags(spark, data_dir).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("tag"))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tags are used together: for every two tags, the posts that carry both."""
    posts = load_table(spark, data_dir, "tweets", ["tweet_id", "hashtags"])
    tags = F.array_distinct(split_literal("hashtags", ","))
    firsts = posts.select("tweet_id", tags.alias("tags")).select("*", F.explode("tags").alias("tag_a"))
    pairs = firsts.select(
        "tweet_id", "tag_a",
        F.explode(F.filter("tags", lambda tag: tag > F.col("tag_a"))).alias("tag_b"),
    )
    counts = pairs.distinct().groupBy("tag_a", "tag_b").agg(F.count("tweet_id").alias("posts"))
    return counts.orderBy(F.desc("posts"), "tag_a", "tag_b")


def likes_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean likes per post language; NULL language is a group of its own."""
    tweets = load_table(spark, data_dir, "tweets", ["lang", "likes"])
    means = tweets.groupBy("lang").agg(F.avg(F.col("likes").cast("double")).alias("avg_likes"))
    return means.orderBy(F.col("avg_likes").desc_nulls_last(), F.col("lang").asc_nulls_first())


def distinct_tags_per_window_approx(
    spark: SparkSession, data_dir: str, rsd: float = 0.02
) -> DataFrame:
    """Estimated number of distinct tags per sliding window (HyperLogLog++).

    A sketch per window keeps the state per group at a few kilobytes however many
    tags a window holds; ``rsd`` is the relative standard deviation of the estimate.
    """
    tags = tweet_tags(spark, data_dir).where(F.col("created_at").isNotNull())
    w = F.window("created_at", WINDOW_SIZE, WINDOW_SLIDE)
    est = tags.groupBy(w.alias("window")).agg(
        F.approx_count_distinct("tag", rsd).cast("double").alias("n_tags")
    )
    return est.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_tags",
    ).orderBy("window_start")


def stage_tag_shards(tags: DataFrame, path: str, n_files: int = 10) -> DataFrame:
    """Write tag rows as ``n_files`` Parquet files under ``path`` and read them back.

    The files keep the feed's own column names (``hashtags`` holds the one tag of the
    row), so a stream can read them under the feed's full schema. The folder is
    replaced.
    """
    rows = tags.select("tweet_id", "created_at", F.col("tag").alias("hashtags"))
    write_shards(rows, path, n_files, "parquet")
    return tags.sparkSession.read.parquet(path)


def tag_shard_write(
    spark: SparkSession, data_dir: str, path: str | None = None, n_files: int = 10
) -> DataFrame:
    """Stage the feed's tag rows as ``n_files`` Parquet files; return them as read back."""
    path = path or scratch_path(spark, "tag_shards")
    staged = stage_tag_shards(tweet_tags(spark, data_dir), path, n_files)
    return staged.select("tweet_id", "created_at", F.col("hashtags").alias("tag"))


def shard_size_report(
    spark: SparkSession, data_dir: str, path: str | None = None, n_files: int = 10
) -> DataFrame:
    """Rows per file of the staged tag folder, to see how evenly they were spread."""
    if path is None:
        path = scratch_path(spark, "tag_shards")
        stage_tag_shards(tweet_tags(spark, data_dir), path, n_files)
    return file_row_counts(spark, path, "parquet")


# Expected results in DuckDB SQL, over the tables registered as views by name.

TWEET_TAGS_SQL = """
SELECT tweet_id, created_at, unnest(string_split(hashtags, ',')) AS tag
FROM tweets WHERE hashtags IS NOT NULL
"""

_TAG_OCCURRENCES = f"WITH tags AS ({TWEET_TAGS_SQL})"

TAG_WINDOW_COUNTS_SQL = _TAG_OCCURRENCES + """
, bucketed AS (
  SELECT tag, epoch_us(created_at) // 1800000000 AS b FROM tags WHERE created_at IS NOT NULL
), windowed AS (
  SELECT tag, b - k AS w FROM bucketed, (VALUES (0), (1)) AS t(k)
)
SELECT to_timestamp(w * 1800) AS window_start, to_timestamp(w * 1800 + 3600) AS window_end,
       tag, count(*)::BIGINT AS n
FROM windowed GROUP BY w, tag
"""

TRENDING_TAGS_SQL = f"""
SELECT * FROM ({TAG_WINDOW_COUNTS_SQL}) WHERE n > {TREND_THRESHOLD}
ORDER BY window_start, n, tag
"""

TRENDING_TAGS_TUMBLING_SQL = _TAG_OCCURRENCES + f"""
SELECT to_timestamp(d * 86400) AS window_start, to_timestamp(d * 86400 + 86400) AS window_end,
       tag, count(*)::BIGINT AS n
FROM (SELECT tag, epoch_us(created_at) // 86400000000 AS d FROM tags
      WHERE created_at IS NOT NULL)
GROUP BY d, tag HAVING count(*) > {TREND_THRESHOLD}
ORDER BY window_start, n, tag
"""

TOP_TAGS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, rank::INTEGER AS rank, tag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank
  FROM ({TAG_WINDOW_COUNTS_SQL})
) WHERE rank <= {TOP_K}
ORDER BY window_start, rank
"""

TAG_TOTALS_SQL = _TAG_OCCURRENCES + """
SELECT tag, count(*)::BIGINT AS n FROM tags GROUP BY tag ORDER BY n DESC, tag
"""

TAG_PAIRS_SQL = """
WITH posts AS (
  SELECT tweet_id, string_split(hashtags, ',') AS tags FROM tweets WHERE hashtags IS NOT NULL
), firsts AS (
  SELECT tweet_id, tags, unnest(tags) AS tag_a FROM posts
), pairs AS (
  SELECT tweet_id, tag_a, unnest(tags) AS tag_b FROM firsts
)
SELECT tag_a, tag_b, count(DISTINCT tweet_id)::BIGINT AS posts FROM pairs
WHERE tag_a < tag_b GROUP BY tag_a, tag_b ORDER BY posts DESC, tag_a, tag_b
"""

LIKES_BY_LANG_SQL = """
SELECT lang, avg(likes)::DOUBLE AS avg_likes FROM tweets GROUP BY lang
ORDER BY avg_likes DESC NULLS LAST, lang ASC NULLS FIRST
"""

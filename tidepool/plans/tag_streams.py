"""Trending tags maintained by Structured Streaming while staged tag files arrive.

All three jobs read Parquet files of exploded tag rows (``tweet_id, created_at,
hashtags`` with one tag per row) under the feed's full schema, one file per trigger,
declare a 24-hour watermark on ``created_at`` and count tags per 60-minute window
sliding by 30 minutes - the same ``window_counts`` as the batch jobs.

* complete mode republishes the whole thresholded table every trigger, so the
  watermark drops nothing and the final table equals the batch result;
* append mode emits each window once, after the watermark passes its end, and drops
  rows arriving more than 24 hours behind the latest time seen;
* update mode emits the windows whose counts changed in each trigger and merges them
  into a table keyed by window and tag.

Files arrive in waves; after each wave the query is restarted from its checkpoint. For
the append and update jobs each file is one consecutive slice of the feed's arrival
order, so a row is late only when the feed itself delivered it late.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.windows import window_counts
from tidepool.functions.text import split_literal
from tidepool.plans.tweets import (
    TREND_THRESHOLD, WINDOW_SIZE, WINDOW_SLIDE, explode_tags,
)
from tidepool.session import scratch_path
from tidepool.sources.tables import load_table
from tidepool.streaming.files import file_stream, run_with_arrivals

LATENESS = "24 hours"
RESULT_VIEW = "trending_tags_live"
FILES = 10


def _tag_rows(tweets: DataFrame) -> DataFrame:
    """Staged form of the tag rows: the feed's own column names, one tag per row."""
    tags = explode_tags(tweets.select("tweet_id", "created_at", "hashtags"))
    return tags.select("tweet_id", "created_at", F.col("tag").alias("hashtags"))


def _write_wave(rows: DataFrame, path: str, n_files: int, first: bool) -> None:
    mode = "overwrite" if first else "append"
    rows.repartition(n_files).write.mode(mode).parquet(path)


def _wave_sizes(n_files: int, waves: int) -> list[int]:
    """``n_files`` split as evenly as possible over ``waves`` (earlier waves get extras)."""
    return [n_files // waves + (1 if w < n_files % waves else 0) for w in range(waves)]


def shuffled_waves(tweets: DataFrame, path: str, waves: int, n_files: int) -> list:
    """Waves of files with rows dealt by a hash: each file spans the whole time range."""
    rows = _tag_rows(tweets)
    wave_of = F.pmod(F.xxhash64("tweet_id", "created_at", "hashtags"), F.lit(waves))
    sizes = _wave_sizes(n_files, waves)
    return [
        (lambda w=w: _write_wave(rows.where(wave_of == w), path, max(1, sizes[w]), w == 0))
        for w in range(waves)
    ]


def arrival_slices(tweets: DataFrame, n_files: int) -> DataFrame:
    """Staged tag rows with ``_slice``: which of ``n_files`` consecutive arrival ranges
    of the feed holds them.

    Posts get rising ids as they arrive, so arrival order is that of ``tweet_id``, however
    the feed's own files are read. Slice boundaries are approximate quantiles of it, found by
    one distributed pass; every row lands in exactly one slice.
    """
    shares = [i / n_files for i in range(1, n_files)]
    cuts = tweets.agg(F.percentile_approx("tweet_id", shares, 10_000)).first()[0] if shares else None
    cuts = sorted(set(cuts or []))
    slice_of = F.lit(len(cuts))
    for k, cut in reversed(list(enumerate(cuts))):
        slice_of = F.when(F.col("tweet_id") <= F.lit(cut), F.lit(k)).otherwise(slice_of)
    return tweets.where(F.col("hashtags").isNotNull()).select(
        "tweet_id", "created_at",
        F.explode(split_literal("hashtags", ",")).alias("hashtags"),
        slice_of.alias("_slice"),
    )


def arrival_waves(
    rows: DataFrame, path: str, waves: int, n_slices: int, files_per_slice: int = 1
) -> list:
    """Waves of files in arrival order: each wave brings the next arrival slices.

    Within a wave the slices are written one after another, so their modification times
    - the order in which a file stream takes new files - follow the arrival order. A
    slice may be written as several files (by parallel tasks), which then share one
    arrival range.
    """
    bounds = [0]
    for size in _wave_sizes(n_slices, waves):
        bounds.append(bounds[-1] + size)

    def wave(w: int):
        def arrive():
            for k in range(bounds[w], bounds[w + 1]):
                part = rows.where(F.col("_slice") == k).drop("_slice")
                part = part.coalesce(1) if files_per_slice == 1 else part.repartition(files_per_slice)
                part.write.mode("overwrite" if k == 0 else "append").parquet(path)
        return arrive

    return [wave(w) for w in range(waves)]


def _windowed(spark: SparkSession, watched: str, schema, more_than: int | None) -> DataFrame:
    stream = file_stream(spark, watched, "parquet", schema, 1)
    counts = window_counts(
        stream.withWatermark("created_at", LATENESS), "created_at", "hashtags",
        WINDOW_SIZE, WINDOW_SLIDE, more_than,
    )
    return counts.withColumnRenamed("hashtags", "tag")


def trending_tags_stream(
    spark: SparkSession, data_dir: str, work: str | None = None, waves: int = 2,
    more_than: int = TREND_THRESHOLD, state_partitions: int | None = None,
) -> DataFrame:
    """Trending tags kept current as tag files arrive; the final table equals the batch one.

    Each trigger rewrites the whole result table (complete mode) as Parquet; the table
    is then queried by its SQL name.
    """
    work = work or scratch_path(spark, "trending_stream")
    tweets = load_table(spark, data_dir, "tweets")
    result = f"{work}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    def writer():
        counts = _windowed(spark, f"{work}/watched", tweets.schema, more_than)
        return (counts.writeStream.outputMode("complete").foreachBatch(publish)
                .option("checkpointLocation", f"{work}/checkpoint"))

    run_with_arrivals(shuffled_waves(tweets, f"{work}/watched", waves, FILES), writer,
                      spark, state_partitions)
    spark.read.parquet(result).createOrReplaceTempView(RESULT_VIEW)
    return spark.sql(
        f"SELECT window_start, window_end, tag, n FROM {RESULT_VIEW} "
        "ORDER BY window_start, n, tag"
    )


def trending_tags_stream_append(
    spark: SparkSession, data_dir: str, work: str | None = None, waves: int = 2,
    n_files: int = FILES, state_partitions: int | None = None,
) -> DataFrame:
    """Window counts emitted once each, after the 24-hour bound passes the window's end."""
    work = work or scratch_path(spark, "trending_append")
    tweets = load_table(spark, data_dir, "tweets")

    def writer():
        counts = _windowed(spark, f"{work}/watched", tweets.schema, None)
        return (counts.writeStream.outputMode("append").format("parquet")
                .option("path", f"{work}/result")
                .option("checkpointLocation", f"{work}/checkpoint"))

    rows = arrival_slices(tweets, n_files).persist()
    try:
        run_with_arrivals(arrival_waves(rows, f"{work}/watched", waves, n_files), writer,
                          spark, state_partitions)
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{work}/result").orderBy("window_start", "n", "tag")


def upsert(table: str, changes: DataFrame, batch_id: int) -> None:
    """Store the keyed table as it is after a batch: changed counts replace earlier ones.

    Two folders take turns. Each batch rewrites one from the other, so a batch that is run
    again gives the same table, and history takes no space.
    """
    changes = changes.persist()
    try:
        rows = changes
        if batch_id:
            before = changes.sparkSession.read.schema(changes.schema).parquet(
                f"{table}/turn={(batch_id - 1) % 2}")
            rows = before.join(changes, ["window_start", "tag"], "left_anti").unionByName(changes)
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table}/turn={batch_id % 2}")
    finally:
        changes.unpersist()


def keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """The table as the latest batch left it."""
    rows = spark.read.parquet(table)
    latest = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == latest).select("window_start", "window_end", "tag", "n")


def trending_tags_stream_update(
    spark: SparkSession, data_dir: str, work: str | None = None, waves: int = 2,
    n_files: int = FILES, state_partitions: int | None = None,
) -> DataFrame:
    """Window counts upserted into a table keyed by window and tag, trigger by trigger.

    Reading the table costs its own size, however many triggers have changed it.
    """
    work = work or scratch_path(spark, "trending_update")
    tweets = load_table(spark, data_dir, "tweets")
    table = f"{work}/table"

    def writer():
        counts = _windowed(spark, f"{work}/watched", tweets.schema, None)
        return (counts.writeStream.outputMode("update").foreachBatch(partial(upsert, table))
                .option("checkpointLocation", f"{work}/checkpoint"))

    rows = arrival_slices(tweets, n_files).persist()
    try:
        run_with_arrivals(arrival_waves(rows, f"{work}/watched", waves, n_files), writer,
                          spark, state_partitions)
    finally:
        rows.unpersist()
    return keyed_table(spark, table).orderBy("window_start", "n", "tag")

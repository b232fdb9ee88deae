import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.plans import tweets as T
from tests.conftest import assert_same_rows, duck

SCHEMA = "tweet_id long, created_at timestamp, hashtags string"


def _tags(spark, rows):
    return T.explode_tags(spark.createDataFrame(rows, SCHEMA))


def test_tags_kept_exactly_as_written(spark):
    t = dt.datetime(2026, 6, 8, 10, 0, 0)
    rows = [(1, t, "x,x,X"), (2, t, ""), (3, t, "a,,b,"), (4, None, " y"), (5, t, None)]
    got = sorted((r.tweet_id, r.tag) for r in _tags(spark, rows).collect())
    assert got == sorted([(1, "x"), (1, "x"), (1, "X"), (2, ""), (3, "a"), (3, ""), (3, "b"),
                          (3, ""), (4, " y")])


def test_window_bounds_and_case(spark):
    t = dt.datetime(2026, 6, 8, 10, 0, 0)
    counts = T.tag_counts_per_window(_tags(spark, [(1, t, "x,x,X")]))
    got = sorted((r.window_start, r.window_end, r.tag, r.n) for r in counts.collect())
    w1 = (dt.datetime(2026, 6, 8, 9, 30), dt.datetime(2026, 6, 8, 10, 30))
    w2 = (dt.datetime(2026, 6, 8, 10, 0), dt.datetime(2026, 6, 8, 11, 0))
    assert got == sorted([(*w1, "X", 1), (*w1, "x", 2), (*w2, "X", 1), (*w2, "x", 2)])


def test_threshold_is_strict(spark):
    t = dt.datetime(2026, 6, 8, 10, 5, 0)
    rows = [(i, t, "a") for i in range(100)] + [(i, t, "b") for i in range(101)]
    counts = T.tag_counts_per_window(_tags(spark, rows), more_than=100)
    assert {r.tag for r in counts.collect()} == {"b"}


@pytest.mark.parametrize("name", ["tweet_tags", "tag_window_counts", "trending_tags",
                                  "trending_tags_tumbling", "top_tags_per_window",
                                  "tag_totals", "likes_by_lang"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_result_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(T, name)(spark, data_dir)
    sql = getattr(T, name.upper() + "_SQL")
    assert_same_rows(df.collect(), duck(sql, data_dir))


def test_ordered_outputs(spark, sf001):
    got = T.tag_totals(spark, sf001).collect()
    assert got == sorted(got, key=lambda r: (-r.n, r.tag))
    top = T.top_tags_per_window(spark, sf001).collect()
    assert top == sorted(top, key=lambda r: (r.window_start, r.rank))
    assert max(r.rank for r in top) <= 10


def test_trending_tags_finds_rows_at_larger_scale(spark, data_root):
    # the 100-use threshold needs the bigger folder to produce trends
    data_dir = f"{data_root}/sf0.1"
    got = T.trending_tags(spark, data_dir).collect()
    assert_same_rows(got, duck(T.TRENDING_TAGS_SQL, data_dir))
    assert got == sorted(got, key=lambda r: (r.window_start, r.n, r.tag))


def test_distinct_tags_estimate_within_ten_percent(spark, sf001):
    est = {r.window_start: r.n_tags for r in T.distinct_tags_per_window_approx(spark, sf001).collect()}
    exact = T.tag_window_counts(spark, sf001).groupBy("window_start").agg(F.count("tag").alias("k"))
    exact = {r.window_start: r.k for r in exact.collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[w] - exact[w]) <= 0.1 * exact[w] for w in exact)


def test_tag_shards_round_trip(spark, sf001, tmp_path):
    path = str(tmp_path / "shards")
    staged = T.tag_shard_write(spark, sf001, path=path)
    assert_same_rows(staged.collect(), T.tweet_tags(spark, sf001).collect())
    report = T.shard_size_report(spark, sf001, path=path).collect()
    assert len(report) == 10
    assert sum(r.n for r in report) == T.tweet_tags(spark, sf001).count()
    # writing again replaces the folder rather than adding to it
    T.tag_shard_write(spark, sf001, path=path)
    assert len(T.shard_size_report(spark, sf001, path=path).collect()) == 10


def test_staged_shards_read_under_the_full_feed_schema(spark, sf001, tmp_path):
    path = str(tmp_path / "shards")
    T.tag_shard_write(spark, sf001, path=path)
    feed_schema = T.load_table(spark, sf001, "tweets").schema
    wide = spark.read.schema(feed_schema).parquet(path)
    assert wide.columns == feed_schema.fieldNames()
    assert wide.where(F.col("lang").isNotNull() | F.col("likes").isNotNull()).count() == 0
    assert wide.where(F.col("hashtags").isNull()).count() == 0


def test_daily_windows_split_at_utc_midnight(spark):
    rows = [(1, dt.datetime(2026, 6, 8, 23, 59, 59), "a"), (2, dt.datetime(2026, 6, 9, 0, 0, 0), "a"),
            (3, dt.datetime(2026, 6, 9, 0, 0, 0), "a")]
    counts = T.tag_counts_per_window(_tags(spark, rows), T.DAY, None).collect()
    got = sorted((r.window_start, r.window_end, r.n) for r in counts)
    assert got == [(dt.datetime(2026, 6, 8), dt.datetime(2026, 6, 9), 1),
                   (dt.datetime(2026, 6, 9), dt.datetime(2026, 6, 10), 2)]


def test_partition_profile_counts_every_row(spark):
    from tidepool.sources.shards import partition_profile
    df = spark.range(0, 1000).repartition(7)
    profile = partition_profile(df).collect()
    assert len(profile) == 7 and sum(r.n for r in profile) == 1000
    assert [r.partition for r in profile] == list(range(7))
    # round-robin dealing starts at a different place in each input partition, so sizes
    # differ by at most the number of input partitions
    assert max(r.n for r in profile) - min(r.n for r in profile) <= 8

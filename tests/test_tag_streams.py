import datetime as dt

from tidepool.plans import tag_streams as S
from tidepool.plans import tweets as T
from tests.conftest import assert_same_rows


def _feed(spark, tmp_path, rows):
    data_dir = str(tmp_path / "data")
    df = spark.createDataFrame(rows, "tweet_id long, created_at timestamp, hashtags string")
    df.coalesce(1).write.parquet(f"{data_dir}/tweets.parquet")
    return data_dir


def test_complete_stream_equals_batch(spark, sf001, tmp_path):
    got = S.trending_tags_stream(spark, sf001, str(tmp_path / "w"), more_than=2).collect()
    expected = T.trending_tags(spark, sf001, more_than=2).collect()
    assert len(got) > 0
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    # the live table is also queryable by its name
    assert spark.table(S.RESULT_VIEW).count() == len(expected)


def test_complete_stream_default_threshold_matches_batch(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    got = S.trending_tags_stream(spark, data_dir, str(tmp_path / "w")).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in T.trending_tags(spark, data_dir).collect()]


LATE = [  # (id, time) in arrival order; the last row is nine days late
    (1, dt.datetime(2026, 1, 1, 0, 10)), (2, dt.datetime(2026, 1, 10, 0, 10)),
    (3, dt.datetime(2026, 1, 11, 0, 10)), (4, dt.datetime(2026, 1, 1, 0, 10)),
]


def test_late_row_kept_in_complete_mode(spark, tmp_path):
    data_dir = _feed(spark, tmp_path, [(i, t, "a") for i, t in LATE])
    got = S.trending_tags_stream(spark, data_dir, str(tmp_path / "w"), more_than=0).collect()
    jan1 = [r.n for r in got if r.window_start.date() <= dt.date(2026, 1, 1)]
    assert jan1 == [2, 2]


def test_append_drops_late_rows_and_waits_for_the_watermark(spark, tmp_path):
    data_dir = _feed(spark, tmp_path, [(i, t, "a") for i, t in LATE])
    got = S.trending_tags_stream_append(spark, data_dir, str(tmp_path / "w"), waves=4,
                                        n_files=4).collect()
    assert [(r.window_start, r.n) for r in got] == [
        (dt.datetime(2025, 12, 31, 23, 30), 1), (dt.datetime(2026, 1, 1, 0, 0), 1)]


def test_update_merges_changed_counts(spark, tmp_path):
    rows = LATE[:3] + [(5, dt.datetime(2026, 1, 11, 0, 20)), LATE[3]]
    data_dir = _feed(spark, tmp_path, [(i, t, "a") for i, t in rows])
    got = S.trending_tags_stream_update(spark, data_dir, str(tmp_path / "w"), waves=5,
                                        n_files=5).collect()
    counts = {r.window_start: r.n for r in got}
    assert counts[dt.datetime(2026, 1, 1, 0, 0)] == 1          # the late row was dropped
    assert counts[dt.datetime(2026, 1, 11, 0, 0)] == 2         # upserted from 1 to 2
    assert len(got) == len(counts) == 6


def test_append_on_feed_never_exceeds_batch(spark, sf001, tmp_path):
    got = S.trending_tags_stream_append(spark, sf001, str(tmp_path / "w")).collect()
    batch = {(r.window_start, r.tag): r.n for r in T.tag_window_counts(spark, sf001).collect()}
    assert got and all(r.n <= batch[(r.window_start, r.tag)] for r in got)
    upd = S.trending_tags_stream_update(spark, sf001, str(tmp_path / "u")).collect()
    assert all(r.n <= batch[(r.window_start, r.tag)] for r in upd)
    assert len(upd) >= len(got)


def test_append_on_time_ordered_feed_equals_closed_batch_windows(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    data_dir = str(tmp_path / "data")
    feed = T.load_table(spark, sf001, "tweets").where(F.col("created_at").isNotNull())
    feed.orderBy("created_at").coalesce(1).withColumn(
        "tweet_id", F.monotonically_increasing_id()).write.parquet(f"{data_dir}/tweets.parquet")
    got = S.trending_tags_stream_append(spark, data_dir, str(tmp_path / "w"), waves=2,
                                        n_files=6).collect()
    latest = feed.agg(F.max("created_at")).first()[0]
    closed = latest - dt.timedelta(hours=24)
    expected = [r for r in T.tag_window_counts(spark, data_dir).collect() if r.window_end <= closed]
    assert len(got) > 0
    assert_same_rows(got, expected)


def test_a_small_early_file_and_a_large_late_one(spark, tmp_path):
    start, path = dt.datetime(2026, 6, 8), str(tmp_path / "data" / "tweets.parquet")
    early = [(i, start + dt.timedelta(seconds=i), "early") for i in range(200)]
    late = [(i, start + dt.timedelta(days=3, seconds=i), f"late{i}") for i in range(200, 3000)]
    # Delivered last, but posted in the first hour: truly late.
    late += [(4000 + i, start + dt.timedelta(seconds=i), "early") for i in range(50)]
    for rows in (early, late):
        df = spark.createDataFrame(rows, "tweet_id long, created_at timestamp, hashtags string")
        df.coalesce(1).write.mode("append").parquet(path)
    got = S.trending_tags_stream_append(spark, str(tmp_path / "data"), str(tmp_path / "w"), n_files=6).collect()
    assert {r.n for r in got if r.tag == "early"} == {200}


def test_arrival_slices_follow_stored_order(spark, tmp_path):
    rows = [(i, dt.datetime(2026, 6, 8) + dt.timedelta(minutes=(37 * i) % 500), "a,b")
            for i in range(200)]
    data_dir = _feed(spark, tmp_path, rows)
    tweets = T.load_table(spark, data_dir, "tweets")
    sliced = S.arrival_slices(tweets, 5).collect()
    assert len(sliced) == 400
    by_id = {}
    for r in sliced:
        by_id.setdefault(r.tweet_id, set()).add(r._slice)
    assert all(len(v) == 1 for v in by_id.values())
    order = [next(iter(by_id[i])) for i in range(200)]
    assert order == sorted(order) and set(order) == {0, 1, 2, 3, 4}


def test_state_partitions_are_set_for_the_stream_only(spark, sf001, tmp_path):
    import json
    before = spark.conf.get("spark.sql.shuffle.partitions")
    work = tmp_path / "w"
    S.trending_tags_stream_update(spark, sf001, str(work), state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    first_offsets = (work / "checkpoint" / "offsets" / "0").read_text().splitlines()
    metadata = json.loads(first_offsets[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"

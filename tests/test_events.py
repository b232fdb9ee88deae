import json
import random
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tidepool.operators.asof import with_last_before
from tidepool.operators.intervals import merge_close, sessions, with_overlaps
from tidepool.plans import events as E
from tidepool.plans import feed_totals, orders


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """Made-up events at whole half hours: many equal times, pauses and distances at the very limits."""
    rng, rows = random.Random(3), []
    for k in range(700):
        user = rng.choice([1, 1, 1, 2, 3, 4, None])
        # Users 3 and 4 pause for days.
        at = rng.randrange(0, 2 * 24 * 30) if user != 3 else rng.choice([0, 96, 193, 500, 1400])
        rows.append((rng.randrange(500), rng.choice([at * 1800, at * 1800, None]), user,
                     rng.choice(["click", "purchase", "error", "view"]), rng.choice([None, 1.5, 2.5]), None))
    rows += rows[:30]
    folder = tmp_path_factory.mktemp("made")
    df = spark.createDataFrame(rows, "event_id long, s long, user_id long, event_type string, value double, props string")
    df.select("event_id", F.timestamp_seconds(F.col("s") + 1_700_000_000 // 1800 * 1800).cast("timestamp_ntz").alias("ts"), "user_id", "event_type", "value", "props"
              ).coalesce(1).write.parquet(str(folder / "all"))
    [part] = (folder / "all").glob("*.parquet")
    part.rename(folder / "events.parquet")
    return str(folder)


@pytest.mark.parametrize("job, sql", [
    (E.error_last_purchase, E.ERROR_LAST_PURCHASE_SQL), (E.all_sessions, E.USER_SESSIONS_SQL),
    (E.user_sessions, E.USER_SESSIONS_SQL), (E.session_load, E.SESSION_LOAD_SQL),
    (E.click_conversions, E.CLICK_CONVERSIONS_SQL), (E.silence_alerts, E.SILENCE_ALERTS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_equal_sql(spark, made, odd, job, sql):
    for folder in (made, odd):
        assert_same_rows(job(spark, folder).collect(), duck(sql, folder))


def test_an_empty_table(spark, made, tmp_path):
    spark.read.parquet(f"{made}/events.parquet").limit(0).write.parquet(str(tmp_path / "events.parquet"))
    for job in (E.error_last_purchase, E.user_sessions, E.session_load, E.click_conversions, E.silence_alerts,
                E.active_users, E.event_props_fields):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_the_width_of_slices_changes_nothing(spark, made):
    events = E.load_events(spark, made, "user_id", "ts", "event_id")
    want = [None, None, None]
    for width in (1800, 7200, 10**9):
        found = sessions(events, "user_id", "ts", E.PAUSE, width)
        results = [
            with_last_before(events, events, "user_id", "ts", width), found,
            with_overlaps(found.drop("n"), "first", "last", width),
        ]
        for k, result in enumerate(results):
            rows = sorted(map(repr, result.collect()))
            want[k] = want[k] or rows
            assert rows == want[k]


def test_sessions_merge_in_any_order(spark, made):
    events = E.load_events(spark, made, "user_id", "ts")
    whole = sessions(events, "user_id", "ts", E.PAUSE)
    parts = [sessions(events.where(F.pmod(F.xxhash64("ts"), F.lit(3)) == k), "user_id", "ts", E.PAUSE) for k in range(3)]
    assert_same_rows(merge_close(parts[2].union(parts[0]).union(parts[1]), ["user_id"], E.PAUSE).collect(), whole.collect())


def test_a_short_wait_gives_the_same_if_no_event_is_late(spark, made):
    # Both portions hold events of the whole month, so only one of them can arrive in time order.
    for job, sql in ((E.click_conversions, E.CLICK_CONVERSIONS_SQL), (E.silence_alerts, E.SILENCE_ALERTS_SQL)):
        assert_same_rows(job(spark, made, waves=1, arrives_within=60).collect(), duck(sql, made))


def test_a_stream_join_has_one_store_for_each_partition(spark, made, tmp_path):
    E.click_conversions(spark, made, work=str(tmp_path), waves=1)
    partition = tmp_path / "checkpoint/state/0/0"
    assert [*partition.glob("*.zip")] and not [*partition.glob("*/*.zip")]


class OneUser:
    """State and timers of one user in memory, with a count of the calls."""

    def __init__(self):
        self.runs, self.timers, self.calls = [], [], 0

    def __getattribute__(self, name):
        if name in ("exists", "get", "put", "clear", "listTimers", "registerTimer", "deleteTimer"):
            self.calls += 1
        return object.__getattribute__(self, name)

    getListState = lambda self, name, schema: self
    exists = lambda self: bool(self.runs)
    get = lambda self: iter(self.runs)
    put = lambda self, runs: setattr(self, "runs", list(runs))
    clear = lambda self: self.runs.clear()
    listTimers = lambda self: iter(self.timers)
    registerTimer = lambda self, at: self.timers.append(at)
    deleteTimer = lambda self, at: self.timers.remove(at)


def test_silence_watch_sends_only_what_changes():
    user, watch = OneUser(), E.SilenceWatch()
    watch.init(user)
    # The hours of events, the runs they leave, and the most calls this may take.
    for hours, runs, most in (
        ([100, 110], [(100, 110)], 3), ([105, 105, 100], [(100, 110)], 1), ([300], [(100, 110), (300, 300)], 2),
        ([10], [(10, 10), (100, 110), (300, 300)], 4), ([58], [(10, 110), (300, 300)], 4),
    ):
        user.calls = 0
        assert not [*watch.handleInputRows((1,), iter([pd.DataFrame({"at": [h * E.HOUR for h in hours]})]), None)]
        assert user.calls <= most
        assert user.runs == [(first * E.HOUR, last * E.HOUR) for first, last in runs]
        assert user.timers == [(runs[0][1] + 48) * 3_600_000 + 1]


def test_daily_summaries_answer_any_span(spark, odd):
    found = {(r.day, r.span_days): r for r in E.active_users(spark, odd).collect()}
    rows = duck("SELECT ts::DATE, user_id, value FROM events WHERE ts IS NOT NULL", odd)
    days = {d for d, _, _ in rows}
    assert len(found) == 3 * ((max(days) - min(days)).days + 1)
    for (day, span), r in found.items():
        inside = [(u, v) for d, u, v in rows if day - timedelta(days=span) < d <= day]
        users = len({u for u, _ in inside if u is not None})
        assert abs(r.users - users) <= max(1, 0.05 * users)
        values = [v for _, v in inside if v is not None]
        for q, estimate in ((0.5, r.median_value), (0.95, r.p95_value)):
            assert sum(v < estimate for v in values) <= (q + 0.02) * len(values)
            assert sum(v <= estimate for v in values) >= (q - 0.02) * len(values)


def test_days_and_users_without_values(spark, tmp_path):
    spark.sql("""SELECT 1L event_id, timestamp_ntz'2024-01-01 23:59:59' ts, CAST(NULL AS LONG) user_id, 'view' event_type,
        CAST(NULL AS DOUBLE) value, CAST(NULL AS STRING) props UNION ALL
        SELECT 2L, timestamp_ntz'2024-01-03 00:00:00', 7L, 'view', 4.5D, NULL""").write.parquet(str(tmp_path / "events.parquet"))
    got = [(str(r.day)[8:], r.span_days, r.users, r.median_value) for r in E.active_users(spark, str(tmp_path)).collect()]
    assert sorted(got) == [
        ("01", 1, 0, None), ("01", 7, 0, None), ("01", 28, 0, None), ("02", 1, 0, None), ("02", 7, 0, None),
        ("02", 28, 0, None), ("03", 1, 1, 4.5), ("03", 7, 1, 4.5), ("03", 28, 1, 4.5)]


def test_fields_of_any_json(spark, tmp_path):
    good = ['{"k": 1, "K": "1", "s": "q\\"\\u00e9\\n", "": null, "a.b": true}', "{}", None, ' {"o": {"y": [1, null]}, "l": []} ',
            '{"big": 123456789012345678901234567890123456789012345678901, "x": 1.50, "e": 2e3}']
    bad = ['{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}] x', '{"a": 1}} x', "[1]", "[{}]", "1", '"x"', "", " ",
           "null", "{'a': 1}", "{a: 1}", '{"a": 1,}', '{"a": NaN}']
    spark.createDataFrame([(k, t) for k, t in enumerate(good + bad)], "event_id long, props string").write.parquet(str(tmp_path / "events.parquet"))
    got = {(r.event_id, r.field): (r.type, r.value) for r in E.event_props_fields(spark, str(tmp_path)).collect()}
    names = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    for k, text in enumerate(good):
        for field, value in json.loads(text or "{}").items():
            kind, written = got.pop((k, field))
            assert kind == names[type(value)]
            assert (written if kind in ("string", "null") else json.loads(written)) == value
    assert got == {(len(good) + k, None): ("bad", text) for k, text in enumerate(bad)}


def test_order_totals(spark, sf001, odd):
    for folder in (sf001, odd):
        got = orders.order_value_totals(spark, folder).collect()
        assert_same_rows(got, duck(orders.ORDER_VALUE_TOTALS_SQL, folder), places=2)
        total = sum(r.orders for r in got if not (r.by_nation or r.by_priority or r.by_year))
        assert total == sum(r.orders for r in got if r.by_nation and not r.by_priority and not r.by_year)


def test_feed_totals_count_a_post_once(spark, odd):
    want = duck(feed_totals.FEED_DAILY_TOTALS_SQL, odd)
    assert_same_rows(feed_totals.feed_daily_totals(spark, odd, waves=3).collect(), want)
    assert_same_rows(feed_totals.feed_daily_totals(spark, odd, copies_within="400 days").collect(), want)

"""Jobs over the event table: what users did before an error, their visits, and how busy it was."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.operators.asof import with_last_before
from tidepool.operators.intervals import MICROS, merge_close, sessions, with_overlaps
from tidepool.session import scratch_path
from tidepool.sources.tables import table_path
from tidepool.streaming.files import read_batches, run_portions, store_batch

#: Declared, as files may hold the times without a time zone; they are in UTC.
EVENTS = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"

HOUR = 3600 * MICROS
#: A pause of this length ends a visit.
PAUSE = HOUR
#: A user without an event for longer than this has fallen silent.
SILENCE = 48 * HOUR

#: Size of the stored summaries: distinct users within about 1%, quantiles within half a percent of all values.
USERS_LOG2, VALUES_K = 14, 800

ERROR_LAST_PURCHASE_SQL = """
WITH ranked AS (
    SELECT e.rowid AS k, e.event_id, e.user_id, e.ts AS error_at, p.event_id AS purchase_id,
           p.ts AS purchased_at, p.value AS purchase_value,
           row_number() OVER (PARTITION BY e.rowid ORDER BY p.ts DESC NULLS LAST,
                              p.event_id DESC NULLS LAST, p.value DESC NULLS LAST) AS r
    FROM (SELECT *, row_number() OVER () AS rowid FROM events WHERE event_type = 'error') e
    LEFT JOIN (SELECT * FROM events WHERE event_type = 'purchase') p
    ON p.user_id = e.user_id AND p.ts < e.ts)
SELECT event_id, user_id, error_at, purchase_id, purchased_at, purchase_value FROM ranked WHERE r = 1
"""

USER_SESSIONS_SQL = """
WITH marked AS (
    SELECT user_id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 1 HOUR, true) AS starts
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
    SELECT user_id, ts, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS run
    FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, run
"""

SESSION_LOAD_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL})
SELECT a.user_id, a.session_start, a.session_end, count(*) - 1 AS overlapping
FROM s a JOIN s b ON b.session_start <= a.session_end AND b.session_end >= a.session_start
GROUP BY ALL
"""

CLICK_CONVERSIONS_SQL = """
SELECT c.event_id AS click_id, c.user_id, c.ts AS clicked_at, p.event_id AS purchase_id, p.ts AS purchased_at, p.value
FROM (SELECT * FROM events WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL) c
LEFT JOIN (SELECT * FROM events WHERE event_type = 'purchase') p
ON p.user_id = c.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 1 HOUR
"""

SILENCE_ALERTS_SQL = """
WITH times AS (
    SELECT user_id, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS following, max(ts) OVER () AS latest
    FROM (SELECT DISTINCT user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL))
SELECT user_id, ts AS silent_since, ts + INTERVAL 48 HOURS AS alert_at FROM times
WHERE coalesce(following, latest) > ts + INTERVAL 48 HOURS
"""


def load_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.schema(EVENTS).parquet(table_path(data_dir, "events")).select(*columns)


def error_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every error event with the user's latest purchase before it, for support cases."""
    events = load_events(spark, data_dir, "event_id", "user_id", "ts", "event_type", "value")
    errors = events.where("event_type = 'error'").select("event_id", "user_id", "ts")
    purchases = events.where("event_type = 'purchase'").select("user_id", "ts", "event_id", "value")
    return with_last_before(errors, purchases, "user_id", "ts").select(
        "row.event_id", "row.user_id", F.col("row.ts").alias("error_at"),
        F.col("last.event_id").alias("purchase_id"), F.col("last.ts").alias("purchased_at"),
        F.col("last.value").alias("purchase_value"),
    )


def _named(found: DataFrame) -> DataFrame:
    return found.select("user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), F.col("n").alias("events"))


def all_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions of all users, found in one batch."""
    return _named(sessions(load_events(spark, data_dir, "user_id", "ts"), "user_id", "ts", PAUSE))


def user_sessions(spark: SparkSession, data_dir: str, work: str | None = None, waves: int = 2) -> DataFrame:
    """Visits of every user, built while events arrive: first and last event, number of events.

    Each micro-batch stores the sessions among its own events. Sessions merge in any order, so
    reading the table merges what was stored: a late event extends a session or joins two, none
    is dropped, and a batch costs its own size only. A batch that is run again after a failure
    replaces what it had stored.
    """
    work = work or scratch_path(spark, "sessions")
    events = load_events(spark, data_dir, "user_id", "ts")

    def writer(stream: DataFrame):
        return stream.writeStream.foreachBatch(
            store_batch(f"{work}/sessions", lambda batch: sessions(batch, "user_id", "ts", PAUSE)))

    run_portions(events, work, waves, writer)
    stored = read_batches(spark, f"{work}/sessions", "user_id long, first timestamp, last timestamp, n long")
    return _named(merge_close(stored, ["user_id"], PAUSE))


def session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy the service was during each session: how many others overlap it in time."""
    return with_overlaps(all_sessions(spark, data_dir).drop("events"), "session_start", "session_end")


def _time_span(events: DataFrame) -> tuple[int, int]:
    """The first and the last time of the events, in microseconds."""
    first, last = events.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    return first or 0, last or 0


def _closing(events: DataFrame, at: int, kinds: list[str]) -> DataFrame:
    """One made row per kind at a late time, each of another user: it ends the wait for late rows."""
    rows = events.sparkSession.createDataFrame([(k, kind) for k, kind in enumerate(kinds)], "user_id long, event_type string")
    made = {"user_id": F.col("user_id"), "event_type": F.col("event_type"), "ts": F.timestamp_micros(F.lit(at))}
    return rows.select(*(made.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in events.schema))


def click_conversions(
    spark: SparkSession, data_dir: str, work: str | None = None, waves: int = 2,
    arrives_within: int | None = None,
) -> DataFrame:
    """Clicks with the purchases of the same user within the hour after, matched as both arrive.

    Clicks and purchases are two streams. A click without a purchase comes out once, when its
    hour is over and no purchase of that hour can arrive any more. ``arrives_within`` seconds
    bound how late an event may arrive; by default that is the table's whole time span, so no
    row is late whatever the order; only times before 1970 are late to any stream. Users are split by hour, so a busy one isn't a single task's:
    a click looks in its own hour, and a purchase waits in its own and the one before.
    """
    work = work or scratch_path(spark, "conversions")
    events = load_events(spark, data_dir, "event_id", "ts", "user_id", "event_type", "value").where(
        "event_type IN ('click', 'purchase') AND user_id IS NOT NULL AND ts IS NOT NULL")
    first, last = _time_span(events)
    bound = arrives_within or (last - first) // MICROS + 1

    def side(stream: DataFrame, kind: str) -> DataFrame:
        return stream.where(F.col("event_type") == kind).withWatermark("ts", f"{bound} seconds")

    def writer(stream: DataFrame, again: DataFrame):
        hour = F.floor(F.unix_micros("ts") / HOUR)
        clicks = side(stream, "click").select(
            F.col("event_id").alias("click_id"), "user_id", F.col("ts").alias("clicked_at"), hour.alias("hour"))
        purchases = side(again, "purchase").select(
            F.col("event_id").alias("purchase_id"), F.col("user_id").alias("buyer"), F.col("ts").alias("purchased_at"),
            "value", F.explode(F.array(hour, hour - 1)).alias("in_hour"))
        matched = clicks.join(purchases, F.expr(
            "user_id = buyer AND hour = in_hour AND purchased_at >= clicked_at AND purchased_at <= clicked_at + INTERVAL 1 HOUR"
        ), "left")
        return matched.drop("hour", "in_hour", "buyer").writeStream.format("parquet").option("path", f"{work}/matches")

    end = last + (bound + 2 * 3600) * MICROS
    run_portions(events, work, waves, writer, closing=_closing(events, end, ["click", "purchase"]), streams=2)
    return spark.read.schema("""click_id long, user_id long, clicked_at timestamp, purchase_id long,
        purchased_at timestamp, value double""").parquet(f"{work}/matches")


class SilenceWatch(StatefulProcessor):
    """Keeps when a user was active, as runs without a long pause, and reports runs that are over.

    A user has one timer, for the end of the first run, so its time is known from the runs. Each
    call to state or timers is an exchange with another process, so only changes are sent.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.runs = handle.getListState("runs", StructType([StructField("first", LongType()), StructField("last", LongType())]))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        runs = before = list(self.runs.get())
        for batch in rows:
            merged = []
            for first, last in sorted([*runs, *((at, at) for at in batch["at"].unique().tolist())]):
                if merged and first <= merged[-1][1] + SILENCE:
                    merged[-1] = merged[-1][0], max(last, merged[-1][1])
                else:
                    merged.append((first, last))
            runs = merged
        if runs != before:
            self.runs.put(runs)
        if not before or self.over_at(before) != self.over_at(runs):
            if before:
                self.handle.deleteTimer(self.over_at(before))
            self.handle.registerTimer(self.over_at(runs))
        return iter(())

    def over_at(self, runs: list[tuple[int, int]]) -> int:
        """When the first run is over, in milliseconds."""
        return (runs[0][1] + SILENCE) // 1000 + 1

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        runs = list(self.runs.get())
        over = [last for _, last in runs if last + SILENCE < now]
        left = runs[len(over):]
        # The timer that went off is deleted by Spark.
        if left:
            self.runs.put(left)
            self.handle.registerTimer(self.over_at(left))
        else:
            self.runs.clear()
        yield pd.DataFrame({"user_id": [key[0]] * len(over), "since": over})

    def close(self) -> None:
        pass


def silence_alerts(
    spark: SparkSession, data_dir: str, work: str | None = None, waves: int = 2,
    arrives_within: int | None = None,
) -> DataFrame:
    """Users who fall silent: an alert when 48 hours pass without any event of a user.

    The stream keeps the active times of each user and a timer that goes off when a silence has
    lasted, also for a user who never returns. ``arrives_within`` seconds bound how late an
    event may arrive, as for ``click_conversions``: an alert waits that long, so that no late
    event can belie it. State and timers survive a restart, and each alert is stored once.
    """
    work = work or scratch_path(spark, "silence")
    events = load_events(spark, data_dir, "user_id", "ts").where("user_id IS NOT NULL AND ts IS NOT NULL")
    first, last = _time_span(events)
    bound = arrives_within or (last - first) // MICROS + 1

    def writer(stream: DataFrame):
        watched = stream.withWatermark("ts", f"{bound} seconds").select("user_id", "ts", F.unix_micros("ts").alias("at"))
        alerts = watched.groupBy("user_id").transformWithStateInPandas(
            SilenceWatch(), "user_id long, since long", "Append", "EventTime")
        return alerts.writeStream.format("parquet").option("path", f"{work}/alerts")

    end = (last // 1000 + 1) * 1000 + bound * MICROS
    run_portions(events, work, waves, writer, closing=_closing(events, end, [""]))
    since = F.timestamp_micros("since")
    return spark.read.schema("user_id long, since long").parquet(f"{work}/alerts").where(F.col("since") + SILENCE < last).select(
        "user_id", since.alias("silent_since"), F.timestamp_micros(F.col("since") + SILENCE).alias("alert_at"))


def daily_summaries(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Store one small summary for each UTC day: sketches of its users and of its event values."""
    events = load_events(spark, data_dir, "ts", "user_id", "value").where("ts IS NOT NULL")
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / (24 * HOUR)).cast("int"))
    events.groupBy(day.alias("day")).agg(
        F.hll_sketch_agg("user_id", USERS_LOG2).alias("users"), F.kll_sketch_agg_double("value", VALUES_K).alias("values")
    ).write.parquet(path)
    return spark.read.parquet(path)


def combine_days(summaries: DataFrame, spans: list[int]) -> DataFrame:
    """Users and typical values of the last days, for every day and each number of days in ``spans``.

    Only the stored summaries are read: a span's summary is that of its days combined.
    """
    all_days = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    wanted = all_days.where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day")).select("day", F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
    ends = F.explode(F.sequence(F.lit(0), F.col("span_days") - 1))
    parts = wanted.select("day", "span_days", ends.alias("back")).withColumn("of", F.date_sub("day", F.col("back")))
    held = summaries.select(F.col("day").alias("of"), "users", "values")
    combined = parts.join(held, "of", "left").groupBy("day", "span_days").agg(
        F.hll_union_agg("users").alias("users"), F.kll_merge_agg_double("values").alias("values"))

    def quantile(q: float):
        some = F.kll_sketch_get_n_double("values") > 0
        return F.when(some, F.kll_sketch_get_quantile_double(F.when(some, F.col("values")), F.lit(q)))

    return combined.select(
        "day", "span_days", F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("users"),
        quantile(0.5).alias("median_value"), quantile(0.95).alias("p95_value"),
    )


def active_users(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Daily, weekly and four-weekly active users with typical event values, from daily summaries."""
    return combine_days(daily_summaries(spark, data_dir, path or scratch_path(spark, "daily-summaries")), [1, 7, 28])


def event_props_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event and field of its JSON properties, whatever fields occur.

    Properties that aren't one JSON object give a single row of type ``bad`` with their text.
    """
    props = load_events(spark, data_dir, "event_id", "props").where("props IS NOT NULL")
    # The parser ignores what follows a value. Text that closes one bracket early can't also
    # close the other, so the two together hold a single value only if the text does.
    alone = F.try_parse_json(F.concat(F.lit("["), "props", F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), "props", F.lit("}")))
    parsed = props.select("event_id", "props", F.when(
        inside.isNotNull() & F.schema_of_variant(alone).startswith("ARRAY<OBJECT<")
        & F.try_variant_get(alone, "$[1]", "variant").isNull(), F.try_variant_get(alone, "$[0]", "variant"),
    ).alias("object"))
    bad = parsed.where("object IS NULL").select(
        "event_id", F.lit(None).cast("string").alias("field"), F.lit("bad").alias("type"), F.col("props").alias("value"))
    fields = parsed.where("object IS NOT NULL").lateralJoin(spark.tvf.variant_explode(F.col("object").outer()))
    kind = F.schema_of_variant("value")
    named = (
        F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT<"), "object").when(kind.startswith("ARRAY<"), "array").otherwise("number")
    )
    # A number too long for a decimal is a double in a variant; its own text has all digits.
    written = F.from_json("props", "map<string, string>")[F.col("key")]
    text = F.when(kind == "DOUBLE", written).otherwise(F.try_variant_get("value", "$", "string"))
    return fields.select("event_id", F.col("key").alias("field"), named.alias("type"), text.alias("value")).union(bad)

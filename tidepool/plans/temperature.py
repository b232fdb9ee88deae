"""Thermometer jobs: Celsius conversion and the mean of readings above freezing.

Every non-NULL reading counts, fault codes included (no range check is applied), and
freezing itself (32 F, 0 C) is excluded by the strict comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.numeric import fahrenheit_to_celsius
from tidepool.sources.tables import load_table


def celsius(readings: DataFrame) -> DataFrame:
    return readings.select(
        "reading_id", "station", "taken_at", fahrenheit_to_celsius("temp_f").alias("temp_c")
    )


def above_freezing(readings: DataFrame) -> DataFrame:
    return readings.select("station", fahrenheit_to_celsius("temp_f").alias("temp_c")).where(
        F.col("temp_c") > 0
    )


def celsius_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading converted to Celsius, one row per input row."""
    return celsius(load_table(spark, data_dir, "temperature_readings"))


def mean_above_freezing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Celsius of the readings strictly above freezing (NULL when there are none)."""
    readings = load_table(spark, data_dir, "temperature_readings", ["station", "temp_f"])
    return above_freezing(readings).agg(F.avg("temp_c").alias("mean_c"))


def station_mean_above_freezing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: mean Celsius above freezing and the number of such readings."""
    readings = load_table(spark, data_dir, "temperature_readings", ["station", "temp_f"])
    means = above_freezing(readings).groupBy("station").agg(
        F.avg("temp_c").alias("mean_c"), F.count(F.lit(1)).alias("n")
    )
    return means.orderBy(F.col("mean_c").desc(), F.col("station"))


def _merge_runs(spells: DataFrame, by: list[str]) -> DataFrame:
    """Merge neighbours that are both frost or both not; ``first`` and ``last`` are (time, id)."""
    order = Window.partitionBy(*by).orderBy("first")
    starts = F.coalesce((F.col("frost") != F.lag("frost").over(order)).cast("long"), F.lit(1))
    return (
        spells.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
        .groupBy(*by, "run", "frost")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.min("low").alias("low"))
        .drop("run")
    )


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of readings at or below freezing per station, with length and lowest temperature.

    A station's readings are put in order day by day, so that a busy one isn't a single task's;
    the days' runs are then joined where a spell goes on.
    """
    readings = load_table(spark, data_dir, "temperature_readings").dropDuplicates(["reading_id"]).where(
        "temp_f IS NOT NULL AND temp_f NOT IN (-459, 999)")
    at = F.struct("taken_at", "reading_id")
    single = readings.select(
        "station", F.floor(F.unix_seconds("taken_at") / 86_400).alias("day"), (F.col("temp_f") <= 32).alias("frost"),
        at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("n"), F.col("temp_f").alias("low"),
    )
    spells = _merge_runs(_merge_runs(single, ["station", "day"]), ["station"]).where("frost")
    return spells.select(
        "station", F.col("first.reading_id").alias("first_reading"), F.col("first.taken_at").alias("started_at"),
        F.col("last.taken_at").alias("ended_at"), F.col("n").alias("readings"),
        fahrenheit_to_celsius("low").alias("min_c"),
    )


_CELSIUS = "(temp_f - 32) * 5.0 / 9.0"

CELSIUS_READINGS_SQL = f"""
SELECT reading_id, station, taken_at, {_CELSIUS} AS temp_c FROM temperature_readings
"""

MEAN_ABOVE_FREEZING_SQL = f"""
SELECT avg({_CELSIUS}) AS mean_c FROM temperature_readings WHERE {_CELSIUS} > 0
"""

STATION_MEAN_ABOVE_FREEZING_SQL = f"""
SELECT station, avg({_CELSIUS}) AS mean_c, count(*)::BIGINT AS n
FROM temperature_readings WHERE {_CELSIUS} > 0
GROUP BY station ORDER BY mean_c DESC, station
"""

FROST_SPELLS_SQL = """
WITH readings AS (
    SELECT reading_id, any_value(station) AS station, any_value(taken_at) AS taken_at, any_value(temp_f) AS temp_f
    FROM temperature_readings GROUP BY reading_id HAVING any_value(temp_f) NOT IN (-459, 999)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY taken_at, reading_id)
              - row_number() OVER (PARTITION BY station, temp_f <= 32 ORDER BY taken_at, reading_id) AS run
    FROM readings)
SELECT station, arg_min(reading_id, (taken_at, reading_id)) AS first_reading, min(taken_at) AS started_at,
       max(taken_at) AS ended_at, count(*) AS readings, (min(temp_f) - 32) * 5.0 / 9.0 AS min_c
FROM numbered WHERE temp_f <= 32 GROUP BY station, run
"""

"""Spreading a table over a fixed number of files, and reporting how rows fell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_shards(
    df: DataFrame, path: str, n_files: int, fmt: str = "parquet", **options: str
) -> None:
    """Replace ``path`` with ``df`` written as ``n_files`` files of format ``fmt``.

    ``repartition(n)`` deals rows round-robin, so every file gets a near-equal share
    (and none is empty while there are at least ``n_files`` rows), whatever the skew of
    any column. CSV files each carry their own header when ``header='true'``.
    """
    df.repartition(n_files).write.mode("overwrite").format(fmt).options(**options).save(path)


def file_row_counts(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """``file, n``: the row count of every data file under ``path`` holding rows.

    Uses the hidden ``_metadata.file_name`` column of file sources, so the count is an
    ordinary distributed aggregation and nothing is gathered on the driver.
    """
    rows = spark.read.format(fmt).options(**options).load(path)
    return (
        rows.select(F.col("_metadata.file_name").alias("file"))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("file")
    )


def partition_profile(df: DataFrame) -> DataFrame:
    """``partition, n``: how many rows each partition of ``df`` holds.

    A distributed count per partition id, for checking how evenly a repartition spread
    the rows without bringing any partition's rows to the driver.
    """
    return (
        df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("partition")
    )

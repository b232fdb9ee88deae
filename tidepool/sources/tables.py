"""Loading the named input tables of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally keeping only ``columns``.

    Selecting here (rather than later) is not needed for pruning - Catalyst pushes the
    projection into the scan either way - but it documents what each job reads.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df

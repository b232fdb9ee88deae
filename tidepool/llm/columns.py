"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.relational import broadcast_if_bounded
from tidepool.session import scratch_path

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once per row however often it is used."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for NULL."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def stored(df: DataFrame, job: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps then start from files that survive a lost executor, and what is computed
    from the text is computed once. ``batch_rows`` bounds how many rows Python functions get
    at once while it is written: fewer than usual where each row is a whole text.
    """
    spark, setting = df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    path, usual = scratch_path(spark, job), spark.conf.get(setting)
    try:
        if batch_rows:
            spark.conf.set(setting, batch_rows)
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, usual)
    return spark.read.schema(df.schema).parquet(path)


def document_key(id_column: str = "doc_id", text: str = "text") -> Column:
    """What names a document: its id with a hash of its text, as ids may repeat or be NULL."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document key isn't in the column ``doc`` of ``dropped``."""
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc"))
    return rows.join(broadcast_if_bounded(dropped.select("doc")), "doc", "left_anti").select("row.*")

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.sources.csv import ROUND_TRIP, escape_text, unescape_text
from tidepool.sources.shards import write_shards
from tidepool.streaming.files import drain, file_stream

TEXTS = [None, "", " ", "\\N", "\\", "\\n", "\\\\n", "\\s", "a\nb", "\r\n", "\r", "\"", '""', '"a","b"', "a,b ", " é\t", "\\\n", "NULL"]


def test_text_comes_back_unchanged(spark, tmp_path):
    schema = StructType([StructField("id", LongType()), StructField("text", StringType())])
    rows = list(enumerate(TEXTS))
    write_shards(escape_text(spark.createDataFrame(rows, schema)), str(tmp_path / "csv"), 3, "csv", **ROUND_TRIP,
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    back = unescape_text(spark.read.schema(schema).options(**ROUND_TRIP).csv(str(tmp_path / "csv")))
    assert sorted(map(tuple, back.collect())) == rows
    stream = unescape_text(file_stream(spark, str(tmp_path / "csv"), "csv", schema, 1, **ROUND_TRIP))
    drain(stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
          .option("checkpointLocation", str(tmp_path / "checkpoint")))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).select("id", F.col("text")).collect())) == rows

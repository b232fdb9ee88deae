"""Text files held as tables of lines (``file, line_no, line``), and staging them as files.

Inputs such as exports and link files arrive as one row per text line. Jobs either parse
the lines in place (a narrow, fully parallel map) or stage them back into text files
when a file reader or a file stream must see real files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.relational import broadcast_if_bounded

#: Up to so many files, what is known per file is broadcast.
MANY_FILES = 100_000


def is_blank(c: Column | str) -> Column:
    """Empty, or only spaces and control characters (what CSV readers skip)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(r"^[\x00-\x20]*$")


def file_headers(lines: DataFrame) -> DataFrame:
    """``file, header_no, header``: the first line of every file.

    The first line number per file is a hash aggregate on a number (partial before the
    shuffle, so a file holding a large share of all lines costs one partial row per
    task); its text is then picked by an equi-join on ``(file, line_no)``. There is one
    row per file, so that side is broadcast unless there are very many files, and no line
    is shuffled. Taking the text inside the aggregate would sort every line.
    """
    firsts = lines.groupBy("file").agg(F.min("line_no").alias("header_no"))
    return (
        lines.withColumnRenamed("line_no", "header_no")
        .join(broadcast_if_bounded(firsts, MANY_FILES), ["file", "header_no"])
        .select("file", "header_no", F.col("line").alias("header"))
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Adds each line's file header as ``header`` and its line number as ``header_no``.

    The header table has one row per file and is broadcast after its size is checked; with
    very many files adaptive execution splits skewed ones in a sort-merge join.
    """
    return lines.join(broadcast_if_bounded(file_headers(lines), MANY_FILES), "file", "inner")


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Lines other than those equal to their file's first line (compared exactly)."""
    return with_headers(lines).where(F.col("line") != F.col("header")).drop("header", "header_no")


def stage_line_files(
    lines: DataFrame, path: str, chunk_lines: int | None = None, header: bool = True
) -> str:
    """Write the lines back as text files under ``path``, one for each input file.

    With ``header`` the lines are in ``line_no`` order and the file's first line comes first,
    so CSV readers see a header. A caller who can do with several files per input file asks
    for them with ``chunk_lines``; each then starts with the header. Without ``header`` the
    lines are written where they are, in no particular order and possibly to several files.
    Read the folders ``path/file=<name>/`` back with ``recursiveFileLookup``.
    """
    if not header:
        lines.select("file", "line").write.mode("overwrite").partitionBy("file").text(path)
        return path
    chunk = (F.col("line_no") / F.lit(chunk_lines)).cast("long") if chunk_lines else F.lit(0)
    body = lines.select("file", chunk.alias("chunk"), "line_no", "line")
    headers = file_headers(lines)
    chunks = body.select("file", "chunk").distinct() if chunk_lines else headers.select(
        "file", F.lit(0).alias("chunk")
    )
    first = chunks.join(broadcast_if_bounded(headers, MANY_FILES), "file").select(
        "file", "chunk", F.lit(None).cast("long").alias("line_no"), F.col("header").alias("line")
    )
    rest = body.join(
        broadcast_if_bounded(headers.select("file", F.col("header_no").alias("line_no")), MANY_FILES),
        ["file", "line_no"], "left_anti",
    )
    (
        rest.unionByName(first)
        .repartition("file", "chunk")
        .sortWithinPartitions("file", "chunk", F.col("line_no").asc_nulls_first())
        .select("file", "chunk", "line")
        .write.mode("overwrite")
        .partitionBy("file", "chunk")
        .text(path)
    )
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``file, line_no, line``.

    ``file`` is the file's path. ``line_no`` is a unique, increasing key per line, not a
    1-based line number: text files carry no line numbers, and numbering them would
    need a pass over each whole file in one task.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )

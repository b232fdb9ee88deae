"""Document lengths from flat token files that have no index.

Such a file holds token ids only, each document followed by a separator. A large file is read
by several tasks, which search whole blocks of it at once. A block knows neither its offset in
the file nor whether a token is cut at its start, so it reports the separators for each way that
its bytes could line up with tokens. A prefix scan over the blocks' sizes then picks the right
one, and another one over their separators numbers the documents and finds where each began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.columns import stored

BLOCKS = """file string, file_size long, split long, place long, size long, head binary,
tail binary, ends array<array<long>>"""


def separator_places(data: bytes, separator: int, width: int) -> list[np.ndarray]:
    """Which tokens of ``data`` are separators, if 0, 1, ... bytes come before the first one."""
    found = []
    for skip in range(width):
        whole = max(0, len(data) - skip) // width
        ids = np.frombuffer(data, f"<u{width}", whole, skip) if whole else np.empty(0)
        found.append(np.flatnonzero(ids == separator))
    return found


def separator_blocks(spark: SparkSession, path: str, separator: int, width: int) -> DataFrame:
    """The blocks of all files in ``path`` with the separators in each.

    ``split`` and ``place`` order a file's blocks; ``head`` and ``tail`` are the bytes at a block's
    edges, where a token may be cut.
    """
    # Spark cuts files behind a given byte only. One of the separator's own is in every
    # document; the largest is seldom zero, which would be the most common byte of all.
    mark = bytes([max(separator.to_bytes(width, "little"))])
    pieces = spark.read.option("encoding", "ISO-8859-1").option(
        "lineSep", mark.decode("latin-1")
    ).text(path)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (file, size, split), part in batch.groupby(["file", "size", "split"], sort=False):
                data = mark.join([*part["piece"], b""])
                yield pd.DataFrame({
                    "file": [file], "file_size": [size], "split": [split],
                    "place": [part["place"].iat[0]], "size": [len(data)],
                    "head": [data[:width]], "tail": [data[-width:]],
                    "ends": [separator_places(data, separator, width)],
                })

    return pieces.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("piece"),
    ).mapInPandas(scan, BLOCKS)


def placed_blocks(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """For each block what the blocks before it in its file say about it.

    Of its tokens, the first whole one is number ``first_id`` of the file and starts behind
    ``skip`` bytes; ``joint`` tells whether these end a separator. ``earlier`` documents end before
    the block, and the next one starts at token ``open``. ``ids`` is the number of tokens of the
    file, given with its ``last`` block only.
    """
    in_order = Window.partitionBy("file").orderBy("split", "place")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # A block may be shorter than a token, so the start of one may lie several blocks back.
    tails = F.concat(*(
        F.coalesce(F.lag("tail", i).over(in_order), F.lit(b"")) for i in range(width, 0, -1)
    ))
    cut = F.concat(
        F.substring("tails", F.col("skip") - width, width - F.col("skip")),
        F.substring("head", F.lit(1), F.col("skip")),
    )
    return (
        blocks.select(
            "file", "split", "place", "size", "head", "tail",
            F.floor(F.col("file_size") / width).alias("file_ids"),
            F.transform("ends", lambda e: F.struct(
                F.size(e).alias("n"), F.try_element_at(e, F.lit(-1)).alias("last"))).alias("found"),
        )
        .withColumns({"offset": F.coalesce(F.sum("size").over(before), F.lit(0)), "tails": tails})
        .withColumn("skip", F.pmod(-F.col("offset"), F.lit(width)).cast("int"))
        .withColumns({
            "first_id": F.floor((F.col("offset") + F.col("skip")) / width),
            "joint": (F.col("skip") > 0) & (cut == F.lit(separator.to_bytes(width, "little"))),
            "found": F.get("found", F.col("skip")),
        })
        .withColumn("last_end", F.coalesce(
            F.col("first_id") + F.col("found.last"), F.when(F.col("joint"), F.col("first_id") - 1)))
        .select(
            "file", "split", "place", "skip", "first_id", "joint",
            F.coalesce(F.sum(F.col("found.n") + F.col("joint").cast("int")).over(before), F.lit(0)).alias("earlier"),
            F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)).alias("open"),
            F.when(F.lead("place").over(in_order).isNull(), F.col("file_ids")).alias("ids"),
        )
    )


def token_counts(
    spark: SparkSession, path: str, separator: int, width: int = 4, batch_pieces: int = 1000
) -> DataFrame:
    """Rows ``file, document, first_token, n_tokens`` for every document of the files in ``path``.

    Ids are little-endian unsigned integers of ``width`` bytes; a last incomplete id is ignored.
    Documents are numbered from 0 in each file, empty ones included. Tokens behind the last
    separator count as a document, too; an empty file has none. Files may have any size, one
    document up to 2 GB. A block is made of ``batch_pieces`` pieces between two equal bytes.
    """
    blocks = stored(
        separator_blocks(spark, path, separator, width), "token-separators", batch_rows=batch_pieces
    )
    # The scan moves a few numbers a block; the separators themselves are joined afterwards.
    placed = placed_blocks(blocks, separator, width)
    ends = F.concat(
        F.when(F.col("joint"), F.array(F.col("first_id") - 1)).otherwise(F.array().cast("array<long>")),
        F.transform(F.get("ends", F.col("skip")), lambda k: k + F.col("first_id")),
    )
    # The reader can't tell whether a file ends with the byte it is cut at, so there may be one
    # byte too many: tokens beyond the file's own don't count.
    own = F.filter(ends, lambda e: F.col("ids").isNull() | (e < F.col("ids")))
    unended = F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, "open") < F.col("ids")
    return (
        blocks.select("file", "split", "place", "ends").join(placed, ["file", "split", "place"])
        .select("file", "earlier", "open", "ids", own.alias("ends"))
        .withColumn("ends", F.when(unended, F.array_append("ends", F.col("ids"))).otherwise(F.col("ends")))
        .select("file", "earlier", "open", "ends", F.posexplode("ends").alias("k", "end"))
        .select(
            "file", (F.col("earlier") + F.col("k")).alias("document"),
            F.coalesce(F.get("ends", F.col("k") - 1) + 1, "open").alias("first_token"), "end",
        )
        .withColumn("n_tokens", F.col("end") - F.col("first_token")).drop("end")
    )

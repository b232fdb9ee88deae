"""Removing runs of lines that repeat across the corpus, found by winnowing.

Every stretch of lines of ``noise`` words or more has a hash. Of all stretches within the next
``sure`` words only the one of smallest hash is a fingerprint. The choice depends on the
lines alone, so two copies of a run of ``sure`` words choose the same fingerprint, wherever
they stand. Each fingerprint also has a key for every run that extends it line by line, one
way or the other. A run whose key occurred earlier in the corpus is deleted: the first place
of each key is a grouped minimum, so occurrences are never compared in pairs. A deleted line
always has an equal one earlier in the corpus, so one copy of everything stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tidepool.llm.columns import document_key, stored
from tidepool.operators.relational import broadcast_if_bounded
from tidepool.sources.tables import load_table

FINGERPRINTS = """fp long, id string, text_hash long, at int, n int, before array<long>,
after array<long>"""


def winnow(
    words: list[int], hashes: np.ndarray, noise: int, sure: int
) -> dict[int, tuple[int, int, int, int]]:
    """The fingerprints of a text's lines: first line -> (line after the last, hash, lo, hi).

    ``words`` and ``hashes`` are those of its lines that have a word. The fingerprint speaks for
    the lines ``lo`` to ``hi - 1``: those of every window that chose it, and those behind that
    are too few to fill the next window. So each line of a run of ``sure`` words is spoken for
    by a fingerprint inside that run.
    """
    total = [0, *accumulate(words)]
    ends = [bisect_left(total, t + noise) for t in total[:-1]]
    keys = [xxhash.xxh64_intdigest(hashes[i:end].tobytes()) for i, end in enumerate(ends)]
    limits = [*(bisect_left(total, t + sure) for t in total[:-1]), len(total)]
    chosen = {}
    for i, limit in enumerate(limits):
        if limit == len(total):
            break
        key, j = min((keys[j], j) for j in range(i, limit) if ends[j] <= limit)
        lo = chosen[j][2] if j in chosen else i
        chosen[j] = ends[j], key, lo, max(limit, limits[i + 1] - 1)
    return chosen


def run_keys(start: int, side: bytes, hashes: np.ndarray) -> np.ndarray:
    """A key for each run of lines that begins with the first of ``hashes``, shortest first.

    It stands for the fingerprint ``start`` and the ``side`` of it that the lines are on, too.
    """
    state, keys = xxhash.xxh64(side + start.to_bytes(8, "little")), []
    for line in hashes:
        state.update(line.tobytes())
        keys.append(state.intdigest())
    return np.array(keys, np.uint64).view(np.int64)


def fingerprints(docs: DataFrame, noise: int, sure: int) -> DataFrame:
    """Every fingerprint with its document, place, and the runs that extend it.

    ``before`` and ``after`` hold the keys of the runs that extend it by one line, two lines and
    so on, up to the last line it speaks for: about ``sure`` words each way at most.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, text_hash, text in batch.itertuples(index=False):
                lines = [(len(w), x) for x in text.split(b"\n") if (w := x.split())]
                hashes = np.array([xxhash.xxh64_intdigest(x) for _, x in lines], np.uint64)
                hashes = hashes.view(np.int64)
                chosen = winnow([n for n, _ in lines], hashes, noise, sure)
                for at, (end, key, lo, hi) in chosen.items():
                    before = run_keys(key, b"<", hashes[lo:at][::-1])
                    after = run_keys(key, b">", hashes[end:hi])
                    rows.append((key, id_, text_hash, at, end - at, before, after))
            out = pd.DataFrame(rows, columns=["fp", "id", "text_hash", "at", "n", "before", "after"])
            out["fp"] = out["fp"].astype("uint64").to_numpy().view(np.int64)
            yield out

    # As text, ids of any type pass through pandas unchanged, NULL ones included.
    id_type = docs.schema["doc"].dataType["id"].dataType
    return docs.select(
        F.col("doc.id").cast("string").alias("id"), "doc.text_hash",
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    ).mapInPandas(scan, FINGERPRINTS).withColumn("id", F.col("id").cast(id_type))


def repeated_runs(docs: DataFrame, noise: int, sure: int) -> DataFrame:
    """Per document the runs to delete: ``doc`` and ``runs``, pairs of line numbers.

    Only lines with a word are counted; the second number is that of the line after the run.
    """
    marks = stored(fingerprints(docs, noise, sure), "line-dedup-fingerprints", batch_rows=1000)
    shared = marks.groupBy("fp").agg(F.count("*").alias("uses")).where("uses > 1")
    end = F.col("at") + F.col("n")
    runs = marks.join(shared, "fp", "left_semi").select(
        F.struct(F.col("id").isNull().alias("last"), "id", "text_hash", "at").alias("place"),
        F.inline(F.concat(
            F.array(F.struct(F.col("fp").alias("key"), F.col("at").alias("lo"), end.alias("hi"))),
            F.transform("before", lambda key, i: F.struct(
                key.alias("key"), (F.col("at") - i - 1).alias("lo"), end.alias("hi"))),
            F.transform("after", lambda key, i: F.struct(
                key.alias("key"), F.col("at").alias("lo"), (end + i + 1).alias("hi"))),
        )),
    )
    # Stored before the join, so that a very common key can be split over several tasks there.
    firsts = stored(
        runs.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("uses"))
        .where("uses > 1").select("key", "first"),
        "line-dedup-firsts",
    )
    return (
        runs.join(firsts, "key").where(F.col("place") != F.col("first"))
        .groupBy("place").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .groupBy(F.struct("place.id", "place.text_hash").alias("doc"))
        .agg(F.collect_set(F.struct("lo", "hi")).alias("runs"))
    )


@pandas_udf(StringType())
def cut_runs(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Each text without the given runs; blank lines inside a run go with it."""

    def cut(text: str, spans: list[dict]) -> str:
        lines, number, drop = text.split("\n"), -1, set()
        for span in spans:
            drop.update(range(span["lo"], span["hi"]))
        kept = []
        for line in lines:
            blank = not line.encode().split()
            number += not blank
            if number not in drop or blank and number + 1 not in drop:
                kept.append(line)
        return "\n".join(kept)

    return pd.Series([cut(t, r) for t, r in zip(texts, runs, strict=True)], dtype="object")


def deduplicated(docs: DataFrame, noise: int = 25, sure: int = 50) -> DataFrame:
    """Every document as ``row`` with its new ``text`` and whether lines were ``cut``.

    Any run of whole lines with ``sure`` words or more that occurred earlier is deleted, and
    shorter ones of at least ``noise`` words where a fingerprint finds them. Earlier is the
    smaller ``doc_id``, a number or a text (NULL last), then the earlier line. Rows repeated
    whole are one document to this operator and are treated alike. NULL texts stay NULL; a text
    that consists of repeated lines only becomes empty; an empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc"), "text")
    runs = stored(repeated_runs(rows.select("doc", "text"), noise, sure), "line-dedup-runs")
    joined = rows.join(broadcast_if_bounded(runs, 200_000), "doc", "left")
    cut = F.col("runs").isNotNull()
    return joined.select(
        "row", cut.alias("cut"),
        F.when(
            cut,
            cut_runs(F.when(cut, F.col("text")).otherwise(""), F.coalesce("runs", F.array().cast("array<struct<lo:int,hi:int>>"))),
        ).otherwise(F.col("text")).alias("text"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that occurred before."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    return deduplicated(docs).select(
        "row.doc_id", "text",
        (F.length("row.text") - F.length("text")).cast("long").alias("removed_chars"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the columns they came with; ``text`` and ``n_chars`` are renewed."""
    new = deduplicated(docs)
    renewed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        renewed["n_chars"] = F.when(F.col("cut"), F.length("text").cast(kind)).otherwise(F.col("row.n_chars"))
    return new.select(*(renewed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))

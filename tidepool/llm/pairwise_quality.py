"""A quality score learnt from preference pairs (Bradley-Terry).

A good document is preferred to a bad one with the probability ``sigmoid(score(good) -
score(bad))``, where a score is a weighted sum of a text's measures. The weights are fitted by
logistic loss on the differences of measures in such pairs. The cutoff is the quantile of
scores below which, by the labels' shares, the bad documents lie.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import let, split_words, stored
from tidepool.llm.quality_rules import SYMBOLS, repeated_words
from tidepool.sources.tables import load_table

#: A document counts as good from this score on.
GOOD = 0.7


def text_measures(text: Column) -> Column:
    """What a score is made of: size, word shape, repetition and kinds of characters."""
    text = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.sqrt(F.length(F.regexp_replace(text, f"[^{pattern}]+", "")) / n)

    return F.concat(
        F.array(share(SYMBOLS), share(r"\p{Lu}"), share(r"\p{N}"), share("!?"), share(r"\n")),
        let(
            split_words(text),
            lambda w: F.array(
                F.log1p(F.size(w)),
                F.log1p(F.length(text) / F.greatest(F.size(w), F.lit(1))),
                F.sqrt(repeated_words(w) / F.greatest(F.size(w), F.lit(1))),
                F.size(F.array_distinct(w)) / F.greatest(F.size(w), F.lit(1)),
            ),
        ),
    )


def fit_preferences(
    good: np.ndarray, bad: np.ndarray, pairs: int = 8, ridge: float = 1e-3
) -> np.ndarray:
    """Weights that make good rows score above bad ones, each paired with ``pairs`` others."""
    n = max(len(good), len(bad))
    differences = np.concatenate(
        [good[np.arange(n) % len(good)] - bad[(np.arange(n) + k) % len(bad)] for k in range(pairs)]
    )
    scale = np.sqrt((differences**2).mean(axis=0)) + 1e-9
    x, w = differences / scale, np.zeros(differences.shape[1])
    for _ in range(50):
        lost = 1 / (1 + np.exp(np.clip(x @ w, -500, 500)))
        gradient = ridge * w - x.T @ lost / len(x)
        curvature = (x * (lost * (1 - lost))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return w / scale


def scored(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000
) -> DataFrame:
    """Rows ``doc_id, held_out, score``: the probability-like quality of every document.

    The weights are fitted on at most ``max_labelled`` good and as many bad documents, chosen
    by a hash of their ids, and the cutoff on all labelled ones. Documents with
    ``crc32(doc_id) % 4 = 2`` are held out: their labels are never used. NULL and empty texts
    are scored like others; repeated rows alike. Without labels of both kinds every score
    is 0.5; an empty table gives an empty result.
    """
    table = stored(
        docs.select(
            "doc_id",
            F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"),
            text_measures(F.col("text")).alias("x"),
        ),
        "pairwise-measures",
    )
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    train = stored(
        table.where(~F.col("held_out")).join(known, "doc_id").select("doc_id", "quality", "x"),
        "pairwise-labelled",
    )
    good, bad = (
        np.array([
            r.x for r in train.where(F.col("quality") == q)
            .orderBy(F.xxhash64("doc_id"), "x").limit(max_labelled).select("x").collect()
        ])
        for q in (1, 0)
    )
    if not len(good) or not len(bad):
        return table.select("doc_id", "held_out", F.lit(0.5).alias("score"))
    weights = fit_preferences(good, bad)
    raw = sum(F.col("x")[i] * float(w) for i, w in enumerate(weights))
    share = train.agg(F.avg(1 - F.col("quality"))).first()[0]
    # The mean of a quantile on either side puts the cutoff into the gap between the kinds.
    margin = 0.02 * min(share, 1 - share)
    sides = train.agg(F.percentile_approx(raw, [share - margin, share + margin], 100_000)).first()[0]
    cutoff = sum(sides) / 2 - float(np.log(GOOD / (1 - GOOD)))
    return table.select("doc_id", "held_out", (1 / (1 + F.exp(F.lit(cutoff) - raw))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it counts as good."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = load_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return scored(docs, labels).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

import os

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import pairwise_quality as P


def test_weights_recover_the_preference():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(0, 1, (2000, 3)) + [1, 0, 0], rng.normal(0, 1, (500, 3))
    w = P.fit_preferences(good, bad)
    # For unit normals a unit apart, the log-odds of a difference are 1 per unit.
    assert abs(w[0] - 1) < 0.15 and abs(w[1]) < 0.15 and abs(w[2]) < 0.15


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    out = P.document_scores(spark, data_dir).join(labels, "doc_id").where("held_out").toPandas()
    right = out["predicted"] == out["quality"]
    assert right[out["quality"] == 1].mean() > 0.95 and right[out["quality"] == 0].mean() > 0.9


def test_odd_tables(spark, odd):
    n = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    assert P.document_scores(spark, odd).where("score between 0 and 1").count() == n
    docs = spark.createDataFrame([(1, "", "a"), (None, None, None)], "doc_id long, text string, x string")
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    assert {r.score for r in P.scored(docs, labels).collect()} == {0.5}
    assert P.scored(docs.limit(0), labels).count() == 0

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.plans import affairs as S
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["affairs_split", "affairs_label", "affairs_category_index",
                                  "affairs_features", "affairs_test_shard_write",
                                  "affairs_single_feature_model"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = getattr(S, name)(spark, data_dir).collect()
    assert_same_rows(got, duck(getattr(S, name.upper() + "_SQL"), data_dir), places=7)


def test_label_buckets(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate([0, 1, 12, 100000, 100001, -1, None])],
                               "id long, affairs long")
    got = [r.label for r in S.with_label(df).orderBy("id").collect()]
    assert got == [0.0, 1.0, 1.0, 1.0, None, None, None]


def test_split_is_complete_and_repeatable(spark, sf001):
    a = S.affairs_split(spark, sf001)
    assert a.count() == S.load_table(spark, sf001, "affairs_survey").count()
    assert set(r.split for r in a.collect()) == {"train", "test"}
    assert sorted(a.collect()) == sorted(S.affairs_split(spark, sf001).collect())


def test_random_split_covers_every_row_once(spark, sf001):
    ids = [r.id for r in S.affairs_random_split(spark, sf001).collect()]
    survey = S.load_table(spark, sf001, "affairs_survey").select("id").collect()
    assert Counter(ids) == Counter(r.id for r in survey)


def _mle(X, y, iters=60):
    X = np.column_stack([np.ones(len(X)), X])
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        b += np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
    return b


def test_model_is_the_likelihood_maximum(spark, sf001):
    coef = {r.term: r.coefficient for r in S.affairs_model_fit(spark, sf001).collect()}
    feats = S.affairs_features(spark, sf001).where(F.col("split") == "train").collect()
    b = _mle(np.array([r.features for r in feats]), np.array([r.label for r in feats]))
    got = [coef["intercept"]] + [coef[f] for f in S.FEATURES]
    assert np.allclose(got, b, rtol=1e-4, atol=1e-6)


def test_stream_evaluation_matches_batch(spark, sf001, tmp_path):
    res = {r.set: r for r in S.stream_score_evaluate(spark, sf001, str(tmp_path / "e")).collect()}
    train_m = S.affairs_train_metrics(spark, sf001).first()
    assert res["train"].n == train_m.n
    assert res["train"].auc == pytest.approx(train_m.auc)
    feats = S.affairs_features(spark, sf001)
    assert res["test"].n == feats.where(F.col("split") == "test").count()
    streamed = S.affairs_stream_score(spark, sf001, str(tmp_path / "s"))
    assert streamed.count() == res["test"].n
    counted = spark.sql(f"SELECT count(id) AS n FROM {S.SCORES_VIEW}").first().n
    assert counted == res["test"].n
    probs = [r.probability for r in streamed.collect()]
    assert all(0.0 < p < 1.0 for p in probs)


def test_test_files_round_trip(spark, odd, tmp_path):
    path = str(tmp_path / "t")
    back = S.affairs_test_shard_write(spark, odd, path=path)
    files = spark.read.text(path).select(F.col("_metadata.file_name").alias("f")).distinct().count()
    assert files == 15
    survey = S.with_split(S.load_table(spark, odd, "affairs_survey"))
    expected = survey.where(F.col("split") == "test").drop("split")
    assert_same_rows(back.collect(), expected.collect())


def test_staged_text_comes_back_unchanged(spark, tmp_path):
    rows = [(i, 0, g, 30.5, 1.0, "yes", 1, 2, 3, 4, "test") for i, g in
            enumerate(["", None, " padded ", 'has "quotes", and', "back\\", "\\\\N"])]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.SURVEY_SCHEMA) + ", split string"
    S.stage_test_files(spark.createDataFrame(rows, columns), str(tmp_path / "t"), 2)
    back = {r.id: r.gender for r in S.read_test_files(spark, str(tmp_path / "t")).collect()}
    assert back == {r[0]: r[2] for r in rows}

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators import ml
from tidepool.plans import heart as H
from tests.conftest import assert_same_rows, duck


def test_age_bands(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate([0, 39, 40, 69, 70, 200, 201, -1, None])],
                               "id long, age long")
    got = [r.age_bucket for r in H.age_buckets(df).orderBy("id").collect()]
    assert got == [0.0, 0.0, 1.0, 3.0, 4.0, 4.0, None, None, None]


def test_codes_follow_frequency_then_value(spark):
    df = spark.createDataFrame([("z",), ("z",), ("q",), ("p",), (None,)], "sex string")
    assert ml.fit_codes(df, {"sex": "i"}).labelsArray[0] == ["z", "p", "q"]


def test_auc_and_accuracy_on_known_scores(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)],
                               "probability double, label double")
    df = df.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    n, auc, acc = ml.metrics(df)
    assert n == 4 and auc == pytest.approx(0.875) and acc == pytest.approx(0.75)
    assert ml.auc(df.where(F.col("label") == 1.0)) is None


@pytest.mark.parametrize("name", ["heart_age_buckets", "heart_category_index", "heart_features"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = getattr(H, name)(spark, data_dir).collect()
    assert_same_rows(got, duck(getattr(H, name.upper() + "_SQL"), data_dir))


def _mle(X, y, iters=50):
    """Newton's method for the logistic likelihood, as an independent check."""
    X = np.column_stack([np.ones(len(X)), X])
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (y - p)
        h = X.T @ (X * (p * (1 - p))[:, None])
        b += np.linalg.solve(h, g)
    return b


def test_coefficients_are_the_likelihood_maximum(spark, sf001):
    coef = {r.term: r.coefficient for r in H.heart_model_coefficients(spark, sf001).collect()}
    feats = H.heart_features(spark, sf001).where(F.col("dataset") == "training").collect()
    X = np.array([r.features for r in feats])
    y = np.array([r.label for r in feats])
    b = _mle(X, y)
    got = [coef["intercept"], coef["chol"], coef["age_bucket"], coef["sex_idx"]]
    assert np.allclose(got, b, rtol=1e-4, atol=1e-6)


def test_scores_and_metrics(spark, sf001, tmp_path):
    scored = H.heart_train_and_score(spark, sf001, str(tmp_path / "a"))
    feats = H.heart_features(spark, sf001)
    assert scored.count() == feats.count()
    coef = {r.term: r.coefficient for r in H.heart_model_coefficients(spark, sf001).collect()}
    joined = scored.join(feats, ["dataset", "id", "label"]).limit(50).collect()
    for r in joined:
        z = coef["intercept"] + sum(c * x for c, x in zip(
            [coef["chol"], coef["age_bucket"], coef["sex_idx"]], r.features))
        assert r.probability == pytest.approx(1 / (1 + np.exp(-z)), rel=1e-6)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    m = {r.dataset: r for r in H.heart_metrics(spark, sf001, str(tmp_path / "b")).collect()}
    rows = scored.collect()
    for ds in ["training", "testing"]:
        sub = [r for r in rows if r.dataset == ds]
        pos = [r.probability for r in sub if r.label == 1.0]
        neg = [r.probability for r in sub if r.label == 0.0]
        pairs = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert m[ds].n == len(sub)
        assert m[ds].auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-9)
        assert m[ds].accuracy == pytest.approx(sum(r.prediction == r.label for r in sub) / len(sub))


def test_stream_scores_equal_batch(spark, sf001, tmp_path):
    batch = H.heart_train_and_score(spark, sf001, str(tmp_path / "a")).where(
        F.col("dataset") == "testing").select("id", "label", "probability", "prediction")
    streamed = H.heart_stream_score(spark, sf001, str(tmp_path / "b"))
    assert_same_rows(streamed.collect(), batch.collect())

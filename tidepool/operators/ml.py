"""Classifier building blocks on MLlib: codes, buckets, pipelines, scores and metrics.

Models are unregularised logistic regressions with an intercept (MLlib's defaults
otherwise), fitted by distributed L-BFGS: each iteration is one aggregation over the
training rows, so fitting scales with the cluster and never gathers rows. Category codes
follow frequency in the fitting rows (most frequent gets 0), ties broken by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# Convergence settings for the likelihood fit: tight enough that the coefficients are
# the maximum-likelihood ones to many digits, not just MLlib's default tolerance.
MAX_ITER = 1000
TOL = 1e-10


def fit_codes(df: DataFrame, outputs: dict[str, str]) -> StringIndexerModel:
    """Codes for the non-NULL values of each input column, fitted in one pass.

    ``outputs`` maps each input column to its code column. Rows with an unseen or NULL
    value in any coded column are skipped when the codes are applied.
    """
    return StringIndexer(
        inputCols=list(outputs), outputCols=list(outputs.values()), handleInvalid="skip",
        stringOrderType="frequencyDesc",
    ).fit(df)


def code_table(df: DataFrame, codes: StringIndexerModel) -> DataFrame:
    """``column, value, frequency, idx`` for every coded value of every coded column.

    Frequencies come from one distributed count over all coded columns at once; the
    value order comes from the fitted indexer, whose label lists already live on the
    driver as part of the model.
    """
    spark = df.sparkSession
    columns = codes.getInputCols()
    labels = spark.createDataFrame(
        [(c, v, float(i)) for c, values in zip(columns, codes.labelsArray)
         for i, v in enumerate(values)],
        "column string, value string, idx double",
    )
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns
    ]))
    freq = (
        df.select(pairs.alias("p")).select("p.column", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("frequency"))
    )
    return labels.join(freq, ["column", "value"]).select(
        "column", "value", "frequency", "idx").orderBy("column", "idx")


def bucketizer(splits: Sequence[float], column: str, output: str) -> Bucketizer:
    """``[lo, hi)`` buckets numbered from 0; the last bucket also holds its upper bound.

    Values outside the splits must be removed (or set NULL) first: the bucketizer
    raises on them.
    """
    return Bucketizer(splits=list(splits), inputCol=column, outputCol=output)


def within(c: str, lo: float, hi: float) -> Column:
    """The value when ``lo <= c <= hi``, else NULL."""
    return F.when(F.col(c).between(lo, hi), F.col(c))


def logistic_regression(features: str = "features", label: str = "label") -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features, labelCol=label, regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, maxIter=MAX_ITER, tol=TOL,
    )


def fit_pipeline(train: DataFrame, stages: Sequence[Transformer | LogisticRegression]) -> PipelineModel:
    """Fit ``stages`` in order on ``train``; already-fitted stages just transform."""
    return Pipeline(stages=list(stages)).fit(train)


def assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=output)


def classifier(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability`` (modelled P(label = 1), a double) and ``prediction``."""
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array("probability").getItem(1)).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)
    )


def coefficients(spark: SparkSession, model: PipelineModel, names: Sequence[str]) -> DataFrame:
    """``term, coefficient``: the intercept and one row per feature, on the input scale."""
    lr = classifier(model)
    rows = [("intercept", float(lr.intercept))] + [
        (n, float(c)) for n, c in zip(names, lr.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _class_counts(label: str) -> list[Column]:
    return [
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).alias("neg"),
    ]


def auc(
    scored: DataFrame, probability: str = "probability", label: str = "label",
    counts: tuple[int, int] | None = None,
) -> float | None:
    """Area under the ROC curve: the share of (positive, negative) pairs ranked right.

    Ties count one half. MLlib's evaluator with ``numBins=0`` keeps every distinct score
    as a threshold (no down-sampling), sorting the scores across the cluster; the area
    of its exact ROC curve is this pair statistic. NULL when a class is missing;
    ``counts`` (positives, negatives) saves a pass when already known.
    """
    if counts is None:
        row = scored.agg(*_class_counts(label)).first()
        counts = (row.pos or 0, row.neg or 0)
    if not counts[0] or not counts[1]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(probability).cast("double"),
                                                  F.col(label).cast("double"))))


METRICS_SCHEMA = StructType([
    StructField("n", LongType()), StructField("auc", DoubleType()),
    StructField("accuracy", DoubleType()),
])


def metrics(scored: DataFrame, label: str = "label") -> tuple[int, float | None, float | None]:
    """``(n, auc, accuracy)`` of scored rows; accuracy is the share predicted right.

    One aggregation gives the row count, the accuracy and the class counts; the AUC
    then needs one distributed sort of the scores.
    """
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("prediction") == F.col(label), 1.0).otherwise(0.0)).alias("acc"),
        *_class_counts(label),
    ).first()
    area = auc(scored, label=label, counts=(agg.pos or 0, agg.neg or 0))
    return int(agg.n), area, agg.acc

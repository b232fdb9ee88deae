"""Clinic diagnosis model: age bands, category codes, a logistic regression and its scores.

Features, in order: cholesterol, age band (split points 0, 40, 50, 60, 70, 200; the last
band includes 200) and the sex code. The label is the code of the diagnosis ``pred``.
Codes are ordered by frequency in the training file, so with two diagnoses the rarer one
is label 1. A record is usable when cholesterol, age and sex are present, the age lies
within 0..200, and its sex and diagnosis have codes; the rest are left out.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.operators import ml
from tidepool.session import scratch_path
from tidepool.sources.csv import ROUND_TRIP, escape_text, unescape_text
from tidepool.sources.shards import write_shards
from tidepool.sources.tables import load_table
from tidepool.streaming.files import drain, file_stream

# The clinic files' declared columns, in file order.
HEART_SCHEMA = StructType([
    StructField("id", LongType()), StructField("age", LongType()),
    StructField("sex", StringType()), StructField("chol", LongType()),
    StructField("pred", StringType()),
])

AGE_SPLITS = [0.0, 40.0, 50.0, 60.0, 70.0, 200.0]
FEATURES = ["chol", "age_bucket", "sex_idx"]
STAGED_FILES = 4


def age_buckets(df: DataFrame) -> DataFrame:
    """Adds ``age_bucket``: the age band, NULL for a missing or out-of-range age."""
    ranged = df.withColumn("_age", ml.within("age", AGE_SPLITS[0], AGE_SPLITS[-1]).cast("double"))
    return ml.bucketizer(AGE_SPLITS, "_age", "age_bucket").transform(ranged).drop("_age")


def usable(df: DataFrame) -> DataFrame:
    """Rows with every model input present and an age inside the bands."""
    return df.where(
        F.col("chol").isNotNull() & F.col("sex").isNotNull()
        & F.col("age").between(AGE_SPLITS[0], AGE_SPLITS[-1])
    )


def fit_codes(train: DataFrame):
    """Sex and diagnosis codes from all training rows."""
    return ml.fit_codes(train, {"sex": "sex_idx", "pred": "label"})


def fit_model(train: DataFrame) -> PipelineModel:
    """Codes from all training rows, then age bands, features and the model on usable rows."""
    stages = [
        fit_codes(train),
        ml.bucketizer(AGE_SPLITS, "age", "age_bucket"),
        ml.assembler(FEATURES),
        ml.logistic_regression(),
    ]
    return ml.fit_pipeline(usable(train), stages)


def stage_csv(df: DataFrame, path: str, n_files: int = STAGED_FILES) -> str:
    """Write ``df`` as CSV files with a header each, keeping every text value as it is."""
    write_shards(escape_text(df), path, n_files, "csv", **ROUND_TRIP, ignoreLeadingWhiteSpace="false",
                 ignoreTrailingWhiteSpace="false")
    return path


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Staged clinic CSV read with the declared schema, bound by position."""
    return unescape_text(spark.read.schema(HEART_SCHEMA).options(**ROUND_TRIP).csv(path))


def _staged_inputs(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    train = stage_csv(load_table(spark, data_dir, "heart_training"), f"{work}/training")
    test = stage_csv(load_table(spark, data_dir, "heart_testing"), f"{work}/testing")
    return read_staged(spark, train), read_staged(spark, test)


def heart_age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age band of every record of both files."""
    parts = [
        age_buckets(load_table(spark, data_dir, name)).select(
            F.lit(label).alias("dataset"), "id", "age", "age_bucket")
        for name, label in [("heart_training", "training"), ("heart_testing", "testing")]
    ]
    return parts[0].unionByName(parts[1])


def heart_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of sex and diagnosis values by frequency in the training file."""
    train = load_table(spark, data_dir, "heart_training")
    return ml.code_table(train, fit_codes(train))


def heart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every usable record: ``[chol, age band, sex code]`` and the label."""
    train = load_table(spark, data_dir, "heart_training")
    test = load_table(spark, data_dir, "heart_testing")
    stages = [fit_codes(train), ml.bucketizer(AGE_SPLITS, "age", "age_bucket")]
    prep = PipelineModel(stages=stages)
    parts = [
        prep.transform(usable(df)).select(
            F.lit(label).alias("dataset"), "id",
            F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"), "label")
        for df, label in [(train, "training"), (test, "testing")]
    ]
    return parts[0].unionByName(parts[1])


def heart_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the diagnosis model, on the input scale."""
    model = fit_model(load_table(spark, data_dir, "heart_training"))
    return ml.coefficients(spark, model, FEATURES)


def score_both(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """``dataset, id, label, probability, prediction`` for usable testing, then training rows."""
    parts = [
        ml.score(model, usable(df)).select(
            F.lit(label).alias("dataset"), "id", "label", "probability", "prediction")
        for df, label in [(test, "testing"), (train, "training")]
    ]
    return parts[0].unionByName(parts[1])


def heart_train_and_score(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Fit on the staged training file, then score the testing and training records."""
    train, test = _staged_inputs(spark, data_dir, work or scratch_path(spark, "heart"))
    return score_both(fit_model(train), train, test)


def heart_metrics(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Rows, AUC and accuracy of the model on training and on testing records."""
    scored = heart_train_and_score(spark, data_dir, work).persist()
    try:
        rows = [(name, *ml.metrics(scored.where(F.col("dataset") == name)))
                for name in ["training", "testing"]]
    finally:
        scored.unpersist()
    return spark.createDataFrame(rows, "dataset string, n bigint, auc double, accuracy double")


def heart_stream_score(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Testing records scored as their CSV files arrive on a stream, one file per trigger."""
    work = work or scratch_path(spark, "heart_stream")
    train = load_table(spark, data_dir, "heart_training")
    model = fit_model(train)
    stage_csv(load_table(spark, data_dir, "heart_testing"), f"{work}/incoming")
    stream = unescape_text(file_stream(spark, f"{work}/incoming", "csv", HEART_SCHEMA, 1, **ROUND_TRIP))
    scored = ml.score(model, usable(stream)).select("id", "label", "probability", "prediction")
    drain(scored.writeStream.format("parquet").outputMode("append")
          .option("path", f"{work}/scored").option("checkpointLocation", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/scored")


AGE_BUCKET_SQL = """(CASE WHEN age IS NULL OR age < 0 OR age > 200 THEN NULL WHEN age < 40 THEN 0
  WHEN age < 50 THEN 1 WHEN age < 60 THEN 2 WHEN age < 70 THEN 3 ELSE 4 END)::DOUBLE"""

HEART_AGE_BUCKETS_SQL = f"""
SELECT 'training' AS dataset, id, age, {AGE_BUCKET_SQL} AS age_bucket FROM heart_training
UNION ALL
SELECT 'testing', id, age, {AGE_BUCKET_SQL} FROM heart_testing
"""

_CODES = """
WITH codes AS (
  SELECT 'sex' AS "column", sex AS value, count(*)::BIGINT AS frequency FROM heart_training
  WHERE sex IS NOT NULL GROUP BY sex
  UNION ALL
  SELECT 'pred', pred, count(*)::BIGINT FROM heart_training WHERE pred IS NOT NULL GROUP BY pred
), coded AS (
  SELECT *, (row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, value) - 1)::DOUBLE
    AS idx FROM codes
)
"""

HEART_CATEGORY_INDEX_SQL = _CODES + 'SELECT "column", value, frequency, idx FROM coded'

HEART_FEATURES_SQL = _CODES + f"""
, rows AS (
  SELECT 'training' AS dataset, * FROM heart_training
  UNION ALL SELECT 'testing', * FROM heart_testing
)
SELECT r.dataset, r.id, [r.chol::DOUBLE, {AGE_BUCKET_SQL.replace('age', 'r.age')}, s.idx] AS features,
       p.idx AS label
FROM rows r
JOIN coded s ON s."column" = 'sex' AND s.value = r.sex
JOIN coded p ON p."column" = 'pred' AND p.value = r.pred
WHERE r.chol IS NOT NULL AND r.age BETWEEN 0 AND 200
"""

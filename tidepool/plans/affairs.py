"""Marriage-survey model: a repeatable split, a binary label, codes and a logistic regression.

The label is 1 when a respondent reported at least one affair (buckets [0, 1) and
[1, 100000], the last bound included). Features, in order: age, years married,
religiousness, education, occupation, rating, the gender code and the children code,
codes taken by frequency among the training rows. The model is trained on the training
side of a 67/33 split and the held-out side is scored as CSV files arriving on a stream.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StringType, StructField, StructType

from tidepool.functions.hashing import hash_percent
from tidepool.operators import ml
from tidepool.session import scratch_path
from tidepool.sources.csv import ROUND_TRIP, escape_text, unescape_text
from tidepool.sources.shards import write_shards
from tidepool.sources.tables import load_table
from tidepool.streaming.files import drain, file_stream

# The survey file's declared columns, in file order.
SURVEY_SCHEMA = StructType([
    StructField("id", LongType()), StructField("affairs", LongType()),
    StructField("gender", StringType()), StructField("age", FloatType()),
    StructField("yearsmarried", FloatType()), StructField("children", StringType()),
    StructField("religiousness", LongType()), StructField("education", LongType()),
    StructField("occupation", LongType()), StructField("rating", LongType()),
])

SEED = 42
TRAIN_PERCENT = 67
LABEL_SPLITS = [0.0, 1.0, 100000.0]
NUMERIC = ["age", "yearsmarried", "religiousness", "education", "occupation", "rating"]
FEATURES = NUMERIC + ["gender_idx", "children_idx"]
TEST_FILES = 15


def with_split(df: DataFrame, seed: int = SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Adds ``split``: 'train' or 'test' from a hash of the id, the same on every run.

    Unlike ``randomSplit``, the side depends on the row's id only - not on how rows are
    partitioned or ordered - and repeated rows share a side.
    """
    side = F.when(hash_percent(F.col("id"), seed) < train_percent, "train").otherwise("test")
    return df.withColumn("split", side)


def with_label(df: DataFrame) -> DataFrame:
    """Adds ``label``: 0.0 for no affair, 1.0 for one or more, NULL outside the splits."""
    ranged = df.withColumn(
        "_affairs", ml.within("affairs", LABEL_SPLITS[0], LABEL_SPLITS[-1]).cast("double"))
    return ml.bucketizer(LABEL_SPLITS, "_affairs", "label").transform(ranged).drop("_affairs")


def usable(df: DataFrame) -> DataFrame:
    """Rows with every numeric input present and an affairs count inside the splits."""
    cond = F.col("affairs").between(LABEL_SPLITS[0], LABEL_SPLITS[-1])
    for c in NUMERIC:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_codes(train: DataFrame):
    """Gender and children codes from all training rows."""
    return ml.fit_codes(train, {"gender": "gender_idx", "children": "children_idx"})


def _prep_stages(codes) -> list:
    return [codes, ml.bucketizer(LABEL_SPLITS, "affairs", "label")]


def fit_model(train: DataFrame) -> PipelineModel:
    """Codes from all training rows; label, features and the model from the usable ones."""
    stages = _prep_stages(fit_codes(train)) + [ml.assembler(FEATURES), ml.logistic_regression()]
    return ml.fit_pipeline(usable(train), stages)


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(load_table(spark, data_dir, "affairs_survey"))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _survey(spark, data_dir).where(F.col("split") == "train")


def affairs_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each survey row's side of the repeatable 67/33 split."""
    return _survey(spark, data_dir).select("id", "split")


def affairs_random_split(
    spark: SparkSession, data_dir: str, seed: int = SEED, train_share: float = 0.67
) -> DataFrame:
    """Each row's side of a seeded random split drawn after sorting by id.

    ``randomSplit`` samples each partition with the seed, so the sides depend on how the
    sorted rows are partitioned: the same seed can give different sides on another
    cluster. ``affairs_split`` is the repeatable alternative.
    """
    survey = load_table(spark, data_dir, "affairs_survey").sort("id")
    train, test = survey.randomSplit([train_share, 1.0 - train_share], seed)
    return train.select("id", F.lit("train").alias("split")).unionByName(
        test.select("id", F.lit("test").alias("split")))


def affairs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary affair label of every survey row."""
    return with_label(load_table(spark, data_dir, "affairs_survey")).select("id", "affairs", "label")


def affairs_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of gender and children values by frequency among training rows."""
    train = _train(spark, data_dir)
    return ml.code_table(train, fit_codes(train))


def _features(prep: PipelineModel, df: DataFrame) -> DataFrame:
    return prep.transform(usable(df)).select(
        "split", "id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        "label")


def affairs_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every usable row with its label and split side."""
    survey = _survey(spark, data_dir)
    prep = PipelineModel(stages=_prep_stages(fit_codes(survey.where(F.col("split") == "train"))))
    return _features(prep, survey)


def affairs_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the affair model, on the input scale."""
    model = fit_model(_train(spark, data_dir))
    return ml.coefficients(spark, model, FEATURES)


def affairs_train_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, AUC and accuracy of the affair model on its own training rows."""
    train = _train(spark, data_dir)
    scored = ml.score(fit_model(train), usable(train))
    return spark.createDataFrame([ml.metrics(scored)], ml.METRICS_SCHEMA)


def affairs_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Rows, AUC and accuracy of the affair model on each fold, fitted on the other folds.

    Shows how far the model's quality depends on the split. A fold without usable rows is
    left out.
    """
    survey = load_table(spark, data_dir, "affairs_survey").withColumn(
        "fold", hash_percent(F.col("id"), SEED, folds).cast("int")).persist()
    try:
        results = []
        for fold in range(folds):
            others = survey.where(F.col("fold") != fold)
            if usable(others).isEmpty():
                continue
            scored = ml.score(fit_model(others), usable(survey.where(F.col("fold") == fold)))
            results.append((fold, *ml.metrics(scored)))
    finally:
        survey.unpersist()
    return spark.createDataFrame(
        [r for r in results if r[1]], "fold int, n bigint, auc double, accuracy double")


def stage_test_files(survey: DataFrame, path: str, n_files: int = TEST_FILES) -> str:
    """Write the held-out rows, all ten columns, as ``n_files`` CSV files with headers.

    Text is escaped, blanks at either end of it are kept (Spark trims them on write by
    default) and floats are written in their shortest exact form, so reading the files
    back with the declared schema returns the rows unchanged.
    """
    test = survey.where(F.col("split") == "test").select(*SURVEY_SCHEMA.fieldNames())
    write_shards(escape_text(test), path, n_files, "csv", **ROUND_TRIP, ignoreLeadingWhiteSpace="false",
                 ignoreTrailingWhiteSpace="false")
    return path


def read_test_files(spark: SparkSession, path: str) -> DataFrame:
    return unescape_text(spark.read.schema(SURVEY_SCHEMA).options(**ROUND_TRIP).csv(path))


def affairs_test_shard_write(
    spark: SparkSession, data_dir: str, path: str | None = None, n_files: int = TEST_FILES
) -> DataFrame:
    """Stage the held-out rows as CSV files; return them as read back."""
    path = stage_test_files(_survey(spark, data_dir), path or scratch_path(spark, "affairs_test"),
                            n_files)
    return read_test_files(spark, path)


SCORES_VIEW = "affairs_test_scores"


def score_test_stream(spark: SparkSession, model: PipelineModel, incoming: str, work: str) -> DataFrame:
    """Score the staged held-out files as a stream, one file per trigger, appending once.

    The result table is also registered under the SQL name ``affairs_test_scores``.
    """
    stream = unescape_text(file_stream(spark, incoming, "csv", SURVEY_SCHEMA, 1, **ROUND_TRIP))
    scored = ml.score(model, usable(stream)).select("id", "label", "probability", "prediction")
    drain(scored.writeStream.format("parquet").outputMode("append")
          .option("path", f"{work}/scored").option("checkpointLocation", f"{work}/checkpoint"))
    spark.read.parquet(f"{work}/scored").createOrReplaceTempView(SCORES_VIEW)
    return spark.table(SCORES_VIEW)


def affairs_stream_score(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The held-out rows scored by the affair model as their files arrive."""
    work = work or scratch_path(spark, "affairs_stream")
    survey = _survey(spark, data_dir)
    model = fit_model(survey.where(F.col("split") == "train"))
    incoming = stage_test_files(survey, f"{work}/incoming")
    return score_test_stream(spark, model, incoming, work)


def stream_score_evaluate(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Split, train, score the held-out rows as a stream, and report both sides' metrics."""
    work = work or scratch_path(spark, "affairs_evaluate")
    survey = _survey(spark, data_dir)
    train = survey.where(F.col("split") == "train")
    model = fit_model(train)
    incoming = stage_test_files(survey, f"{work}/incoming")
    streamed = score_test_stream(spark, model, incoming, work)
    rows = [("train", *ml.metrics(ml.score(model, usable(train)))),
            ("test", *ml.metrics(streamed))]
    return spark.createDataFrame(rows, "set string, n bigint, auc double, accuracy double")


def affairs_single_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-feature model (has children) whose fitted probabilities are group rates."""
    train = with_label(_train(spark, data_dir)).where(
        F.col("label").isNotNull() & F.col("children").isNotNull()
    ).withColumn("children_yes", F.when(F.col("children") == "yes", 1.0).otherwise(0.0))
    model = ml.fit_pipeline(train, [ml.assembler(["children_yes"]), ml.logistic_regression()])
    scored = ml.score(model, train)
    return scored.groupBy("children_yes").agg(
        F.count(F.lit(1)).alias("n"), F.first("probability").alias("probability")
    ).orderBy("children_yes")


# Expected results in DuckDB SQL.

SPLIT_SQL_EXPR = (f"CASE WHEN ('0x' || substr(md5('{SEED}:' || id::VARCHAR), 1, 8))::BIGINT % 100 "
                  f"< {TRAIN_PERCENT} THEN 'train' ELSE 'test' END")

AFFAIRS_SPLIT_SQL = f"SELECT id, {SPLIT_SQL_EXPR} AS split FROM affairs_survey"

AFFAIRS_LABEL_SQL = """
SELECT id, affairs, (CASE WHEN affairs IS NULL OR affairs < 0 OR affairs > 100000 THEN NULL
                          WHEN affairs < 1 THEN 0 ELSE 1 END)::DOUBLE AS label
FROM affairs_survey
"""

_CODES = f"""
WITH s AS (SELECT *, {SPLIT_SQL_EXPR} AS split FROM affairs_survey),
codes AS (
  SELECT 'gender' AS "column", gender AS value, count(*)::BIGINT AS frequency FROM s
  WHERE split = 'train' AND gender IS NOT NULL GROUP BY gender
  UNION ALL
  SELECT 'children', children, count(*)::BIGINT FROM s
  WHERE split = 'train' AND children IS NOT NULL GROUP BY children
), coded AS (
  SELECT *, (row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, value) - 1)::DOUBLE
    AS idx FROM codes
)
"""

AFFAIRS_CATEGORY_INDEX_SQL = _CODES + 'SELECT "column", value, frequency, idx FROM coded'

AFFAIRS_FEATURES_SQL = _CODES + """
SELECT s.split, s.id,
       [s.age::DOUBLE, s.yearsmarried::DOUBLE, s.religiousness::DOUBLE, s.education::DOUBLE,
        s.occupation::DOUBLE, s.rating::DOUBLE, g.idx, c.idx] AS features,
       (CASE WHEN s.affairs < 1 THEN 0 ELSE 1 END)::DOUBLE AS label
FROM s
JOIN coded g ON g."column" = 'gender' AND g.value = s.gender
JOIN coded c ON c."column" = 'children' AND c.value = s.children
WHERE s.affairs BETWEEN 0 AND 100000 AND s.age IS NOT NULL AND s.yearsmarried IS NOT NULL
  AND s.religiousness IS NOT NULL AND s.education IS NOT NULL AND s.occupation IS NOT NULL
  AND s.rating IS NOT NULL
"""

AFFAIRS_TEST_SHARD_WRITE_SQL = f"""
SELECT id, affairs, gender, age, yearsmarried, children, religiousness, education, occupation,
       rating
FROM affairs_survey WHERE NOT ({SPLIT_SQL_EXPR} = 'train')
"""

AFFAIRS_SINGLE_FEATURE_MODEL_SQL = f"""
WITH t AS (
  SELECT CASE WHEN children = 'yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS children_yes,
         CASE WHEN affairs < 1 THEN 0.0 ELSE 1.0 END AS label
  FROM affairs_survey
  WHERE {SPLIT_SQL_EXPR} = 'train' AND children IS NOT NULL AND affairs BETWEEN 0 AND 100000
)
SELECT children_yes, count(*)::BIGINT AS n, avg(label)::DOUBLE AS probability
FROM t GROUP BY children_yes ORDER BY children_yes
"""

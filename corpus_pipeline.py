"""From raw documents to training tokens.

Each stage takes the documents that its predecessor kept, stored as Parquet in between, so a
stage that fails is repeated from there. All but the last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from tidepool.session import scratch_path
from tidepool.sources.tables import load_table

STAGES = [
    ("quality rules", quality_rules.keep_good),
    ("line dedup", line_dedup.drop_repeated_lines),
    ("near-duplicates", simhash.keep_one_of_each),
    ("benchmark decontamination", decontamination.drop_contaminated),
    ("tokens", byte_bpe.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document of ``<data_dir>/documents.parquet`` that is kept."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

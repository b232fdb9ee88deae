import os

import corpus_pipeline


def test_pipeline(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    n = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).count()
    out = corpus_pipeline.run(spark, data_dir).collect()
    assert 0 < len(out) < n
    assert all(len(r.ids) == 4 * r.n_tokens for r in out)
    assert len({bytes(r.ids) for r in out}) == len(out)

from tidepool.__main__ import jobs, main


def test_every_plan_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ["trending_tags", "ranked_pages", "tweet_csv_ingest", "heart_metrics",
                 "trending_tags_stream_update", "allstar_roster"]:
        assert name in listed
    assert "explode_tags" not in jobs()


def test_job_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["tag_totals", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("tag").distinct().count()

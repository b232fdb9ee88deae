"""Physical-plan checks: work stays in the JVM, scans read only what jobs use, and
counts aggregate partially before shuffling."""

import pytest

from tidepool.plans import allstars, export, heart, links, people, temperature, tweets

BATCH_JOBS = [
    tweets.tweet_tags, tweets.tag_window_counts, tweets.trending_tags, tweets.top_tags_per_window,
    tweets.tag_totals, tweets.likes_by_lang, tweets.distinct_tags_per_window_approx,
    temperature.celsius_readings, temperature.station_mean_above_freezing,
    people.people_hand_parse, people.people_parse_rejects, people.cohort_counts_by_state,
    people.people_csv_load, allstars.allstar_enrichment, links.link_edges, links.backlink_report,
    links.backlink_counts, links.rank_contributions, export.tweet_csv_permissive,
    heart.heart_age_buckets, heart.heart_features,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan


def test_trending_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(tweets.trending_tags(spark, sf001))
    assert "ReadSchema: struct<created_at:timestamp,hashtags:string>" in plan
    assert "IsNotNull(hashtags)" in plan
    assert "partial_count" in plan


def test_mean_scan_reads_one_column(spark, sf001):
    plan = _plan(temperature.mean_above_freezing(spark, sf001))
    assert "ReadSchema: struct<temp_f:bigint>" in plan


def test_link_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(links.backlink_counts(spark, sf001))
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_roster_filter_reaches_the_parquet_scan(spark, sf001, tmp_path):
    plan = _plan(allstars.allstar_roster(spark, sf001, path=str(tmp_path / "r")))
    assert "EqualTo(name,Colorado Rockies)" in plan

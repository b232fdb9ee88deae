"""Jobs that combine tables or find structure in them, against SQL and hand-built rows."""

import os
from fractions import Fraction

import pytest

from tests.conftest import assert_same_rows, duck
from tidepool.plans import affairs, allstars, export, links, people, tag_streams, tweets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (tweets.tag_pairs, tweets.TAG_PAIRS_SQL),
    (allstars.team_season_allstars, allstars.TEAM_SEASON_ALLSTARS_SQL),
    (links.pagerank_small_graph, links.PAGERANK_SMALL_GRAPH_SQL),
    (links.account_ranks, links.ACCOUNT_RANKS_SQL),
    (export.feed_archive, export.FEED_ARCHIVE_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_result_equals_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir).collect(), duck(sql, data_dir))


def test_ranks_of_four_lines_are_exact(spark, tmp_path):
    lines = ["alder birch cedar", "birch alder alder", "cedar birch", "dogwood alder"]
    spark.createDataFrame([("a", i, line) for i, line in enumerate(lines)],
                          "file string, line_no long, line string").write.parquet(
        str(tmp_path / "small_link_lines.parquet"))
    last = links.pagerank_small_graph(spark, str(tmp_path)).where("round = 10").collect()
    assert {r.node: Fraction(r.rank) for r in last} == {
        "alder": Fraction(51, 128), "birch": Fraction(51, 128), "cedar": Fraction(13, 64)}


def test_a_second_load_leaves_the_archive_unchanged(spark, odd, tmp_path):
    path = str(tmp_path / "archive")
    once = export.feed_archive(spark, odd, path).collect()
    files = sorted(tmp_path.rglob("*.parquet"))
    assert_same_rows(export.feed_archive(spark, odd, path).collect(), once)
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_register_types_come_from_all_values(spark, tmp_path):
    lines = ["i,b,d,day,t,mixed,none,s", "1,1,1,2001-02-03,true,72,,x", "",
             '-2,3000000000,.5,1999-12-31,false,6-1,,"a,b"', "3,,,,,,,"]
    spark.createDataFrame([("a", i, line) for i, line in enumerate(lines)],
                          "file string, line_no long, line string").write.parquet(
        str(tmp_path / "people_csv.parquet"))
    got = people.people_inferred_load(spark, str(tmp_path), str(tmp_path / "typed")).collect()
    assert sorted(map(tuple, got)) == sorted([
        ("i", "int", 3), ("b", "bigint", 2), ("d", "double", 2), ("day", "date", 2),
        ("t", "boolean", 2), ("mixed", "string", 2), ("none", "string", 0), ("s", "string", 2)])
    assert dict(spark.read.parquet(str(tmp_path / "typed")).dtypes)["day"] == "date"


def test_any_header_names(spark, tmp_path):
    lines = ['header,Height,height,"a,b",`x.y`', "1,72,6-1,true,", "2,73,,false,2.5"]
    spark.createDataFrame(
        [("f", k, line) for k, line in enumerate(lines)], "file string, line_no long, line string"
    ).write.parquet(str(tmp_path / "people_csv.parquet"))
    got = people.people_inferred_load(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted([
        ("header", "int", 2), ("Height", "int", 2), ("height", "string", 1), ("a,b", "boolean", 2), ("`x.y`", "double", 1)])


def test_cross_validation_scores_every_usable_row_once(spark, sf001):
    folds = affairs.affairs_cross_validation(spark, sf001).collect()
    survey = spark.read.parquet(f"{sf001}/affairs_survey.parquet")
    usable = affairs.usable(survey).where("gender IS NOT NULL AND children IS NOT NULL").count()
    assert [r.fold for r in folds] == [0, 1, 2, 3, 4]
    assert sum(r.n for r in folds) == usable
    assert all(0.5 < r.auc < 1 and 0.5 < r.accuracy < 1 for r in folds)


def test_a_repeated_batch_leaves_the_keyed_table_unchanged(spark, tmp_path):
    table = str(tmp_path / "table")

    def batch(*rows):
        return spark.createDataFrame(rows, "window_start long, window_end long, tag string, n long")

    tag_streams.upsert(table, batch((0, 1, "a", 1), (0, 1, "b", 1)), 0)
    for _ in range(2):
        tag_streams.upsert(table, batch((0, 1, "a", 5), (1, 2, "a", 2)), 1)
        got = sorted(map(tuple, tag_streams.keyed_table(spark, table).collect()))
        assert got == [(0, 1, "a", 5), (0, 1, "b", 1), (1, 2, "a", 2)]
    tag_streams.upsert(table, batch((1, 2, "a", 3)), 2)
    assert tag_streams.keyed_table(spark, table).count() == 3

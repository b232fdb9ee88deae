import pytest

from tidepool.plans import allstars as A
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["allstar_enrichment", "allstar_roster",
                                  "allstar_roster_count", "allstars_per_team"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = getattr(A, name)(spark, data_dir).collect()
    assert_same_rows(got, duck(getattr(A, name.upper() + "_SQL"), data_dir))


def test_roster_join_multiplies_then_collapses(spark, tmp_path):
    # one player with two appearances, and three season rows of the team under one name
    app = spark.createDataFrame([("p", "T"), ("p", "T")], "playerID string, teamID string")
    teams = spark.createDataFrame([("T", "Team")] * 3, "teamID string, name string")
    people = spark.createDataFrame([("p", "Al", "Bo")], "playerID string, nameFirst string, nameLast string")
    joined = A.enrich(app, teams, people)
    assert joined.count() == 6 and joined.distinct().count() == 1


def test_roster_order_and_count_agree(spark, sf001):
    roster = A.allstar_roster(spark, sf001).collect()
    key = [(r.nameLast or "", r.nameFirst or "", r.playerID) for r in roster]
    assert key == sorted(key)
    assert A.allstar_roster_count(spark, sf001).first().n == len(roster)
    per_team = {r.name: r.n for r in A.allstars_per_team(spark, sf001).collect()}
    assert per_team.get(A.DEFAULT_TEAM, 0) == len(roster)

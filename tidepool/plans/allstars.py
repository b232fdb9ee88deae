"""All-star roster jobs: appearances enriched with team and player names.

Each appearance is joined to every season row of its team (a team with 60 seasons gives
60 rows) and to every register row of its player, keeping appearances without a match
(left joins). The roster is the distinct five-column rows of that join for one team name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.relational import broadcast_if_bounded
from tidepool.plans.people import load_register
from tidepool.session import scratch_path
from tidepool.sources.tables import load_table

ROSTER_COLUMNS = ["playerID", "teamID", "nameFirst", "nameLast", "name"]
DEFAULT_TEAM = "Colorado Rockies"

# Team seasons grow by one row per team per year; far below this bound.
TEAM_SEASONS_BROADCAST_ROWS = 1_000_000


def enrich(appearances: DataFrame, teams: DataFrame, people: DataFrame) -> DataFrame:
    """``playerID, teamID, nameFirst, nameLast, name`` by two left joins, every match kept."""
    a = appearances.select("playerID", "teamID")
    t = broadcast_if_bounded(teams.select("teamID", "name"), TEAM_SEASONS_BROADCAST_ROWS)
    p = people.select("playerID", "nameFirst", "nameLast")
    return a.join(t, "teamID", "left").join(p, "playerID", "left").select(*ROSTER_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str):
    appearances = load_table(spark, data_dir, "allstar_appearances", ["playerID", "teamID"])
    teams = load_table(spark, data_dir, "team_seasons", ["teamID", "name"])
    people = load_register(load_table(spark, data_dir, "people_csv"))
    return appearances, teams, people


def allstar_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-star appearances with team and player names attached, keeping every match."""
    return enrich(*_inputs(spark, data_dir))


def distinct_roster(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The distinct five-column roster rows of every team, staged as Parquet at ``path``.

    The distinct rows of the full join equal the join of the de-duplicated inputs (every
    output row carries all the key columns), so each input is de-duplicated first: a
    player's many appearances for one team collapse before the join, which keeps the
    hot teams small and the Parquet file short. The file is replaced, read back, and
    de-duplicated again as a guarantee.
    """
    appearances, teams, people = _inputs(spark, data_dir)
    joined = enrich(appearances.distinct(), teams.distinct(), people.select(
        "playerID", "nameFirst", "nameLast").distinct())
    path = path or scratch_path(spark, "roster")
    joined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).distinct()


def allstar_roster(
    spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM, path: str | None = None
) -> DataFrame:
    """Distinct all-stars of the team named ``team``, by last name, first name, id."""
    roster = distinct_roster(spark, data_dir, path).where(F.col("name") == F.lit(team))
    return roster.orderBy(
        F.col("nameLast").asc_nulls_first(), F.col("nameFirst").asc_nulls_first(),
        F.col("playerID").asc_nulls_first(),
    )


def allstar_roster_count(
    spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM, path: str | None = None
) -> DataFrame:
    """Number of distinct roster rows for the team named ``team``."""
    roster = distinct_roster(spark, data_dir, path).where(F.col("name") == F.lit(team))
    return roster.agg(F.count(F.lit(1)).alias("n"))


def allstars_per_team(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct roster rows per team name, most first."""
    roster = distinct_roster(spark, data_dir, path).where(F.col("name").isNotNull())
    counts = roster.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("name"))


def team_season_allstars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team season's record beside the number of all-stars it sent that year."""
    seasons = load_table(spark, data_dir, "team_seasons", ["yearID", "teamID", "name", "W", "L"])
    sent = load_table(spark, data_dir, "allstar_appearances", ["yearID", "teamID", "playerID"])
    counts = sent.distinct().groupBy("yearID", "teamID").agg(F.count("playerID").alias("allstars"))
    return seasons.join(counts, ["yearID", "teamID"], "left").select(
        "yearID", "teamID", "name", "W", "L",
        F.try_divide(F.col("W").cast("double"), F.col("W") + F.col("L")).alias("win_share"),
        F.coalesce("allstars", F.lit(0)).cast("long").alias("allstars"),
    )


TEAM_SEASON_ALLSTARS_SQL = """
SELECT t.yearID, t.teamID, t.name, t.W, t.L, t.W::DOUBLE / nullif(t.W + t.L, 0) AS win_share,
       (SELECT count(DISTINCT a.playerID) FROM allstar_appearances a
        WHERE a.yearID = t.yearID AND a.teamID = t.teamID)::BIGINT AS allstars
FROM team_seasons t
"""

# Register rows from a quote-aware split of each line: a field is either a quoted string
# (doubled quotes inside) or a run of non-commas.
_REGISTER = r"""
WITH headers AS (
  SELECT file, arg_min(line, line_no) AS header FROM people_csv GROUP BY file
), fields AS (
  SELECT regexp_extract_all(',' || p.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM people_csv p JOIN headers h ON p.file = h.file
  WHERE p.line <> h.header AND trim(p.line) <> ''
), people AS (
  SELECT list_transform(raw, lambda x: CASE WHEN x = '' THEN NULL
           WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM fields
), register AS (
  SELECT f[1] AS playerID, f[14] AS nameFirst, f[15] AS nameLast FROM people
), enriched AS (
  SELECT a.playerID, a.teamID, r.nameFirst, r.nameLast, t.name
  FROM allstar_appearances a
  LEFT JOIN team_seasons t ON a.teamID = t.teamID
  LEFT JOIN register r ON a.playerID = r.playerID
)
"""

ALLSTAR_ENRICHMENT_SQL = _REGISTER + "SELECT * FROM enriched"

ALLSTAR_ROSTER_SQL = _REGISTER + f"""
SELECT DISTINCT * FROM enriched WHERE name = '{DEFAULT_TEAM}'
ORDER BY nameLast NULLS FIRST, nameFirst NULLS FIRST, playerID NULLS FIRST
"""

ALLSTAR_ROSTER_COUNT_SQL = _REGISTER + f"""
SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM enriched WHERE name = '{DEFAULT_TEAM}')
"""

ALLSTARS_PER_TEAM_SQL = _REGISTER + """
SELECT name, count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM enriched WHERE name IS NOT NULL)
GROUP BY name ORDER BY n DESC, name
"""

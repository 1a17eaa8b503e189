"""Validation checks over the loaded and Gold tables.

Key checks are one global aggregate each. Cross-table checks are equi-joins against distinct keys (never a join
on an ``OR`` condition, which Spark can only plan as a nested loop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import utc_text
from touchline.operators.gold import gold_matches_by_round, key_quality, season_overview

FRESHNESS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _key_check(df: DataFrame, keys: list[str], distinct_name: str) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(*keys).alias(distinct_name))
    return agg.select(
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col(distinct_name).cast("bigint").alias(distinct_name),
        (F.col("total_rows") - F.col(distinct_name)).cast("bigint").alias("duplicates"),
    )


def check_fixture_keys(fixtures: DataFrame) -> DataFrame:
    """Rows, distinct non-null fixture ids and duplicates (null ids count as duplicates)."""
    return _key_check(fixtures, ["fixture_id"], "distinct_fixtures")


def check_team_keys(teams: DataFrame) -> DataFrame:
    return _key_check(teams, ["team_id"], "distinct_teams")


def check_standings_keys(standings: DataFrame) -> DataFrame:
    """Distinct (season, group_name, team_id) triples compared part by part; a triple with a null part is
    left out of the distinct count."""
    return _key_check(standings, ["season", "group_name", "team_id"], "distinct_keys")


def check_fixture_nulls(fixtures: DataFrame) -> DataFrame:
    """Null counts of the key, kick-off, both team names and the venue name."""
    def nulls(c: str):
        return F.count_if(F.col(c).isNull()).cast("bigint")

    return fixtures.agg(
        nulls("fixture_id").alias("null_fixture_id"),
        nulls("match_date").alias("null_match_date"),
        nulls("home_team_name").alias("null_home_team"),
        nulls("away_team_name").alias("null_away_team"),
        nulls("venue_name").alias("null_venue"),
    )


def check_overview(fixtures: DataFrame) -> DataFrame:
    """Per season: distinct matches, teams over both sides, venues and cities."""
    return season_overview(fixtures, ["season"]).select(
        "season", "total_matches", "total_teams", "total_venues", "total_cities"
    )


def check_round_distribution(fixtures: DataFrame) -> DataFrame:
    """Round and distinct matches of every (season, round) row of the Gold round table."""
    return gold_matches_by_round(fixtures).select("round", "total_matches")


def check_missing_points(standings: DataFrame) -> DataFrame:
    """Standings rows of teams that played but carry no points."""
    return standings.where((F.col("played") > 0) & F.col("points").isNull()).select(
        "team_name", "points", "played"
    )


def check_quality_ranking(fixtures: DataFrame, teams: DataFrame, standings: DataFrame) -> DataFrame:
    return key_quality(fixtures, teams, standings).select(
        "table_name", "rows_count", "duplicate_pk_count", "missing_pk_count", "quality_score"
    )


def check_freshness(fixtures: DataFrame, standings: DataFrame) -> DataFrame:
    """Latest kick-off (UTC text) and latest standings season (plain integer text)."""
    f = fixtures.agg(F.max("match_date").alias("m")).select(
        F.lit("silver_fixtures").alias("table_name"), utc_text(F.col("m"), FRESHNESS_FORMAT).alias("latest")
    )
    s = standings.agg(F.max("season").alias("m")).select(
        F.lit("silver_standings").alias("table_name"), F.col("m").cast("string").alias("latest")
    )
    return f.unionByName(s)


def load_health(fixtures: DataFrame, teams: DataFrame, standings: DataFrame, checked_at=None) -> DataFrame:
    """One row: row counts of the three tables, rows of the season overview (distinct seasons, null as one)
    and the check time. Built as a union of one-row counts folded by a global aggregate (no cross join)."""
    parts = (
        fixtures.agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("season")).alias("seasons")
        ).select(F.lit("fixtures").alias("t"), "n", "seasons")
        .unionByName(teams.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("teams").alias("t"), "n", F.lit(None).cast("bigint").alias("seasons")))
        .unionByName(standings.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("standings").alias("t"), "n", F.lit(None).cast("bigint").alias("seasons")))
    )

    def pick(name: str, col: str = "n"):
        return F.max(F.when(F.col("t") == name, F.col(col))).cast("bigint")

    stamp = F.current_timestamp() if checked_at is None else F.lit(checked_at).cast("timestamp")
    return parts.agg(
        pick("fixtures").alias("fixtures_loaded"),
        pick("teams").alias("teams_loaded"),
        pick("standings").alias("standings_loaded"),
        pick("fixtures", "seasons").alias("gold_overview_ok"),
    ).withColumn("checked_at", stamp)


def fixture_team_ids(fixtures: DataFrame) -> DataFrame:
    """(fixture_id, team_id) once per team listed on either side of a fixtures row."""
    return fixtures.select(
        "fixture_id", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id")
    ).where(F.col("team_id").isNotNull())


def standings_without_fixtures(standings: DataFrame, fixtures: DataFrame, orphans_only: bool = False) -> DataFrame:
    """Standings teams that play in no fixture; by default also one row per matched fixture lacking an id.

    Written as equi-joins: a left anti join against the distinct team ids of fixtures, plus (by default) an inner
    join against the team rows of id-less fixtures.
    """
    st = standings.select("team_name", "team_id")
    ids = fixture_team_ids(fixtures)
    played = ids.select("team_id").distinct()
    orphans = st.join(played, "team_id", "left_anti").select("team_name", "team_id")
    if orphans_only:
        return orphans
    idless = ids.where(F.col("fixture_id").isNull()).select("team_id")
    matched = st.join(idless, "team_id", "inner").select("team_name", "team_id")
    return orphans.unionByName(matched)


def fixtures_without_team(fixtures: DataFrame, teams: DataFrame, sides: str = "home") -> DataFrame:
    """Fixtures rows whose home team id (or, with ``sides='both'``, either id) is null or not in teams."""
    registered = teams.select(F.col("team_id").alias("_tid")).where(F.col("_tid").isNotNull()).distinct()
    cols = ["fixture_id", "home_team_name", "away_team_name"]
    if sides == "home":
        return fixtures.join(registered, F.col("home_team_id") == F.col("_tid"), "left_anti").select(*cols)
    if sides != "both":
        raise ValueError("sides must be 'home' or 'both'")
    h = registered.select(F.col("_tid").alias("_h"))
    a = registered.select(F.col("_tid").alias("_a"))
    j = fixtures.join(h, F.col("home_team_id") == F.col("_h"), "left").join(a, F.col("away_team_id") == F.col("_a"), "left")
    return j.where(F.col("_h").isNull() | F.col("_a").isNull()).select(*cols)


CHECK_FIXTURE_KEYS_SQL = """
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT fixture_id) AS distinct_fixtures,
       COUNT(*) - COUNT(DISTINCT fixture_id) AS duplicates FROM fixtures
"""

CHECK_FIXTURE_NULLS_SQL = """
SELECT COUNT(*) FILTER (WHERE fixture_id IS NULL) AS null_fixture_id,
       COUNT(*) FILTER (WHERE match_date IS NULL) AS null_match_date,
       COUNT(*) FILTER (WHERE home_team_name IS NULL) AS null_home_team,
       COUNT(*) FILTER (WHERE away_team_name IS NULL) AS null_away_team,
       COUNT(*) FILTER (WHERE venue_name IS NULL) AS null_venue
FROM fixtures
"""

CHECK_TEAM_KEYS_SQL = """
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT team_id) AS distinct_teams,
       COUNT(*) - COUNT(DISTINCT team_id) AS duplicates FROM teams
"""

CHECK_STANDINGS_KEYS_SQL = """
WITH k AS (
  SELECT COUNT(*) AS total_rows,
         COUNT(DISTINCT CASE WHEN season IS NOT NULL AND group_name IS NOT NULL AND team_id IS NOT NULL
                             THEN (season, group_name, team_id) END) AS distinct_keys
  FROM standings
)
SELECT total_rows, distinct_keys, total_rows - distinct_keys AS duplicates FROM k
"""

CHECK_OVERVIEW_SQL = """
WITH ids AS (
  SELECT season, home_team_id AS id FROM fixtures UNION ALL SELECT season, away_team_id FROM fixtures
), t AS (SELECT season, COUNT(DISTINCT id) AS total_teams FROM ids GROUP BY season),
m AS (
  SELECT season, COUNT(DISTINCT fixture_id) AS total_matches, COUNT(DISTINCT venue_name) AS total_venues,
         COUNT(DISTINCT venue_city) AS total_cities
  FROM fixtures GROUP BY season
)
SELECT m.season, total_matches, total_teams, total_venues, total_cities
FROM m JOIN t ON m.season IS NOT DISTINCT FROM t.season
"""

CHECK_ROUND_DISTRIBUTION_SQL = """
SELECT round, COUNT(DISTINCT fixture_id) AS total_matches FROM fixtures GROUP BY season, round
"""

CHECK_MISSING_POINTS_SQL = """
SELECT team_name, points, played FROM standings WHERE played > 0 AND points IS NULL
"""

CHECK_QUALITY_RANKING_SQL = """
WITH q AS (
  SELECT 'silver_fixtures' AS table_name, COUNT(*) AS rows_count, COUNT(DISTINCT fixture_id) AS d,
         COUNT(*) FILTER (WHERE fixture_id IS NULL) AS missing_pk_count,
         COUNT(*) FILTER (WHERE match_date IS NULL) AS md,
         COUNT(*) FILTER (WHERE venue_name IS NULL) AS mv
  FROM fixtures
  UNION ALL
  SELECT 'silver_teams', COUNT(*), COUNT(DISTINCT team_id), COUNT(*) FILTER (WHERE team_id IS NULL), 0, 0
  FROM teams
  UNION ALL
  SELECT 'silver_standings', COUNT(*),
         COUNT(DISTINCT CASE WHEN season IS NOT NULL AND group_name IS NOT NULL AND team_id IS NOT NULL
                             THEN (season, group_name, team_id) END),
         COUNT(*) FILTER (WHERE team_id IS NULL), 0, 0
  FROM standings
)
SELECT table_name, rows_count, rows_count - d AS duplicate_pk_count, missing_pk_count,
       100 - 5 * (rows_count - d) - 10 * missing_pk_count - 5 * md - 5 * mv AS quality_score
FROM q
"""

CHECK_FRESHNESS_SQL = """
SELECT 'silver_fixtures' AS table_name,
       strftime(MAX(match_date) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS latest FROM fixtures
UNION ALL
SELECT 'silver_standings', CAST(MAX(season) AS VARCHAR) FROM standings
"""

FIXTURES_WITHOUT_TEAM_SQL = """
SELECT f.fixture_id, f.home_team_name, f.away_team_name
FROM fixtures f
WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = f.home_team_id)
"""

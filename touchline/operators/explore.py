"""Exploratory reports over the loaded tables, all seasons together.

These differ from Gold on purpose: counts are of listed rows (repeats included) rather than distinct ids, no
report is split by season, and empty sums are 0 rather than null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import utc_text
from touchline.operators.schedule import attach_rest, rest_stats, team_matches

OVERVIEW_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _metric_rows(agg: DataFrame, metrics: list[tuple[str, Column]]) -> DataFrame:
    """Turn a one-row aggregate into (metric, value) rows, values as text."""
    pairs = [F.struct(F.lit(name).alias("metric"), value.cast("string").alias("value")) for name, value in metrics]
    return agg.select(F.inline(F.array(*pairs)))


def eda_overview(fixtures: DataFrame, teams: DataFrame, standings: DataFrame) -> DataFrame:
    """Eleven named figures about the three tables as (metric, value) text pairs.

    Each table is reduced by one global aggregate and turned into rows; the parts are unioned, so no join is
    needed. ``duplicate_fixture_ids`` treats null as one more id value.
    """
    f = fixtures.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("venue_name").alias("venues"),
        F.count_distinct("venue_city").alias("cities"),
        F.min("match_date").alias("start"),
        F.max("match_date").alias("end"),
        F.count_distinct(F.struct("fixture_id")).alias("ids"),
        F.count_if(F.col("fixture_id").isNull()).alias("null_ids"),
        F.count_if(F.col("match_date").isNull()).alias("null_dates"),
        F.count_if(F.col("venue_name").isNull()).alias("null_venues"),
    )

    def stamp(c: str) -> Column:
        return F.concat(utc_text(F.col(c), OVERVIEW_DATE_FORMAT), F.lit("+00:00"))

    part_f = _metric_rows(
        f,
        [
            ("total_fixtures", F.col("n")),
            ("total_venues", F.col("venues")),
            ("total_cities", F.col("cities")),
            ("start_date", stamp("start")),
            ("end_date", stamp("end")),
            ("duplicate_fixture_ids", F.col("n") - F.col("ids")),
            ("missing_fixture_ids", F.col("null_ids")),
            ("missing_match_dates", F.col("null_dates")),
            ("missing_venues", F.col("null_venues")),
        ],
    )
    part_t = _metric_rows(teams.agg(F.count(F.lit(1)).alias("n")), [("total_teams", F.col("n"))])
    part_s = _metric_rows(standings.agg(F.count(F.lit(1)).alias("n")), [("total_standings_rows", F.col("n"))])
    return part_f.unionByName(part_t).unionByName(part_s)


def eda_matches_by_round(fixtures: DataFrame) -> DataFrame:
    """Listed rows with a fixture id per round value, over all seasons."""
    return fixtures.groupBy("round").agg(F.count("fixture_id").alias("total_matches"))


def venue_rows(fixtures: DataFrame) -> DataFrame:
    """Per venue name and city over all seasons: rows with a fixture id, first and last kick-off."""
    return fixtures.groupBy("venue_name", "venue_city").agg(
        F.count("fixture_id").alias("total_matches"),
        F.min("match_date").alias("first_match_date"),
        F.max("match_date").alias("last_match_date"),
    )


def eda_venue_load(fixtures: DataFrame) -> DataFrame:
    """The venue report with the sorted distinct rounds played at each venue, joined by ', '.

    ``collect_set`` keeps only distinct round names per venue and combines map-side, so its size is bounded by
    the number of round names, not by the venue's row count.
    """
    rounds = F.array_join(F.sort_array(F.collect_set("round")), ", ")
    return fixtures.groupBy("venue_name", "venue_city").agg(
        F.count("fixture_id").alias("total_matches"),
        F.min("match_date").alias("first_match_date"),
        F.max("match_date").alias("last_match_date"),
        rounds.alias("rounds"),
    )


def top_venues(fixtures: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest venues of the venue report, ranked 1..k; ties by name then city, nulls last.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each task keeps k rows.
    """
    top = venue_rows(fixtures).orderBy(
        F.desc("total_matches"), F.asc_nulls_last("venue_name"), F.asc_nulls_last("venue_city")
    ).limit(k)
    ranked = top.select(
        F.posexplode(
            F.array_sort(
                F.collect_list(F.struct(
                    (-F.col("total_matches")).alias("k0"),
                    F.col("venue_name").isNull().alias("k1"), F.col("venue_name").alias("k2"),
                    F.col("venue_city").isNull().alias("k3"), F.col("venue_city").alias("k4"),
                    "venue_name", "venue_city", "total_matches", "first_match_date", "last_match_date",
                ))
            )
        ).alias("pos", "v")
    )
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        "v.venue_name", "v.venue_city", "v.total_matches", "v.first_match_date", "v.last_match_date",
    )


def eda_team_schedule(fixtures: DataFrame) -> DataFrame:
    """Per team id and name over all seasons: listed matches, date span, distinct venues and cities."""
    return team_matches(fixtures).groupBy("team_id", "team_name").agg(
        F.count("fixture_id").alias("total_matches"),
        F.min("match_date").alias("first_match_date"),
        F.max("match_date").alias("last_match_date"),
        F.count_distinct("venue_name").alias("venues_played"),
        F.count_distinct("venue_city").alias("cities_played"),
    )


def eda_rest_summary(fixtures: DataFrame) -> DataFrame:
    """Per team id and name: shortest and mean whole days of rest and rests under four days, all seasons.

    Rest runs within a team id across seasons; rows with a null team id get no rest at all.
    """
    rows = team_matches(fixtures)
    by = ["team_id", "team_name"]
    groups = rows.select(*by).distinct()
    stats = rest_stats(rows.where(F.col("team_id").isNotNull()), ["team_id"], by)
    out = attach_rest(groups, stats, by)
    return out.select(
        "team_id", "team_name", "min_rest_days", "avg_rest_days",
        F.col("short_rest_matches").alias("matches_with_short_rest"),
    )


def eda_group_summary(standings: DataFrame) -> DataFrame:
    """Per group name over all seasons: distinct teams, mean points and goal sums, an all-null sum being 0."""
    return standings.groupBy(F.col("group_name").alias("group")).agg(
        F.count_distinct("team_id").alias("teams"),
        F.avg("points").alias("avg_points"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).cast("bigint").alias("total_goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).cast("bigint").alias("total_goals_against"),
    )


def preview(df: DataFrame, keys: list[str], n: int = 10, then: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` rows ordered by ``keys`` ascending with nulls last, then by the ``then`` columns and every
    other column in table order, ascending with nulls first, so the choice is deterministic. Plans as a top-k
    (each task keeps ``n`` rows), never a full sort."""
    rest = list(then) + [c for c in df.columns if c not in keys and c not in then]
    order = [F.asc_nulls_last(k) for k in keys] + [F.asc_nulls_first(c) for c in rest]
    return df.orderBy(*order).limit(n)


EDA_MATCHES_BY_ROUND_SQL = """
SELECT round, COUNT(fixture_id) AS total_matches FROM fixtures GROUP BY round
"""

EDA_VENUE_LOAD_SQL = """
SELECT venue_name, venue_city, COUNT(fixture_id) AS total_matches,
       MIN(match_date) AS first_match_date, MAX(match_date) AS last_match_date,
       COALESCE(string_agg(DISTINCT round, ', ' ORDER BY round COLLATE "C"), '') AS rounds
FROM fixtures GROUP BY venue_name, venue_city
"""

EDA_TEAM_SCHEDULE_SQL = """
WITH tm AS (
  SELECT fixture_id, match_date, venue_name, venue_city, home_team_id AS team_id, home_team_name AS team_name
  FROM fixtures
  UNION ALL
  SELECT fixture_id, match_date, venue_name, venue_city, away_team_id, away_team_name FROM fixtures
)
SELECT team_id, team_name, COUNT(fixture_id) AS total_matches,
       MIN(match_date) AS first_match_date, MAX(match_date) AS last_match_date,
       COUNT(DISTINCT venue_name) AS venues_played, COUNT(DISTINCT venue_city) AS cities_played
FROM tm GROUP BY team_id, team_name
"""

EDA_REST_SUMMARY_SQL = """
WITH tm AS (
  SELECT fixture_id, match_date, home_team_id AS team_id, home_team_name AS team_name FROM fixtures
  UNION ALL
  SELECT fixture_id, match_date, away_team_id, away_team_name FROM fixtures
), r AS (
  SELECT *, CASE WHEN team_id IS NOT NULL THEN
              (epoch_us(match_date) - epoch_us(LAG(match_date) OVER (
                 PARTITION BY team_id ORDER BY match_date NULLS FIRST, fixture_id NULLS FIRST,
                        team_name COLLATE "C" NULLS LAST)))
              // 86400000000 END AS rest
  FROM tm
)
SELECT team_id, team_name, MIN(rest) AS min_rest_days, AVG(rest) AS avg_rest_days,
       COUNT(*) FILTER (WHERE rest < 4) AS matches_with_short_rest
FROM r GROUP BY team_id, team_name
"""

EDA_GROUP_SUMMARY_SQL = """
SELECT group_name AS "group", COUNT(DISTINCT team_id) AS teams, AVG(points) AS avg_points,
       CAST(COALESCE(SUM(goals_for), 0) AS BIGINT) AS total_goals_for,
       CAST(COALESCE(SUM(goals_against), 0) AS BIGINT) AS total_goals_against
FROM standings GROUP BY group_name
"""

TOP_VENUES_SQL = """
WITH v AS (
  SELECT venue_name, venue_city, COUNT(fixture_id) AS total_matches,
         MIN(match_date) AS first_match_date, MAX(match_date) AS last_match_date
  FROM fixtures GROUP BY venue_name, venue_city
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_matches DESC, venue_name COLLATE "C" ASC NULLS LAST,
                               venue_city COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank,
       venue_name, venue_city, total_matches, first_match_date, last_match_date
FROM v
ORDER BY rank
LIMIT 10
"""

EDA_OVERVIEW_SQL = """
WITH f AS (
  SELECT COUNT(*) AS n, COUNT(DISTINCT venue_name) AS venues, COUNT(DISTINCT venue_city) AS cities,
         MIN(match_date) AS first_kickoff, MAX(match_date) AS last_kickoff,
         COUNT(DISTINCT fixture_id) + MAX(CASE WHEN fixture_id IS NULL THEN 1 ELSE 0 END) AS ids,
         COUNT(*) FILTER (WHERE fixture_id IS NULL) AS null_ids,
         COUNT(*) FILTER (WHERE match_date IS NULL) AS null_dates,
         COUNT(*) FILTER (WHERE venue_name IS NULL) AS null_venues
  FROM fixtures
)
SELECT 'total_fixtures' AS metric, CAST(n AS VARCHAR) AS value FROM f
UNION ALL SELECT 'total_teams', CAST(COUNT(*) AS VARCHAR) FROM teams
UNION ALL SELECT 'total_standings_rows', CAST(COUNT(*) AS VARCHAR) FROM standings
UNION ALL SELECT 'total_venues', CAST(venues AS VARCHAR) FROM f
UNION ALL SELECT 'total_cities', CAST(cities AS VARCHAR) FROM f
UNION ALL SELECT 'start_date', strftime(first_kickoff AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00:00' FROM f
UNION ALL SELECT 'end_date', strftime(last_kickoff AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00:00' FROM f
UNION ALL SELECT 'duplicate_fixture_ids', CAST(n - coalesce(ids, 0) AS VARCHAR) FROM f
UNION ALL SELECT 'missing_fixture_ids', CAST(null_ids AS VARCHAR) FROM f
UNION ALL SELECT 'missing_match_dates', CAST(null_dates AS VARCHAR) FROM f
UNION ALL SELECT 'missing_venues', CAST(null_venues AS VARCHAR) FROM f
"""

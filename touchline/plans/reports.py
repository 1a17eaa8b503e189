"""Report queries over the loaded tables: Gold tables, dashboard datasets, exploratory reports, profiles and
validation checks. Each takes ``(spark, tables_dir)`` and returns a lazy DataFrame; ordering is applied only
where a report is presented in a stated order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import checks, explore, gold, profile, results
from touchline.operators.schedule import rest_days as add_rest_days
from touchline.operators.schedule import team_matches as split_team_matches
from touchline.sources.files import read_csv, run_folder, write_csv
from touchline.sources.tables import read_fixtures, read_loaded, read_standings, read_teams, spread


def _loaded(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_loaded(spark, tables_dir, name) for name in ("fixtures", "teams", "standings")}


# Gold tables and dashboard datasets


def gold_tournament_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_tournament_overview(read_fixtures(spark, tables_dir))


def gold_overview_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_overview_by_league(read_fixtures(spark, tables_dir))


def gold_matches_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_matches_by_round(read_fixtures(spark, tables_dir)).orderBy(
        F.asc_nulls_first("season"), F.asc_nulls_first("first_match_date"), F.asc_nulls_first("round")
    )


def gold_venue_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_venue_load(read_fixtures(spark, tables_dir)).orderBy(F.desc("total_matches"))


def gold_team_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_team_schedule(read_fixtures(spark, tables_dir)).orderBy(
        F.desc("total_matches"), F.asc_nulls_last("team_name")
    )


def gold_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_group_summary(read_standings(spark, tables_dir)).orderBy(F.asc_nulls_first("group_name"))


def gold_load_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _loaded(spark, tables_dir)
    return gold.gold_load_quality(t["fixtures"], t["teams"], t["standings"])


def gold_team_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_team_performance(read_standings(spark, tables_dir)).orderBy(
        F.asc_nulls_first("season"), F.asc_nulls_first("group_name"), F.asc_nulls_first("rank")
    )


def matches_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.matches_by_city(read_fixtures(spark, tables_dir))


def approx_tournament_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.approx_tournament_overview(read_fixtures(spark, tables_dir))


def team_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_team_matches(read_fixtures(spark, tables_dir))


def rest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_rest_days(split_team_matches(read_fixtures(spark, tables_dir)))


# What finished matches tell


def standings_from_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.standings_from_results(read_fixtures(spark, tables_dir), read_standings(spark, tables_dir))


def team_form_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.team_form_streaks(read_fixtures(spark, tables_dir))


def venue_rest_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.venue_rest_conflicts(read_fixtures(spark, tables_dir))


# Exploratory reports


def eda_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _loaded(spark, tables_dir)
    return explore.eda_overview(t["fixtures"], t["teams"], t["standings"])


def eda_matches_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.eda_matches_by_round(read_fixtures(spark, tables_dir)).orderBy(F.desc("total_matches"))


def eda_venue_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.eda_venue_load(read_fixtures(spark, tables_dir)).orderBy(F.desc("total_matches"))


def eda_team_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.eda_team_schedule(read_fixtures(spark, tables_dir)).orderBy(
        F.desc("total_matches"), F.asc_nulls_last("team_name")
    )


def eda_rest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.eda_rest_summary(read_fixtures(spark, tables_dir)).orderBy(
        F.asc_nulls_last("min_rest_days"), F.asc_nulls_last("avg_rest_days")
    )


def eda_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.eda_group_summary(read_standings(spark, tables_dir)).orderBy(F.asc_nulls_last("group"))


def top_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.top_venues(read_fixtures(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten fixtures rows in key order, then by load time and the remaining columns."""
    return explore.preview(read_fixtures(spark, tables_dir), ["fixture_id"], 10, then=("ingestion_timestamp",))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.quality_summary(_loaded(spark, tables_dir))


def _spread_loaded(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Loaded tables spread over all cores: profiling unpivots every cell, which is CPU-heavy per row."""
    return {name: spread(df) for name, df in _loaded(spark, tables_dir).items()}


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of the three loaded tables, published as a CSV report; returns the report as written."""
    report = profile.profile_tables(_spread_loaded(spark, tables_dir))
    folder = run_folder(spark, "column_profile")
    write_csv(report, folder)
    return read_csv(spark, folder, report.schema)


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_profile_tables(_spread_loaded(spark, tables_dir))


# Validation checks


def check_fixture_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_fixture_keys(read_fixtures(spark, tables_dir))


def check_fixture_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_fixture_nulls(read_fixtures(spark, tables_dir))


def check_team_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_team_keys(read_teams(spark, tables_dir))


def check_standings_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_standings_keys(read_standings(spark, tables_dir))


def check_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_overview(read_fixtures(spark, tables_dir))


def check_round_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_round_distribution(read_fixtures(spark, tables_dir)).orderBy(F.desc("total_matches"))


def check_missing_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_missing_points(read_standings(spark, tables_dir)).orderBy(F.asc_nulls_first("team_name"))


def check_quality_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _loaded(spark, tables_dir)
    return checks.check_quality_ranking(t["fixtures"], t["teams"], t["standings"]).orderBy("quality_score")


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_freshness(read_fixtures(spark, tables_dir), read_standings(spark, tables_dir))


def load_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _loaded(spark, tables_dir)
    return checks.load_health(t["fixtures"], t["teams"], t["standings"])


def standings_without_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.standings_without_fixtures(read_standings(spark, tables_dir), read_fixtures(spark, tables_dir))


def fixtures_without_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.fixtures_without_team(read_fixtures(spark, tables_dir), read_teams(spark, tables_dir))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixtures rows that carry their key; nothing else is removed."""
    return read_fixtures(spark, tables_dir).dropna(subset=["fixture_id"])


# Reference SQL (DuckDB, over a table named ``fixtures``).
DROP_NULL_KEYS_SQL = """
SELECT * FROM fixtures WHERE fixture_id IS NOT NULL
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM fixtures
ORDER BY fixture_id ASC NULLS LAST, ingestion_timestamp ASC NULLS FIRST, referee COLLATE "C" ASC NULLS FIRST,
         timezone COLLATE "C" ASC NULLS FIRST, match_date ASC NULLS FIRST, match_timestamp ASC NULLS FIRST,
         venue_id ASC NULLS FIRST, venue_name COLLATE "C" ASC NULLS FIRST, venue_city COLLATE "C" ASC NULLS FIRST,
         status_long COLLATE "C" ASC NULLS FIRST, status_short COLLATE "C" ASC NULLS FIRST, elapsed ASC NULLS FIRST,
         league_id ASC NULLS FIRST, league_name COLLATE "C" ASC NULLS FIRST, country COLLATE "C" ASC NULLS FIRST,
         season ASC NULLS FIRST, round COLLATE "C" ASC NULLS FIRST, home_team_id ASC NULLS FIRST,
         home_team_name COLLATE "C" ASC NULLS FIRST, home_team_winner ASC NULLS FIRST, away_team_id ASC NULLS FIRST,
         away_team_name COLLATE "C" ASC NULLS FIRST, away_team_winner ASC NULLS FIRST, goals_home ASC NULLS FIRST,
         goals_away ASC NULLS FIRST, fulltime_home ASC NULLS FIRST, fulltime_away ASC NULLS FIRST
LIMIT 10
"""

"""A five-match tournament worked by hand, and the edge cases of rest days.

Teams 1-4 play five matches (times UTC). Team 1's first gap is 3 days 18 hours, which is short (3 whole days);
team 3's is exactly 4 days, which is not.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators import explore
from touchline.operators.schedule import rest_days, team_matches
from touchline.schemas import silver_schema

UTC = dt.timezone.utc


def ts(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2030, 6, day, hour, tzinfo=UTC)


NAMES = {1: "Ash", 2: "Birch", 3: "Cedar", 4: "Dune"}
MATCHES = [
    # fixture_id, kick-off, round, venue, city, home, away
    (1, ts(1, 19), "Group Stage - 1", "North", "Alpha", 1, 2),
    (2, ts(1, 13), "Group Stage - 1", "South", "Beta", 3, 4),
    (3, ts(5, 13), "Group Stage - 2", "North", "Alpha", 1, 3),
    (4, ts(6, 19), "Group Stage - 2", "East", "Alpha", 2, 4),
    (5, ts(12, 18), "Final", "North", "Alpha", 2, 1),
]


def fixture_row(fid, kickoff, rnd, venue, city, home, away, season=2030, home_name=None, away_name=None):
    row = {f.name: None for f in silver_schema("fixtures").fields}
    row.update(
        fixture_id=fid, match_date=kickoff, round=rnd, venue_name=venue, venue_city=city, season=season,
        home_team_id=home, away_team_id=away, league_id=1, league_name="Cup", country="World", timezone="UTC",
        status_long="Match Finished", status_short="FT",
        home_team_name=home_name if home_name is not None else NAMES.get(home),
        away_team_name=away_name if away_name is not None else NAMES.get(away),
        ingestion_timestamp=ts(20, 6),
    )
    return row


def fixtures_df(spark, rows):
    schema = silver_schema("fixtures")
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


@pytest.fixture()
def tournament(spark):
    return fixtures_df(spark, [fixture_row(*m) for m in MATCHES])


def by_team(df, key="team_id"):
    return {r[key]: r for r in df.collect()}


def test_team_matches_doubles_rows(tournament):
    tm = team_matches(tournament)
    assert tm.count() == 10
    assert tm.where(F.col("side") == "home").count() == 5
    assert by_team(tm.where(F.col("fixture_id") == 5))[2]["side"] == "home"


def test_rest_days_per_row(tournament):
    rows = (
        rest_days(team_matches(tournament)).where(F.col("team_id") == 1).orderBy("match_date")
        .select("rest_days", F.unix_micros("previous_match_date").alias("previous")).collect()
    )
    assert [r.rest_days for r in rows] == [None, 3, 7]
    assert rows[1].previous == int(ts(1, 19).timestamp()) * 1_000_000


def test_null_kickoff_has_null_rest_and_breaks_the_chain(spark):
    rows = [fixture_row(*m) for m in MATCHES] + [fixture_row(9, None, "Final", "North", "Alpha", 1, 4)]
    per_row = rest_days(team_matches(fixtures_df(spark, rows))).where(F.col("team_id") == 1)
    got = {r.fixture_id: r.rest_days for r in per_row.collect()}
    assert got == {9: None, 1: None, 3: 3, 5: 7}


def test_eda_overview_text(spark, tournament):
    teams = spark.createDataFrame([], silver_schema("teams"))
    standings = spark.createDataFrame([], silver_schema("standings"))
    got = {r.metric: r.value for r in explore.eda_overview(tournament, teams, standings).collect()}
    assert len(got) == 11
    assert got["start_date"] == "2030-06-01 13:00:00+00:00"
    assert got["end_date"] == "2030-06-12 18:00:00+00:00"
    assert got["total_fixtures"] == "5" and got["total_teams"] == "0"

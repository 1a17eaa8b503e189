"""Team strengths against a plain solver that takes as many steps as it likes."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import Observation

from touchline.operators import ratings
from touchline.plans import jobs
from touchline.schemas import silver_schema
from touchline.sources.tables import read_fixtures

START = datetime(2030, 5, 1, 18, tzinfo=timezone.utc)


def solve(matches):
    """``matches``: (season, home, away, home's share of the win). Strength, matches and wins by season and team."""
    wins, met = Counter(), defaultdict(Counter)
    for season, home, away, won in matches:
        for team, other, share in (((season, home), (season, away), won), ((season, away), (season, home), 1 - won)):
            wins[team] += share
            met[team][other] += 1
    strength = dict.fromkeys(met, 1.0)
    for _ in range(3000):
        before = strength
        strength = {t: (wins[t] + 1) / (sum(n / (before[t] + before[o]) for o, n in met[t].items()) + 2 / (before[t] + 1)) for t in met}
        if max(abs(strength[t] / before[t] - 1) for t in met) < 1e-7:
            break
    return {t: (met[t].total(), wins[t], strength[t]) for t in met}


def assert_rated(found, expected):
    rows = {(r.season, r.team_id): r for r in found.collect()}
    assert rows.keys() == expected.keys()
    for key, (matches, wins, strength) in expected.items():
        assert (rows[key].matches, rows[key].wins) == (matches, wins)
        assert rows[key].strength == pytest.approx(strength, rel=0.01)


def test_loaded_matches(spark, sf001, tmp_path):
    table = read_fixtures(spark, sf001)
    last = {}
    for r in table.where("season = 2028 AND match_date IS NOT NULL AND goals_home IS NOT NULL AND goals_away IS NOT NULL").collect():
        if r.fixture_id is not None and r.status_short in ("FT", "AET", "PEN"):
            rank = (r.ingestion_timestamp, r.match_date, r.home_team_id or -1, r.away_team_id or -1, r.goals_home, r.goals_away)
            last[r.fixture_id] = max(last.get(r.fixture_id, rank), rank)
    matches = [(2028, h, a, 1.0 if x > y else 0.5 if x == y else 0.0) for _, _, h, a, x, y in last.values() if -1 not in (h, a) and h != a]
    assert_rated(jobs.rate_teams(spark, table.where("season = 2028"), str(tmp_path / "ratings")), solve(matches))


def test_uneven_seasons_and_odd_rows(spark, tmp_path):
    fields = [f.name for f in silver_schema("fixtures").fields]
    results = [(2029, 1, 2, 3, 0)] * 150 + [(2029, 2, 3, 1, 0)] * 40 + [(2029, 3, 4, 1, 1), (2029, 8, 9, 0, 1), (2030, 1, 2, 0, 1)]
    odd = [(2030, 1, 1, 1, 0), (2030, None, 2, 1, 0), (2030, 1, 2, None, 0)]

    def row(number, season, home, away, own, other):
        known = {"fixture_id": number, "season": season, "home_team_id": home, "away_team_id": away, "goals_home": own, "goals_away": other}
        known |= {"status_short": "FT", "match_date": START, "ingestion_timestamp": START}
        return tuple(map(known.get, fields))

    rows = [row(i, *r) for i, r in enumerate(results + odd)]
    table = spark.createDataFrame(rows + rows[:5], silver_schema("fixtures"))
    expected = solve([(s, h, a, 1.0 if x > y else 0.5 if x == y else 0.0) for s, h, a, x, y in results])
    assert_rated(jobs.rate_teams(spark, table, str(tmp_path / "ratings")), expected)
    assert jobs.rate_teams(spark, table.limit(0), str(tmp_path / "none")).count() == 0


def test_a_step_shuffles_only_what_teams_tell_their_opponents(spark):
    pairs = spark.createDataFrame([(2030, 1, 2, 3, 2.0), (2030, 2, 1, 3, 1.0)], "season long, team_id long, opponent_id long, matches long, wins double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    dealt = [pairs.repartition(8, "season", "team_id").persist()]
    try:
        dealt[0].count()
        dealt.append(ratings.teams_met(dealt[0]).repartition(8, "season", "team_id").persist())
        dealt[1].count()
        teams = ratings.with_tried(dealt[1], [])
        step = ratings.try_level(dealt[0], teams, ratings.mixed_level([]), Observation())
        nodes, shuffles = [step._jdf.queryExecution().executedPlan().initialPlan()], 0
        while nodes:
            node = nodes.pop()
            shuffles += node.nodeName() == "Exchange"
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        assert shuffles == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for table in dealt:
            table.unpersist()

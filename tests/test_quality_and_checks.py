"""Quality scores, key checks, profiles and cross-table checks on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import as_bag, duck, duck_rows, spark_rows, tables_dir
from tests.test_schedule_golden import MATCHES, fixture_row, fixtures_df
from touchline.operators import checks
from touchline.plans import reports
from touchline.schemas import silver_schema

UTC = dt.timezone.utc


def standings_df(spark, rows):
    schema = silver_schema("standings")
    full = []
    for r in rows:
        base = {f.name: None for f in schema.fields}
        base.update(league_id=1, league_name="Cup", country="World", played=2, win=0, draw=0, lose=0,
                    goals_for=0, goals_against=0, goals_diff=0, rank=1, status="same",
                    update_timestamp=dt.datetime(2030, 6, 10, tzinfo=UTC), ingestion_timestamp=dt.datetime(2030, 6, 20, tzinfo=UTC))
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def teams_df(spark, ids):
    schema = silver_schema("teams")
    rows = []
    for i in ids:
        base = {f.name: None for f in schema.fields}
        base.update(team_id=i, team_name=f"T{i}", team_country="X", team_national=False, team_logo="l",
                    ingestion_timestamp=dt.datetime(2030, 6, 20, tzinfo=UTC))
        rows.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def test_standings_keys_do_not_collide(spark):
    s = standings_df(spark, [
        {"season": 2030, "group_name": "Group 1", "team_id": 12, "team_name": "a"},
        {"season": 2030, "group_name": "Group 11", "team_id": 2, "team_name": "b"},
        {"season": 2030, "group_name": None, "team_id": 3, "team_name": "c"},
    ])
    assert [tuple(r) for r in checks.check_standings_keys(s).collect()] == [(3, 2, 1)]


def test_missing_points_and_freshness(spark):
    s = standings_df(spark, [
        {"season": 2030, "group_name": "A", "team_id": 1, "team_name": "T1", "points": None, "played": 2},
        {"season": 2030, "group_name": "A", "team_id": 2, "team_name": "T2", "points": None, "played": None},
        {"season": 2030, "group_name": "A", "team_id": 3, "team_name": "T3", "points": None, "played": 0},
    ])
    assert [tuple(r) for r in checks.check_missing_points(s).collect()] == [("T1", None, 2)]
    f = fixtures_df(spark, [fixture_row(*m) for m in MATCHES])
    fresh = {r.table_name: r.latest for r in checks.check_freshness(f, s).collect()}
    assert fresh == {"silver_fixtures": "2030-06-12 18:00:00", "silver_standings": "2030"}


def test_standings_without_fixtures(spark):
    f = fixtures_df(spark, [fixture_row(*m) for m in MATCHES] + [fixture_row(None, None, "Final", "N", "A", 1, 2)])
    s = standings_df(spark, [{"season": 2030, "group_name": "A", "team_id": i, "team_name": f"T{i}"} for i in (1, 2, 3, 99)])
    default = sorted(r.team_id for r in checks.standings_without_fixtures(s, f).collect())
    assert default == [1, 2, 99]
    assert [r.team_id for r in checks.standings_without_fixtures(s, f, orphans_only=True).collect()] == [99]


def test_fixtures_without_team(spark):
    rows = [fixture_row(*m) for m in MATCHES] + [fixture_row(7, None, "Final", "N", "A", 1, 50), fixture_row(8, None, "Final", "N", "A", None, 1)]
    f = fixtures_df(spark, rows)
    t = teams_df(spark, [1, 2, 3, 4])
    assert sorted(r.fixture_id for r in checks.fixtures_without_team(f, t).collect()) == [8]
    assert sorted(r.fixture_id for r in checks.fixtures_without_team(f, t, sides="both").collect()) == [7, 8]


def test_load_health_counts(spark):
    f = fixtures_df(spark, [fixture_row(*m) for m in MATCHES] + [fixture_row(9, None, "F", "N", "A", 1, 2, season=None)])
    t = teams_df(spark, [1, 2])
    s = standings_df(spark, [])
    r = checks.load_health(f, t, s).collect()[0]
    assert (r.fixtures_loaded, r.teams_loaded, r.standings_loaded, r.gold_overview_ok) == (6, 2, 0, 2)
    assert r.checked_at is not None


def _profile_sql(con) -> str:
    parts = []
    for table in ("fixtures", "teams", "standings"):
        for (col,) in con.execute(f"SELECT column_name FROM (DESCRIBE {table})").fetchall():
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) - COUNT(\"{col}\") AS nulls, COUNT(DISTINCT \"{col}\") AS d FROM {table}"
            )
    return " UNION ALL ".join(parts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_profile_matches_duckdb(spark, folder):
    d = tables_dir(folder)
    con = duck(d)
    got = reports.column_profile(spark, d).select("table_name", "column", "rows", "nulls", "distinct")
    assert as_bag(spark_rows(got)) == as_bag(duck_rows(con, _profile_sql(con)))
    pct = {(r.table_name, r.column): (r.nulls, r.rows, r.null_pct) for r in reports.column_profile(spark, d).collect()}
    for nulls, rows, value in pct.values():
        assert value == ((20000 * nulls + rows) // (2 * rows)) / 100


def test_approximate_profile_within_five_percent(spark):
    d = tables_dir("sf0.1")
    exact = {(r.table_name, r.column): r.distinct for r in reports.column_profile(spark, d).collect()}
    approx = {(r.table_name, r.column): r.approx_distinct for r in reports.approx_column_profile(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        if n <= 1:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])

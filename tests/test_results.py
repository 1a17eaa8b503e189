"""Group tables, runs of form, venue conflicts, match history, repair and external tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from itertools import groupby

import pytest

from tests.conftest import as_bag, duck, duck_rows, spark_rows, tables_dir
from touchline.operators import results
from touchline.plans import jobs, reports
from touchline.schemas import silver_schema

START = datetime(2030, 5, 1, 18, tzinfo=timezone.utc)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("query, sql", [
    (reports.standings_from_results, results.STANDINGS_FROM_RESULTS_SQL),
    (reports.venue_rest_conflicts, results.VENUE_REST_CONFLICTS_SQL),
])
def test_equals_sql(spark, tables, query, sql):
    folder = tables_dir(tables)
    assert as_bag(spark_rows(query(spark, folder))) == as_bag(duck_rows(duck(folder), sql))


def test_streaks_equal_a_plain_loop(spark, sf001):
    latest = {}
    for r in reports.read_fixtures(spark, sf001).collect():
        if None not in (r.fixture_id, r.match_date, r.goals_home, r.goals_away) and r.status_short in ("FT", "AET", "PEN"):
            ties = [(v is not None, v) for v in (r.season, r.match_date, r.home_team_id, r.away_team_id, r.goals_home, r.goals_away)]
            rank = (r.ingestion_timestamp, [(known, v if known else 0) for known, v in ties])
            if r.fixture_id not in latest or rank > latest[r.fixture_id][0]:
                latest[r.fixture_id] = (rank, r)
    teams = {}
    for _, r in latest.values():
        for team, margin in ((r.home_team_id, r.goals_home - r.goals_away), (r.away_team_id, r.goals_away - r.goals_home)):
            if team is not None:
                teams.setdefault((r.season, team), []).append((r.match_date, r.fixture_id, margin))

    def longest(matches, least):
        runs = [list(run) for good, run in groupby(sorted(matches), lambda m: m[2] >= least) if good]
        best = max(runs, key=len, default=[])  # the first of equals
        return len(best), best[0][0] if best else None

    expected = {(*key, len(m), *longest(m, 1), *longest(m, 0)) for key, m in teams.items()}
    assert {tuple(r) for r in reports.team_form_streaks(spark, sf001).collect()} == expected


def test_history_opens_a_version_per_change(spark):
    rows = [
        (1, "r1", "NS", START, 7, None, None), (1, "r2", "NS", START, 7, None, None), (1, "r4", "FT", START, 7, 2, 1),
        (1, "r4", "AET", START, 7, 2, 1), (1, "r5", "NS", START, 7, None, None), (None, "r1", "NS", START, 7, None, None),
    ]
    items = spark.createDataFrame(rows, "fixture_id long, run_id string, status_short string, match_date timestamp, venue_id long, goals_home long, goals_away long")
    found = sorted((r.version, r.status_short, r.valid_from, r.valid_to) for r in results.fixture_history(items).collect())
    assert found == [(1, "NS", "r1", "r4"), (2, "FT", "r4", "r5"), (3, "NS", "r5", None)]


def test_repair_keeps_one_row_per_key(spark, tmp_path):
    fields = [f.name for f in silver_schema("fixtures").fields]

    def row(fixture, status, days):
        return tuple({"fixture_id": fixture, "status_short": status, "ingestion_timestamp": START + timedelta(days=days)}.get(f) for f in fields)

    rows = [row(1, "NS", 0), row(1, "FT", 0), row(1, "FT", 0), row(2, "FT", 0), row(2, "NS", 1), row(None, "NS", 0), row(None, "NS", 0)]
    table = spark.createDataFrame(rows, silver_schema("fixtures"))
    counts = jobs.repair_tables(spark, {"fixtures": table}, str(tmp_path / "first")).collect()
    assert [tuple(r) for r in counts] == [("fixtures", 7, 2, 3, 2)]
    kept = spark.read.parquet(str(tmp_path / "first" / "fixtures"))
    assert {(r.fixture_id, r.status_short) for r in kept.collect()} == {(1, "FT"), (2, "NS")} and kept.columns == fields
    again = jobs.repair_tables(spark, {"fixtures": kept}, str(tmp_path / "second")).first()
    assert tuple(again) == ("fixtures", 2, 0, 0, 2)


def test_external_tables_hold_what_was_published(spark):
    folder = tables_dir("sf0.001")
    found = {r.table_name: r for r in jobs.external_tables_run(spark, folder).collect()}
    assert [found[f"ext_{n}"].columns for n in ("fixtures_flat", "teams_flat", "standings_flat", "overview")] == [34, 14, 20, 2]
    flat = jobs.latest_flat(jobs.read_payloads(spark, folder))
    assert {e: found[f"ext_{e}_flat"].rows for e in flat} == {e: df.count() for e, df in flat.items()}
    assert (found["ext_overview"].rows, found["ext_quality_summary"].rows) == (11, 3)

"""Payload parsing, status, flattening, typing and insert-only loading.

The envelopes below are made up for the tests: they mimic the feed's shape and include deliberately broken
bodies (truncated text, a top-level array, an empty body) and odd leaf values.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag, duck, duck_rows, spark_rows, tables_dir
from touchline.operators import flatten as fl
from touchline.operators.flatten import FLATTEN_FIXTURES_SQL, FLATTEN_STANDINGS_SQL
from touchline.operators.silver import LoadedTable, insert_only
from touchline.plans import silver
from touchline.sources import payloads as pl
from touchline.sources.payloads import PAYLOAD_STATUS_SQL
from touchline.sources.tables import read_payloads

UTC = dt.timezone.utc


def fixture_item(fid, venue="V", date="2030-06-01T19:00:00+02:00", goals=(1, 0), extra=None):
    item = {
        "fixture": {"id": fid, "referee": None, "timezone": "UTC", "date": date, "timestamp": 1906743600,
                    "periods": {"first": 1, "second": 2},
                    "venue": None if venue is None else {"id": 7, "name": venue, "city": "C"},
                    "status": {"long": "Match Finished", "short": "FT", "elapsed": 90}},
        "league": {"id": 1, "name": "Cup", "country": "World", "season": 2030, "round": "Final"},
        "teams": {"home": {"id": 1, "name": "Ash", "winner": True}, "away": {"id": 2, "name": " Birch ", "winner": False}},
        "goals": {"home": goals[0], "away": goals[1]},
        "score": {"halftime": {"home": 0, "away": 0}, "fulltime": {"home": 1, "away": 0},
                  "extratime": {"home": None, "away": None}, "penalty": {"home": None, "away": None}},
    }
    if extra:
        extra(item)
    return item


def envelope(items, errors=None, results=None, page=1):
    return json.dumps({
        "get": "fixtures", "parameters": {"league": "1", "season": "2030"},
        "errors": [] if errors is None else errors,
        "results": len(items) if results is None else results,
        "paging": {"current": page, "total": 1}, "response": items,
    }, indent=2)


def payload_frame(spark, bodies, entity="fixtures", run_id="20301015T060000Z"):
    rows = [
        (i + 1, run_id, entity, 1, 2030, f"raw/{entity}/run_id={run_id}/{entity}_league=1_season=2030.json",
         dt.datetime(2030, 10, 15, 6, tzinfo=UTC), b)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "payload_id bigint, run_id string, entity string, league_id bigint, season bigint, file_path string, "
        "modified_at timestamp, body string",
    )


STATUS_CASES = [
    (envelope([fixture_item(1)]), "ok", 1),
    (envelope([], errors={"rateLimit": "Too many requests"}, results=0), "error", 0),
    (envelope([fixture_item(1)], errors=["bad token"]), "error", 1),
    (envelope([fixture_item(1)], errors={}), "ok", 1),
    (envelope([fixture_item(1)], errors=""), "ok", 1),
    (envelope([fixture_item(1)], errors="   "), "ok", 1),
    (envelope([fixture_item(1)], errors=None).replace('"errors": [],', '"errors": null,'), "ok", 1),
    (envelope([], results=0), "empty", 0),
    (json.dumps({"errors": [], "response": []}), "empty", None),
    (json.dumps({"errors": [], "results": None, "response": []}), "empty", None),
    (envelope([fixture_item(1)])[:200], "corrupt", None),
    ("[1, 2, 3]", "corrupt", None),
    ("", "corrupt", None),
    ("   ", "corrupt", None),
    ("not json", "corrupt", None),
    # Made-up odd bodies: members of unexpected kinds, and text that is nearly one object.
    (envelope([fixture_item(1)]).replace('"parameters": {', '"parameters": [], "x": {'), "ok", 1),
    (envelope([fixture_item(1)]) + "{}", "corrupt", None),
    (envelope([fixture_item(1)]) + " and more", "corrupt", None),
    ("{'errors': [], 'results': 1}", "corrupt", None),
    (envelope([fixture_item(1)], errors="null"), "error", 1),
    (envelope([fixture_item(1)], errors="[]"), "error", 1),
    (envelope([fixture_item(1)], errors="\t"), "ok", 1),
    (envelope([fixture_item(1)], results=-1), "ok", -1),
    (envelope([fixture_item(1)], results=1.5), "ok", None),
]


def test_one_odd_member_leaves_the_other_matches(spark):
    odd = fixture_item(1)
    odd["fixture"]["venue"] = []
    df = payload_frame(spark, [envelope([odd, fixture_item(2)]), envelope([fixture_item(3)], results=-1)])
    assert {r.fixture_id: r.venue_name is None for r in fl.flatten_fixtures(df).collect()} == {1: True, 2: False}


def test_every_entity_has_a_latest_run(spark):
    assert pl.latest_run_payloads(payload_frame(spark, ["{}"], entity="injuries")).count() == 1


def test_payload_status_cases(spark):
    df = payload_frame(spark, [b for b, _, _ in STATUS_CASES])
    got = {r.payload_id: (r.status, r.results) for r in pl.payload_status(df).collect()}
    assert len(got) == len(STATUS_CASES)
    for i, (_, status, results) in enumerate(STATUS_CASES):
        assert got[i + 1] == (status, results), STATUS_CASES[i][0][:80]


def test_manifest_keeps_parsable_payloads(spark):
    df = payload_frame(spark, [b for b, _, _ in STATUS_CASES])
    rows = {r.payload_id: r for r in pl.run_manifest(df).collect()}
    corrupt = [i + 1 for i, (_, s, _) in enumerate(STATUS_CASES) if s == "corrupt"]
    assert set(rows) == set(range(1, len(STATUS_CASES) + 1)) - set(corrupt)
    assert rows[1].errors == "[]" and rows[1].paging_current == 1 and rows[1].param_league == "1"
    assert rows[2].errors == '{"rateLimit":"Too many requests"}'
    assert rows[7].errors is None
    assert {r.errors for r in rows.values()} >= {'"null"', '"[]"'}


def test_lenient_integer_and_boolean_leaves(spark):
    def odd(item):
        item["fixture"]["id"] = 12.0
        item["goals"]["home"] = "13"
        item["goals"]["away"] = 2.5
        item["league"]["season"] = 9223372036854775808
        item["fixture"]["timestamp"] = 9007199254740993
        item["teams"]["home"]["winner"] = "yes"

    df = payload_frame(spark, [envelope([fixture_item(1, extra=odd), fixture_item(2, venue=None)])])
    rows = {r.fixture_id: r for r in fl.flatten_fixtures(df).collect()}
    assert set(rows) == {12, 2}
    r = rows[12]
    assert (r.goals_home, r.goals_away, r.season, r.timestamp) == (13, None, None, 9007199254740993)
    assert r.home_team_winner is None and r.away_team_winner is False
    assert r.match_date == "2030-06-01T19:00:00+02:00" and r.away_team_name == " Birch "
    assert rows[2].venue_name is None and rows[2].venue_id is None and rows[2].venue_city is None
    typed = fl.type_fixtures(df).where(F.col("fixture_id") == 12).select(F.unix_micros("match_date").alias("m")).collect()
    assert typed[0].m == int(dt.datetime(2030, 6, 1, 17, tzinfo=UTC).timestamp()) * 1_000_000


def test_flatten_skips_bad_payloads_and_keeps_repeats(spark):
    ok = envelope([fixture_item(1), fixture_item(1)])
    df = payload_frame(spark, [ok, envelope([], results=0), ok[:100], envelope([fixture_item(3)], errors={"x": 1})])
    assert sorted(r.fixture_id for r in fl.flatten_fixtures(df).collect()) == [1, 1]


def test_standings_groups(spark):
    def row(team, group):
        return {"rank": 1, "team": {"id": team, "name": f"T{team}"}, "points": 3, "goalsDiff": 1, "group": group,
                "form": "W", "status": "up", "description": None,
                "all": {"played": 1, "win": 1, "draw": 0, "lose": 0, "goals": {"for": 2, "against": 1}},
                "update": "2030-06-01T00:00:00+00:00"}

    body = json.dumps({"errors": [], "results": 1, "response": [{"league": {
        "id": 1, "name": "Cup", "country": "World", "season": 2030,
        "standings": [[row(1, "A"), row(2, "A")], None, [], [row(3, "B")]]}}]})
    df = payload_frame(spark, [body], entity="standings")
    flat = fl.flatten_standings(df).collect()
    assert sorted((r.group, r.team_id, r.goals_for, r.played) for r in flat) == [("A", 1, 2, 1), ("A", 2, 2, 1), ("B", 3, 2, 1)]
    typed = fl.type_standings(df)
    assert typed.columns[4] == "group_name" and typed.columns[19] == "update_timestamp" and len(typed.columns) == 21


def test_typed_column_counts(spark):
    df = payload_frame(spark, [envelope([fixture_item(1)])])
    assert len(fl.flatten_fixtures(df).columns) == 36
    assert len(fl.type_fixtures(df).columns) == 27


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_payload_queries_match_duckdb_at_larger_scale(spark, folder):
    d = tables_dir(folder)
    con = duck(d)
    for got, sql in (
        (pl.payload_status(read_payloads(spark, d)), PAYLOAD_STATUS_SQL),
        (fl.flatten_fixtures(read_payloads(spark, d)), FLATTEN_FIXTURES_SQL),
        (fl.flatten_standings(read_payloads(spark, d)), FLATTEN_STANDINGS_SQL),
    ):
        assert as_bag(spark_rows(got)) == as_bag(duck_rows(con, sql))


def test_latest_run_ignores_file_times(spark):
    rows = payload_frame(spark, ["{}", "{}", "{}"])
    rows = rows.withColumn("run_id", F.when(F.col("payload_id") == 1, "20301013T060000Z").otherwise("20301014T060000Z"))
    rows = rows.withColumn("modified_at", F.when(F.col("payload_id") == 1, F.lit(dt.datetime(2031, 1, 1, tzinfo=UTC))).otherwise(F.col("modified_at")))
    got = sorted(r.payload_id for r in pl.latest_run_payloads(rows).collect())
    assert got == [2, 3]


def test_insert_only_laws(spark, tmp_path):
    batch = fl.type_fixtures(payload_frame(spark, [envelope([fixture_item(1), fixture_item(1), fixture_item(5)])]))
    nulls = batch.limit(1).withColumn("fixture_id", F.lit(None).cast("bigint"))
    batch = batch.unionByName(nulls)
    table = LoadedTable(spark, "fixtures", str(tmp_path / "fixtures"))
    before, inserted = table.load(batch)
    assert (before, inserted) == (0, 4)
    again = insert_only(batch, table.read(), ["fixture_id"])
    assert [r.fixture_id for r in again.collect()] == [None]
    changed = fl.type_fixtures(payload_frame(spark, [envelope([fixture_item(5, goals=(9, 9))])]))
    assert table.load(changed) == (4, 0)
    assert {r.goals_home for r in table.read().where(F.col("fixture_id") == 5).collect()} == {1}


def test_payloads_of_one_run_stay_spread_over_tasks(spark):
    landed = payload_frame(spark, [envelope([])] * 40).repartition(4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        assert pl.latest_run_payloads(landed).select(F.spark_partition_id()).distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_payloads_waiting_for_a_replay_stay_spread_over_tasks(spark):
    landed = payload_frame(spark, [envelope([])] * 40).repartition(4)
    applied = spark.createDataFrame([("an earlier run",)], "run_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        assert silver.waiting_payloads(landed, applied).select(F.spark_partition_id()).distinct().count() == 4
        assert silver.waiting_payloads(landed, landed).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

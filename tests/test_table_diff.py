"""Loaded tables against the feed, and loaded matches against its newest items, compared with plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.conftest import tables_dir
from touchline.operators import table_diff
from touchline.operators.flatten import flatten, type_flat
from touchline.plans import jobs
from touchline.schemas import INGESTION, KEYS
from touchline.sources.tables import read_fixtures, read_loaded, read_payloads


def typed_feed(spark, folder, name):
    return type_flat(flatten(read_payloads(spark, folder), name), name, keep=("run_id",)).collect()


def rows_by_key(rows, keys):
    found = defaultdict(list)
    for row in rows:
        if None not in (key := tuple(row[k] for k in keys)):
            found[key].append(row)
    return found


def last_run(rows):
    newest = max(row["run_id"] for row in rows)
    return [row for row in rows if row["run_id"] == newest]


def test_repeats_old_versions_and_missing_runs_equal_a_plain_loop(spark, tmp_path):
    pick = random.Random(4)
    loaded = [(pick.choice([None, *range(60)]), pick.choice([None, "a", "b"]), pick.choice([1, 2])) for _ in range(120)]
    feed = [(pick.choice([None, *range(60)]), pick.choice([None, "a", "b"]), pick.choice([1, 2]), pick.choice([None, "r1", "r2"])) for _ in range(200)]
    schema = "id bigint, name string, size bigint"
    table_diff.compared_rows(spark.createDataFrame(loaded, schema), spark.createDataFrame(feed, f"{schema}, run_id string"), ["id"]).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    sides = table_diff.key_sides(rows, ["id"])

    expected_sides, expected_values = set(), set()
    for key in range(60):
        ours = {row[1:] for row in loaded if row[0] == key}
        runs = {row[3] or "" for row in feed if row[0] == key}
        theirs = {row[1:3] for row in feed if row[0] == key and (row[3] or "") == max(runs)}
        if ours or theirs:
            expected_sides.add((key, bool(ours), bool(theirs), ours != theirs))
        for at, column in enumerate(("name", "size")):
            a, b = {row[at] for row in ours}, {row[at] for row in theirs}
            if ours and theirs and a != b:
                expected_values |= {(key, column, None if v is None else str(v), v in a, v in b) for v in a | b}
    assert {tuple(r) for r in sides.select("id", "in_loaded", "in_feed", "uneven").collect()} == expected_sides
    found = [tuple(r) for r in table_diff.different_values(rows, sides, ["id"]).select("id", "column", "value", "in_loaded", "in_feed").collect()]
    assert expected_values and len(found) == len(expected_values) and set(found) == expected_values


def test_payloads_are_read_once_to_compare_rows(spark):
    folder = tables_dir("sf0.001")
    feed = type_flat(flatten(read_payloads(spark, folder), "teams"), "teams", keep=("run_id",))
    rows = table_diff.compared_rows(read_loaded(spark, folder, "teams"), feed, KEYS["teams"])
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2  # the payloads and the table


STATE = ("status_short", "goals_home", "goals_away", "match_date", "league_id", "season")


def greatest(rows, first):
    """The row with the greatest ``first`` column, ties by its state, nulls lowest."""
    return max(rows, key=lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0) for c in (first, *STATE)])


def test_newest_results_equal_a_plain_loop(spark):
    folder = tables_dir("sf0.001")
    loaded = rows_by_key(read_fixtures(spark, folder).collect(), ["fixture_id"])
    feed = {key: greatest(rows, "run_id") for key, rows in rows_by_key(typed_feed(spark, folder, "fixtures"), ["fixture_id"]).items()}
    result = STATE[:3]
    stale = {
        (*key, row["league_id"], *[x for c in result[:1] for x in (row[c], feed[key][c])], *[row[c] for c in result[1:]], *[feed[key][c] for c in result[1:]], feed[key]["run_id"])
        for key in loaded.keys() & feed.keys() for row in loaded[key] if any(row[c] != feed[key][c] for c in result)
    }
    found = [tuple(r) for r in jobs.stale_fixture_results(spark, folder).collect()]
    assert stale and len(found) == len(stale) and set(found) == stale

    current = {(*key, "feed", row["run_id"], *[row[c] for c in STATE]) for key, row in feed.items()}
    current |= {(*key, "loaded", None, *[greatest(rows, INGESTION)[c] for c in STATE]) for key, rows in loaded.items() if key not in feed}
    found = [tuple(r) for r in jobs.upsert_fixture_results(spark, folder).collect()]
    assert len(found) == len(current) and set(found) == current

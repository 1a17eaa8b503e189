"""Landing payloads as files of their own, and the catalogue of such files. All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.conftest import tables_dir
from touchline.plans.ingest import landed_file_catalog
from touchline.sources.files import catalog_documents, write_documents
from touchline.sources.tables import read_payloads

SCHEMA = "payload_id long, file_path string, modified_at timestamp, body string"
NOON = dt.datetime(2030, 1, 1, 12)


def path_of(league: int, end: str = "") -> str:
    return f"raw/teams/run_id=20300101T120000Z/teams_league={league}_season=2030{end}.json"


def test_catalogue_of_odd_documents(spark, tmp_path):
    bodies = {
        1: ('{"response": [1, null, {"a": [1, 2]}, "x"]}', True, 4),
        2: ('  {"response":\n []}\n', True, 0),
        3: ('{"response": {"a": 1}}', True, None),
        4: ('{"get": "équipes"}', True, None),
        5: ('{"response": [1, 2', False, None),
        6: ('{"response": [1]} {"response": [2]}', False, None),
        7: ("[1, 2]", False, None),
        8: (" ", False, None),
    }
    rows = [(i, path_of(i), NOON, body) for i, (body, _, _) in bodies.items()]
    rows.append((9, "notes/deep/er/list.json", NOON, "{}"))
    rows += [(10, None, NOON, "{}"), (11, path_of(11), NOON, None)]  # no file, and one without content
    root = str(tmp_path / "land ed")
    assert write_documents(spark.createDataFrame(rows, SCHEMA), root) == 10
    found = {r["file_path"]: r for r in catalog_documents(spark, root).collect()}
    assert len(found) == 9
    for i, (body, valid, items) in bodies.items():
        row = found[path_of(i)]
        assert (row["valid"], row["items"], row["size_bytes"]) == (valid, items, len((body or "").encode())), body
        assert (row["entity"], row["run_id"], row["league_id"], row["season"], row["page"]) == ("teams", "20300101T120000Z", i, 2030, None)
    other = found["notes/deep/er/list.json"]
    assert other["valid"] and other["entity"] is None and other["league_id"] is None


def test_latest_body_of_a_path_wins(spark, tmp_path):
    path = path_of(1, "_page=3")
    rows = [(5, path, NOON, "{}"), (2, path, NOON + dt.timedelta(hours=1), "old"), (3, path, NOON + dt.timedelta(hours=1), "new")]
    write_documents(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert (tmp_path / path).read_text() == "new"
    assert catalog_documents(spark, str(tmp_path)).first()["page"] == 3


def test_paths_stay_below_the_folder(spark, tmp_path):
    with pytest.raises(Exception, match="not below the landing folder"):
        write_documents(spark.createDataFrame([(1, "a/../../b.json", NOON, "{}")], SCHEMA), str(tmp_path / "in"))


def test_catalogue_of_the_payloads_table(spark):
    folder = tables_dir("sf0.001")
    expected = {}
    for r in read_payloads(spark, folder).orderBy("modified_at", "payload_id").collect():
        try:
            body = json.loads(r["body"])
        except ValueError:
            body = None
        items = len(body["response"]) if isinstance(body, dict) and isinstance(body.get("response"), list) else None
        expected[r["file_path"]] = (r["entity"], r["run_id"], r["league_id"], r["season"], len(r["body"].encode()), isinstance(body, dict), items)
    found = landed_file_catalog(spark, folder).collect()
    assert len(found) == len(expected)
    assert {r["file_path"]: (r["entity"], r["run_id"], r["league_id"], r["season"], r["size_bytes"], r["valid"], r["items"]) for r in found} == expected

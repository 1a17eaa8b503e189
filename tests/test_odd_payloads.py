"""The errors member as the feed wrote it, and jobs on an empty payloads table. Payloads are made up for the tests."""

from __future__ import annotations

import pytest

from touchline.plans import ingest
from touchline.sources.tables import PAYLOAD_SCHEMA

ERRORS = [
    # errors member, its compact text, and the payload's status
    ('{"b": 1.50,\n "a": "x  1.50 \\" é"}', '{"b":1.50,"a":"x  1.50 \\" é"}', "error"),
    ('{"a": 1, "a": 2}', '{"a":1,"a":2}', "error"),
    ("[ ]", "[]", "ok"), ("{ }", "{}", "ok"), ("null", None, "ok"), ('"[]"', '"[]"', "error"), ('"  "', '"  "', "ok"),
    ('[1e2, -0.10, "n"]', '[1e2,-0.10,"n"]', "error"), ("0.0", "0.0", "error"), (None, None, "ok"),
]


def test_errors_keep_their_text(spark, tmp_path):
    bodies = [f'{{"results": 1{f", \"errors\": {e}" if e else ""}, "response": [{{"team": {{"id": 1}}}}]}}' for e, _, _ in ERRORS]
    rows = [(i, "r1", "teams", 1, 2030, f"{i}.json", None, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, PAYLOAD_SCHEMA).write.parquet(str(tmp_path / "payloads.parquet"))
    found = {r["payload_id"]: r["errors"] for r in ingest.run_manifest(spark, str(tmp_path)).collect()}
    assert found == {i: text for i, (_, text, _) in enumerate(ERRORS)}
    statuses = {r["payload_id"]: r["status"] for r in ingest.payload_status(spark, str(tmp_path)).collect()}
    assert statuses == {i: status for i, (_, _, status) in enumerate(ERRORS)}


@pytest.mark.parametrize("query", [ingest.run_manifest, ingest.land_raw_payloads, ingest.landed_file_catalog, ingest.payload_status])
def test_empty_table_gives_an_empty_result(spark, tmp_path, query):
    spark.createDataFrame([], PAYLOAD_SCHEMA).write.parquet(str(tmp_path / "payloads.parquet"))
    found = query(spark, str(tmp_path))
    assert found.isEmpty() and len(found.columns) > 5


def test_manifest_of_damaged_payloads_is_empty(spark, tmp_path):
    spark.createDataFrame([(1, "r1", "teams", 1, 2030, "x", None, "{cut")], PAYLOAD_SCHEMA).write.parquet(str(tmp_path / "payloads.parquet"))
    assert ingest.run_manifest(spark, str(tmp_path)).isEmpty()

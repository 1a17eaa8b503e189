"""The lasting warehouse: every run once, whatever stops a start. Runs and teams are made up for the tests."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.conftest import tables_dir
from touchline.operators.flatten import flatten, type_flat
from touchline.plans import warehouse as plans
from touchline.plans.warehouse import COUNTS, ENTITIES, Warehouse, new_rows, warehouse_catch_up
from touchline.schemas import KEYS
from touchline.sources.files import read_current
from touchline.sources.tables import PAYLOAD_SCHEMA, read_loaded, read_payloads


class Stopped(Exception):
    pass


def keys_of(row, entity) -> tuple:
    return tuple(row[k] for k in KEYS[entity])


def loaded_one_by_one(first: dict[str, list[tuple]], batches: dict[str, dict[str, list[tuple]]]) -> tuple[list[tuple], dict[str, Counter]]:
    """Log rows and final keys of loading the runs in order. ``batches`` has each run's keys by table."""
    tables, log = {e: list(first[e]) for e in ENTITIES}, []
    for run_id in sorted(batches):
        added = []
        for entity in ENTITIES:
            known = set(tables[entity])
            new = [key for key in batches[run_id].get(entity, []) if None in key or key not in known]
            tables[entity] += new
            added.append(len(new))
        log.append((run_id, *added, *(len(tables[e]) for e in ENTITIES)))
    return log, {e: Counter(keys) for e, keys in tables.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_first_start_equals_loading_run_by_run(spark, name):
    folder = tables_dir(name)
    payloads = read_payloads(spark, folder)
    first = {e: [keys_of(r, e) for r in read_loaded(spark, folder, e).select(*KEYS[e]).collect()] for e in ENTITIES}
    batches = {r["run_id"]: {} for r in payloads.select("run_id").distinct().collect()}
    for entity in ENTITIES:
        for r in type_flat(flatten(payloads, entity), entity, keep=("run_id",)).select("run_id", *KEYS[entity]).collect():
            batches[r["run_id"]].setdefault(entity, []).append(keys_of(r, entity))
    want, _ = loaded_one_by_one(first, batches)
    assert sorted(tuple(r) for r in warehouse_catch_up(spark, folder).collect()) == want


def payload(number: int, run_id: str, entity: str, items: list, errors=()) -> tuple:
    body = json.dumps({"errors": list(errors), "results": len(items), "response": items})
    return number, run_id, entity, 1, 2030, f"{number}.json", None, body


def test_stops_between_any_two_writes_lose_and_repeat_nothing(spark, tmp_path, monkeypatch):
    def teams(*ids):
        return [{"team": {"id": i, "name": f"T{i}"}} for i in ids]

    rows = [
        payload(1, "r1", "teams", teams(1, 2, None, 2)), payload(2, "r2", "teams", teams(2, 3, None)), payload(3, "r2", "teams", teams(3)),
        payload(4, "r1", "fixtures", [{"fixture": {"id": 9}}]), payload(5, "r3", "teams", [], errors=["limit"]),
    ]
    landed = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write, writes = DataFrameWriter.parquet, {"left": 0}

    def stopping(self, *args, **kwargs):
        if writes["left"] <= 0:
            raise Stopped
        writes["left"] -= 1
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    allowed = applied = stops = 0
    while True:  # each start gets one write further than the last, until one runs through
        writes["left"] = allowed
        try:
            warehouse.catch_up(landed)
            break
        except Stopped:
            stops += 1
            now = warehouse.log().count()
            allowed, applied = (allowed + 1, applied) if now == applied else (0, now)
    assert stops > 12
    monkeypatch.undo()

    batches = {"r1": {"teams": [(1,), (2,), (None,), (2,)], "fixtures": [(9,)]}, "r2": {"teams": [(2,), (3,), (None,), (3,)]}, "r3": {}}
    log, keys = loaded_one_by_one({e: [] for e in ENTITIES}, batches)
    assert sorted(tuple(r) for r in warehouse.log().select("run_id", *COUNTS).collect()) == log
    for entity in ENTITIES:
        assert Counter(keys_of(r, entity) for r in warehouse.table(entity).collect()) == keys[entity]

    # A second start changes nothing, and a new run is applied alone.
    gold = read_current(spark, f"{warehouse.root}/gold", "gold_load_quality")
    before = gold.inputFiles()
    assert warehouse.catch_up(landed).isEmpty()
    assert read_current(spark, f"{warehouse.root}/gold", "gold_load_quality").inputFiles() == before
    later = landed.union(spark.createDataFrame([payload(6, "r4", "teams", teams(1, 7))], PAYLOAD_SCHEMA))
    assert [tuple(r)[:4] for r in warehouse.catch_up(later).collect()] == [("r4", 0, 1, 0)]
    assert read_current(spark, f"{warehouse.root}/gold", "gold_load_quality").inputFiles() != before


def test_tables_are_written_from_payloads_that_are_all_kept(spark, tmp_path, monkeypatch):
    write, kept = plans.write_all_counted, []

    def looking(outputs, *args, **kwargs):
        kept.append([(x.numCachedPartitions(), x.numPartitions()) for x in spark.sparkContext._jsc.sc().getRDDStorageInfo()])
        return write(outputs, *args, **kwargs)

    monkeypatch.setattr(plans, "write_all_counted", looking)
    rows = [payload(n, "r1", "teams", [{"team": {"id": n}}]) for n in range(8)]
    Warehouse(spark, str(tmp_path / "warehouse")).catch_up(spark.createDataFrame(rows, PAYLOAD_SCHEMA).repartition(4))
    assert (4, 4) in kept[0]


def test_new_rows_read_the_table_once(spark, tmp_path):
    teams = [(1, "r1", "a"), (1, "r1", "b"), (1, "r2", "c"), (2, "r1", "d"), (3, "r2", "e"), (None, "r1", "f"), (None, "r2", "f")]
    spark.createDataFrame(teams, "team_id bigint, run_id string, name string").write.parquet(str(tmp_path / "batch"))
    spark.createDataFrame([(2,), (2,), (None,)], "team_id bigint").write.parquet(str(tmp_path / "table"))
    added = new_rows(spark.read.parquet(str(tmp_path / "batch")), spark.read.parquet(str(tmp_path / "table")), ["team_id"])
    assert Counter(tuple(r) for r in added.collect()) == Counter([teams[0], teams[1], *teams[4:]])
    assert len(re.findall(r"Relation \[team_id#\w+\]", added._jdf.queryExecution().optimizedPlan().toString())) == 1

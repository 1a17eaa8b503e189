"""Streams against batch results, for a table that is a file, a folder of files, or empty, and with late rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import  tables_dir
from touchline.sources.tables import PAYLOAD_SCHEMA, read_fixtures, read_payloads
from touchline.streaming import alarms, fixture_streams
from touchline.streaming.common import payload_stream

ODD = tables_dir("odd")


def tables_as(spark, kind: str, folder) -> str:
    """The fixtures and payloads tables as single files, as folders of several files, or as empty folders."""
    if kind == "file":
        return ODD
    for name, table in (("fixtures", read_fixtures(spark, ODD)), ("payloads", read_payloads(spark, ODD))):
        (table.limit(0) if kind == "empty" else table.repartition(3)).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)file.*not.*(exist|found)"):
        fixture_streams.stream_team_schedule(spark, str(tmp_path))


def test_alarms_are_raised_once_and_cleared_by_punctual_files(spark, tmp_path):
    # Made-up runs. Minutes are counted from the run's start; loading is due after 30.
    def file(number, run_id, entity, league, minute, body='{"errors": [], "results": 1, "response": [{}]}'):
        start = dt.datetime(2030, 10, int(run_id[6:8]) if run_id[0] == "2" else 13, 6, tzinfo=dt.timezone.utc)
        return number, run_id, entity, league, 2030, f"{number}.json", start + dt.timedelta(minutes=minute), body

    first, second = "20301013T060000Z", "20301014T060000Z"
    files = [
        *(file(i, first, e, 1, 30) for i, e in enumerate(alarms.ENTITIES)),
        file(10, first, "fixtures", 2, 1), file(11, first, "teams", 2, 31), file(12, first, "standings", 2, 5),
        file(20, first, "fixtures", 3, 1, json.dumps({"errors": {"token": "made up"}, "results": 0})), file(21, first, "teams", 3, 1),
        file(30, second, "fixtures", 1, 2), file(31, second, "teams", 1, 2), file(40, "manual", "teams", 1, 2),
    ]
    want = {(first, 2, "teams"), (first, 3, "fixtures,standings"), (second, 1, "standings")}
    for turn in range(2):
        random.Random(turn).shuffle(files)
        folder, out = str(tmp_path / f"in{turn}"), str(tmp_path / f"out{turn}")
        for at in range(0, len(files), 4):
            spark.createDataFrame(files[at : at + 4], PAYLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
            alarms.run_alarm_stream(spark, payload_stream(spark, folder), out)  # a restart each time
        alarms.close_runs(spark, out)
        alarms.close_runs(spark, out)
        assert {tuple(r)[:3] for r in alarms.open_alarms(spark, out).collect()} == want
        raised = spark.read.parquet(f"{out}/alarms")
        assert raised.count() == raised.select("run_id", "league_id").distinct().count() >= len(want)
        assert os.path.isdir(f"{out}/_checkpoint")
    due = {r["deadline"] for r in alarms.open_alarms(spark, out).select(F.date_format("deadline", "mm").alias("deadline")).collect()}
    assert due == {"30"}

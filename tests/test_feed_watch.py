"""Shape, growth and missing teams of the feed against plain Python. Documents and names are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from touchline.operators import team_matching
from touchline.operators.feed_schema import document_members
from touchline.operators.flatten import flatten
from touchline.sources.tables import read_fixtures, read_payloads


def payload(number, run_id, entity, body):
    return number, run_id, entity, 1, 2030, f"{number}.json", None, body


def doc(response, **more):
    return json.dumps({"errors": [], "results": 1, "response": response} | more)


def test_members_of_a_document():
    found = document_members('{"a": [{"b": 1.5, "b": "x"}, null, []], "c.d": true, "e": {}}')
    assert found == {("a", "array"), ("a[]", "object"), ("a[]", None), ("a[]", "array"), ("a[].b", "number"), ("a[].b", "string"), ("c.d", "boolean"), ("e", "object")}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(diagonal + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_no_near_name_is_missed(spark):
    draw = random.Random(4)
    names = {"".join(draw.choice("abé ") for _ in range(draw.randrange(9))) for _ in range(120)} | {"x" * 300}
    registered = {"".join(draw.choice("abé ") for _ in range(draw.randrange(9))) for _ in range(120)} | {"", "x" * 299 + "yz"}
    frames = [spark.createDataFrame([(n,) for n in group], f"{column} string") for group, column in ((names, "name"), (registered, "registered"))]
    found = {tuple(r) for r in team_matching.near_names(*frames).collect()}
    assert found == {(a, b, edits(a, b)) for a in names for b in registered if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}


def test_names_are_compared_by_many_tasks(spark):
    registered = spark.range(2000).select(F.md5(F.col("id").cast("string")).alias("registered")).coalesce(1)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("near names", "near names")
    try:
        assert team_matching.near_names(registered.toDF("name").distinct(), registered.distinct()).count() == 2000
        stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("near names") for stage in tracker.getJobInfo(job).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(stage.numTasks for stage in stages if stage and stage.numCompletedTasks) > 1

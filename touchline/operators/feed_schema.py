"""How the feed's documents change from run to run.

The flat tables are cut out of documents whose shape the feed may change at any time. Each document is reduced to its
members and their JSON types, where elements of a list share one path, so a run's shape is a few dozen rows however many
matches it lists. Runs are then compared with the one before them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources import payloads as pl

TYPES = {bool: "boolean", int: "number", float: "number", str: "string"}
MEMBERS = "array<struct<member:string, type:string>>"


class Members(list):
    """The members of a JSON object in order, names that repeat included."""


def document_members(body: str) -> set[tuple[str, str | None]]:
    """Each path of a document with the types of its values; a null has none."""
    found: set[tuple[str, str | None]] = set()
    waiting = [("", json.loads(body, object_pairs_hook=Members))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, Members):
            kind, inner = "object", [(f"{path}.{name}" if path else name, v) for name, v in value]
        elif isinstance(value, list):
            kind, inner = "array", [(f"{path}[]", v) for v in value]
        else:
            kind, inner = TYPES.get(type(value)), []
        if path:
            found.add((path, kind))
        waiting += inner
    return found


def run_members(payloads: DataFrame) -> DataFrame:
    """``entity``, ``run_id``, ``member`` and ``types``: all types of a member's values in the run's loadable documents,
    in alphabetical order, joined by ``|``. Null if every value is null."""

    @F.pandas_udf(MEMBERS)
    def members(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in bodies:
            yield pd.Series([[{"member": m, "type": t} for m, t in document_members(b)] if b is not None else [] for b in batch], dtype=object)

    loadable = pl.with_status(payloads.select("entity", "run_id", "body")).select("entity", "run_id", F.when(pl.lists_items(), F.col("body")).alias("body"))
    found = loadable.select("entity", "run_id", F.inline(members("body"))).distinct()
    types = F.nullif(F.array_join(F.array_sort(F.collect_set("type")), "|"), F.lit(""))
    return found.groupBy("entity", "run_id", "member").agg(types.alias("types"))


def schema_changes(members: DataFrame) -> DataFrame:
    """Members that are new, lost or of other types, in each run against the entity's run before it (see
    ``run_members``). All members of an entity's first run are new.

    ``members`` is read three times, so give it as a stored table.
    """
    runs = members.select("entity", "run_id").distinct()
    next_run = F.lead("run_id").over(Window.partitionBy("entity").orderBy("run_id"))  # one row per run
    runs = runs.withColumn("next_run", next_run)
    before = members.join(runs.where("next_run IS NOT NULL"), ["entity", "run_id"])
    before = before.select("entity", F.col("next_run").alias("run_id"), "member", F.col("types").alias("old_types"), F.lit(True).alias("was"))
    now = members.select("entity", "run_id", "member", F.col("types").alias("new_types"), F.lit(True).alias("is"))
    both = now.join(before, ["entity", "run_id", "member"], "full")
    change = F.when(F.col("was").isNull(), "new").when(F.col("is").isNull(), "lost").when(F.col("old_types") != F.col("new_types"), "retyped")
    return both.withColumn("change", change).where("change IS NOT NULL").select("entity", "run_id", "member", "change", "old_types", "new_types")

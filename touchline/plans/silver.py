"""Insert-only Silver loads: the daily load of each entity's latest run, and the replay of every landed run.

The registered queries keep the given tables as read-only seed rows of each loaded table and append into a
fresh folder under the shared folder, so every run starts from the same state and the inputs are never changed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import flatten as fl
from touchline.operators.silver import LoadedTable, insert_only, path_exists
from touchline.schemas import silver_schema
from touchline.sources import payloads as pl
from touchline.sources.files import NEW_PATH, run_folder, utc_now
from touchline.sources.tables import read_payloads, table_path

ENTITIES = ("fixtures", "teams", "standings")


def latest_batch(payloads: DataFrame, entity: str, now: datetime | None) -> DataFrame:
    """Typed rows of the ok payloads of the entity's latest run."""
    latest = pl.latest_run_payloads(payloads.where(F.col("entity") == entity))
    return fl.type_flat(fl.flatten(latest, entity), entity, now)


def seeded_tables(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, LoadedTable]:
    return {
        e: LoadedTable(spark, e, f"{folder}/{e}", (table_path(tables_dir, e),)) for e in ENTITIES
    }


def _load_one(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    out = run_folder(spark, f"load_{entity}")
    table = LoadedTable(spark, entity, f"{out}/table", (table_path(tables_dir, entity),))
    batch = latest_batch(read_payloads(spark, tables_dir), entity, utc_now())
    table.load(batch)
    # The table folder holds exactly the rows this load appended (the seed rows live elsewhere).
    return spark.read.schema(silver_schema(entity)).parquet(table.path)


def load_silver_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_one(spark, tables_dir, "fixtures")


def load_silver_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_one(spark, tables_dir, "teams")


def load_silver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_one(spark, tables_dir, "standings")


def silver_load(spark: SparkSession, payloads: DataFrame, tables: dict[str, LoadedTable], out: str) -> DataFrame:
    """Load the latest run of each entity into its table; one row per table with the counts.

    The latest payloads of all entities are parsed once (kept for the job): rejected ones are quarantined and
    every entity's typed batch is staged from that one parse before any table is appended to.
    """
    now = utc_now()
    parsed = pl.parse_all_entities(pl.latest_run_payloads(payloads)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        obs = Observation("silver_load_runs")
        counted = parsed.observe(obs, *[F.max(F.when(F.col("entity") == e, F.col("run_id"))).alias(e) for e in ENTITIES])
        rejected = pl.drop_envelopes(counted).where(F.col("status").isin(*pl.REJECTED))
        rejected.write.mode("append").partitionBy("status", "entity").parquet(f"{out}/quarantine")
        runs = obs.get
        staged = {}
        for entity in ENTITIES:
            path = f"{out}/staged/{entity}"
            typed = fl.type_flat(fl.flatten_items(pl.entity_items(parsed, entity), entity), entity, now)
            typed.write.mode(NEW_PATH).parquet(path)
            staged[entity] = spark.read.schema(silver_schema(entity)).parquet(path)
    finally:
        parsed.unpersist()
    # The three tables are independent, so their loads run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        results = dict(zip(ENTITIES, pool.map(lambda e: tables[e].load(staged[e]), ENTITIES)))
    rows = [(e, runs.get(e), results[e][0], results[e][1], sum(results[e])) for e in ENTITIES]
    return spark.createDataFrame(
        rows, "table_name string, run_id string, rows_before bigint, rows_inserted bigint, rows_after bigint"
    )


def silver_load_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "silver_load")
    return silver_load(spark, read_payloads(spark, tables_dir), seeded_tables(spark, tables_dir, out), out)


REPLAY_COLUMNS = [
    "run_id", "fixture_id", "match_date", "status_short", "league_id", "season", "round", "home_team_id",
    "away_team_id", "goals_home", "goals_away", "ingestion_timestamp",
]


def waiting_payloads(payloads: DataFrame, applied: DataFrame) -> DataFrame:
    """Payloads whose run is not in ``applied``. The few run ids are broadcast: joined by key, all bodies of a run would
    meet in one task."""
    return payloads.join(F.broadcast(applied.select("run_id").distinct()), "run_id", "left_anti")


def replay_fixtures(spark: SparkSession, payloads: DataFrame, table: LoadedTable, replay_path: str) -> DataFrame:
    """Append every landed fixtures run that wasn't applied yet to ``table``, in ascending run order, insert-only.
    Returns all rows appended by replays so far.

    Run ``r`` appends its rows whose id is null, or absent from the table and from every earlier run. That is
    computed for all runs in one declarative pass: the first run listing each new id is a ``min`` aggregate, so no
    run waits for the previous one. The batch is written under ``replay_path`` first, then appended to the table,
    then its runs are recorded. A restart finishes a batch that stopped half-way before it starts the next one.
    """
    batches, applied = f"{replay_path}/batches", f"{replay_path}/applied_runs"
    columns = [f.name for f in silver_schema("fixtures").fields]
    schema = T.StructType([*silver_schema("fixtures").fields, T.StructField("run_id", T.StringType()), T.StructField("batch", T.LongType())])
    runs_schema = "run_id string, batch long"
    table.ensure()

    def finish(batch: DataFrame, runs: DataFrame) -> None:
        # All rows of a batch carry its load time, which tells whether the table has them already.
        stamps = batch.select("ingestion_timestamp").distinct()
        if table.read().join(F.broadcast(stamps), "ingestion_timestamp", "left_semi").isEmpty():
            table.append(batch.select(*columns))
        runs.write.mode("append").parquet(applied)

    done = spark.read.schema(runs_schema).parquet(applied) if path_exists(spark, applied) else spark.createDataFrame([], runs_schema)
    if path_exists(spark, f"{batches}/runs"):
        begun = spark.read.schema(runs_schema).parquet(f"{batches}/runs").join(done, ["run_id", "batch"], "left_anti")
        if not begun.isEmpty():
            rows = spark.read.schema(schema).parquet(f"{batches}/rows").join(begun.select("batch").distinct(), "batch", "left_semi")
            finish(rows, begun)
            done = spark.read.schema(runs_schema).parquet(applied)

    now = utc_now()
    number = int(now.timestamp() * 1_000_000)
    waiting = waiting_payloads(payloads.where(F.col("entity") == "fixtures"), done)
    runs = waiting.select("run_id").distinct().withColumn("batch", F.lit(number))
    if not runs.isEmpty():
        typed = fl.type_flat(fl.flatten(waiting, "fixtures"), "fixtures", now, keep=("run_id",)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = insert_only(typed, table.read(), ["fixture_id"])
            first_run = new.where(F.col("fixture_id").isNotNull()).groupBy("fixture_id").agg(F.min("run_id").alias("run_id"))
            added = new.where(F.col("fixture_id").isNull()).unionByName(new.join(first_run, ["fixture_id", "run_id"], "left_semi"))
            added.select(*columns, "run_id", F.lit(number).alias("batch")).write.mode("append").parquet(f"{batches}/rows")
        finally:
            typed.unpersist()
        runs.write.mode("append").parquet(f"{batches}/runs")
        rows = spark.read.schema(schema).parquet(f"{batches}/rows").where(F.col("batch") == number)
        finish(rows, spark.read.schema(runs_schema).parquet(f"{batches}/runs").where(F.col("batch") == number))
    if not path_exists(spark, applied):
        return spark.createDataFrame([], schema).select(*REPLAY_COLUMNS)
    known = spark.read.schema(runs_schema).parquet(applied).select("batch").distinct()
    return spark.read.schema(schema).parquet(f"{batches}/rows").join(known, "batch", "left_semi").select(*REPLAY_COLUMNS)


def silver_replay_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "replay_fixtures")
    table = LoadedTable(spark, "fixtures", f"{out}/table", (table_path(tables_dir, "fixtures"),))
    return replay_fixtures(spark, read_payloads(spark, tables_dir), table, f"{out}/replay")

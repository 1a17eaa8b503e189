"""Intake queries and the daily ingest job over the landed payloads."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.operators import flatten as fl
from touchline.operators.profile import profile_tables
from touchline.sources import payloads as pl
from touchline.sources.files import (
    NEW_PATH,
    catalog_documents,
    land_raw,
    read_csv,
    read_raw,
    run_folder,
    utc_now,
    write_all_counted,
    write_csv,
    write_documents,
)
from touchline.sources.tables import read_payloads

# Competition selected by ``select_competition`` when none is given: the friendlies league of the current season.
DEFAULT_LEAGUE = 5
DEFAULT_SEASON = 2030

FLAT_TABLE_NAMES = {"fixtures": "fixtures_flat", "teams": "teams_flat", "standings": "standings_flat"}
ENTITIES = ("fixtures", "teams", "standings")
STATUS_GROUPS = {"ok": (pl.OK_STATUS,), "empty": (pl.EMPTY_STATUS,), "rejected": pl.REJECTED}


def require_rows(df: DataFrame, message: str) -> None:
    """Fail the job when ``df`` is empty (a one-row probe, not a count)."""
    if df.isEmpty():
        raise ValueError(message)


def quarantine(statuses: DataFrame, folder: str) -> None:
    """Write rejected payloads (corrupt or error) with their status, partitioned by status and entity."""
    rejected = statuses.where(F.col("status").isin(*pl.REJECTED))
    rejected.write.mode("append").partitionBy("status", "entity").parquet(folder)


def payload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every payload; rejected ones are written to a quarantine folder, ok ones flow on.

    Bodies are parsed once: the status of every payload is written with the body kept for rejected payloads
    only, and the quarantine copy and the returned rows are read from that table.
    """
    out = run_folder(spark, "payload_status")
    statuses = pl.with_status(read_payloads(spark, tables_dir)).select(
        "payload_id", "run_id", "entity", "league_id", "season", "file_path", "modified_at", "status", "results",
        F.when(F.col("status").isin(*pl.REJECTED), F.col("body")).alias("body"),
    )
    statuses.write.mode(NEW_PATH).parquet(f"{out}/status")
    written = spark.read.parquet(f"{out}/status")
    quarantine(written, f"{out}/quarantine")
    return written.select("payload_id", "run_id", "entity", "league_id", "status", "results")


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction metadata of every parsable payload, appended to a manifest table partitioned by run."""
    manifest = pl.run_manifest(read_payloads(spark, tables_dir))
    folder = run_folder(spark, "manifest")
    manifest.write.mode("append").partitionBy("run_id").parquet(folder)
    return spark.read.schema(manifest.schema).parquet(folder).select(*manifest.columns)


def latest_run_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = read_payloads(spark, tables_dir, spread_rows=False)
    require_rows(payloads.select("payload_id"), "no landed payloads")
    return pl.latest_run_payloads(payloads).select("payload_id", "entity", "run_id", "league_id", "season", "file_path")


def select_competition(
    spark: SparkSession, tables_dir: str, league: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON
) -> DataFrame:
    return pl.select_competition(read_payloads(spark, tables_dir, spread_rows=False), league, season)


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.run_completeness(read_payloads(spark, tables_dir))


def flatten_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_fixtures(read_payloads(spark, tables_dir))


def flatten_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_teams(read_payloads(spark, tables_dir))


def flatten_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_standings(read_payloads(spark, tables_dir))


def type_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.type_fixtures(read_payloads(spark, tables_dir), utc_now())


def type_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.type_teams(read_payloads(spark, tables_dir), utc_now())


def type_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.type_standings(read_payloads(spark, tables_dir), utc_now())


def land_raw_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every payload under entity/run/league/season partitions and return what the folder holds."""
    folder = run_folder(spark, "raw")
    land_raw(read_payloads(spark, tables_dir), folder)
    return read_raw(spark, folder)


def latest_flat(payloads: DataFrame) -> dict[str, DataFrame]:
    """Flat snapshots of each entity's latest run (ok payloads only), without payload and run ids."""
    latest = pl.latest_run_payloads(payloads)
    return {
        e: fl.flatten(latest, e).drop("payload_id", "run_id") for e in ("fixtures", "teams", "standings")
    }


def flat_profiles(flat: dict[str, DataFrame]) -> DataFrame:
    return profile_tables({FLAT_TABLE_NAMES[e]: df for e, df in flat.items()})


def flat_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of the latest run's three flat snapshots, written as a CSV report.

    The snapshots are parsed once and kept for the job (the profile reads each twice: counts and distinct
    cells); the returned frame is the written report read back, so nothing is computed twice.
    """
    flat = {e: df.persist(StorageLevel.MEMORY_AND_DISK) for e, df in latest_flat(read_payloads(spark, tables_dir)).items()}
    try:
        profile = flat_profiles(flat)
        folder = run_folder(spark, "flat_profile")
        write_csv(profile, folder)
    finally:
        for df in flat.values():
            df.unpersist()
    return read_csv(spark, folder, profile.schema)


def flat_snapshot_path(out: str, entity: str) -> str:
    return f"{out}/flat/{FLAT_TABLE_NAMES[entity]}.parquet"


def ingest(spark: SparkSession, payloads: DataFrame, out: str, now: datetime | None = None) -> DataFrame:
    """The daily ingest job: latest run per entity, quarantine, flat snapshots (CSV and Parquet), their profile.

    Returns one row per entity with the run used, payload counts by status and flat row counts. The latest
    payloads of all entities are parsed once, in one pass, and kept for the job; the status counts are observed
    while the quarantine is written, the snapshots are flattened from the kept parse, and the CSV copies and the
    profile read the written Parquet snapshots.
    """
    require_rows(payloads.select("payload_id"), "no landed payloads")
    parsed = pl.parse_all_entities(pl.latest_run_payloads(payloads)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        obs = Observation("ingest_status")
        counted = parsed.observe(obs, *[
            F.count_if((F.col("entity") == e) & F.col("status").isin(*statuses)).alias(f"{e}:{label}")
            for e in ENTITIES for label, statuses in STATUS_GROUPS.items()
        ], *[F.max(F.when(F.col("entity") == e, F.col("run_id"))).alias(f"{e}:run") for e in ENTITIES])
        quarantine(pl.drop_envelopes(counted), f"{out}/quarantine")
        metrics = obs.get
        flats = {
            e: fl.flatten_items(pl.entity_items(parsed, e), e).drop("payload_id", "run_id") for e in ENTITIES
        }
        flat_rows = write_all_counted({e: (df, flat_snapshot_path(out, e)) for e, df in flats.items()})
        snapshots = {e: spark.read.schema(df.schema).parquet(flat_snapshot_path(out, e)) for e, df in flats.items()}
    finally:
        parsed.unpersist()
    csv_copies = {e: (df, flat_snapshot_path(out, e)[: -len(".parquet")] + ".csv") for e, df in snapshots.items()}
    csv_copies["column_profile"] = (flat_profiles(snapshots), f"{out}/flat/column_profile.csv")
    write_all_counted(csv_copies, "csv")
    summary = [
        (e, metrics[f"{e}:run"], *[metrics[f"{e}:{label}"] for label in STATUS_GROUPS], flat_rows[e])
        for e in ENTITIES
        if metrics[f"{e}:run"] is not None
    ]
    return spark.createDataFrame(
        summary,
        "entity string, run_id string, payloads_ok bigint, payloads_empty bigint, payloads_rejected bigint, "
        "flat_rows bigint",
    )


def ingest_latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "ingest")
    return ingest(spark, read_payloads(spark, tables_dir), out, utc_now())


def landed_file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every payload as its own JSON file in a fresh folder, then list what the files hold. Shows which landed
    documents are damaged or empty before anything is loaded from them."""
    root = run_folder(spark, "landed_files")
    write_documents(read_payloads(spark, tables_dir), root)
    return catalog_documents(spark, root)

"""Multi-table jobs: Gold refresh, the daily raw-to-Gold run, exploratory report publishing, the validation
suite, CSV interchange and feed reconciliation.

Row counts reported by the jobs are taken while each table is written (``DataFrame.observe``), never by
evaluating the same plan a second time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators import checks, explore, feed, gold, ratings, results
from touchline.operators.profile import quality_summary
from touchline.operators.flatten import flatten_fixtures, type_flat
from touchline.plans.ingest import FLAT_TABLE_NAMES, flat_snapshot_path, ingest, latest_flat
from touchline.plans.silver import seeded_tables
from touchline.schemas import KEYS, flat_schema, silver_schema
from touchline.sources.files import NEW_PATH, publish, read_csv, record_current, register_external_tables, run_folder, utc_now, version_name, write_all_counted, write_counted, write_csv
from touchline.sources.tables import read_fixtures, read_loaded, read_payloads, read_teams


def _counts_frame(spark: SparkSession, rows: list[tuple[str, int]], name_col: str, count_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, {count_col} bigint")


def gold_tables(
    fixtures: DataFrame, teams: DataFrame, standings: DataFrame, now: datetime
) -> dict[str, DataFrame]:
    """The six Gold tables, all stamped with the same ``now``."""
    return {
        "gold_tournament_overview": gold.gold_tournament_overview(fixtures, now),
        "gold_matches_by_round": gold.gold_matches_by_round(fixtures, now),
        "gold_venue_load": gold.gold_venue_load(fixtures, now),
        "gold_team_schedule": gold.gold_team_schedule(fixtures, now),
        "gold_group_summary": gold.gold_group_summary(standings, now),
        "gold_load_quality": gold.gold_load_quality(fixtures, teams, standings, now),
    }


def refresh_gold(spark: SparkSession, fixtures: DataFrame, teams: DataFrame, standings: DataFrame, root: str) -> DataFrame:
    """Replace the Gold tables under ``root`` in full; returns (table_name, rows). ``read_current`` reads them."""
    now = utc_now()
    tables = gold_tables(fixtures, teams, standings, now)
    written = publish(spark, tables, root)
    return _counts_frame(spark, [(name, written[name]) for name in tables], "table_name", "rows")


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = {e: read_loaded(spark, tables_dir, e) for e in ("fixtures", "teams", "standings")}
    return refresh_gold(spark, t["fixtures"], t["teams"], t["standings"], run_folder(spark, "gold"))


def raw_to_gold(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Daily job: ingest the latest run, load it insert-only, rebuild Gold and return one health row.

    The ingest step parses each entity's latest payloads once and writes the flat snapshots; the Silver
    batches are typed from those snapshots, so every append starts only after all parsing has succeeded.

    ``out`` is a lasting warehouse folder: each run appends to its loaded tables and replaces the flat snapshots
    (``flat_fixtures`` and so on, under ``out``) and the Gold tables (under ``out``/gold).
    """
    now = utc_now()
    payloads = read_payloads(spark, tables_dir)
    landed = f"{out}/ingest/{version_name()}"
    ingest(spark, payloads, landed, now)
    tables = seeded_tables(spark, tables_dir, f"{out}/silver")

    def load(entity: str) -> int:
        flat = spark.read.schema(flat_schema(entity)).parquet(flat_snapshot_path(landed, entity))
        before, inserted = tables[entity].load(type_flat(flat, entity, now))
        return before + inserted

    record_current(spark, out, {f"flat_{entity}": flat_snapshot_path(landed, entity) for entity in tables})
    # The three tables are independent, so their loads run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        loaded = dict(zip(tables, pool.map(load, tables)))
    current = {e: t.read() for e, t in tables.items()}
    refreshed = refresh_gold(spark, current["fixtures"], current["teams"], current["standings"], f"{out}/gold")
    overview_rows = {r["table_name"]: r["rows"] for r in refreshed.collect()}["gold_tournament_overview"]
    return spark.createDataFrame(
        [(loaded["fixtures"], loaded["teams"], loaded["standings"], overview_rows, utc_now())],
        "fixtures_loaded bigint, teams_loaded bigint, standings_loaded bigint, gold_overview_ok bigint, "
        "checked_at timestamp",
    )


def daily_raw_to_gold_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_to_gold(spark, tables_dir, run_folder(spark, "daily"))


def eda_reports(fixtures: DataFrame, teams: DataFrame, standings: DataFrame) -> dict[str, DataFrame]:
    """The seven exploratory reports, by report name."""
    return {
        "overview": explore.eda_overview(fixtures, teams, standings),
        "matches_by_round": explore.eda_matches_by_round(fixtures),
        "venue_load": explore.eda_venue_load(fixtures),
        "team_schedule": explore.eda_team_schedule(fixtures),
        "rest_summary": explore.eda_rest_summary(fixtures),
        "group_summary": explore.eda_group_summary(standings),
        "quality_summary": quality_summary({"fixtures": fixtures, "teams": teams, "standings": standings}),
    }


def eda_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each exploratory report as a CSV folder (header, null as an empty field, quoted text)."""
    t = {e: read_loaded(spark, tables_dir, e) for e in ("fixtures", "teams", "standings")}
    out = run_folder(spark, "eda")
    reports = eda_reports(t["fixtures"], t["teams"], t["standings"])
    written = write_all_counted({name: (df, f"{out}/{name}") for name, df in reports.items()}, "csv")
    return _counts_frame(spark, [(name, written[name]) for name in reports], "report_name", "rows")


def validation_checks(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    f = read_fixtures(spark, tables_dir)
    tm = read_teams(spark, tables_dir)
    s = read_loaded(spark, tables_dir, "standings")
    return {
        "check_fixture_keys": checks.check_fixture_keys(f),
        "check_fixture_nulls": checks.check_fixture_nulls(f),
        "check_team_keys": checks.check_team_keys(tm),
        "check_standings_keys": checks.check_standings_keys(s),
        "check_overview": checks.check_overview(f),
        "check_round_distribution": checks.check_round_distribution(f),
        "check_missing_points": checks.check_missing_points(s),
        "check_quality_ranking": checks.check_quality_ranking(f, tm, s),
        "standings_without_fixtures": checks.standings_without_fixtures(s, f),
        "fixtures_without_team": checks.fixtures_without_team(f, tm),
        "check_freshness": checks.check_freshness(f, s),
        "load_health": checks.load_health(f, tm, s),
    }


def validation_suite_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the twelve checks; each check's rows go to its own folder under a folder named for the run time."""
    out = run_folder(spark, "validation")
    stamp = F.lit(utc_now()).cast("timestamp")
    checks_run = validation_checks(spark, tables_dir)
    written = write_all_counted(
        {name: (df.withColumn("checked_run_at", stamp), f"{out}/{name}") for name, df in checks_run.items()}
    )
    return _counts_frame(spark, [(name, written[name]) for name in checks_run], "check_name", "result_rows")


def teams_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the teams table to CSV and read it back with the teams schema."""
    folder = f"{run_folder(spark, 'csv_export')}/teams"
    write_csv(read_teams(spark, tables_dir), folder)
    return read_csv(spark, folder, silver_schema("teams"))


def stale_fixture_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.stale_fixture_results(read_payloads(spark, tables_dir), read_fixtures(spark, tables_dir))


def upsert_fixture_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every match, written as the current fixtures table (replaced in full on each run, so a
    rerun with the same inputs gives the same table)."""
    current = feed.upsert_fixture_results(read_payloads(spark, tables_dir), read_fixtures(spark, tables_dir))
    path = f"{run_folder(spark, 'current_fixtures')}/fixtures_current"
    current.write.mode(NEW_PATH).parquet(path)
    return spark.read.parquet(path)


def fixture_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of every match over all landed runs, written as a history table."""
    items = type_flat(flatten_fixtures(read_payloads(spark, tables_dir)), "fixtures", keep=("run_id",))
    path = f"{run_folder(spark, 'fixture_history')}/fixture_history"
    results.fixture_history(items).write.mode(NEW_PATH).parquet(path)
    return spark.read.parquet(path)


#: Pairs of teams that a task of the ratings handles, about.
PAIRS_PER_TASK = 100_000


def rate_teams(spark: SparkSession, fixtures: DataFrame, out: str) -> DataFrame:
    """Strength of each team and season with a finished match, within 1 % of the exact solution.

    Each step is a table in ``out``, so that no step depends on the plans before it. The tables that further steps need
    are kept dealt by season and team: a step shuffles only the levels that teams tell their opponents. Only a few sums
    over all teams come back to the driver. Matches without a season, or without two different teams, don't count.
    """
    pairings = ratings.pairings(fixtures)
    tasks = max(spark.sparkContext.defaultParallelism, write_counted(pairings, f"{out}/pairings") // PAIRS_PER_TASK)
    dealt = []

    def deal(name: str, schema: StructType) -> DataFrame:
        table = spark.read.schema(schema).parquet(f"{out}/{name}").repartition(tasks, "season", "team_id")
        table = table.sortWithinPartitions("season", "team_id")  # so that no join sorts it again
        dealt.append(table.persist(StorageLevel.MEMORY_AND_DISK))
        table.count()  # Spark knows how a kept table is dealt once it is filled
        return table

    try:
        pairs = deal("pairings", pairings.schema)
        met = ratings.teams_met(pairs)
        met.write.mode(NEW_PATH).parquet(f"{out}/teams")
        teams, steps, mixture, weights = deal("teams", met.schema), [], ratings.Mixture(), []
        for number in count():
            seen = Observation()
            step = ratings.try_level(pairs, ratings.with_tried(teams, steps), ratings.mixed_level(weights), seen)
            step.write.mode(NEW_PATH).parquet(f"{out}/step_{number}")
            if (seen.get["error"] or 0.0) <= ratings.TOLERANCE:
                break
            weights = mixture.weights(seen.get["products"])
            steps.append(deal(f"step_{number}", step.schema))
            if len(steps) > ratings.REMEMBERED + 1:
                steps.pop(0).unpersist()
    finally:
        for table in dealt:
            table.unpersist()
    last = spark.read.schema(step.schema).parquet(f"{out}/step_{number}")
    return ratings.strengths(spark.read.schema(met.schema).parquet(f"{out}/teams"), last)


def team_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All teams of a season on one scale, across groups and leagues."""
    return rate_teams(spark, read_fixtures(spark, tables_dir), run_folder(spark, "ratings"))


def repair_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table with one row per key to ``out``/<name>, and the removed rows with their ``fate`` to
    ``out``/quarantine/<name>. Returns the row counts per table."""
    counts = []
    for name, table in tables.items():
        # Written once with every row's fate, so that ties between rows are decided once.
        results.repair(table, KEYS[name]).write.mode(NEW_PATH).parquet(f"{out}/marked/{name}")
        marked = spark.read.parquet(f"{out}/marked/{name}")
        marked.where("fate = 'kept'").drop("fate").write.mode(NEW_PATH).parquet(f"{out}/{name}")
        marked.where("fate <> 'kept'").write.mode(NEW_PATH).parquet(f"{out}/quarantine/{name}")
        found = {r["fate"]: r["count"] for r in marked.groupBy("fate").count().collect()}
        fates = [found.get(fate, 0) for fate in ("missing_key", "repeated_key", "kept")]
        counts.append((name, sum(fates), *fates))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, missing_key bigint, repeated_key bigint, rows_after bigint")


def repair_loaded_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {e: read_loaded(spark, tables_dir, e) for e in ("fixtures", "teams", "standings")}
    return repair_tables(spark, tables, run_folder(spark, "repair"))


def external_tables_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the latest flat snapshots, the overview and the quality summary as CSV, bind them to their SQL names,
    and return what a query of each finds. Empty text counts as null there, as most CSV readers take it."""
    out = run_folder(spark, "external")
    t = {e: read_loaded(spark, tables_dir, e) for e in ("fixtures", "teams", "standings")}
    files = {e: (df, f"{out}/flat/{FLAT_TABLE_NAMES[e]}.csv") for e, df in latest_flat(read_payloads(spark, tables_dir)).items()}
    files["overview"] = (explore.eda_overview(t["fixtures"], t["teams"], t["standings"]), f"{out}/eda/overview")
    files["quality_summary"] = (quality_summary(t), f"{out}/eda/quality_summary")
    write_all_counted(files, "csv")
    found = []
    for name in register_external_tables(spark, f"{out}/flat", f"{out}/eda"):
        table = spark.table(name)
        empty = sum((F.count_if(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) == "") for c in table.columns), F.lit(0))
        rows, nulls = table.agg(F.count("*"), empty).first()
        found.append((name, len(table.columns), rows, nulls))
    return spark.createDataFrame(found, "table_name string, columns bigint, rows bigint, null_cells bigint")

"""Live reports over loaded fixtures rows arriving as a stream.

* The season overview runs as a native stateful streaming query: each row is unpivoted into (season, measure,
  value) facts, ``dropDuplicates`` keeps each fact once in the state store, and a streaming aggregation counts
  them per season and measure. Distinct counts are therefore exact and incremental, and repeated rows change
  nothing. Each trigger writes the complete (small) result table.
* The team schedule needs each team's matches in kick-off order, including rows that arrive late. It keeps the
  arrived team rows in a table laid out by team, and a batch renews the schedule of the teams it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.gold import team_schedule
from touchline.operators.schedule import SEASON_TEAM, team_matches
from touchline.operators.silver import path_exists
from touchline.sources.files import run_folder
from touchline.streaming.common import fixtures_stream, read_written, run_to_completion, table_stream_args, write_batch_partition

OVERVIEW_SCHEMA = (
    "season bigint, total_matches bigint, total_venues bigint, total_cities bigint, rough_team_count bigint, "
    "total_teams bigint, start_date timestamp, end_date timestamp"
)
OVERVIEW_COLUMNS = [
    "season", "total_matches", "total_venues", "total_cities", "rough_team_count", "total_teams",
    "start_date", "end_date",
]
SCHEDULE_SCHEMA = (
    "season bigint, team_id bigint, team_name string, total_matches bigint, venues_played bigint, cities_played bigint, "
    "first_match_date timestamp, last_match_date timestamp, min_rest_days bigint, avg_rest_days double, short_rest_matches bigint"
)

# What the schedule needs to know of each team-match row, and the folders that these rows are dealt into.
STATE_COLUMNS = [*SEASON_TEAM, "team_name", "fixture_id", "match_date", "venue_name", "venue_city"]
STATE_SCHEMA = (
    "season bigint, team_id bigint, team_name string, fixture_id bigint, match_date timestamp, venue_name string, "
    "venue_city string, bucket int, batch_id bigint"
)
BUCKETS = 64


def _fact(kind: str, value, ts=None):
    return F.struct(
        F.lit(kind).alias("kind"),
        value.cast("string").alias("v"),
        (ts if ts is not None else F.lit(None).cast("timestamp")).alias("ts"),
    )


def overview_facts(fixtures: DataFrame) -> DataFrame:
    """(season, kind, v, ts) facts whose distinct values per season and kind make up the overview."""
    return fixtures.select(
        "season",
        F.inline(F.array(
            _fact("row", F.lit("")),
            _fact("fixture", F.col("fixture_id")),
            _fact("venue", F.col("venue_name")),
            _fact("city", F.col("venue_city")),
            _fact("home", F.col("home_team_id")),
            _fact("away", F.col("away_team_id")),
            _fact("team", F.col("home_team_id")),
            _fact("team", F.col("away_team_id")),
            # An instant's local text may stand for two instants; its microseconds don't.
            _fact("date", F.unix_micros("match_date"), F.col("match_date")),
        )),
    ).where(F.col("v").isNotNull())


def overview_from_counts(counts: DataFrame) -> DataFrame:
    """Fold per-(season, kind) distinct counts and date bounds into one overview row per season."""
    def n(kind: str):
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    return counts.groupBy("season").agg(
        n("fixture").alias("total_matches"),
        n("venue").alias("total_venues"),
        n("city").alias("total_cities"),
        (n("home") + n("away")).alias("rough_team_count"),
        n("team").alias("total_teams"),
        F.min(F.when(F.col("kind") == "date", F.col("first"))).alias("start_date"),
        F.max(F.when(F.col("kind") == "date", F.col("last"))).alias("end_date"),
    ).select(*OVERVIEW_COLUMNS)


def run_overview_stream(stream: DataFrame, out: str) -> None:
    counts = (
        overview_facts(stream)
        .dropDuplicates(["season", "kind", "v"])
        .groupBy("season", "kind")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        overview_from_counts(batch).write.mode("overwrite").parquet(f"{out}/overview")

    run_to_completion(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint")


def stream_tournament_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_overview")
    run_overview_stream(fixtures_stream(spark, *table_stream_args(spark, tables_dir, "fixtures")), out)
    return read_written(spark, f"{out}/overview", OVERVIEW_SCHEMA)


def run_schedule_stream(spark: SparkSession, stream: DataFrame, out: str) -> None:
    """Keep the schedule under ``out`` current: read it with ``current_schedule``.

    ``out``/rows is the state, all team-match rows so far, laid out by a hash of season and team. A batch adds its rows,
    and the teams in it get new schedule rows from their own part of the state. All others keep theirs.
    """
    rows_path, schedule_path = f"{out}/rows", f"{out}/schedule"
    bucket = F.pmod(F.xxhash64(*SEASON_TEAM), F.lit(BUCKETS)).cast("int")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = team_matches(batch).select(*STATE_COLUMNS).withColumn("bucket", bucket)
        # Rebalancing keeps the files few and cuts a bucket with many rows into several.
        write_batch_partition(fresh.hint("rebalance", "bucket"), rows_path, batch_id, ("bucket",))
        state = spark.read.schema(STATE_SCHEMA).parquet(rows_path)
        touched = state.where(F.col("batch_id") == batch_id).select("bucket", *SEASON_TEAM).distinct()
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        known = state.where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id))
        schedule = team_schedule(_same_team(known, touched)).withColumn("bucket", bucket)
        write_batch_partition(schedule.hint("rebalance", "bucket"), schedule_path, batch_id, ("bucket",))

    run_to_completion(stream.writeStream.foreachBatch(process), f"{out}/_checkpoint")


def _same_team(rows: DataFrame, teams: DataFrame, *also: str) -> DataFrame:
    """The rows whose season and team are in ``teams``, where nulls are a season and a team of their own."""
    names = ["bucket", *SEASON_TEAM, *also]
    other = teams.select(*[F.col(c).alias(f"_{c}") for c in names])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]
    return rows.join(other, same, "left_semi")


def current_schedule(spark: SparkSession, out: str) -> DataFrame:
    """The schedule as of the last batch: of each season and team, the rows that were written last."""
    path = f"{out}/schedule"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEDULE_SCHEMA)
    written = spark.read.schema(f"{SCHEDULE_SCHEMA}, bucket int, batch_id bigint").parquet(path)
    last = written.groupBy("bucket", *SEASON_TEAM).agg(F.max("batch_id").alias("batch_id"))
    return _same_team(written, last, "batch_id").drop("bucket", "batch_id")


def stream_team_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_schedule")
    run_schedule_stream(spark, fixtures_stream(spark, *table_stream_args(spark, tables_dir, "fixtures")), out)
    return current_schedule(spark, out)

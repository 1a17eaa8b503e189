"""Alarms for runs that landed incomplete.

A run is due half an hour after it starts, when the daily load begins. Each competition should have landed usable
fixtures, teams and standings by then. The stream's clock is the latest file time it has read: once that passes a run's
deadline, what is missing raises an alarm, once. Files can be read in any order, so a punctual one that turns up after
the alarm clears it, while a file that was late itself never does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import parse_instant
from touchline.sources import payloads as pl
from touchline.sources.files import run_folder
from touchline.streaming.common import payload_stream, read_written, run_to_completion, table_stream_args, write_batch_partition

ENTITIES = ("fixtures", "standings", "teams")
MINUTES_TO_LOAD = 30

RUN = ["run_id", "league_id", "deadline"]
SEEN_SCHEMA = "run_id string, league_id bigint, deadline timestamp, fixtures boolean, standings boolean, teams boolean, latest timestamp, batch_id bigint"
RAISED_SCHEMA = "run_id string, league_id bigint, deadline timestamp, missing string, batch_id bigint"


def run_deadline(run_id: Column, minutes: int = MINUTES_TO_LOAD) -> Column:
    """When loading of a run begins, from the start time that its id names (such as 20301015T060000Z). Null for an id of
    another form."""
    form = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$"
    start = F.when(run_id.rlike(form), F.regexp_replace(run_id, form, "$1-$2-$3T$4:$5:$6Z"))
    return parse_instant(start) + F.make_dt_interval(mins=F.lit(minutes))


def landed(payloads: DataFrame, minutes: int = MINUTES_TO_LOAD) -> DataFrame:
    """For each run and competition: whether usable files of each entity came in time, and the latest file time."""
    found = pl.with_status(payloads.select("run_id", "league_id", "entity", "modified_at", "body"))
    found = found.withColumn("deadline", run_deadline(F.col("run_id"), minutes))
    in_time = pl.lists_items() & (F.col("modified_at") <= F.col("deadline"))
    return found.groupBy(*RUN).agg(
        *[F.coalesce(F.bool_or((F.col("entity") == e) & in_time), F.lit(False)).alias(e) for e in ENTITIES],
        F.max("modified_at").alias("latest"),
    )


def _state(spark: SparkSession, out: str) -> DataFrame:
    """Everything seen so far, with what is ``missing`` as text (empty if nothing is)."""
    seen = read_written(spark, f"{out}/seen", SEEN_SCHEMA)
    runs = seen.groupBy(*RUN).agg(*[F.bool_or(e).alias(e) for e in ENTITIES]).where(F.col("deadline").isNotNull())
    return runs.select(*RUN, F.concat_ws(",", *[F.when(~F.col(e), F.lit(e)) for e in ENTITIES]).alias("missing"))


def _same_run(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    others = others.select(F.col("run_id").alias("_run"), F.col("league_id").alias("_league"))
    return rows.join(others, (F.col("run_id") == F.col("_run")) & F.col("league_id").eqNullSafe(F.col("_league")), how)


def due_alarms(spark: SparkSession, out: str, clock: Column | None, batch_id: int) -> DataFrame:
    """Alarms that are due at ``clock`` (null: all) and that no other batch has raised."""
    raised = read_written(spark, f"{out}/alarms", RAISED_SCHEMA).where(F.col("batch_id") != batch_id)
    late = _state(spark, out).where(F.col("missing") != "")
    return _same_run(late if clock is None else late.where(F.col("deadline") < clock), raised, "left_anti")


def run_alarm_stream(spark: SparkSession, stream: DataFrame, out: str, minutes: int = MINUTES_TO_LOAD) -> None:
    """Process what has landed, and append alarms to ``out``/alarms. Its rows are what a pager would send: one per run
    and competition, also across restarts. ``open_alarms`` tells which of them still stand."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(landed(batch, minutes), f"{out}/seen", batch_id)
        clock = read_written(spark, f"{out}/seen", SEEN_SCHEMA).agg(F.max("latest")).first()[0]
        if clock is not None:
            write_batch_partition(due_alarms(spark, out, F.lit(clock), batch_id), f"{out}/alarms", batch_id)

    run_to_completion(stream.writeStream.foreachBatch(process), f"{out}/_checkpoint")


def close_runs(spark: SparkSession, out: str) -> None:
    """Raise what is left once all deadlines have passed, when no later file may come to move the clock."""
    rest = due_alarms(spark, out, None, -2).withColumn("batch_id", F.lit(-1).cast("bigint"))
    rest.write.mode("append").partitionBy("batch_id").parquet(f"{out}/alarms")


def open_alarms(spark: SparkSession, out: str) -> DataFrame:
    """Raised alarms that no punctual file has cleared since, with what is missing now."""
    raised = read_written(spark, f"{out}/alarms", RAISED_SCHEMA)
    return _same_run(_state(spark, out).where(F.col("missing") != ""), raised, "left_semi").select("run_id", "league_id", "missing", "deadline")


def incomplete_run_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run and competition that lacked an entity when loading was due, with all landed files read as a stream."""
    out = run_folder(spark, "run_alarms")
    run_alarm_stream(spark, payload_stream(spark, *table_stream_args(spark, tables_dir, "payloads")), out)
    close_runs(spark, out)
    return open_alarms(spark, out)

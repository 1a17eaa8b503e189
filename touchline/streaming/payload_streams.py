"""Streaming intake of landed payloads: status classification with quarantine, and the insert-only fixtures
load. Both process micro-batches with ``foreachBatch``; every write of a batch lands in that batch's own
partition with dynamic overwrite, so together with the checkpoint each payload is applied exactly once even when
a batch is retried after a failure.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import flatten as fl
from touchline.operators.silver import insert_only, path_exists
from touchline.schemas import ENVELOPE_SCHEMAS, silver_schema
from touchline.sources import payloads as pl
from touchline.sources.files import run_folder, utc_now
from touchline.sources.tables import table_path
from touchline.streaming.common import payload_stream, read_written, run_to_completion, table_stream_args, write_batch_partition

STATUS_SCHEMA = "payload_id bigint, run_id string, entity string, league_id bigint, status string, results bigint"
STATUS_COLUMNS = ["payload_id", "run_id", "entity", "league_id", "status", "results"]


def classify_stream(stream: DataFrame, out: str) -> None:
    """Classify each arriving payload into ``out/status`` and copy rejected ones to ``out/quarantine``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        st = pl.with_status(batch).drop(pl.ENVELOPE).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(st.select(*STATUS_COLUMNS), f"{out}/status", batch_id)
            write_batch_partition(st.where(F.col("status").isin(*pl.REJECTED)), f"{out}/quarantine", batch_id)
        finally:
            st.unpersist()

    run_to_completion(stream.writeStream.foreachBatch(process), f"{out}/_checkpoint")


def stream_payload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_payload_status")
    classify_stream(payload_stream(spark, *table_stream_args(spark, tables_dir, "payloads")), out)
    return read_written(spark, f"{out}/status", STATUS_SCHEMA)


def load_fixture_stream(spark: SparkSession, stream: DataFrame, seed_paths: list[str], out: str) -> None:
    """Append typed rows of ok fixtures payloads whose fixture_id is new to ``out/table``.

    The target is the seed rows plus every batch appended before this one (the batch's own partition is
    excluded, so a retried batch sees the same target as its first attempt).
    """
    table = f"{out}/table"
    schema = silver_schema("fixtures")

    def process(batch: DataFrame, batch_id: int) -> None:
        now = utc_now()
        parsed = pl.with_status(batch.where(F.col("entity") == "fixtures"), ENVELOPE_SCHEMAS["fixtures"])
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(
                parsed.where(F.col("status").isin(*pl.REJECTED)).drop(pl.ENVELOPE), f"{out}/quarantine", batch_id
            )
            typed = fl.type_flat(fl.flatten_items(parsed, "fixtures"), "fixtures", now)
            targets = [spark.read.schema(schema).parquet(*seed_paths)] if seed_paths else []
            if path_exists(spark, table):
                earlier = spark.read.schema(silver_schema("fixtures").add("batch_id", T.LongType())).parquet(table)
                earlier = earlier.where(F.col("batch_id") != batch_id).select(*schema.fieldNames())
                targets.append(earlier)
            new = typed
            for t in targets:
                new = insert_only(new, t, ["fixture_id"])
            write_batch_partition(new, table, batch_id)
        finally:
            parsed.unpersist()

    run_to_completion(stream.writeStream.foreachBatch(process), f"{out}/_checkpoint")


def stream_silver_fixture_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_fixture_load")
    load_fixture_stream(
        spark, payload_stream(spark, *table_stream_args(spark, tables_dir, "payloads")), [table_path(tables_dir, "fixtures")], out
    )
    appended = read_written(spark, f"{out}/table", silver_schema("fixtures"))
    return appended.where(F.col("fixture_id").isNotNull()).select("fixture_id").distinct()

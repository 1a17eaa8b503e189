"""Readers for the loaded (Silver) tables and the landed payload table.

The tables live as Parquet under one folder, one ``<name>.parquet`` per table. Readers pass the declared schema,
so no job is spent inferring it and the scan's ``ReadSchema`` holds only what a query projects after pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline.schemas import silver_schema

PAYLOAD_COLUMNS = ["payload_id", "run_id", "entity", "league_id", "season", "file_path", "modified_at", "body"]
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("season", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_loaded(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """One of the loaded tables ``fixtures``, ``teams`` or ``standings``, in its Silver column order. The schema
    is given, so no job is spent inferring it from file footers."""
    return spark.read.schema(silver_schema(entity)).parquet(table_path(tables_dir, entity))


def read_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_loaded(spark, tables_dir, "fixtures")


def read_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_loaded(spark, tables_dir, "teams")


def read_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_loaded(spark, tables_dir, "standings")


#: Bytes of Parquet files that one partition holds at most after ``spread``. JSON documents take some twenty times as much
#: room once they are read.
SPREAD_BYTES = 4 * 2**20


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster's cores when a file scan has fewer partitions than that, or than its size calls for.

    A table stored as a few large files (or one row group) is scanned by a few tasks, and CPU-heavy work such as
    JSON parsing would then run on a few cores, each with more rows the larger the table is. Inputs that already have
    enough partitions pass through with no extra shuffle. Apply it to a scan: counting the partitions of a plan
    that already shuffles would make Spark run those shuffles, so such plans are returned unchanged.
    """
    plan = df._jdf.queryExecution()
    shown = plan.executedPlan().toString()
    if "Exchange" in shown:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if "FileScan" in shown:  # the size of other inputs is unknown
        target = max(target, int(plan.optimizedPlan().stats().sizeInBytes()) // SPREAD_BYTES)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_payloads(spark: SparkSession, tables_dir: str, spread_rows: bool = True) -> DataFrame:
    """Landed payloads: one row per landed file, with the document text in ``body``. Parsing bodies is the
    costly step, so a few-partition table is spread over all cores at read time (``spread_rows=False`` for
    work that only reads the metadata columns)."""
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(tables_dir, "payloads"))
    return spread(payloads) if spread_rows else payloads

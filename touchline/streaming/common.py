"""Shared pieces of the streaming jobs: sources, batch-idempotent writes and running to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from touchline.operators.silver import path_exists
from touchline.schemas import silver_schema
from touchline.sources.tables import PAYLOAD_COLUMNS, table_path

PAYLOAD_STREAM_SCHEMA = (
    "payload_id bigint, run_id string, entity string, league_id bigint, season bigint, file_path string, "
    "modified_at timestamp, body string"
)


def _reader(spark: SparkSession, schema, glob: str | None, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def payload_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed payloads read as a stream from the Parquet files of ``folder`` (optionally only those matching
    ``glob``); new files are picked up as they land."""
    return _reader(spark, PAYLOAD_STREAM_SCHEMA, glob, max_files_per_trigger).parquet(folder).select(*PAYLOAD_COLUMNS)


def fixtures_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Loaded fixtures rows read as a stream from the Parquet files of ``folder``."""
    return _reader(spark, silver_schema("fixtures"), glob, max_files_per_trigger).parquet(folder)


def table_stream_args(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file filter) that stream one table of a tables folder: ``<name>.parquet`` is a folder of files or a
    single file. A missing table is an error."""
    path = table_path(tables_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return path, None
    folder, _, file_name = path.rpartition("/")
    return folder, file_name


def read_written(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """What a stream wrote to ``path``. A stream that had nothing to write leaves no folder, or one without files."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    columns = spark.createDataFrame([], schema).columns
    return spark.read.schema(schema).parquet(path).select(*columns)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under its own ``batch_id=`` partition with dynamic overwrite, so a batch
    replayed after a failure replaces its earlier attempt instead of adding to it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*extra_partitions, "batch_id")
        .parquet(path)
    )


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; the checkpoint lets a later run resume where this ended."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""File sinks and the shared work folder.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir`` (a location every executor can reach),
each run in a fresh sub-folder, so nothing depends on a machine-local temporary path.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import lenient_long
from touchline.sources.payloads import ENVELOPE, envelope_is_corrupt, parse_envelope, parsed_body

APP_FOLDER = "touchline"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``); raises if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def version_name() -> str:
    """A folder name that no other run takes."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/{APP_FOLDER}/{job}/{version_name()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


# CSV options that survive a round trip of arbitrary text: quotes are doubled, fields are never trimmed, only
# an empty unquoted field is null, and line breaks inside quoted fields are allowed when reading.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# A quoted empty field ("") is read as this marker and turned back into empty text, so that it is not
# confused with an unquoted empty field, which is null.
_EMPTY_MARK = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


# Sinks refuse to write over an existing path unless told to replace it: jobs write into fresh run folders and
# never delete data they did not write in the same run.
NEW_PATH = "errorifexists"


def write_csv(df: DataFrame, path: str, mode: str = NEW_PATH) -> None:
    """Write ``df`` as a CSV folder with a header at ``path`` (``mode="overwrite"`` replaces it)."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def _restore_empty_text(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with an explicit schema: null stays null and empty text
    stays empty text."""
    return _restore_empty_text(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = NEW_PATH) -> None:
    df.write.mode(mode).parquet(path)


def write_all_counted(
    outputs: dict[str, tuple[DataFrame, str]], fmt: str = "parquet", mode: str = NEW_PATH, parallel: int = 4
) -> dict[str, int]:
    """Write several independent tables, ``{name: (df, path)}``, and return the rows written per name.

    Each write is its own Spark job; they are submitted from a few driver threads at once, so small jobs share
    the cluster instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(outputs)))) as pool:
        futures = {name: pool.submit(write_counted, df, path, fmt, mode) for name, (df, path) in outputs.items()}
        return {name: f.result() for name, f in futures.items()}


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", mode: str = NEW_PATH) -> int:
    """Write ``df`` to ``path`` and return the rows written, measured during the write itself
    (``DataFrame.observe``), never by evaluating the plan a second time."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:12]}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        out.write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def record_current(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make ``{table: folder}`` the current versions under ``root``. One small file is added, so readers see all of
    them or none, and older versions stay readable."""
    now = utc_now()
    rows = spark.createDataFrame([(name, path, now) for name, path in paths.items()], "name string, path string, since timestamp")
    rows.coalesce(1).write.mode("append").parquet(f"{root}/_current")


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table that was published under ``root``."""
    path = spark.read.parquet(f"{root}/_current").where(F.col("name") == name).agg(F.max_by("path", "since")).first()[0]
    if path is None:
        raise ValueError(f"no table {name} has been published under {root}")
    return spark.read.parquet(path)


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Replace tables under ``root``: each is written as a new version, and then all become current at once. Returns
    the rows written per table."""
    paths = {name: f"{root}/{name}/{version_name()}" for name in tables}
    written = write_all_counted({name: (df, paths[name]) for name, df in tables.items()})
    record_current(spark, root, paths)
    return written


def land_raw(payloads: DataFrame, root: str) -> None:
    """Write each payload body as one envelope under ``entity=/run_id=/league_id=/season=`` partitions.

    Dynamic partition overwrite replaces only the partitions present in ``payloads``, so landing one competition
    again (or a retry) leaves every other competition untouched. Text files hold one envelope per line; the body
    is stored as a JSON string value so it stays byte for byte, line breaks included. No sidecar file is written.
    """
    lines = payloads.select(
        "entity", "run_id", "league_id", "season",
        F.to_json(F.struct(F.col("body").alias("body"))).alias("value"),
    )
    # No repartition by competition first: that would send all pages of one competition and run to one task.
    # Replacing partitions is done by the driver, one by one. A new folder has none, so tasks put their files there
    # themselves. If that stops half-way, landing the same payloads again replaces what is there.
    options = {"mapreduce.fileoutputcommitter.algorithm.version": "2", "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    writer = lines.write.partitionBy("entity", "run_id", "league_id", "season").options(**options)
    if path_exists(payloads.sparkSession, root):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)
    else:
        writer.mode("append").text(root)


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Landed envelopes read back: partition columns, the page number of each body, and the body unchanged."""
    raw = spark.read.option("basePath", root).text(root)
    parts = {"entity": "string", "run_id": "string", "league_id": "bigint", "season": "bigint"}
    # A folder where nothing has landed has no partition columns.
    raw = raw.select("value", *[(F.col(c) if c in raw.columns else F.lit(None)).cast(kind).alias(c) for c, kind in parts.items()])
    raw = raw.withColumn("body", F.get_json_object("value", "$.body"))
    parsed = parse_envelope(raw)
    page = F.when(~envelope_is_corrupt(), lenient_long(F.col(ENVELOPE)["paging"]["current"]))
    return parsed.select("entity", "run_id", "league_id", "season", page.alias("page"), "body")


# File name of a landed document: <entity>_league=<id>_season=<year>[_page=<n>].json inside run_id=<run> folders.
_FILE_PATTERN = r"run_id=([^/]+)/([a-z]+)_league=([0-9]+)_season=([0-9]+)(?:_page=([0-9]+))?\.json$"


def scan_raw_files(spark: SparkSession, root: str, entity: str | None = None) -> DataFrame:
    """Landed JSON documents read from files, one row per file, shaped like the payloads table.

    Each file is read whole (documents are indented over many lines), recursively under ``root``; run, entity,
    league and season come from the file path. ``payload_id`` is a stable hash of the path. Sidecar files such as
    ``_metadata.json`` do not match the name pattern and are skipped.
    """
    glob = f"{entity}_*.json" if entity else "*.json"
    # ``text()`` sets its own ``wholetext`` argument, so it must be passed there rather than as an option.
    raw = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )

    def part(i: int):
        return F.regexp_extract("path", _FILE_PATTERN, i)

    files = raw.where(F.col("path").rlike(_FILE_PATTERN))
    return files.select(
        F.xxhash64("path").alias("payload_id"),
        part(1).alias("run_id"),
        part(2).alias("entity"),
        part(3).cast("bigint").alias("league_id"),
        part(4).cast("bigint").alias("season"),
        F.regexp_extract("path", r"(raw/.*)$", 1).alias("file_path"),
        "modified_at",
        "body",
    )


def write_documents(payloads: DataFrame, root: str) -> int:
    """Write each body as one file of its own at ``file_path`` below ``root``, content unchanged, and return the
    number of files. Tasks write through the file system that ``root`` names.

    Of rows sharing a path the latest is written (``modified_at``, then ``payload_id``); a null body gives an empty
    file, and rows without a path are left out. A path that leads out of ``root`` fails the job. A repeated task
    writes the same files again, so read them only after this returns.
    """
    latest = F.max(F.struct("modified_at", "payload_id", "body"))["body"].alias("body")
    documents = payloads.where(F.col("file_path").isNotNull()).groupBy("file_path").agg(latest)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, top = fs.FileSystem.from_uri(root)
        for batch in batches:
            for name, body in zip(batch["file_path"], batch["body"], strict=True):
                inside = posixpath.normpath(name)
                if inside.startswith(("/", "..")):
                    raise ValueError(f"{name} is not below the landing folder")
                path = f"{top}/{inside}"
                target.create_dir(posixpath.dirname(path), recursive=True)
                with target.open_output_stream(path, compression=None) as file:
                    file.write((body or "").encode())
            yield pd.DataFrame({"files": [len(batch)]})

    target, top = fs.FileSystem.from_uri(root)
    target.create_dir(top, recursive=True)
    return documents.mapInPandas(write, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


_DOCUMENT_PATH = r"(?:^|/)raw/([^/]+)/run_id=([^/]+)/[^/]+_league=([0-9]+)_season=([0-9]+)(?:_page=([0-9]+))?\.json$"
_RESPONSE = T.StructType([T.StructField("response", T.ArrayType(T.StringType()))])


def catalog_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``.json`` file at any depth below ``root``: its relative path and what the path names, its size,
    whether it holds exactly one JSON object, and how many elements the object's ``response`` list has.

    Parts that a path doesn't name are null, and so is ``items`` without a valid object or list. Files of no bytes at
    all are not listed, as Spark's readers pass over them.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root)
    top = re.sub(r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    found = found.select(
        F.regexp_replace("path", rf"^([a-z][a-z0-9+.-]*:(//[^/]*)?)?\Q{top}\E/+", "").alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    )
    found = found.select("file_path", "size_bytes", parsed_body(_RESPONSE).alias("document"))
    entity, run_id, league_id, season, page = (F.nullif(F.regexp_extract("file_path", _DOCUMENT_PATH, i), F.lit("")) for i in range(1, 6))
    return found.select(
        "file_path",
        entity.alias("entity"),
        run_id.alias("run_id"),
        league_id.cast("bigint").alias("league_id"),
        season.cast("bigint").alias("season"),
        page.cast("bigint").alias("page"),
        "size_bytes",
        F.col("document").isNotNull().alias("valid"),
        F.when(F.col("document")["response"].isNotNull(), F.size(F.col("document")["response"])).cast("bigint").alias("items"),
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with column types inferred from the data (one extra pass)."""
    return _restore_empty_text(spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path))


# Exchange tables published by the ingest and exploratory jobs, with their schemas.
def register_external_tables(spark: SparkSession, flat_root: str, eda_root: str) -> list[str]:
    """Register the flat CSV snapshots and the exploratory overview and quality summary as temporary views
    (``ext_fixtures_flat``, ``ext_teams_flat``, ``ext_standings_flat``, ``ext_overview``, ``ext_quality_summary``)
    so they can be queried with SQL. Returns the view names."""
    from touchline.schemas import flat_schema

    views = {
        "ext_fixtures_flat": (f"{flat_root}/fixtures_flat.csv", flat_schema("fixtures")),
        "ext_teams_flat": (f"{flat_root}/teams_flat.csv", flat_schema("teams")),
        "ext_standings_flat": (f"{flat_root}/standings_flat.csv", flat_schema("standings")),
        "ext_overview": (f"{eda_root}/overview", T.StructType([
            T.StructField("metric", T.StringType()), T.StructField("value", T.StringType())])),
        "ext_quality_summary": (f"{eda_root}/quality_summary", T.StructType([
            T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
            T.StructField("columns", T.LongType()), T.StructField("total_cells", T.LongType()),
            T.StructField("null_cells", T.LongType()), T.StructField("null_pct", T.DoubleType()),
            T.StructField("duplicate_pk", T.LongType())])),
    }
    for name, (path, schema) in views.items():
        read_csv(spark, path, schema).createOrReplaceTempView(name)
    return list(views)

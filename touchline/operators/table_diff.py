"""Compare a loaded table with what the feed says now, column by column.

Both sides are sets of rows for each key: loads keep repeats, and a run may list an item twice. Two sides differ in a
column if they hold different sets of values there. Equal rows are combined before the shuffle, and only rows of keys
that differ somewhere are taken apart into values, so the cost follows the differences rather than the columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import utc_text
from touchline.schemas import INGESTION


def compared_columns(table: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in table.columns if c not in keys and c != INGESTION]


def compared_rows(loaded: DataFrame, feed: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct rows of both sides: ``in_loaded``, and the last ``run_id`` of ``feed`` that lists the row (empty if the
    feed names no run, null if it never lists the row). Rows with a null in their key are left out."""
    columns = [*keys, *compared_columns(loaded, keys)]
    sides = loaded.select(*columns, F.lit(True).alias("in_loaded"), F.lit(None).cast("string").alias("run_id")).unionByName(
        feed.select(*columns, F.lit(False).alias("in_loaded"), F.coalesce("run_id", F.lit("")).alias("run_id"))
    )
    return sides.dropna(subset=keys).groupBy(*columns).agg(F.bool_or("in_loaded").alias("in_loaded"), F.max("run_id").alias("run_id"))


def key_sides(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the sides that have it, the last run that lists it, and whether any of its rows is on one side only.
    In the feed, only the rows of a key's last run count."""
    loaded, run_id = F.col("in_loaded"), F.col("run_id")
    found = rows.groupBy(*keys).agg(
        F.bool_or(loaded).alias("in_loaded"),
        F.max(run_id).alias("last_run"),
        F.bool_or(loaded & run_id.isNull()).alias("unlisted"),
        F.min(F.when(loaded, run_id)).alias("first_loaded"),
        F.max(F.when(~loaded, run_id)).alias("last_missing"),
    )
    uneven = F.expr("unlisted OR first_loaded < last_run OR last_missing = last_run")
    return found.select(*keys, "in_loaded", F.col("last_run").isNotNull().alias("in_feed"), F.coalesce(uneven, F.lit(False)).alias("uneven"), "last_run")


def _text(field: T.StructField) -> Column:
    value = F.col(field.name)
    return utc_text(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(field.dataType, T.TimestampType) else value.cast("string")


def different_values(rows: DataFrame, sides: DataFrame, keys: list[str]) -> DataFrame:
    """The values of each key and column in which the two sides differ, as text: one row per value, with the sides that
    hold it."""
    fields = [f for f in rows.schema.fields if f.name not in (*keys, "in_loaded", "run_id")]
    cells = F.inline(F.array(*[F.struct(F.lit(f.name).alias("column"), _text(f).alias("value")) for f in fields]))
    uneven = sides.where("in_loaded AND in_feed AND uneven").select(*keys, "last_run")
    in_feed = F.coalesce(F.col("run_id") == F.col("last_run"), F.lit(False))
    current = rows.join(uneven, keys).withColumn("in_feed", in_feed).where("in_loaded OR in_feed")
    values = current.select(*keys, "in_loaded", "in_feed", cells).groupBy(*keys, "column", "value").agg(
        F.bool_or("in_loaded").alias("in_loaded"), F.bool_or("in_feed").alias("in_feed")
    )
    differing = values.where("in_loaded <> in_feed").select(*keys, "column").distinct()
    return values.join(differing, [*keys, "column"], "left_semi")

"""Training shards that all carry the corpus's mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked; a row's rank as a fraction of its source's size is its
place in the mixture. Sorting all rows by that fraction interleaves the sources in proportion, and cutting the
order into equal runs gives shards whose row counts differ by one at most and whose mixture is the corpus's.

No rank needs a whole source, or the whole table, in one task. Rows fall into slices by hash (or by fraction); a
row's rank is its rank within the slice plus the sizes of the slices before it, which come from a table of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import read_table, stored, work_folder

N_SHARDS = 40
SEED = 17

#: Rows that a slice holds on average.
SLICE_ROWS = 5_000


def _ranked(rows: DataFrame, group: list[str], slice_of: Column, order: list[Column], rank: str) -> DataFrame:
    """``rows`` with the 0-based position of each row within its group. ``slice_of`` must rise with ``order``."""
    keys = [*group, "__slice"]
    # Dealt out by slice: a join before may have left all rows of a group in one place.
    rows = rows.withColumn("__slice", slice_of).repartition(*keys)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.withColumn("__within", within).join(starts, keys).withColumn(rank, F.col("__start") + F.col("__within")).drop("__slice", "__within", "__start")


def interleaved(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", n_shards: int = N_SHARDS, seed: int = SEED
) -> DataFrame:
    """Each row's ``key``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` (from 0) and ``slot`` (its place
    in the shard, without gaps from 0).

    Rows without a source form a source of their own; a null text counts as empty. Repeated keys and repeated rows
    are rows like any other. With fewer rows than shards, some shards stay empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    raw = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("__key"),
        F.sha2(F.concat(F.lit("="), F.col(source).cast("string")), 256).alias("__hashed"),
        (F.octet_length(raw) + 16).cast("long").alias("size"),
        F.crc32(F.encode(raw, "UTF-8")).alias("text_crc32"),
    )
    rows = rows.select("__key", F.coalesce(F.substring("__hashed", 1, 16), F.lit("")).alias("__source"), "size", "text_crc32")
    shuffled = F.xxhash64(F.lit(seed), "__key", "size", "text_crc32")
    folder = work_folder(spark, "sharding")
    rows = stored(rows.withColumn("__hash", shuffled), folder, "rows")
    counts = rows.groupBy("__source").agg(F.count("*").alias("__of"))
    rows = rows.join(counts, "__source")
    slices = F.ceil(F.col("__of") / SLICE_ROWS)
    # The hash, shifted to 0..2^31, dealt into as many equal ranges as the source has slices.
    by_hash = F.floor((F.shiftright("__hash", 33) + F.lit(1 << 30)) * slices / F.lit(1 << 31))
    ranked = _ranked(rows, ["__source"], by_hash, [F.col("__hash"), F.col("__key"), F.col("text_crc32")], "__rank")
    total = rows.count()
    placed = ranked.withColumn("__place", (F.col("__rank") + 0.5) / F.col("__of"))
    placed = stored(placed.select("__key", "__source", "size", "text_crc32", "__hash", "__place"), folder, "placed")
    by_place = F.floor(F.col("__place") * max(1, total // SLICE_ROWS))
    order = [F.col(c) for c in ("__place", "__source", "__hash", "__key", "text_crc32")]
    return (
        _ranked(placed.withColumn("__all", F.lit(0)), ["__all"], by_place, order, "__position")
        .withColumn("shard", F.floor(F.col("__position") * n_shards / F.lit(max(1, total))).cast("int"))
        .withColumn("slot", F.col("__position") - F.ceil(F.col("shard") * F.lit(total) / n_shards))
        .select(F.col("__key").alias(key), "size", "text_crc32", "shard", F.col("slot").cast("long"))
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts with the corpus's mixture of sources."""
    placed = interleaved(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Insert-only loading of typed batches into the loaded tables.

A batch row goes in unless its key equals a key already in the table, compared part by part with plain
equality, so a null key (or key part) never matches and is inserted on every load, and repeats within a batch are
all inserted. Existing rows are never updated. The key test is a left anti join against the table's distinct
non-null keys, restricted first to the keys the batch carries, so copies in the table are collapsed map-side
and a small batch never makes a large table shuffle all of its keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import KEYS, silver_schema
from touchline.sources.files import path_exists


def known_keys(target: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct fully non-null keys of a table."""
    return target.select(*keys).dropna().distinct()


def insert_only(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is not in ``target``; null keys and in-batch repeats always pass.

    The target's keys are first cut down to those the batch carries (a left semi join against the batch's
    distinct keys, which adaptive execution broadcasts once it has measured them small), so a daily load does
    not shuffle every key of a large table.
    """
    batch_keys = batch.select(*keys).dropna().distinct()
    relevant = target.select(*keys).dropna().join(batch_keys, keys, "left_semi").distinct()
    return batch.join(relevant, keys, "left_anti").select(*batch.columns)


@dataclass
class LoadedTable:
    """A loaded (Silver) table stored as Parquet.

    ``path`` is the folder that loads append to. ``seed_paths`` are Parquet files or folders that already hold
    rows of the table (for example a table loaded by an earlier system); reads see both, writes go to ``path``.
    """

    spark: SparkSession
    entity: str
    path: str
    seed_paths: tuple[str, ...] = field(default_factory=tuple)

    @property
    def keys(self) -> list[str]:
        return KEYS[self.entity]

    def ensure(self) -> None:
        """Create the table folder with the Silver schema if it is absent."""
        if not path_exists(self.spark, self.path):
            self.spark.createDataFrame([], silver_schema(self.entity)).write.mode("ignore").parquet(self.path)

    def read(self) -> DataFrame:
        paths = list(self.seed_paths)
        if path_exists(self.spark, self.path):
            paths.append(self.path)
        schema = silver_schema(self.entity)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, rows: DataFrame) -> int:
        """Append ``rows``; returns the number of rows written, measured during the write."""
        obs = Observation(f"append_{self.entity}")
        cols = [f.name for f in silver_schema(self.entity).fields]
        rows.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(self.path)
        return int(obs.get["rows"])

    def load(self, batch: DataFrame) -> tuple[int, int]:
        """Insert-only load of ``batch``: returns (rows before, rows inserted). The batch is kept for the load,
        since the key test reads it twice."""
        self.ensure()
        current = self.read()
        before = current.count()
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            inserted = self.append(insert_only(batch, current, self.keys))
        finally:
            batch.unpersist()
        return before, inserted

"""One lasting warehouse that catches up with every landed run.

A start applies the runs that the warehouse hasn't seen, oldest first, to the three loaded tables and then rebuilds
Gold. It may be stopped at any moment: the next start goes on where it ended, without losing or repeating a row.

That rests on one small file. A start writes new rows into folders of its own, and they belong to the tables only once
the log names those folders, which a single added file does for all three tables at once. Whatever a stopped start left
behind is never read and never written to again, so a retention rule may remove it.

Layout below the warehouse's root:

* ``starts/<start>/batch/<table>``: typed rows of the runs that a start applied
* ``starts/<start>/added/<table>``: those of them that were new
* ``starts/<start>/quarantine``: payloads that couldn't be used
* ``log``: one row per applied run
* ``gold``: the current Gold tables, for ``read_current``
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import flatten as fl
from touchline.operators.silver import insert_only, path_exists
from touchline.plans.jobs import refresh_gold
from touchline.schemas import KEYS, silver_schema
from touchline.sources import payloads as pl
from touchline.sources.files import run_folder, utc_now, version_name, write_all_counted, write_parquet
from touchline.sources.tables import read_payloads, table_path

ENTITIES = ("fixtures", "teams", "standings")
COUNTS = [f"{entity}_{what}" for what in ("added", "rows") for entity in ENTITIES]
LOG_SCHEMA = f"run_id string, {', '.join(f'{c} bigint' for c in COUNTS)}, start string, applied_at timestamp"

#: Runs that are applied together. After a stop, at most this many have to be applied again.
RUNS_AT_ONCE = 30


def new_rows(batch: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """What loading the batch's runs one after another, in ascending order, adds to ``table``: the rows of a run whose
    key neither the table nor an earlier run has. A null key part never matches, repeats within a run all stay.

    No run waits for the one before it: the first run that has a key is a minimum. Only keys are compared with the table.
    """
    keyed = F.lit(True)
    for key in keys:
        keyed = keyed & F.col(key).isNotNull()
    new = insert_only(batch.where(keyed).select(*keys, "run_id"), table, keys)
    first = new.groupBy(*keys).agg(F.min("run_id").alias("run_id"))
    return batch.where(~keyed).unionByName(batch.join(first, [*keys, "run_id"], "left_semi"))


@dataclass
class Warehouse:
    """``root`` is the warehouse's folder. ``first_rows`` names Parquet tables that its loaded tables begin with; they
    are read where they are and never changed."""

    spark: SparkSession
    root: str
    first_rows: dict[str, str] = field(default_factory=dict)

    def log(self) -> DataFrame:
        """One row per applied run: the rows it added to each table, and the tables' sizes after it."""
        path = f"{self.root}/log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def table(self, entity: str) -> DataFrame:
        """A loaded table: its first rows and all that applied runs added."""
        starts = sorted(r["start"] for r in self.log().select("start").distinct().collect())
        paths = [f"{self.root}/starts/{start}/added/{entity}" for start in starts]
        if entity in self.first_rows:
            paths.append(self.first_rows[entity])
        schema = silver_schema(entity)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def apply(self, payloads: DataFrame, runs: list[str]) -> None:
        """Add the new rows of the given runs to all tables. Nothing counts before the log names them."""
        start, now = version_name(), utc_now()
        folder = f"{self.root}/starts/{start}"
        parsed = pl.parse_all_entities(payloads.where(F.col("run_id").isin(runs))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # This write parses all payloads and keeps them. Begun together, the writes would each parse what isn't kept yet.
            write_parquet(pl.drop_envelopes(parsed).where(F.col("status").isin(*pl.REJECTED)), f"{folder}/quarantine")
            outputs = {}
            for entity in ENTITIES:
                flat = fl.flatten_items(pl.entity_items(parsed, entity), entity)
                outputs[entity] = (fl.type_flat(flat, entity, now, keep=("run_id",)), f"{folder}/batch/{entity}")
            write_all_counted(outputs)
        finally:
            parsed.unpersist()

        outputs = {}
        for entity in ENTITIES:
            schema = T.StructType([T.StructField("run_id", T.StringType()), *silver_schema(entity).fields])
            batch = self.spark.read.schema(schema).parquet(f"{folder}/batch/{entity}")
            outputs[entity] = (new_rows(batch, self.table(entity), KEYS[entity]), f"{folder}/added/{entity}")
        write_all_counted(outputs)

        log = self.log()
        sizes = log.agg(*[F.max(f"{e}_rows").alias(e) for e in ENTITIES]).first().asDict()  # tables only grow
        added = {}
        for entity in ENTITIES:
            if sizes[entity] is None:
                sizes[entity] = self.table(entity).count()
            per_run = self.spark.read.schema("run_id string").parquet(f"{folder}/added/{entity}").groupBy("run_id").count()
            added[entity] = {r["run_id"]: r["count"] for r in per_run.collect()}
        rows = []
        for run_id in runs:
            new = [added[entity].get(run_id, 0) for entity in ENTITIES]
            for entity, n in zip(ENTITIES, new, strict=True):
                sizes[entity] += n
            rows.append((run_id, *new, *(sizes[entity] for entity in ENTITIES), start, utc_now()))
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _gold_is_old(self) -> bool:
        current = f"{self.root}/gold/_current"
        if not path_exists(self.spark, current):
            return True
        since = self.spark.read.parquet(current).agg(F.max("since")).first()[0]
        return not self.log().where(F.col("applied_at") >= F.lit(since)).isEmpty()

    def catch_up(self, payloads: DataFrame, runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
        """Apply every run in ``payloads`` that isn't in the log, in ascending order, and rebuild Gold unless it is up to
        date. Returns what each run added that this start applied, also if that is nothing.

        One start at a time may work on a warehouse. Payloads without a run id belong to no run.
        """
        known = F.broadcast(self.log().select("run_id"))  # one row per run
        waiting = payloads.select("run_id").where(F.col("run_id").isNotNull()).distinct().join(known, "run_id", "left_anti")
        runs = sorted(r["run_id"] for r in waiting.collect())
        for at in range(0, len(runs), runs_at_once):
            self.apply(payloads, runs[at : at + runs_at_once])
        if self._gold_is_old():
            refresh_gold(self.spark, *(self.table(e) for e in ENTITIES), f"{self.root}/gold")
        return self.log().where(F.col("run_id").isin(runs)).select("run_id", *COUNTS)


def warehouse_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First start of a warehouse that begins with the given tables: every landed run is applied. To keep a warehouse,
    call ``Warehouse(spark, root, first_rows).catch_up(payloads)`` with the same root every day."""
    first_rows = {entity: table_path(tables_dir, entity) for entity in ENTITIES}
    return Warehouse(spark, run_folder(spark, "warehouse"), first_rows).catch_up(read_payloads(spark, tables_dir))

"""Helpers shared by the text operations."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.files import run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate table into ``folder`` and read it back: its lineage ends there, and losing an
    executor later costs no more than reading the files again."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers each that a join may send to every executor (some 20 MB).
BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcasting if it has few rows. Joins against wide rows then leave
    those where they are; beyond the limit both sides are shuffled."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for the intermediate tables of one run, under the cluster's shared folder."""
    return run_folder(spark, f"llm/{job}")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


#: Rows that a task's Python code handles at a time, and words or pre-tokens whose results it keeps at most.
SLICE_ROWS = 256
KEPT_WORDS = 150_000


def in_slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Batches of a column in smaller slices, so that the results of a whole batch never fill a task's memory."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.iloc[at : at + SLICE_ROWS]

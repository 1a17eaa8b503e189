"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it kept. Its result is written as
Parquet into the cluster's shared folder and read back for the next one, so a lost executor never costs more than
the current stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_bpe, decontaminate, near_dedup, secrets, toxicity
from touchline.llm.common import read_table, stored, tokenizer_file, work_folder


#: Rows that Spark hands to Python at a time. Its own default suits rows of a few numbers; ten thousand whole texts take
#: tens of megabytes several times over in each task.
BATCH_ROWS = 1_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """A stage that sets the session to small batches. The setting stays, as the stage's result is computed later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the clause grammar, fitted on the labels, doesn't score as toxic."""
    return toxicity.keep_civil(docs, read_table(spark, tables_dir, "labels"))


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_each(docs)


@in_small_batches
def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark items to 5 % or more, without the passages that do occur."""
    return decontaminate.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secrets.redact(docs)


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, checked by decoding them: a text that doesn't come back stops the run."""
    vocabulary = tokenizer_file(byte_bpe.VOCABULARY)
    both = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    ids = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("token ids don't decode to their text")))
    return both.select("doc_id", "lang", "source", ids.alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmarks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    folder = work_folder(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), folder, name)
    return docs

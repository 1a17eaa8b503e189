"""Nearest neighbours by inner product, with a block matrix join.

Queries are taken in blocks of bounded size, and each task multiplies a block with its own vectors tile by tile. The
tiles are products of int8 codes. What rounding to codes can change in a product has an upper bound, so a tile
settles most pairs: one whose product plus bound stays below the query's k-th best lower bound can't be among its
neighbours. The surviving pairs are multiplied again in double precision and merged into the k best of the query.
The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import read_table, stored, work_folder

NEIGHBOURS = 20
BLOCK_QUERIES = 4096
TILE_ROWS = 2048


class Codes:
    """Vectors as int8 codes with a scale each, and the length of what rounding leaves out."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors.astype(np.float64)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.codes = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.length = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(self.exact - rounded, axis=1)

    def products(self, other: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products, and how far each can be from the true one."""
        # Sums of int8 products are exact in double precision, which is also the fast way to multiply.
        near = (self.codes.astype(np.float64) @ other.codes.T.astype(np.float64)) * self.scale[:, None] * other.scale
        bound = self.length[:, None] * other.error + self.error[:, None] * (other.length + other.error)
        return near, bound * (1 + 1e-9) + 1e-12 * np.abs(near)


class Best:
    """The k best neighbours so far of each query in a block."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.floor = np.full(queries, -np.inf)

    def merge(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        first = np.searchsorted(query, query, side="left")
        place = np.arange(len(query)) - first
        last = place == self.k - 1
        self.floor[query[last]] = scores[last]
        kept = place < self.k
        self.query, self.ids, self.scores = query[kept], ids[kept], scores[kept]


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _search_block(vectors: DataFrame, block: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """The k best of each partition for each query of a block, whose vectors all have one length."""
    shared = vectors.sparkSession.sparkContext.broadcast((np.array([q for q, _ in block], np.int64), np.array([v for _, v in block])))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, matrix = shared.value
        queries, best = Codes(matrix), Best(len(query_ids), k)
        for batch in batches:
            for at in range(0, len(batch), TILE_ROWS):
                part = batch.iloc[at : at + TILE_ROWS]
                ids, tile = part["id"].to_numpy(np.int64), Codes(np.stack(part["vector"].to_list()))
                near, bound = queries.products(tile)
                near[query_ids[:, None] == ids] = -np.inf
                if len(ids) > k:  # the k-th best lower bound of this tile is a floor as well
                    floor = np.maximum(best.floor, np.partition(near - bound, len(ids) - k, axis=1)[:, len(ids) - k])
                else:
                    floor = best.floor
                query, row = np.nonzero((near + bound >= floor[:, None]) & (near > -np.inf))
                for start in range(0, len(query), 200_000):
                    q, r = query[start : start + 200_000], row[start : start + 200_000]
                    best.merge(q, ids[r], np.einsum("ij,ij->i", queries.exact[q], tile.exact[r]))
        yield pd.DataFrame({"query_id": query_ids[best.query], "vec_id": best.ids, "score": best.scores})

    same_length = vectors.where(F.size("vector") == len(block[0][1]))
    return same_length.mapInPandas(search, "query_id long, vec_id long, score double")


def _blocks(queries: DataFrame, size: int) -> Iterator[list[tuple[int, list[float]]]]:
    block: list[tuple[int, list[float]]] = []
    for key, vector in queries.sortWithinPartitions(F.size("vector")).toLocalIterator():
        if block and (len(block) == size or len(vector) != len(block[0][1])):
            yield block
            block = []
        block.append((key, vector))
    if block:
        yield block


def nearest(
    vectors: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, except the query's
    own id: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller id.

    Rows take no part if their id or vector is null, or if the vector is all zero or holds a null or a number that
    isn't finite. Vectors are compared with those of the same length. A repeated row is a candidate each time, a
    repeated query id is searched once for each distinct vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    shaped = [df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & _usable(F.col("vector"))) for df in (vectors, queries)]
    folder = work_folder(spark, "neighbours")
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for number, block in enumerate(_blocks(shaped[1].distinct(), block_queries)):
        found = found.unionByName(stored(_search_block(shaped[0], block, k), folder, f"block_{number}"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))

"""Vectors compressed to one byte for each of a few parts, with codebooks searched by Orchard's method.

Each part of a vector is replaced by the number of the nearest entry in that part's codebook, and the codebooks are
fitted to all vectors in a few rounds of assigning parts and averaging them. To find the nearest entry, each entry keeps
a list of all others by distance. A search walks the list of the best entry so far; a better one takes over with its own
list, entries met before are passed over, and the walk ends at twice the best distance, since whatever lies further from
the best entry is further from the vector too.

All work is done in whole numbers, so results don't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import broadcast_if_small, read_table, stored, work_folder

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024

#: Vectors that are searched for at a time.
SLICE_VECTORS = 4096

#: Scaled components must stay below this for squared distances to fit 64-bit integers.
LIMIT = 2**28


class Codebook:
    """Entries of one part, with the distances between them and each entry's list of all, nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.apart = np.stack([((entries - entry) ** 2).sum(axis=1) for entry in entries])
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point, its nearest entry (the first of equally near ones) and the squared distance."""
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        met = np.zeros((len(points), len(self.entries)), bool)
        met[:, 0] = True
        place = np.zeros(len(points), np.int64)
        walking = np.arange(len(points))
        while len(walking):
            entry = self.lists[best[walking], place[walking]]
            near = self.apart[best[walking], entry] <= 4 * distance[walking]  # squares of twice the distance
            walking, entry = walking[near], entry[near]
            place[walking] += 1
            new = ~met[walking, entry]
            point, entry = walking[new], entry[new]
            met[point, entry] = True
            found = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[point]) | ((found == distance[point]) & (entry < best[point]))
            point = point[better]
            best[point], distance[point], place[point] = entry[better], found[better], 0
            walking = walking[place[walking] < len(self.entries)]
        return best, distance


def _whole(vectors: pd.Series, scale: int) -> np.ndarray:
    scaled = np.floor(np.stack(vectors.to_list()).astype(np.float64) * scale)
    if np.abs(scaled).max() >= LIMIT:
        raise ValueError(f"components of {LIMIT // scale} and more are too large to be compressed")
    return scaled.astype(np.int64)


def _slices(batches: Iterator[pd.Series], scale: int, parts: int) -> Iterator[list[np.ndarray]]:
    """Vectors in slices, each as one matrix per part."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_VECTORS):
            yield np.split(_whole(batch.iloc[at : at + SLICE_VECTORS], scale), parts, axis=1)


def _refitted(vectors: DataFrame, entries: np.ndarray, scale: int) -> np.ndarray:
    """Each entry moved to the mean of the parts nearest to it, rounded down. Unused entries stay. Every task adds up
    its own parts, so only sums are shuffled: at most one number for each component of the codebooks and task."""
    parts, size, width = entries.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books = [Codebook(e) for e in entries]
        sums = np.zeros((parts, size, width + 1), np.int64)  # the last column counts
        for matrices in _slices((batch["vector"] for batch in batches), scale, parts):
            for total, book, points in zip(sums, books, matrices, strict=True):
                np.add.at(total, book.nearest(points)[0], np.column_stack([points, np.ones(len(points), np.int64)]))
        used = np.nonzero(sums.reshape(-1))[0]
        yield pd.DataFrame({"at": used, "value": sums.reshape(-1)[used]})

    found = vectors.mapInPandas(add_up, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros(parts * size * (width + 1), np.int64)
    sums[found["at"].to_numpy(np.int64)] = found["value"].to_numpy(np.int64)
    sums = sums.reshape(parts, size, width + 1)
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), entries)


def compress(
    vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (a binary of one byte per part) and ``code_error`` (the squared distance to what the
    code stands for), which replace columns of these names, and the codebooks by part, entry and component.

    Components are multiplied by ``scale`` and rounded down. The codebooks start as the vectors with the smallest ids,
    and there are at most 256 entries. Left out are vectors that are null, hold a null or a number that isn't finite, or
    differ in length from the one with the smallest id. Equal rows each get a code. Without vectors the codebooks are
    empty. The length must be a multiple of ``parts``.
    """
    value = F.col(vector)
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(value.isNotNull() & ~odd & (F.size(value) > 0))
    first = usable.select(F.col(key).alias("id"), value.alias("vector")).orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toPandas()
    if first.empty:
        nothing = usable.withColumn("code", F.lit(None).cast("binary")).withColumn("code_error", F.lit(None).cast("long"))
        return nothing, np.zeros((parts, 0, 0), np.int64)
    length = len(first["vector"].iloc[0])
    usable = usable.where(F.size(value) == length)
    start = _whole(first["vector"][first["vector"].map(len) == length], scale)
    books = np.stack(np.split(start, parts, axis=1))
    # Only the vectors are read again in each round.
    plain = stored(usable.select(value.alias("vector")), work_folder(vectors.sparkSession, "vector_codes"), "vectors")
    for _ in range(rounds):
        books = _refitted(plain, books, scale)

    @F.pandas_udf("struct<code:binary, error:long>")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searched = [Codebook(e) for e in books]
        for batch in batches:
            slices = [[b.nearest(p) for b, p in zip(searched, m, strict=True)] for m in _slices(iter([batch]), scale, parts)]
            codes = [np.column_stack([best for best, _ in found]).astype(np.uint8) for found in slices]
            errors = [sum(distance for _, distance in found) for found in slices]
            yield pd.DataFrame({"code": [row.tobytes() for c in codes for row in c], "error": np.concatenate([*errors, np.zeros(0, np.int64)])})

    found = usable.withColumn("code", coded.asNondeterministic()(value))
    return found.withColumn("code_error", F.col("code")["error"]).withColumn("code", F.col("code")["code"]), books


def restore(coded: DataFrame, codebooks: np.ndarray, *, code: str = "code", into: str = "restored", scale: int = SCALE) -> DataFrame:
    """``coded`` with the vector that each code stands for in ``into`` (array of double). A null code gives null."""

    @F.pandas_udf("array<double>")
    def vectors(codes: pd.Series) -> pd.Series:
        parts = range(len(codebooks))
        return pd.Series([None if c is None else np.concatenate([codebooks[p, c[p]] for p in parts]) / scale for c in codes], dtype=object)

    return coded.withColumn(into, vectors(F.col(code)))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's code and error, the errors of its label together, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    folder = work_folder(spark, "embedding_codes")
    coded = stored(coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), F.col("code_error").alias("error")), folder, "coded")
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), folder, "by_label")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    both = coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of")))
    return both.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

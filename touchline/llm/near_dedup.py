"""Near-duplicate documents by b-bit MinHash.

A document is its set of word shingles, and MinHash minima stand for the set. Bands of minima bring similar documents
into common buckets. Only the two lowest bits of each minimum are kept for comparing: counting equal bits, corrected
for those that agree by chance, estimates the similarity of two documents. Pairs whose estimate comes near the limit
are confirmed on their full sets, and confirmed links form components.

Large groups of copies never become all their pairs. Documents with equal sets are one candidate. Each bucket first
compares its members with one of them only, which joins most groups; after that, only members of different groups are
compared within a bucket, so no link between groups is missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from touchline.llm.common import KEPT_WORDS, broadcast_if_small, in_slices, read_table, stored, work_folder
from touchline.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 80

#: Two sets of similarity 0.8 share at least one of 40 bands of 7 minima with a chance of 99.99 %.
BANDS, BAND_ROWS = 40, 7
MINIMA = BANDS * BAND_ROWS
#: Minima of the longer signatures that documents get whose buckets hold several groups.
LONG_MINIMA = 2048
#: An estimate counts as near the limit within this many of its standard errors.
ERRORS = 4

#: Members of a bucket that are compared with each other in one go. Larger buckets are cut into such blocks.
BLOCK = 2_000
#: Shingles that the members of such a block have together, about: long documents get smaller blocks.
BLOCK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(20_240_601)
_FACTORS = _RANDOM.integers(1, 2**63, LONG_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _RANDOM.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KEPT_WORDS:
            self[word] = value
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """The distinct shingles as sorted 64-bit hashes. Words are runs without white space, A-Z in lower case. Fewer
    words than ``size`` are one shingle, no words none."""
    words = text.encode().lower().split() if text else []
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(size, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        mixed = _mixed(mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[at : len(words) - width + 1 + at])
    return np.unique(mixed)


def minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    lowest = np.full(count, 2**32 - 1, np.uint64)
    for at in range(0, len(shingles), 512):
        part = (shingles[at : at + 512, None] * _FACTORS[:count]) >> np.uint64(32)
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The lowest bit of each minimum, then the second lowest, packed into 64-bit words."""
    planes = np.zeros((2, -(-len(lowest) // 64) * 64), np.uint8)
    planes[0, : len(lowest)], planes[1, : len(lowest)] = lowest & np.uint64(1), lowest >> np.uint64(1) & np.uint64(1)
    return np.packbits(planes, axis=1).reshape(-1).view(np.int64)


def estimate(differing: Column | np.ndarray, count: int) -> Column | np.ndarray:
    """Similarity from the number of minima whose two bits differ: a quarter of unequal minima agree by chance."""
    return 1 - differing / (count * 0.75)


def least_estimate(similarity: int, count: int) -> float:
    """The lowest estimate that a pair at the limit may get."""
    equal = 0.25 + 0.75 * similarity / 100
    return similarity / 100 - ERRORS * math.sqrt(equal * (1 - equal) / count) / 0.75


def signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``id``, the number of shingles, a digest of the shingle set, the packed bits, and the bands' keys."""

    @F.pandas_udf("struct<n_shingles:long, set_key:string, bits:array<long>, bands:array<long>>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts in in_slices(batches):
            rows = []
            for value in texts:
                shingles = shingle_set(value, size, known)
                lowest = minima(shingles)
                bands = _mixed((lowest.reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64))
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest()
                rows.append((len(shingles), digest, packed_bits(lowest), bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "bits", "bands"])

    return docs.select(F.col(key).alias("id"), signed.asNondeterministic()(F.col(text)).alias("s")).select("id", "s.*")


def shingle_sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    @F.pandas_udf("array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordHashes()
        for texts in in_slices(batches):
            yield pd.Series([shingle_set(value, size, known).view(np.int64) for value in texts], dtype=object)

    return docs.select(F.col(key).alias("id"), sets(F.col(text)).alias("shingles"))


def _long_signatures(sets: DataFrame) -> DataFrame:
    @F.pandas_udf("array<long>")
    def bits(shingles: pd.Series) -> pd.Series:
        return pd.Series([packed_bits(minima(s.view(np.uint64), LONG_MINIMA)) for s in shingles], dtype=object)

    return sets.select("id", "shingles", bits("shingles").alias("bits"))


def _sets_of(ids: DataFrame, docs: DataFrame, key: str, text: str, size: int, folder: str, name: str) -> DataFrame:
    """The full shingle sets of the documents with the given ids."""
    wanted = broadcast_if_small(stored(ids.toDF("id").distinct(), folder, f"{name}_ids"))
    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    return stored(shingle_sets(chosen, "id", "text", size), folder, f"{name}_sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    both = both.select("a", "b", (F.size("left") + F.size("right")).alias("sizes"), F.size(F.array_intersect("left", "right")).alias("common"))
    return both.where(100 * F.col("common") >= similarity * (F.col("sizes") - F.col("common"))).select("a", "b")


def _in_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many shingles two sets share. Both are sorted, and the smaller one is looked up in the other."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    return np.count_nonzero(large[at] == small)


def _links_across(members: pd.DataFrame, least: float, similarity: int) -> pd.DataFrame:
    """Links between the groups of a bucket block. Members whose bits look similar enough are confirmed on their full
    sets, and a link joins its groups at once, so that a block gives fewer links than it has members. The sets stay as
    they came, without copies."""
    bits = np.stack(members["bits"].to_list()).view(np.uint64)  # of negative numbers, numpy counts the wrong bits
    group, ids, part = members["component"].to_numpy().copy(), members["id"].to_numpy(), members["part"].to_numpy()
    sets = [s.view(np.uint64) for s in members["shingles"]]  # sorted as such
    low, high, found = *np.split(bits, 2, axis=1), []
    apart = part.min() != part.max()  # two blocks: compare across them only, each block has its own turn
    for i in range(len(ids)):
        differing = np.bitwise_count((low[i] ^ low[i + 1 :]) | (high[i] ^ high[i + 1 :])).sum(axis=1)
        near = (estimate(differing, LONG_MINIMA) >= least) & (group[i + 1 :] != group[i])
        if apart:
            near &= part[i + 1 :] != part[i]
        for j in i + 1 + np.nonzero(near)[0]:
            if group[i] != group[j]:
                common = _in_common(sets[i], sets[j])
                if 100 * common >= similarity * (len(sets[i]) + len(sets[j]) - common):
                    found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    group[group == group[j]] = group[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members, with their groups, of the buckets that hold more than one group."""
    grouped = members.select("id", "band", "n", "weight").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    return grouped.join(mixed, "band")


def _links_apart(apart: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links that join what shares a bucket but not a group. ``sets`` has the members' full sets and long signatures."""
    least = least_estimate(similarity, LONG_MINIMA)
    parts = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("weight") / BLOCK_SHINGLES)).cast("int")
    dealt = apart.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = [F.col("band"), F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")]
    blocks = dealt.join(sets, "id").select("id", "component", "bits", "shingles", "part", *block).groupBy("band", "first", "second")
    return blocks.applyInPandas(lambda m: _links_across(m, least, similarity), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (the smallest id that links lead to) for each row of ``docs``.

    Two documents are linked if their shingle sets have a similarity of ``similarity`` per cent or more. Documents
    without words are linked with nothing. Ids are integers; rows without an id have no component, rows that share
    an id are one document with several texts. Other columns are ignored.
    """
    folder = work_folder(docs.sparkSession, "near_dedup")
    signed = stored(signatures(docs, key, text, shingle_words), folder, "signatures")
    some = signed.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    # One row stands for all documents with the same set.
    firsts = some.groupBy("set_key").agg(F.min(F.struct("id", "n_shingles", "bits", "bands")).alias("first")).select("set_key", "first.*")
    firsts = stored(firsts, folder, "distinct_sets")
    classes = firsts.select("set_key", F.col("id").alias("first"))

    # Buckets with more than one member, and one of these, drawn by hash so that the bands draw different ones.
    dealt = firsts.select("id", "n_shingles", F.explode("bands").alias("band"))
    drawn = F.struct(F.xxhash64("id", "band").alias("draw"), F.col("id").alias("id"))
    counted = F.count("*").alias("n"), F.sum("n_shingles").alias("weight")
    buckets = dealt.groupBy("band").agg(*counted, F.min(drawn)["id"].alias("chosen")).where("n > 1")
    members = stored(dealt.drop("n_shingles").join(broadcast_if_small(stored(buckets, folder, "buckets")), "band"), folder, "members")

    bits = firsts.select("id", "bits")
    pairs = members.where(F.col("id") != F.col("chosen")).select(F.col("id").alias("a"), F.col("chosen").alias("b")).distinct()
    pairs = pairs.join(bits.toDF("a", "left"), "a").join(bits.toDF("b", "right"), "b")
    plane = -(-MINIMA // 64)
    words = [F.bit_count(F.col("left")[i].bitwiseXOR(F.col("right")[i]).bitwiseOR(F.col("left")[i + plane].bitwiseXOR(F.col("right")[i + plane]))) for i in range(plane)]
    pairs = pairs.select("a", "b", estimate(sum(words[1:], words[0]), MINIMA).alias("estimate")).where(F.col("estimate") >= least_estimate(similarity, MINIMA))
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("estimate"), "b"))
    pairs = stored(pairs.withColumn("place", best).where("place <= 2").select("a", "b"), folder, "first_pairs")
    sets = _sets_of(pairs.select("a").union(pairs.select("b")), docs, key, text, shingle_words, folder, "first")
    links = stored(_confirmed(pairs, sets, similarity), folder, "first_links")

    # What the buckets still hold apart gets longer signatures and is compared where it lies, with full sets at hand.
    apart = stored(_apart(members, components(links, f"{folder}/first_groups")), folder, "apart")
    sets = stored(_long_signatures(_sets_of(apart.select("id"), docs, key, text, shingle_words, folder, "apart")), folder, "long_signatures")
    links = links.union(stored(_links_apart(apart, sets, similarity), folder, "last_links"))

    reached = components(links, f"{folder}/components")
    named = signed.select("id", "n_shingles", "set_key").join(classes, "set_key", "left").join(reached.toDF("first", "component"), "first", "left")
    return named.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the first one of the table. Columns stay the same.

    Every row is a document of its own: ids play no part, so repeated or missing ones do no harm. Rows without words
    stay.
    """
    number = "__near_dedup_row"
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), work_folder(docs.sparkSession, "near_dedup_rows"), "rows")
    gone = near_duplicates(rows, key=number).where(F.col("component") < F.col("id")).select(F.col("id").alias(number))
    return rows.join(gone, number, "left_anti").drop(number)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, on shingles of two words."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))

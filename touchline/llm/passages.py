"""Passages that repeat across documents.

Copied passages sit anywhere in a text, so documents are cut by content: a cut falls where a word pair has the
lowest hash of its surroundings, and where a stretch of repeated words begins and ends. A passage is cut in the same
places wherever it stands. Such paragraphs get a few
MinHash bands, and those that share a band are compared by the Jaccard similarity of their word shingles. Links form
components, and of each component one paragraph stays while the others can go.

Equal paragraphs are one candidate, so a passage with many copies costs as much as one with two. A bucket yields
links between its groups only, never all its pairs.

Copied text rarely begins and ends at a cut. So where a run of repeated paragraphs ends, the words beside it are compared
with those beside the kept copy, one by one, and the paragraph reaches as far as they agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import SLICE_ROWS, broadcast_if_small, read_table, stored, work_folder
from touchline.llm.components import components
from touchline.llm.near_dedup import _mixed

SHINGLE_WORDS = 5
SIMILARITY = 80

#: A cut has the lowest hash of this many words on either side. Paragraphs have 13 words on average, and 7 at least
#: between two such cuts.
REACH = 6
MIN_PIECE = REACH + 1
MIN_WORDS = 8

#: Bands of one minimum each: shingle sets of similarity 0.8 share one of them with a chance of 99 %.
BANDS = 3
_FACTORS = np.random.default_rng(20_240_602).integers(1, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Members of a bucket that one task compares. Larger buckets are cut into such blocks.
BLOCK = 2_000


def _lowest_of_six(values: np.ndarray) -> np.ndarray:
    """The lowest of each ``REACH`` (six) neighbouring values."""
    two = np.minimum(values[:-1], values[1:])
    return np.minimum(np.minimum(two[:-4], two[2:-2]), two[4:])


class Texts:
    """Many texts as one array of word hashes, so that each step is a single call for all of them. Before, between and
    after the texts are ``REACH`` zeros. ``starts`` and ``ends`` are the texts' places in ``words``."""

    def __init__(self, texts: list[bytes | None]) -> None:
        split = [text.lower().split() if text else [] for text in texts]
        self.sizes = np.fromiter(map(len, split), np.int64, len(split))
        self.ends = np.cumsum(self.sizes + REACH)
        self.starts = self.ends - self.sizes
        total = int(self.sizes.sum())
        self.inside = np.zeros(total + REACH * (len(split) + 1), bool)
        self.inside[np.arange(total) + np.repeat(REACH * np.arange(1, len(split) + 1), self.sizes)] = True
        self.words = np.zeros(len(self.inside), np.uint64)
        self.words[self.inside] = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, total)

    def shingles(self) -> np.ndarray:
        """A hash of the ``SHINGLE_WORDS`` words from each place on."""
        mixed = np.zeros(len(self.words) - SHINGLE_WORDS + 1, np.uint64)
        for i in range(SHINGLE_WORDS):
            mixed = _mixed(mixed * np.uint64(0x9E3779B97F4A7C15) + self.words[i : len(mixed) + i])
        return mixed

    def cuts(self) -> np.ndarray:
        """Places of all cuts, each text's start and end included."""
        words, n = self.words, len(self.words)
        pairs = _mixed(words * np.uint64(0x9E3779B97F4A7C15) + np.append(words[1:], np.uint64(0)))
        pairs[~self.inside] = np.uint64(2**64 - 1)
        low = np.zeros(n, bool)
        if n > 2 * REACH:
            lowest, middle = _lowest_of_six(pairs), pairs[REACH:-REACH]
            low[REACH:-REACH] = (middle < lowest[: len(middle)]) & (middle <= lowest[REACH + 1 :])
        # Words that repeat with a short period have no lowest pair: such a stretch is a paragraph of its own.
        ends = []
        for period in range(1, REACH + 1):
            same = np.concatenate(([False], (words[period:] == words[:-period]) & self.inside[:-period], [False]))
            edges = np.nonzero(same[1:] != same[:-1])[0]
            for start, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= 2 * REACH].tolist():
                low[start : end + period] = False
                ends += [start, end + period]
        low[np.array(ends, np.int64)] = True
        low[self.starts] = low[self.ends] = True
        return np.nonzero(low)[0]


def _stretches(starts: np.ndarray, sizes: np.ndarray, steps: np.ndarray | int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of lists of these ``sizes``, and the places that they hold: from each start on, by ``steps`` of 1 or -1."""
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    return offsets, np.repeat(starts, sizes) + within * np.repeat(np.broadcast_to(steps, sizes.shape), sizes)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Batches in smaller slices, each with its texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(at, SLICE_ROWS)
            yield rows, rows["text"].cast(pa.binary()).to_pylist()


def _pieces(docs: DataFrame) -> DataFrame:
    """Paragraphs of ``id`` and ``text``: word positions, a key of the words, and the bands' minima."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _slices(batches):
            text, start, end, key, minima = _pieces_of(Texts(texts))
            lists = _lists(np.arange(len(key) + 1) * BANDS, minima.reshape(-1))
            yield pa.RecordBatch.from_arrays([rows["id"].take(pa.array(text)), pa.array(start), pa.array(end), pa.array(key), lists], ["id", "start", "end", "key", "minima"])

    return docs.select("id", "text").mapInArrow(pieces, f"id {docs.schema['id'].dataType.simpleString()}, start int, end int, key long, minima array<int>")


def _pieces_of(texts: Texts) -> tuple[np.ndarray, ...]:
    """The number of its text, start, end, key and minima of each paragraph."""
    at = texts.cuts()
    starts, ends = at[:-1], at[1:]
    text = np.searchsorted(texts.starts, starts, "right") - 1
    long = (ends - starts >= MIN_PIECE) & texts.inside[starts] & (texts.sizes[text] >= MIN_WORDS)
    # A text without any long enough paragraph is one itself.
    whole = np.nonzero((np.bincount(text[long], minlength=len(texts.sizes)) == 0) & (texts.sizes >= MIN_WORDS))[0]
    text = np.concatenate((text[long], whole))
    starts, ends = np.concatenate((starts[long], texts.starts[whole])), np.concatenate((ends[long], texts.ends[whole]))
    order = np.argsort(starts)
    text, starts, ends = text[order], starts[order], ends[order]
    if not len(starts):
        return text, starts.astype(np.int32), ends.astype(np.int32), starts, np.zeros((0, BANDS), np.int32)

    shingles = texts.shingles()
    spans = np.stack([starts, ends - SHINGLE_WORDS + 1], axis=1).reshape(-1)
    minima = [np.minimum.reduceat(shingles * factor >> np.uint64(32), spans)[::2] for factor in _FACTORS]
    # Paragraphs with the same shingles and the same length have the same key.
    keys = _mixed(np.add.reduceat(_mixed(shingles), spans)[::2] + (ends - starts).astype(np.uint64)).view(np.int64)
    begin = texts.starts[text]
    return text, (starts - begin).astype(np.int32), (ends - begin).astype(np.int32), keys, np.stack(minima, axis=1).astype(np.uint32).view(np.int32)


def similar(left: frozenset, right: frozenset, similarity: int) -> bool:
    common = len(left & right)
    return 100 * common >= similarity * (len(left) + len(right) - common)


def _links_in_bucket(keys: list[int], sets: list[frozenset], similarity: int) -> Iterator[tuple[int, int]]:
    """Links that join a bucket's similar members into groups: members are compared unless they share a group.

    Of two similar sets, each has one of their common shingles among its first few, in any order of all shingles. With
    the rarest first, few other members have those. So only members that meet there are compared.
    """
    group = list(range(len(keys)))
    inside = {i: [i] for i in group}
    uses = Counter(chain.from_iterable(sets)) if len(keys) > 2 else None
    having: dict[int, list[int]] = {}
    for j in range(len(keys)):
        if uses:
            first = sorted(sets[j], key=lambda shingle: (uses[shingle], shingle))[: len(sets[j]) * (100 - similarity) // 100 + 1]
            near = {i for shingle in first for i in having.get(shingle, ())}
            for shingle in first:
                if uses[shingle] > 1:
                    having.setdefault(shingle, []).append(j)
        else:
            near = range(j)
        for i in near:
            if group[i] != group[j] and similar(sets[i], sets[j], similarity):
                yield keys[i], keys[j]
                joined = inside.pop(group[j])
                inside[group[i]] += joined
                for k in joined:
                    group[k] = group[i]


def _links(blocks: DataFrame, similarity: int) -> DataFrame:
    """Links within each bucket block. Most buckets hold two or three members, so a task goes through its sorted rows
    block by block instead of starting a call for each."""
    bucket = ["band", "minimum", "low", "high"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c] for c in (*bucket, "key", "shingles")), strict=True))
        found: list[tuple[int, int]] = []
        for _, members in groupby(rows, key=lambda row: row[:4]):
            keys, shingles = zip(*(row[4:] for row in members), strict=True)
            if len(keys) > 1:
                found += _links_in_bucket(keys, [frozenset(s.tolist()) for s in shingles], similarity)
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
                found = []
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return blocks.repartition(*bucket).sortWithinPartitions(*bucket).mapInPandas(links, "a long, b long")


def _with_places(docs: DataFrame, places: DataFrame, folder: str, name: str) -> DataFrame:
    """``text`` of the documents that have ``places`` (an ``id`` and other columns), and these as a list of structs."""
    listed = stored(places.groupBy("id").agg(F.collect_list(F.struct(*[c for c in places.columns if c != "id"])).alias("places")), folder, name)
    # Texts that aren't needed stay where they are.
    return docs.join(broadcast_if_small(listed.select("id")), "id", "left_semi").join(listed, "id")


def _listed(rows: pa.RecordBatch, texts: Texts) -> tuple[np.ndarray, pa.StructArray]:
    """All ``places`` of the rows, each with the number of its text."""
    places = rows["places"]
    return np.repeat(np.arange(len(texts.sizes)), places.value_lengths().to_numpy(zero_copy_only=False)), places.flatten()


def _shingles_of(texts: DataFrame) -> DataFrame:
    """``key`` and ``shingles`` (hashes) of paragraphs given by ``key``, ``start`` and ``end`` among each text's places."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _slices(batches):
            laid = Texts(values)
            text, places = _listed(rows, laid)
            last = np.maximum(laid.sizes[text] - SHINGLE_WORDS + 1, 0)
            start = np.minimum(places.field("start").to_numpy(), last)
            end = np.clip(places.field("end").to_numpy() - SHINGLE_WORDS + 1, start, last)
            offsets, at = _stretches(laid.starts[text] + start, end - start)
            yield pa.RecordBatch.from_arrays([places.field("key"), _lists(offsets, laid.shingles()[at].view(np.int64))], ["key", "shingles"])

    return texts.select("text", "places").mapInArrow(cut_out, "key long, shingles array<long>").dropDuplicates(["key"])


def _beside(texts: DataFrame) -> DataFrame:
    """``id``, ``at``, ``after`` and ``words``: hashes of the words after a place, or of those before it in reverse, up to
    the next paragraph's end and a few words on. Copied text that goes further contains that paragraph, which is then
    found itself."""

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _slices(batches):
            laid = Texts(values)
            text, places = _listed(rows, laid)
            edges, first, last = laid.cuts(), laid.starts[text], laid.ends[text]
            after = places.field("after").to_numpy(zero_copy_only=False)
            at = np.minimum(first + places.field("at").to_numpy(), last)
            behind = edges[np.minimum(np.searchsorted(edges, at + MIN_PIECE), len(edges) - 1)]
            before = edges[np.maximum(np.searchsorted(edges, at - MIN_PIECE, "right") - 1, 0)]
            sizes = np.where(after, np.minimum(behind + REACH + 1, last) - at, at - np.maximum(before - REACH - 1, first))
            offsets, near = _stretches(np.where(after, at, at - 1), sizes, np.where(after, 1, -1))
            columns = [rows["id"].take(pa.array(text)), places.field("at"), places.field("after"), _lists(offsets, laid.words[near].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "at", "after", "words"])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, at int, after boolean, words array<long>"
    return texts.select("id", "text", "places").mapInArrow(beside, schema).dropDuplicates(["id", "at", "after"])


def _agreeing(a: Column, b: Column) -> Column:
    """How many elements two lists have in common from their start on."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(first > 0, first - 1).otherwise(F.size(a)).cast("int")


def _extended(docs: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """The paragraphs found, each with the words beside it that are copied too. ``kept`` is the place of its kept copy,
    and the kept copy itself reaches as far as the others need."""
    order = Window.partitionBy("id").orderBy("start")

    def side(after: bool, at: str, room: Column) -> Column:
        edge = F.struct(F.lit(after).alias("after"), F.col(at).alias("at"), room.alias("room"), F.col("kept")[at].alias("kept_at"))
        return F.when(room > 0, edge)

    # Sides where no other repeated paragraph adjoins, with the number of words up to the next one.
    sides = found.withColumn("left", F.coalesce(F.lag("end").over(order), F.lit(0))).withColumn("right", F.lead("start").over(order))
    room_after = F.coalesce(F.col("right"), F.lit(2**31 - 1)) - F.col("end")
    edges = F.array_compact(F.array(side(False, "start", F.col("start") - F.col("left")), side(True, "end", room_after)))
    sides = stored(sides.select("id", "start", "removed", F.col("kept")["id"].alias("kept_id"), F.inline(edges)), folder, "sides")

    copies = sides.where("removed")
    places = copies.select("id", "at", "after").union(copies.select("kept_id", "kept_at", "after")).distinct()
    beside = stored(_beside(_with_places(docs, places, folder, "places")), folder, "beside")
    others = beside.select(F.col("id").alias("kept_id"), F.col("at").alias("kept_at"), "after", F.col("words").alias("kept_words"))
    same = copies.join(beside, ["id", "at", "after"]).join(others, ["kept_id", "kept_at", "after"])
    same = stored(same.select("id", "start", "after", "room", "kept_id", "kept_at", _agreeing(F.col("words"), F.col("kept_words")).alias("n")), folder, "same")

    most = same.groupBy(F.col("kept_id").alias("id"), F.col("kept_at").alias("at"), "after").agg(F.max("n").alias("n"))
    kept = sides.where("NOT removed").join(most, ["id", "at", "after"]).select("id", "start", "after", "room", "n")
    reach = same.select("id", "start", "after", "room", "n").union(kept).withColumn("n", F.least("n", "room"))
    reach = reach.groupBy("id", "start").agg(F.max(F.when(~F.col("after"), F.col("n"))).alias("before"), F.max(F.when(F.col("after"), F.col("n"))).alias("behind"))
    grown = found.join(reach, ["id", "start"], "left")
    grown = grown.withColumn("start", F.col("start") - F.coalesce("before", F.lit(0))).withColumn("end", F.col("end") + F.coalesce("behind", F.lit(0)))
    # Two paragraphs may reach into the same gap: the words belong to the first one.
    begin = F.greatest("start", F.coalesce(F.lag("end").over(order), F.lit(0)))
    return grown.select("id", begin.alias("start"), "end", "passage", "removed")


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """One row for each passage that is alike in two or more documents: ``id``, ``start`` and ``end`` (words, end
    exclusive), ``passage`` (equal for paragraphs that belong together) and ``removed`` (false for the one to keep,
    which is the first by id and place).

    Rows without an id or text have no paragraphs, nor do texts of fewer than 8 words. Rows that repeat an id count
    as one document. Ids are integers; other columns are ignored.
    """
    folder = work_folder(docs.sparkSession, "passages")
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).dropna()
    pieces = stored(_pieces(docs), folder, "pieces")

    # Equal paragraphs first: one place for each, and whether it is in more than one document.
    place = F.min(F.struct("id", "start", "end")).alias("at")
    classes = stored(pieces.groupBy("key").agg(place, F.max("id").alias("last"), F.first("minima").alias("minima")), folder, "classes")
    dealt = classes.select("key", F.posexplode("minima").alias("band", "minimum"))
    buckets = dealt.groupBy("band", "minimum").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(dealt.join(buckets, ["band", "minimum"]), folder, "members")
    chosen = classes.join(members.select("key").distinct(), "key", "left_semi").select("key", "at.*")
    shingles = stored(_shingles_of(_with_places(docs, chosen, folder, "chosen")), folder, "shingles")

    # Each block of a large bucket also meets every other block.
    parts = F.ceil(F.col("n") * 2 / BLOCK).cast("int")
    blocks = members.withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = blocks.select("key", "band", "minimum", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    links = _links(blocks.join(shingles, "key"), similarity)
    groups = components(links, folder)

    grouped = classes.select("key", F.col("at.id").alias("first"), "last", "at").join(groups.toDF("key", "component"), "key", "left")
    grouped = grouped.withColumn("passage", F.coalesce("component", "key"))
    spread = grouped.groupBy("passage").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("at").alias("kept")).where("first < last")
    repeated = grouped.select("key", "passage").join(spread.select("passage", "kept"), "passage")
    removed = F.struct("id", "start", "end") != F.col("kept")
    found = stored(pieces.join(repeated, "key").select("id", "start", "end", "passage", removed.alias("removed"), "kept"), folder, "found")
    return _extended(docs, found, folder)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All paragraphs that documents share, and which of them to remove."""
    found = repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")

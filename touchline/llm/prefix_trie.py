"""The trie of all beginnings that conversations share, and what sharing them saves.

Conversations that begin alike need their common turns computed, stored or trained on once only. Each turn becomes a
digest, so a conversation is a short binary and conversations that begin alike lie side by side when these are sorted.
Between two neighbours stands the number of turns they share. A sparse table answers what the least such number in any
range is, so each beginning finds the first and the last conversation that has it by two binary searches of its own,
whatever the other beginnings do.

The sorted conversations are cut into blocks of bounded size. A beginning that reaches over a block's border is counted
in each block it touches, and these few partial nodes are added up at the end. Equal conversations are one entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import broadcast_if_small, stored, work_folder

#: Bytes of a turn's digest.
DIGEST = 16

#: Turns of the conversations that one block holds, about.
BLOCK_TURNS = 50_000

NODE = "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
ADDED = ("n_convs", "n_children", "n_leaves", "saved_bytes")


class RangeMinima:
    """A sparse table: for each place and each power of two, the least of that many values from there on."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        levels = [values]
        while 2 ** len(levels) <= self.size:
            half = 2 ** (len(levels) - 1)
            shorter = levels[-1].copy()
            shorter[:-half] = np.minimum(levels[-1][:-half], levels[-1][half:])
            levels.append(shorter)
        self.table = np.stack(levels)

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value of each range, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(self.table[level, first], self.table[level, last - 2**level + 1])

    def extents(self, at: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far one can go from each place ``at`` to the left and to the right while every value passed is at least
        ``limit``. A value stands between its own place and the one before."""
        left, right = at.copy(), at.copy()
        for level in reversed(range(len(self.table))):
            step = 2**level
            free = (left >= step) & (self.table[level, np.maximum(left - step + 1, 0)] >= limit)
            left[free] -= step
            free = (right + step < self.size) & (self.table[level, np.minimum(right + 1, self.size - 1)] >= limit)
            right[free] += step
        return left, right


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """With how many equal turns two conversations begin; -1 if there is no such conversation."""
    if a is None or b is None:
        return -1
    most = min(len(a), len(b))
    return next((at // DIGEST for at in range(0, most, DIGEST) if a[at : at + DIGEST] != b[at : at + DIGEST]), most // DIGEST)


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values)))


def _nodes(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a block's conversations. ``before`` and ``after`` tell how many turns the first and the last of
    them share with the neighbouring blocks."""
    block = block.sort_values("turns")
    turns, copies, ends = block["turns"].to_list(), block["n"].to_numpy(), block["ends"].to_numpy()
    before, after, rows = int(block["before"].iloc[0]), int(block["after"].iloc[0]), len(block)
    length = np.array([len(t) // DIGEST for t in turns])
    common = np.array([before, *(shared_turns(a, b) for a, b in pairwise(turns))])

    # Every beginning of every conversation, the empty one included: its conversation, its depth and its bytes.
    start = _sums(length + 1)
    row = np.repeat(np.arange(rows), length + 1)
    depth = np.arange(start[-1]) - start[row]
    size = np.zeros(start[-1], np.int64)
    size[depth > 0] = np.concatenate(block["sizes"].to_list())
    size = np.cumsum(size)
    size -= size[start[row]]

    left, right = RangeMinima(common).extents(row, depth)
    is_open = ((left == 0) & (depth <= before)) | ((right == rows - 1) & (depth <= after))
    smallest = RangeMinima(block["first"].to_numpy()).least(left, right)
    node = np.nonzero(left == row)[0]  # equal beginnings count once, where the first conversation has them
    first, last, d = left[node], right[node], depth[node]

    members = _sums(copies)[last + 1] - _sums(copies)[first]
    # A conversation begins a new child where it leaves the one before it.
    leaving = np.sort(common * rows + np.arange(rows))
    children = np.searchsorted(leaving, d * rows + last, "right") - np.searchsorted(leaving, d * rows + first, "right")
    children += (length[first] > d) & (common[first] <= d)
    leaves = _sums(np.append(common[1:], after) < length)
    # Saved are the bytes from this depth on in all members, less those of the distinct nodes they form.
    total, above = size[start[1:] - 1], np.maximum(d - 1, 0)
    said = _sums(copies * total)[[last + 1, first]]
    fresh = _sums(total - size[start[:-1] + np.maximum(common, 0)])
    distinct = fresh[last + 1] - fresh[first + 1] + total[first] - size[start[first] + np.maximum(above, common[first])]
    saved = said[0] - said[1] - members * size[start[first] + above] - distinct

    known: dict[tuple[int, int], bytes] = {}

    def key(of: int) -> bytes:
        place = int(left[of]), int(depth[of])
        if place not in known:
            known[place] = hashlib.sha256(turns[place[0]][: place[1] * DIGEST]).digest()
        return known[place]

    parent = np.where(d > 0, node - 1, node)
    return pd.DataFrame({
        "key": [key(i) if is_open[i] else None for i in node.tolist()],
        "parent_key": [key(p) if p != i and is_open[p] else None for i, p in zip(node.tolist(), parent.tolist(), strict=True)],
        "conv_id": smallest[node], "depth": d, "parent_conv_id": smallest[parent], "n_convs": members, "n_children": children,
        "n_leaves": leaves[last + 1] - leaves[first], "saved_bytes": saved, "ends_sha256": np.where(length[first] == d, ends[first], None),
    })


def _end_digests(ids: DataFrame) -> DataFrame:
    """For each ``turns_key``, the SHA-256 of its ids in ascending order, joined by commas. A task goes through its
    sorted rows and holds one batch of them, however many conversations are equal."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, rows in groupby(zip(batch["turns_key"], batch["id"], strict=True), key=lambda r: r[0]):
                joined = ",".join(str(i) for _, i in rows).encode()
                if key == current:
                    digest.update(b"," + joined)
                else:
                    done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256(joined)
            yield pd.DataFrame([row for row in done if row[0] is not None], columns=["turns_key", "ends"])
        if current is not None:
            yield pd.DataFrame({"turns_key": [current], "ends": [digest.hexdigest()]})

    return ids.repartition("turns_key").sortWithinPartitions("turns_key", "id").mapInPandas(digests, "turns_key string, ends string")


def prefix_trie(
    turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one (``depth`` 0) to whole ones.

    ``conv_id`` is the smallest conversation that begins so and names the node together with ``depth``;
    ``parent_conv_id`` is that of the beginning one turn shorter. ``n_convs`` counts the conversations that begin so,
    ``n_children`` the different next turns, ``n_leaves`` the conversations in the subtree that no other continues,
    equal ones once. ``saved_bytes`` is what the texts in the subtree would take up beyond one copy of each node.
    ``ends_sha256`` is a digest of the conversations that end here.

    Turns are ordered by number (null first), ties by role and then by a digest of the text; repeated rows are repeated
    turns. A null role or text is empty. Rows without a conversation id are left out, other columns are ignored.
    ``ids`` may name conversations (in a column called like ``conversation``) that count even without turns. Without
    any conversation there are no rows. Ids are integers.
    """
    folder = work_folder(turns.sparkSession, "prefix_trie")
    said, spoken = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(said), F.lit(":"), said, spoken), 256), 1, 2 * DIGEST)
    one = F.struct(F.col(turn).alias("turn"), said.alias("role"), digest.alias("digest"), F.octet_length(spoken).cast("long").alias("size"))
    rows = turns.select(F.col(conversation).cast("long").alias("id"), one.alias("said"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(conversation).cast("long").alias("id")), allowMissingColumns=True)
    whole = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    joined = F.array_join(F.transform("said", lambda t: t["digest"]), "")
    chats = whole.select("id", F.unhex(joined).alias("turns"), F.sha2(joined, 256).alias("turns_key"), F.transform("said", lambda t: t["size"]).alias("sizes"))
    chats = stored(chats, folder, "conversations")

    alike = chats.groupBy("turns_key").agg(F.first("turns").alias("turns"), F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("id").alias("first"))
    alike = stored(alike.join(_end_digests(chats.select("turns_key", "id")), "turns_key").drop("turns_key"), folder, "distinct")
    blocks = -(-(alike.agg(F.sum(F.size("sizes") + 1)).first()[0] or 1) // block_turns)
    ranged = stored(alike.repartitionByRange(blocks, "turns").withColumn("block", F.spark_partition_id()), folder, "blocks")

    @F.pandas_udf("long")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(map(shared_turns, a, b), dtype="int64")

    # One row per block, with its outermost conversations.
    order = Window.orderBy("block")
    outer = ranged.groupBy("block").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    outer = outer.select("block", "low", "high", F.lag("high").over(order).alias("previous"), F.lead("low").over(order).alias("next"))
    borders = outer.select("block", common("previous", "low").alias("before"), common("high", "next").alias("after"))
    found = ranged.join(broadcast_if_small(stored(borders, folder, "borders")), "block").groupBy("block").applyInPandas(_nodes, NODE)
    found = stored(found, folder, "nodes")

    sums = [F.sum(c).alias(c) for c in ADDED]
    parts = found.where("key IS NOT NULL").groupBy("key", "parent_key", "depth")
    across = stored(parts.agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")), folder, "across_blocks")
    nodes = found.where("key IS NULL").unionByName(across, allowMissingColumns=True).drop("key")
    parents = broadcast_if_small(across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named")))
    below = nodes.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("named")).drop("named")
    nodes = nodes.where("parent_key IS NULL").unionByName(below)
    return nodes.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), *ADDED,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

"""The trie of conversations against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from touchline.llm.prefix_trie import RangeMinima, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(chats: dict[int, tuple]) -> set[tuple]:
    nodes = {chat[:d] for chat in chats.values() for d in range(len(chat) + 1)}
    members = {node: sorted(c for c, chat in chats.items() if chat[: len(node)] == node) for node in nodes}
    rows = set()
    for node, ids in members.items():
        below = [n for n in nodes if n[: len(node)] == node]
        rows.add((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(str(c) for c in ids if chats[c] == node).encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("block_turns", [50_000, 40])
def test_trie_equals_brute_force(spark, block_turns):
    draw = random.Random(5)
    chats = {c: tuple((draw.choice(["user", "assistant"]), draw.choice(["", "é", "ja"])) for _ in range(draw.randrange(7))) for c in range(150)}
    chats |= {c: (("user", "hello"), ("assistant", "hi")) for c in range(200, 260)}  # many equal ones
    chats[300] = tuple(("user", str(i // 2)) for i in range(300))  # a very long one, and one that leaves it late
    chats[301] = chats[300][:250] + (("user", "x"),)
    rows = [(c, t, role, text or None, "clash") for c, chat in chats.items() for t, (role, text) in enumerate(chat)]
    draw.shuffle(rows)
    rows.append((None, 0, "user", "no conversation", "clash"))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids=ids, block_turns=block_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(chats)


def test_odd_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
    # Turns without a number come first, and repeated rows are repeated turns.
    rows = [(1, 1, "user", "b", ""), (1, None, None, None, ""), (1, 1, "user", "b", "")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == brute_force({1: (("", ""), ("user", "b"), ("user", "b"))})


def test_extents_equal_a_plain_walk():
    values = np.random.default_rng(1).integers(0, 5, 50)
    table = RangeMinima(values)
    for at in range(50):
        for limit in range(6):
            left = right = at
            while left > 0 and values[left] >= limit:
                left -= 1
            while right < 49 and values[right + 1] >= limit:
                right += 1
            assert [int(x[0]) for x in table.extents(np.array([at]), np.array([limit]))] == [left, right]
            assert table.least(np.array([left]), np.array([right]))[0] == values[left : right + 1].min()

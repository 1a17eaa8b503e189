"""Operations on groups, pairs and order, against brute force on small rows."""

from __future__ import annotations

import random
import zlib

import numpy as np

from touchline.llm import near_dedup, neighbours, passages, sharding
from touchline.llm.components import components


def root(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def joined(ids, links):
    parent = {i: i for i in ids}
    for a, b in links:
        a, b = root(parent, a), root(parent, b)
        parent[max(a, b)] = min(a, b)
    return {i: root(parent, i) for i in ids}


def words(draw, n):
    return ["".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


def test_components_match_brute_force(spark, tmp_path):
    draw = random.Random(4)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(1000 + i, 1001 + i) for i in range(60)] + [(5, 5), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "links")).collect()
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = joined({x for link in real for x in link}, real)
    assert {(r["id"], r["component"]) for r in found if r["id"] != r["component"]} == {(i, c) for i, c in want.items() if i != c}
    assert components(spark.createDataFrame([], "a long, b long"), str(tmp_path / "none")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(6)
    texts = {}
    for group in range(12):
        base = words(draw, 120)
        for _ in range(10):
            copy = list(base)
            for _ in range(draw.randrange(12)):
                copy[draw.randrange(len(copy))] = words(draw, 1)[0]
            texts[len(texts)] = " ".join(copy)
    texts |= {900: None, 901: "", 902: "one", 903: "ONE ", 904: texts[3]}
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 2]) for k in range(len(w) - 1)} if len(w) > 1 else {tuple(w)} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = joined(sets, links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(None, "one", 0)], "doc_id long, text string, component int")
    found = near_dedup.near_duplicates(docs, shingle_words=2).collect()
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in found if r["id"] is not None} == {i: (len(sets[i]), want[i]) for i in sets}
    assert [r["component"] for r in found if r["id"] is None] == [None]


def test_one_row_of_each_group_stays(spark):
    texts = {name: " ".join(words(random.Random(name), 40)) for name in "abc"}
    near = texts["c"].rsplit(" ", 1)[0]
    rows = [(1, "a"), (5, "a"), (5, "b"), (7, "c"), (7, "c"), (None, "a"), (8, "near"), (9, None), (9, None), (None, "")]
    docs = spark.createDataFrame([(i, {**texts, "near": near, "": ""}.get(t), t) for i, t in rows], "doc_id long, text string, source string").coalesce(1)
    kept = [(r["doc_id"], r["source"]) for r in near_dedup.keep_one_each(docs).collect()]
    assert sorted(kept, key=repr) == sorted([(1, "a"), (5, "b"), (7, "c"), (9, None), (9, None), (None, "")], key=repr)


def test_passages_inside_texts_are_found(spark):
    draw = random.Random(7)
    shared = [words(draw, 90) for _ in range(5)]
    rows = []
    for i in range(60):
        own = words(draw, 150)
        rows.append((i, " ".join(own[:70] + (shared[i % 5] if i < 40 else []) + own[70:])))
    rows += [(60, None), (61, ""), (62, "too short"), (None, rows[0][1])]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"] for r in found} == set(range(40))
    text = dict(rows)
    for r in found:  # a reported paragraph lies in the shared part, or reaches a word or two beyond it
        paragraph = text[r["id"]].split()[r["start"] : r["end"]]
        assert len(set(paragraph) - set(shared[r["id"] % 5])) <= 0.2 * len(paragraph)
    kept = [r["passage"] for r in found if not r["removed"]]
    assert len(kept) == len(set(kept)) == len({r["passage"] for r in found})


def test_whole_copied_runs_are_reported(spark):
    draw = random.Random(11)
    shared = [["again"] * 120, words(draw, 3) * 40, words(draw, 60), words(draw, 60)]
    rows, places = [], {}
    for i in range(24):
        own = words(draw, 80)
        at = (0, 40, 80)[i % 3]  # at the start, inside, at the end
        rows.append((i, " ".join(own[:at] + shared[i % 4] + own[at:])))
        places[i] = set(range(at, at + len(shared[i % 4])))
    short = [" ".join(words(draw, n)) for n in range(8, 26)]
    rows += [(100 + i, text) for i, text in enumerate(short * 2)]
    places |= {100 + i: set(range(len(text.split()))) for i, text in enumerate(short * 2)}
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    covered = {i: set() for i in places}
    for r in found:
        covered[r["id"]] |= set(range(r["start"], r["end"]))
    assert {i: sorted(places[i] - covered[i]) for i in places if places[i] - covered[i]} == {}
    assert all(len(covered[i] - places[i]) <= 12 for i in places)
    assert not any(r["removed"] for r in found if r["id"] < 4 or 100 <= r["id"] < 118)  # the first copies stay


def test_shards_hold_the_mixture(spark):
    draw = random.Random(8)
    rows = [(i % 900, draw.choice(["x", "é", "", None]), draw.choice(["big", "big", "big", "a", None])) for i in range(1003)]
    placed = sharding.interleaved(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int"), n_shards=10).collect()
    by_shard = {}
    for r in placed:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, by_shard.values())) == [100] * 7 + [101] * 3
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in placed) == sorted((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)


def test_each_source_is_spread_evenly(spark):
    rows = [(i, "t", "big" if i % 3 else "small") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = sharding.interleaved(docs, n_shards=6).join(docs.select("doc_id", "source"), "doc_id")
    counts = {(r["shard"], r["source"]): r["count"] for r in placed.groupBy("shard", "source").count().collect()}
    assert all(abs(counts[s, "small"] - 200 / 6) <= 1 and abs(counts[s, "big"] - 400 / 6) <= 1 for s in range(6))


def test_neighbours_are_exact(spark):
    draw = np.random.default_rng(9)
    vectors = {i: draw.normal(size=8).astype(np.float32).tolist() for i in range(400)}
    vectors |= {400: vectors[0], 401: vectors[0], 402: None, 403: [0.0] * 8, 404: [float("nan")] * 8, 405: [1.0] * 7 + [None]}
    df = spark.createDataFrame([(i, v, i) for i, v in vectors.items()], "vec_id long, embedding array<float>, score long")
    for block_queries in (4096, 7):
        found = {}
        for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=5, block_queries=block_queries).collect():
            found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
        usable = {i: np.array(v, np.float64) for i, v in vectors.items() if i < 402}
        assert set(found) == {i for i in usable if i % 20 == 0}
        for query, got in found.items():
            scores = sorted((-round(float(usable[query] @ v), 9), i) for i, v in usable.items() if i != query)[:5]
            assert [(got[k][0], round(got[k][1], 9)) for k in range(1, 6)] == [(i, -s) for s, i in scores]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_passages_that_share_a_phrase_are_not_all_compared(monkeypatch):
    compared = []
    monkeypatch.setattr(passages, "similar", lambda a, b, similarity, real=passages.similar: compared.append(1) or real(a, b, similarity))
    # 500 paragraphs with one shingle in common, and one that nearly repeats another.
    sets = [frozenset({1, *range(100 * i, 100 * i + 10)}) for i in range(1, 501)]
    sets.append(sets[250] - {25109} | {7})
    assert list(passages._links_in_bucket(list(range(501)), sets, 80)) == [(250, 500)]
    assert len(compared) < 10


def test_passage_links_join_the_groups_that_comparing_all_pairs_gives():
    random = np.random.default_rng(3)
    base = [set(random.integers(0, 60, 12).tolist()) for _ in range(12)]
    sets = [frozenset(base[i % 12] ^ set(random.integers(0, 60, i % 4).tolist())) for i in range(90)]

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i in range(len(sets)) if group[i] == g) for g in group}

    pairs = [(a, b) for a in range(90) for b in range(a) if passages.similar(sets[a], sets[b], 80)]
    assert groups(passages._links_in_bucket(list(range(90)), sets, 80)) == groups(pairs)

"""Vector codes against a plain search of all entries, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from touchline.llm.vector_codes import Codebook, compress, embedding_codes, restore

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(entries: list, point: list) -> tuple[int, int]:
    distances = [sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)) for entry in entries]
    return distances.index(min(distances)), min(distances)


def fitted(vectors: list[list[int]], entries: int, parts: int = 4, rounds: int = 4) -> list[list[list[int]]]:
    width = len(vectors[0]) // parts
    books = []
    for part in range(parts):
        points = [v[part * width : (part + 1) * width] for v in vectors]
        book = points[:entries]
        for _ in range(rounds):
            near = [nearest(book, p)[0] for p in points]
            groups = [[p for p, n in zip(points, near, strict=True) if n == e] for e in range(len(book))]
            book = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else old for g, old in zip(groups, book, strict=True)]
        books.append(book)
    return books


def test_search_finds_the_first_nearest_entry():
    draw = np.random.default_rng(2)
    for high in (3, 50):  # small numbers give many ties and equal entries
        entries, points = draw.integers(-high, high, (40, 3)), draw.integers(-high, high, (500, 3))
        best, distance = Codebook(entries).nearest(points)
        assert list(zip(best.tolist(), distance.tolist(), strict=True)) == [nearest(entries.tolist(), p) for p in points.tolist()]


def test_codes_equal_brute_force(spark, tmp_path):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, 0.2, 8).astype(np.float32).tolist(), [None, 1, 2][i % 3], "clash") for i in range(700)]
    rows += [(700 + i, rows[5][1], None, "equal") for i in range(50)]
    odd = [(-5, None, 1, ""), (-4, [None] * 8, 1, ""), (-3, [math.nan] * 8, 1, ""), (-2, [math.inf] + [0.0] * 7, 2, ""), (-1, [], 2, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r["vec_id"]: r for r in embedding_codes(spark, str(tmp_path)).collect()}

    vectors = [[math.floor(1024 * x) for x in row[1]] for row in rows]
    books = fitted(vectors, 256)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    codes = [[nearest(book, v[2 * p : 2 * p + 2]) for p, book in enumerate(books)] for v in vectors]
    errors = [sum(d for _, d in code) for code in codes]
    by_label = {label: sum(e for e, row in zip(errors, rows, strict=True) if row[2] == label) for label in (None, 1, 2)}
    assert len(found) == len(rows)
    for row, code, error in zip(rows, codes, errors, strict=True):
        want = (row[0], bytes(n for n, _ in code).hex(), error, by_label[row[2]], digest)
        assert tuple(found[row[0]]) == want

    # What a code stands for is as far from the vector as its error says.
    coded, entries = compress(table)
    for r in restore(coded, entries).limit(20).collect():
        exact = sum((math.floor(1024 * x) - 1024 * y) ** 2 for x, y in zip(r["embedding"], r["restored"], strict=True))
        assert round(exact) == r["code_error"]


def test_few_or_no_vectors(spark):
    coded, books = compress(spark.createDataFrame([], SCHEMA))
    assert coded.isEmpty() and books.size == 0
    coded, books = compress(spark.createDataFrame([(2, [1.0] * 4, 1, ""), (1, [0.0] * 4, 1, ""), (3, [0.5] * 8, 1, "")], SCHEMA))
    assert {r["vec_id"]: r["code"] for r in coded.collect()} == {1: bytes(4), 2: bytes([1] * 4)}

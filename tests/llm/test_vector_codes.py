"""Codes, errors and codebooks against plain rounds over all vectors at once, and with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cartwheel.llm.vector_codes import code_vectors

SCHEMA = "id long, vector array<float>, codes string, part int"


def plain_codes(rows, positions, entries, rounds, scale):
    """(codes, error) of every vector and the codebooks, in whole-number arithmetic."""
    table = [[math.floor(scale * x) for x in vector] for _, vector in sorted(rows)]
    width = len(table[0]) // positions
    parts = [[row[k * width : (k + 1) * width] for row in table] for k in range(positions)]
    books = [[list(part) for part in own[:entries]] for own in parts]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    choose = lambda: [[min(range(len(book)), key=lambda e: (far(part, book[e]), e)) for part in own]
                      for own, book in zip(parts, books)]
    for _ in range(rounds):
        for own, book, chosen in zip(parts, books, choose()):
            for e in range(len(book)):
                if members := [part for part, c in zip(own, chosen) if c == e]:
                    book[e] = [sum(x) // len(members) for x in zip(*members)]
    codes = list(zip(*choose()))
    errors = [sum(far(parts[k][i], books[k][c]) for k, c in enumerate(code)) for i, code in enumerate(codes)]
    return codes, errors, books


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_equals_plain_rounds(spark, rounds):
    rng = random.Random(rounds)
    rows = [(k, [float(np.float32(rng.gauss(k % 5, 1))) for _ in range(6)]) for k in range(150)]
    rows = [(k, rows[0][1] if k % 3 == 1 else vector) for k, vector in rows]  # a third are copies
    coded, books = code_vectors(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA), "id", "vector",
                                positions=3, entries=8, rounds=rounds, scale=10)
    found = sorted(coded.collect())
    codes, errors, wanted = plain_codes(rows, 3, 8, rounds, 10)
    assert books.tolist() == wanted
    assert [tuple(r.codes) for r in found] == codes and [r.error for r in found] == errors
    assert coded.columns == ["id", "vector", "part", "codes", "error"]


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [float("nan")]),
            (6, [float("inf"), 0.0]), (None, [3.0e38, -1.0]), (7, [0.5])]
    coded, books = code_vectors(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA), "id", "vector",
                                positions=2, entries=64)
    found = coded.collect()
    assert sorted(r.id or 0 for r in found) == [0, 1, 1, 3, 7]
    assert all(r.error == 0 for r in found) and books.shape == (2, 5, 2)
    none, books = code_vectors(coded.limit(0), "id", "vector")
    assert none.count() == 0 and books.shape[1] == 0

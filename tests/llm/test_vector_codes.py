"""Vector codes against a search of all entries in plain whole numbers.  All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from roadpace.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def model(rows):
    """Ids, codes, errors, label errors and the digest, worked out one part at a time."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    cut = lambda v: [[math.floor(4096 * float(np.float32(x))) for x in v[i : i + len(v) // 8]] for i in range(0, len(v), len(v) // 8)]
    parts = [cut(r[1]) for r in kept]
    books = [[p[i] for p in parts[:16]] for i in range(8)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda i, part: min(range(len(books[i])), key=lambda e: (distance(part, books[i][e]), e))
    for _ in range(6):
        for i in range(8):
            chosen = [nearest(i, p[i]) for p in parts]
            for e in range(len(books[i])):
                members = [p[i] for p, c in zip(parts, chosen) if c == e]
                if members:
                    books[i][e] = [sum(x) // len(members) for x in zip(*members)]
    out, labels = [], {}
    for r, p in zip(kept, parts):
        chosen = [nearest(i, p[i]) for i in range(8)]
        error = sum(distance(p[i], books[i][c]) for i, c in enumerate(chosen))
        labels[r[2]] = labels.get(r[2], 0) + error
        out.append((r[0], "".join(f"{c:02x}" for c in chosen), error, r[2]))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, code, error, labels[label], digest) for i, code, error, label in out)


def compressed(spark, rows):
    return sorted(tuple(r) for r in vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect())


def test_codes_equal_a_plain_model(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(16)], draw.choice([None, 1, 2]), "x") for i in range(150, 0, -1)]
    rows += [(200 + i, [round(draw.random(), 1) - 0.5] * 16, 1, None) for i in range(30)]
    rows += [(300, None, 1, None), (301, [float("nan")] * 16, 1, None), (302, [None] + [0.0] * 15, None, None), (303, [float("-inf")] * 16, 2, None)]
    rows += [rows[0], rows[0], (0, [0.0] * 16, None, None)]
    assert compressed(spark, rows) == model(rows)


@pytest.mark.parametrize("count", [0, 1, 5])
def test_few_vectors(spark, count):
    rows = [(i, [float(i)] * 8, 1, None) for i in range(count)]
    assert compressed(spark, rows) == model(rows)


def test_nearest_entry_with_ties_and_large_values():
    draw = np.random.default_rng(1)
    for entries in (draw.integers(-3, 3, (64, 3)), draw.integers(-(1 << 27), 1 << 27, (16, 8))):
        values = np.concatenate([draw.integers(entries.min(), entries.max() + 1, (500, entries.shape[1])), entries])
        every = ((values[:, None] - entries[None]) ** 2).sum(axis=2)
        chosen, least = vector_codes.EntrySearch(entries).nearest(values)
        assert (chosen == every.argmin(axis=1)).all() and (least == every.min(axis=1)).all()


def test_vectors_of_another_length_are_left_out(spark):
    rows = [(1, [0.5] * 16, 1, None), (2, [0.5] * 8, 1, None), (3, [0.5] * 9, 1, None), (4, [], 1, None), (5, [1e30] * 16, 2, None)]
    assert [r[0] for r in compressed(spark, rows)] == [1, 5]

"""Vector compression against a plain walk over the same vectors."""

import math

import numpy as np
import pytest

from trendlake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def _plain(vectors, parts=4, entries=256, rounds=4, scale=1024):
    """(codes and error of each usable vector, codebooks), one step at a time in whole numbers."""
    usable = [(key, v) for key, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    longest = max((len(v) for _, v in usable), default=0)
    size = -(-longest // parts)
    scaled = [(key, [math.floor(scale * x) for x in v] + [0] * (parts * size - len(v))) for key, v in usable]
    first = sorted(scaled, key=lambda row: (row[0] is None, row[0] or 0, row[1]))[:entries]
    books = [[v[k * size:(k + 1) * size] for _, v in first] for k in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), i) for i, entry in enumerate(book))

    for turn in range(rounds + 1):
        found = [[nearest(v[k * size:(k + 1) * size], books[k]) for k in range(parts)] for _, v in scaled]
        if turn == rounds:
            break
        for k in range(parts):
            for i in range(len(books[k])):
                held = [v[k * size:(k + 1) * size] for (_, v), best in zip(scaled, found) if best[k][1] == i]
                if held:
                    books[k][i] = [sum(column) // len(held) for column in zip(*held)]
    rows = [(key, [i for _, i in best], sum(d for d, _ in best)) for (key, _), best in zip(scaled, found)]
    return sorted(rows, key=repr), books


def _compare(spark, vectors, **options):
    rows = [(key, v, 1) for key, v in vectors]
    codes, books = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    want, want_books = _plain([(key, v and [None if x is None else float(np.float32(x)) for x in v]) for key, v in vectors], **options)
    assert sorted([(r["vec_id"], r["codes"], r["error"]) for r in codes.collect()], key=repr) == want
    assert books.tolist() == want_books


def test_codes_equal_the_plain_walk(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(9, 8))
    vectors = [(i, (centres[i % 9] + random.normal(size=8) * 0.2).tolist()) for i in range(300)]
    _compare(spark, vectors, entries=16)
    _compare(spark, vectors, parts=2, entries=40, rounds=2)


def test_odd_vectors(spark):
    # Null, non-finite, short, empty, huge, equal and repeated vectors, and a row without a key.
    vectors = [(1, None), (2, [1.0, float("nan"), 0.0, 0.0]), (3, [float("inf")] * 4), (4, [None, 1.0, 1.0, 1.0]), (5, [0.5]), (6, []),
               (7, [1.0, 2.0, 3.0, 4.0]), (7, [1.0, 2.0, 3.0, 4.0]), (8, [1.0, 2.0, 3.0, 4.0]), (None, [-1.0, 0.0, 0.0, -0.001]),
               (9, [5000.0, -5000.0, 1.0, 2.0, 3.0])]
    _compare(spark, vectors)
    _compare(spark, vectors, entries=3, rounds=1)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_no_usable_vectors(spark, rows):
    codes, books = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA), keep=("label",))
    assert codes.collect() == [] and codes.columns == ["vec_id", "label", "codes", "error"] and books.size == 0


def test_points_reach_the_nearest_entry_from_any_start():
    random = np.random.default_rng(5)
    entries = random.integers(-20, 20, size=(50, 3))
    entries[7] = entries[31]
    points = random.integers(-25, 25, size=(2000, 3))
    squares = ((points[:, None] - entries) ** 2).sum(axis=2)
    for start in (np.zeros(2000, np.int64), random.integers(0, 50, 2000), squares.argmin(axis=1)):
        codes, distance = vector_codes.Balls(entries).nearest(points, start)
        assert (codes == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()

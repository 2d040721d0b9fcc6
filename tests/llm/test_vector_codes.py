"""Vector codes against plain rounds over small vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from audience_engine.llm.vector_codes import BallTree, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error int"  # the last two clash with results
RANDOM = np.random.default_rng(3)


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """``vec_id, code, error, label_error, checksum`` of whole-number vectors, one distance after the other."""
    ids, vectors, labels = zip(*sorted(rows, key=lambda r: r[0]))
    split = np.array_split(np.array(vectors), parts, axis=1)
    books = [p[:entries].copy() for p in split]

    def assign():
        apart = [((p[:, None] - b) ** 2).sum(axis=2) for p, b in zip(split, books)]
        return [a.argmin(axis=1) for a in apart], sum(a.min(axis=1) for a in apart)

    for _ in range(rounds):
        for part, book, code in zip(split, books, assign()[0]):
            for e in range(len(book)):
                if (code == e).any():
                    book[e] = part[code == e].sum(axis=0) // (code == e).sum()
    codes, errors = assign()
    checksum = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return [(i, "".join(f"{c[n]:02x}" for c in codes), errors[n],
             sum(e for e, other in zip(errors, labels) if other == labels[n]), checksum) for n, i in enumerate(ids)]


@pytest.mark.parametrize("count", [1, 9, 700])
def test_codes_equal_plain_rounds(spark, count):
    vectors = RANDOM.normal(0, 0.3, (count, 32)).round(2)
    vectors[count // 2:] = vectors[:count - count // 2]  # ties and equal vectors
    rows = [(5 * i, [float(np.float32(x)) for x in v], [None, 1, 2][i % 3], "x", 1) for i, v in enumerate(vectors)]
    odd = [(1, None, 1, "x", 1), (2, [float("nan")] * 32, 1, "x", 1), (3, [None] * 32, 1, "x", 1), (4, [], 1, "x", 1),
           (10 ** 9, [0.5] * 7, 1, "x", 1), (6, [float("inf")] * 32, None, "x", 1)]
    got = vector_codes(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)).collect()
    want = plain_codes([(i, np.floor(4096 * np.array(v)).astype(int), label) for i, v, label, *_ in rows])
    assert sorted(map(tuple, got)) == want


def test_tables_without_vectors(spark):
    assert vector_codes(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA)).collect() == []


def test_balls_hold_their_points():
    points = RANDOM.integers(-50, 50, (30, 4)).repeat(30, axis=0) + RANDOM.integers(-3, 4, (900, 4))
    tree = BallTree(points)
    assert sorted(tree.order) == list(range(900)) and (points[tree.order] == tree.points).all()
    for node in range(len(tree.count)):
        own = tree.points[tree.start[node]:tree.start[node] + tree.count[node]]
        assert (own.sum(axis=0) == tree.sum[node]).all()
        assert (np.linalg.norm(own - tree.center[node], axis=1) <= tree.radius[node] + 1e-9).all()
    # Entries far apart leave most balls to one of them, without a look at their points.
    entries = np.array([[-40, 0, 0, 0], [40, 0, 0, 0]])
    single = sum(len(found) for found, _, balls in tree.nearest(entries) if not balls)
    assert 0 < single < 450

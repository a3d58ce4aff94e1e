"""Vector codes against plain k-means on every part.  All vectors are made up for these tests."""

import math

import numpy as np
import pytest

from tickstream.llm.vector_codes import Tree, compress_vectors, nearest, owned

COLUMNS = "vec_id long, embedding array<double>, code string"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((math.inf if k is None else k, [math.floor(x * 256) for x in v], k) for k, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        away = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = away.argmin(axis=2)
        if turn < rounds:
            for part in range(parts):
                for entry in set(codes[:, part]):
                    own = x[codes[:, part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own)
    return sorted((str(k), bytes(c.astype(np.uint8)), int(e)) for (_, _, k), c, e in zip(kept, codes, away.min(axis=2).sum(axis=1), strict=True)), books


@pytest.mark.parametrize(("parts", "entries", "spread"), [(4, 64, 0.3), (2, 7, 0.02), (8, 256, 2.0)])
def test_codes_equal_those_of_plain_rounds(spark, parts, entries, spread):
    draw = np.random.default_rng(parts)
    centres = draw.normal(size=(20, 16))
    rows = [(int(i), (centres[i % 20] + spread * draw.normal(size=16)).tolist(), "x") for i in draw.permutation(1500)]
    rows += [(2000 + i, rows[0][1], "x") for i in range(700)]  # copies
    rows += [rows[3], (None, rows[1][1], None), (5000, None, "x"), (5001, [], "x"), (5002, [math.nan] * 16, "x"), (5003, [None] * 16, "x"), (5004, [-math.inf] * 16, "x")]
    rows += [(-1, [0.0] * 16, "x"), (-2, [0.0] * 16, "x")]  # equal entries to begin with
    found, books = compress_vectors(spark.createDataFrame(rows, COLUMNS), parts=parts, entries=entries)
    codes, expected = plain(rows, parts, entries, 2)
    assert np.array_equal(books, expected)
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in found.collect()) == codes


def test_balls_are_owned_as_a_whole():
    draw = np.random.default_rng(1)
    centres = draw.integers(-2000, 2000, size=(30, 3))
    points = np.unique(centres[draw.integers(30, size=4000)] + draw.integers(-20, 20, size=(4000, 3)), axis=0)
    copies = draw.integers(1, 5, size=len(points))
    tree = Tree(points, copies).arrays | {"points": points}
    seen, whole = [], 0
    for ball, members, entry in owned(tree, centres):
        assert np.array_equal(np.broadcast_to(entry, len(members)), nearest(points[members], centres))
        assert tree["count"][ball] == copies[members].sum()
        assert np.array_equal(tree["total"][ball], (points[members] * copies[members, None]).sum(axis=0))
        seen += [*members]
        whole += len(members) * isinstance(entry, int)
    assert sorted(seen) == [*range(len(points))]
    assert whole > len(points) / 2


def test_fewer_vectors_than_entries_and_none(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0], "x"), (2, [-0.001, 1.0], "y")], COLUMNS)
    found, books = compress_vectors(few, keep=["embedding"], parts=2)
    assert sorted((r.vec_id, bytes(r.code), r.error, r.embedding) for r in found.collect()) == [(1, b"\0\0", 0, [0.5, 1.0]), (2, b"\1\0", 0, [-0.001, 1.0])]
    # Both second parts are nearest to the first entry; the second one stays as it was.
    assert books.tolist() == [[[128], [-1]], [[256], [256]]]
    found, books = compress_vectors(few.limit(0))
    assert found.collect() == [] and books.size == 0

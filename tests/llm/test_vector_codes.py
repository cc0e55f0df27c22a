"""Vector codes against Lloyd's method over all entries, in plain Python numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tidemark.llm import vector_codes
from tidemark.llm.vector_codes import CoverTree

COLUMNS = "vec_id bigint, embedding array<float>, label int, code string, error string"


def by_definition(rows: list[tuple]) -> list[tuple]:
    """``vec_id``, code, error, label error and checksum, comparing each part with each entry."""
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
             if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(whole[0][1]) // 16
    parts = [[v[k * width:(k + 1) * width] for k in range(16)] for _, v, _ in whole]
    first = sorted(range(len(whole)), key=lambda r: (whole[r][0], rows[r][1]))[:64]
    books = [[parts[r][k] for r in first] for k in range(16)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(2):
        for k, book in enumerate(books):
            own = {}
            for row in parts:
                own.setdefault(nearest(row[k], book)[1], []).append(row[k])
            books[k] = [[sum(c) // len(own[at]) for c in zip(*own[at])] if at in own else entry
                        for at, entry in enumerate(book)]
    found = [[nearest(row[k], books[k]) for k in range(16)] for row in parts]
    errors = [sum(e for e, _ in row) for row in found]
    by_label = {}
    for (_, _, label), error in zip(whole, errors):
        by_label[label] = by_label.get(label, 0) + error
    checksum = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{at:02x}" for _, at in row), error, by_label[label], checksum)
                  for (i, _, label), row, error in zip(whole, found, errors))


def codes(spark, rows: list[tuple]) -> list[tuple]:
    return sorted(map(tuple, vector_codes.compress(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()))


def vectors(n: int, width: int, seed: int = 1) -> list[tuple]:
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(9, width))
    spread = centres[pick.integers(0, 9, n)] + pick.normal(size=(n, width)) / 4
    return [(k, np.float32(v).tolist(), k % 5, "clash", None) for k, v in enumerate(spread)]


def test_equals_definition(spark):
    rows = vectors(900, 32)
    odd = [(2000, None, 1, None, None), (2001, [float("nan")] * 32, 1, None, None),
           (2002, [None] + [1.0] * 31, 1, None, None), (2003, [float("-inf")] * 32, None, None, None)]
    same = [(3000 + k, [0.25] * 32, None, None, None) for k in range(400)]
    assert codes(spark, rows + odd + same + rows[:2]) == by_definition(rows + same + rows[:2])


def test_ties_and_few_vectors(spark):
    """Whole multiples of the step lie in the middle between entries; equal entries go by number."""
    rows = [(k, [((k * 7 + c) % 5) / 128 for c in range(16)], None, None, None) for k in range(200)]
    assert codes(spark, rows) == by_definition(rows)
    assert codes(spark, rows[:3]) == by_definition(rows[:3])


def test_no_vectors(spark):
    assert codes(spark, []) == []
    assert codes(spark, [(1, None, 1, None, None)]) == []


def test_other_lengths_are_refused(spark):
    with pytest.raises(Exception, match="multiple of 16"):
        codes(spark, [(1, [1.0] * 17, 1, None, None)])


@pytest.mark.parametrize("width", [1, 4, 20])
def test_trees_cover_their_points_once(width):
    points = np.random.default_rng(width).integers(-300, 300, (3000, width))
    points[:1000] = points[0]
    tree = CoverTree.build(points)
    assert (tree.points == points[tree.order]).all() and sorted(tree.order) == list(range(3000))
    for low, high, radius, begin, end in tree.nodes:
        inside = tree.points[low:high]
        assert ((inside - inside[0]) ** 2).sum(axis=1).max() == radius
        if end:
            children = tree.nodes[begin:end]
            assert children[0][0] == low and children[-1][1] == high
            assert (children[1:, 0] == children[:-1, 1]).all()
    book = points[::40]
    found = np.full(3000, -1)
    for low, high, entry in tree.assign(book):
        for a, b, k in zip(low, high, entry):
            assert (found[a:b] == -1).all()
            found[a:b] = k
    assert (found == ((tree.points[:, None, :] - book) ** 2).sum(axis=2).argmin(axis=1)).all()

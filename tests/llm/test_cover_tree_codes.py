import hashlib

import numpy as np
import pytest

from orderscope.llm.cover_tree_codes import CoverTrees, vector_codes
from tests.llm.made_up_vectors import SCHEMA, odd_vectors, usable


def by_comparison(rows, parts, entries, rounds):
    """Codes, errors, errors by label and digest, by comparing every part with every entry."""
    ids, vectors, labels = usable(rows)
    cut = np.floor(256 * vectors).astype(int).reshape(len(ids), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def assign():
        return np.stack([((cut[:, p, None] - books[p]) ** 2).sum(axis=-1).argmin(axis=1) for p in range(parts)], axis=1)

    for _ in range(rounds):
        code = assign()
        for p in range(parts):
            for e in set(code[:, p]):
                mine = cut[code[:, p] == e, p]
                books[p, e] = mine.sum(axis=0) // len(mine)
    code = assign()
    error = ((cut - books[np.arange(parts), code]) ** 2).sum(axis=(1, 2))
    total = {label: sum(int(e) for e, other in zip(error, labels) if other == label) for label in labels}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {i: (bytes(c.tolist()).hex(), e, total[label], digest) for i, c, e, label in zip(ids, code, error, labels)}


@pytest.mark.parametrize("rows, parts, entries, rounds", [
    (odd_vectors(700), 4, 16, 2), (odd_vectors(300, equal=300), 8, 5, 3), (odd_vectors(20), 4, 64, 2), (odd_vectors(50), 16, 1, 1)])
def test_same_as_comparing_everything(spark, rows, parts, entries, rounds):
    found = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5), parts, entries, rounds).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == by_comparison(rows, parts, entries, rounds)


def test_trees_cover_their_points():
    parts = np.random.default_rng(3).integers(-40, 40, (500, 2, 3))
    trees = CoverTrees(parts)
    for part, centre, radius, count, total, _ in trees.levels:
        assert np.bincount(part, count).tolist() == [500, 500]
        assert (np.stack([total[part == p].sum(axis=0) for p in (0, 1)]) == parts.sum(axis=0)).all()
    assert not trees.levels[-1][2].any()
    assert all(a[2].max() >= b[2].max() for a, b in zip(trees.levels, trees.levels[1:]))


def test_whole_subtrees_are_assigned_at_once():
    near = np.random.default_rng(4).integers(0, 9, (300, 1, 2))
    trees = CoverTrees(np.concatenate([near, near + 10_000]))
    code, counts, _ = trees.assign(np.array([[[0, 0], [10_000, 10_000]]]))
    assert counts.tolist() == [[300, 300]] and sorted(set(code.tolist())) == [0, 1]


def test_no_rows_and_too_large_components(spark):
    assert vector_codes(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(Exception, match="too large"):
        vector_codes(spark.createDataFrame([(1, [1e30] * 16, 0, "x")], SCHEMA)).collect()

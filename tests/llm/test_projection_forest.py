import pytest
from pyspark.sql import functions as F

from orderscope.llm.projection_forest import nearest_neighbours
from tests.llm.made_up_vectors import SCHEMA, odd_vectors, usable


def by_comparison(rows, count, step):
    """Nearest neighbours by comparing everything."""
    ids, vectors, _ = usable(rows)
    out = {}
    for query, vector in zip(ids, vectors):
        if query % step == 0:
            products = (vectors * vector).sum(axis=1)
            out[query] = sorted((-p, i) for p, i in zip(products, ids) if i != query)[:count]
    return out


@pytest.mark.parametrize("block_rows", [10_000, 150])
def test_finds_most_of_the_nearest_and_scores_exactly(spark, block_rows):
    rows = odd_vectors(1500)
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 10, block_rows).collect()
    true = by_comparison(rows, 10, 10)
    assert {r.query_id for r in found} == set(true) and len(found) == 10 * len(true)
    hits = sum(r.vec_id in {i for _, i in true[r.query_id]} for r in found)
    assert hits >= 0.9 * len(found)
    _, vectors, _ = usable(rows)
    for r in found:
        assert r.score == (vectors[r.query_id] * vectors[r.vec_id]).sum()
    ranked = sorted(found, key=lambda r: (r.query_id, r["rank"]))
    assert ranked == sorted(found, key=lambda r: (r.query_id, -r.score, r.vec_id))
    assert {r["rank"] for r in found} == set(range(1, 11))


def test_equal_vectors_come_by_id(spark):
    rows = odd_vectors(30, equal=200)
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(7, 40), 5, 60)
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    longer = [i for _, i in by_comparison(rows, 5, 1)[7]]
    assert [got[7, rank] for rank in range(1, 6)] == longer
    assert [got[40, rank] for rank in range(1, 6)] == [i for _, i in by_comparison(rows, 5, 1)[40]]


def test_few_or_no_rows(spark):
    few = [(0, [1.0, 0.0], 0, "x"), (1, [0.5, 0.5], 0, "x"), (2, [0.0, 0.0], 0, "x"), (None, [1.0, 1.0], 0, "x")]
    found = nearest_neighbours(spark.createDataFrame(few, SCHEMA), F.lit(True)).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []

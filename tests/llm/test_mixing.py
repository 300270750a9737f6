import math
from collections import Counter, defaultdict

import pytest

from orderscope.llm.mixing import bisect_exponent, mix_sources
from tests.llm.made_up import frame, odd_documents


def sized(counts):
    """Made-up documents of one to five words, so many per source."""
    rows, doc_id = [], 0
    for source, count in counts.items():
        for i in range(count):
            rows.append((doc_id, " ".join(["word"] * (1 + i % 5)), "en", source, 0))
            doc_id += 1
    return rows


def shares(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "share double")


def test_exponent_meets_the_entropy(spark):
    values = [0.7, 0.2, 0.1]
    exponent = bisect_exponent(shares(spark, values), entropy=1.0)
    powers = [v ** exponent for v in values]
    weights = [p / sum(powers) for p in powers]
    assert math.isclose(-sum(w * math.log(w) for w in weights), 1.0, abs_tol=1e-6)


def test_exponent_meets_the_repeats(spark):
    exponent = bisect_exponent(shares(spark, [0.8, 0.15, 0.05]), max_repeats=2.0)
    assert math.isclose((0.8 / 0.05) ** (1 - exponent), 2.0, rel_tol=1e-6)


@pytest.mark.parametrize("goal, exponent", [({"entropy": 0.1}, 1.0), ({"entropy": 9.0}, 0.0), ({"max_repeats": 100.0}, 0.0)])
def test_goals_out_of_reach_end_at_a_bound(spark, goal, exponent):
    assert math.isclose(bisect_exponent(shares(spark, [0.7, 0.2, 0.1]), **goal), exponent, abs_tol=1e-6)


def test_every_document_appears_and_weights_hold(spark):
    rows = sized({"big": 3000, "small": 400, None: 200})
    mixed = mix_sources(frame(spark, rows), max_repeats=2.0).collect()
    times = Counter(r.doc_id for r in mixed)
    assert set(times) == {row[0] for row in rows} and set(times.values()) == {1, 2}
    assert len({(r.doc_id, r.turn) for r in mixed}) == len(mixed)
    tokens, weight = defaultdict(int), {}
    for r in mixed:
        tokens[r.source] += len(r.text.split())
        weight[r.source] = r.source_weight
    assert math.isclose(sum(weight.values()), 1.0, rel_tol=1e-9)
    for source in weight:
        assert abs(tokens[source] / sum(tokens.values()) - weight[source]) < 0.01


def test_any_stretch_holds_the_weights(spark):
    mixed = mix_sources(frame(spark, sized({"big": 4000, "small": 1000})), max_repeats=2.0).collect()
    assert all(0 <= r.mix_order < 1 for r in mixed)
    first = [r for r in mixed if r.mix_order < 0.25]
    tokens = sum(len(r.text.split()) for r in first if r.source == "small")
    weight = next(r.source_weight for r in mixed if r.source == "small")
    assert abs(tokens / sum(len(r.text.split()) for r in first) - weight) < 0.05


def test_budget_is_kept(spark):
    mixed = mix_sources(frame(spark, sized({"big": 4000, "small": 1000})), entropy=0.69, token_budget=3000).collect()
    assert abs(sum(len(r.text.split()) for r in mixed) - 3000) <= 10


def test_same_seed_same_mix(spark):
    docs = frame(spark, sized({"a": 300, "b": 50}))
    one, two = (mix_sources(d, max_repeats=2.0).collect() for d in (docs, docs.repartition(7)))
    assert sorted(one) == sorted(two)


def test_odd_documents_stay_whole(spark):
    docs = frame(spark).selectExpr("*", "1 as turn", "'x' as block", "2 as tokens", "3 as _mix_order")
    mixed = mix_sources(docs, max_repeats=2.0)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "block", "tokens", "_mix_order",
                             "source_weight", "turn", "mix_order"]
    assert {r.doc_id for r in mixed.collect()} == {row[0] for row in odd_documents()}
    assert mix_sources(frame(spark, []), max_repeats=2.0).collect() == []
    only_empty = frame(spark, [(1, None, None, None, None), (2, "", None, "web", 0)])
    assert sorted(r.doc_id for r in mix_sources(only_empty, max_repeats=2.0).collect()) == [1, 2]

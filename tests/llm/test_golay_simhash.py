import random

import numpy as np
import pytest
import xxhash

from orderscope.llm import golay_simhash
from orderscope.llm.components import connected_components
from tests.llm.made_up import frame, odd_documents


def groups_by_brute_force(items, linked):
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in items:
        for j in items:
            if i < j and linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in items}


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def plain_simhash(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_every_word_is_near_exactly_one_codeword():
    assert len(set(golay_simhash.golay_errors())) == 2048


def test_fingerprints_equal_the_definition():
    for _, text, *_ in odd_documents():
        assert golay_simhash.simhash(text) == signed(plain_simhash(text))


def test_two_bits_apart_share_a_key():
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63, 4000)
    flips = np.array([signed((1 << int(a)) | (1 << int(b))) for a, b in rng.integers(0, 64, (4000, 2))])
    one = golay_simhash.segment_keys(base, False).reshape(4000, -1)
    other = golay_simhash.segment_keys(base ^ flips, True).reshape(4000, -1)
    assert all(set(a) & set(b) for a, b in zip(one, other))


@pytest.mark.parametrize("crowded_key", [1000, 3, 0])
def test_links_connect_what_brute_force_connects(spark, crowded_key):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {signed(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))) for c in centres for _ in range(40)}
    values |= {signed(centres[0] ^ (1 << a) ^ (1 << b)) for a in range(12) for b in range(a)}
    expected = groups_by_brute_force(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    links = golay_simhash.fingerprint_links(
        spark.createDataFrame([(v,) for v in values], "fingerprint long"), crowded_key)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == expected


def test_groups_of_odd_documents(spark):
    rows = odd_documents()
    marks = {doc_id: plain_simhash(text) for doc_id, text, *_ in rows}
    expected = groups_by_brute_force(marks, lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 2)
    found = golay_simhash.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(rows)


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = [(None, "same text here", None, None, 0), (4, "same text here", None, None, 0), (4, "same text here", None, None, 0)]
    assert [r.component_id for r in golay_simhash.near_duplicate_groups(frame(spark, rows)).collect()] == [4, 4, 4]
    assert golay_simhash.near_duplicate_groups(frame(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id + 1 as a", "id as b")
    found = connected_components(links).collect()
    assert {r.root for r in found} == {0} and len(found) == 61

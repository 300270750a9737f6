import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderscope.llm import suffix_dedup
from orderscope.llm.suffix_dedup import LENGTH, Suffixes, remove_repeated_passages, sort_runs
from tests.llm.made_up import frame, odd_documents


def by_hand(texts):
    """Kept bytes and removed places of each text, from a count of every string of the length."""
    data = [(text or "").encode() for text in texts]
    times = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - LENGTH + 1):
            if times[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        edges = np.nonzero(np.diff(np.concatenate([[False], gone])))[0].tolist()
        out.append((bytes(b for b, g in zip(d, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def check(docs, texts, crowded_anchor=5000):
    found = sorted((bytes(r.kept), [tuple(g) for g in r.removed]) for r in remove_repeated_passages(docs, crowded_anchor).collect())
    assert found == sorted(by_hand(texts))


def made_up_texts():
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [letters(n) for n in (380, 399, 400, 401, 900, 2500)]
    texts = []
    for _ in range(60):
        texts.append("".join(rng.choice(passages) + letters(rng.choice([0, 1, 7, 300])) for _ in range(3)))
    for _ in range(40):  # copies with one changed letter
        i = rng.randrange(2500)
        texts.append(passages[-1][:i] + "X" + passages[-1][i + 1:])
    return texts + ["ab" * 700, "a" * 401, "a" * 400, passages[-1] * 2, letters(3000), "", None]


@pytest.mark.parametrize("crowded_anchor", [5000, 10, 0])
def test_removes_what_brute_force_removes(spark, crowded_anchor):
    texts = made_up_texts()
    check(frame(spark, [(i, text, None, None, 0) for i, text in enumerate(texts)]), texts, crowded_anchor)


def test_long_texts_are_searched_in_blocks(monkeypatch):
    data = b"".join(text.encode() for text in made_up_texts() if text)[:30_000]
    whole = suffix_dedup.find_runs(data)
    monkeypatch.setattr(suffix_dedup, "BLOCK", 1000)
    starts = lambda runs: [(i, run["anchor"], run["first"] + run["place"]) for run in runs for i in range(run["first"], run["last"] + 1)]
    assert starts(suffix_dedup.find_runs(data)) == starts(whole)


def test_odd_documents(spark):
    check(frame(spark), [row[1] for row in odd_documents()])
    assert remove_repeated_passages(frame(spark, [])).collect() == []


def test_null_and_shared_ids_and_clashing_columns(spark):
    texts = ["x" * 100 + "yz" * 300, "yz" * 300, "other " * 100, None]
    docs = frame(spark, [(i, text, None, None, 0) for i, text in zip([None, None, 1, 1], texts)])
    docs = docs.selectExpr("*", "1 as kept", "2 as id", "3 as anchor", "4 as spans", "5 as first", "6 as _id", "7 as mark", "8 as doc")
    check(docs, texts)
    assert remove_repeated_passages(docs).columns == [
        "doc_id", "text", "lang", "source", "n_chars", "id", "anchor", "spans", "first", "_id", "mark", "doc", "kept", "removed"]


def test_sample_table(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    check(docs, [r.text for r in docs.collect()])


def test_bins_sorted_in_parts_give_the_same(monkeypatch):
    data = b"".join(text.encode() for text in made_up_texts() if text)[:60_000]
    rows = [dict(run, text=data[run["first"]:run["last"] + LENGTH]) for run in suffix_dedup.find_runs(data)]
    rows = sorted({row["digest"]: row for row in rows}.values(), key=lambda row: row["anchor"])
    whole = suffix_dedup.partly_repeated(rows)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SORT", 100)
    assert whole and suffix_dedup.partly_repeated(rows) == whole


def test_suffixes_sort_like_their_bytes():
    rng = random.Random(1)
    data = bytes(rng.choice(b"ab") for _ in range(3000)) * 2
    starts = np.array(rng.sample(range(len(data) - LENGTH), 700))
    bins = np.sort(np.array([rng.randrange(5) for _ in starts]))
    found = Suffixes(data).sort(starts, bins)
    for b in range(5):
        part = [data[i:i + LENGTH] for i in found[bins == b]]
        assert part == sorted(data[i:i + LENGTH] for i in starts[bins == b])


def test_short_runs_of_many_anchors_take_little_memory():
    rng = random.Random(7)
    texts = [rng.randbytes(LENGTH + 3) for _ in range(10_000)]
    rows = [{"anchor": i, "digest": b"%d %d" % (i, copy), "place": 9, "text": text} for i, text in enumerate(texts) for copy in (1, 2)]
    batches = pa.Table.from_pylist(rows).to_batches(1000)
    tracemalloc.start()
    try:
        found = sum(batch.num_rows for batch in sort_runs(iter(batches)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == len(rows) and peak < 150e6

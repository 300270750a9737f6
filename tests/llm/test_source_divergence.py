import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderscope.llm import source_divergence as module
from orderscope.llm.source_divergence import skyband, source_divergence
from tests.llm.made_up import SCHEMA, frame, odd_documents


def by_definition(rows, top):
    """All pairs and terms, from whole vocabularies held in memory."""
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(words))
        counts[lang or ""][source or ""].update(words)
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def chances(count):
            total = sum(count[t] for t in kept) + len(kept)
            return [1 + 10 ** 9 * (count[t] + 1) // total for t in kept]

        whole = chances(sum(sources.values(), Counter()))
        p = {source: chances(count) for source, count in sources.items()}
        for source in sources:
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p[source], p[other])), other.encode()) for other in sources if other != source]
            terms = [(-((a - b) ** 2 // b), t.encode()) for a, b, t in zip(p[source], whole, kept) if sources[source][t] and a > b]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


def worded(documents, vocabulary):
    """Made-up documents whose sources prefer different words."""
    rng = np.random.default_rng(2)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}é"[:3 + i % 2] for i in range(vocabulary)]
    rows = []
    for i in range(documents):
        source = int(rng.integers(5)) if i % 3 else 0
        picks = (rng.zipf(1.3, 60) * (source + 1)) % vocabulary
        rows.append((i, " ".join(words[j].upper() if i % 7 == 0 else words[j] for j in picks), "en" if i % 4 else "pt", f"s{source}", 0))
    return rows


@pytest.mark.parametrize("top", [3, 200])
def test_same_as_by_definition(spark, top):
    rows = worded(300, 500)
    found = source_divergence(frame(spark, rows).repartition(6), top).collect()
    assert sorted(map(tuple, found)) == by_definition(rows, top)


def test_small_tasks_give_the_same(spark, monkeypatch):
    rows = worded(120, 200)
    for name, value in (("CHUNK_TERMS", 7), ("HELD_TERMS", 20), ("SLICE_BYTES", 10)):
        monkeypatch.setattr(module, name, value)
    assert sorted(map(tuple, source_divergence(frame(spark, rows), 10).collect())) == by_definition(rows, 10)


def test_odd_documents(spark):
    rows = [*odd_documents(), (90, None, "xx", None, 0), (91, "1 2 3", "xx", "web", 0)]
    docs = frame(spark, rows).selectExpr("*", "1 as term", "2 as p", "'x' as item")
    assert sorted(map(tuple, source_divergence(docs).collect())) == by_definition(rows, 200)
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_skyband_keeps_what_fewer_than_k_others_beat():
    rng = np.random.default_rng(1)
    for size, most, k in ((0, 5, 3), (900, 8, 4), (900, 1000, 7), (300, 1, 10)):
        count, everywhere = rng.integers(0, most, size), rng.integers(0, most, size)
        beaten = [sum(count[j] >= count[i] and everywhere[j] <= everywhere[i] for j in range(i)) for i in range(size)]
        assert skyband(count, everywhere, k).tolist() == [i for i in range(size) if beaten[i] < k]

import math
import os
import re
from collections import Counter

import pytest

from orderscope.llm import quality_rules
from orderscope.llm.quality_rules import quality_verdicts
from tests.llm.made_up import frame, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def check(spark, docs, rows):
    found = quality_verdicts(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = counts_by_hand(rows[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_counts_of_odd_documents(spark):
    check(spark, frame(spark), {row[0]: row[1] for row in odd_documents()})
    assert quality_verdicts(frame(spark, [])).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_of_sample_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}/documents.parquet"
    if not os.path.exists(path):
        pytest.skip("no such sample")
    docs = spark.read.parquet(path)
    check(spark, docs, {r.doc_id: r.text for r in docs.collect()})


def distance(one, other):
    total = 0.0
    for key in set(one) | set(other):
        a, b = one.get(key, 0) / sum(one.values()), other.get(key, 0) / sum(other.values())
        total += sum(x * math.log2(2 * x / (a + b)) for x in (a, b) if x) / 2
    return math.sqrt(max(total, 0))


def test_distances_equal_the_definition(spark):
    texts = ["The cat of the house " * 20, "ONLY CAPITALS AND # SIGNS # " * 20, "the end of it all, and 12 more " * 20]
    rows = [(i, text, "en", None, 0) for i, text in enumerate(texts)]
    words = [Counter(w if w in quality_rules.COMMON_WORDS else "" for w in text.lower().split()) for text in texts]
    kinds = lambda c: ("upper" if c.isupper() else "digit" if c.isdigit() else "symbol" if c == "#" else
                       "mark" if c == "," else "other")
    classes = [Counter(map(kinds, "".join(text.split()))) for text in texts]
    for r in quality_verdicts(frame(spark, rows)).collect():
        assert math.isclose(r.word_distance, distance(words[r.doc_id], sum(words, Counter())), abs_tol=1e-9)
        assert math.isclose(r.class_distance, distance(classes[r.doc_id], sum(classes, Counter())), abs_tol=1e-9)

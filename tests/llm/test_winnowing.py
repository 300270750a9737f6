import random

from pyspark.sql import functions as F

from orderscope.llm.winnowing import fingerprint, fingerprint_text, likeness, rolling_hashes, winnow
from tests.llm.made_up import frame, odd_documents

import numpy as np


def by_hand(text, gram, window):
    """Minimum of each window, rightmost on ties, over the same hashes."""
    codes = np.array([ord(c) for c in text or ""], np.uint32)
    if not len(codes):
        return []
    hashes = [int(rolling_hashes(codes[i:i + gram], min(gram, len(codes)))[0]) for i in range(max(1, len(codes) - gram + 1))]
    chosen = set()
    for start in range(max(1, len(hashes) - window + 1)):
        part = hashes[start:start + window]
        chosen.add(start + max(i for i, h in enumerate(part) if h == min(part)))
    return [(hashes[i], i) for i in sorted(chosen)]


def test_choice_equals_the_definition():
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 60))) for _ in range(150)] + ["a" * 50, "", None, "é\U0001F600"]
    for text in texts:
        for gram, window in ((3, 4), (5, 7), (2, 1)):
            assert list(zip(*(part.tolist() for part in winnow(text, gram, window)))) == by_hand(text, gram, window)


def test_a_shared_passage_is_always_found():
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    for _ in range(300):
        passage = letters(20 + 45 - 1)
        one, two = letters(rng.randint(0, 90)) + passage + letters(50), letters(rng.randint(0, 90)) + passage + letters(30)
        assert set(winnow(one)[0].tolist()) & set(winnow(two)[0].tolist())


def test_columns(spark):
    docs = frame(spark).withColumn("print", fingerprint(F.col("text")))
    rows = {r.doc_id: r for r in docs.select("doc_id", "text", "print", fingerprint_text(F.col("print")).alias("as_text"),
                                             likeness(F.col("print"), F.col("print")).alias("same")).collect()}
    assert len(rows) == len(odd_documents()) and {r.same for r in rows.values()} == {1.0}
    assert rows[6].as_text == rows[10].as_text != rows[9].as_text
    assert rows[0].as_text == rows[1].as_text == "" and len(rows[4].as_text) == 8
    assert frame(spark, []).select(fingerprint(F.col("text"))).collect() == []

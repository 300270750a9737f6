"""Made-up documents for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_documents():
    """Nulls in every column, empty and blank texts, a long text, exact copies and an extra-wide alphabet."""
    rng = random.Random(5)
    words = ["river", "stone", "élan", "straße", "the", "of", "and", "a", "日本", "\U0001F600", "x1", "don't"]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [None, "", " ", "\n\n", "word", "two words", sentence(60), sentence(3000), "a" * 3000, sentence(80)]
    texts += [texts[6], texts[6], texts[9] + " tail", "line one here\nline one here\nline two", "tab\tand\x0bmore\x0c x"]
    rows = [(i, text, rng.choice(["en", "fr", None]), rng.choice(["web", "books", None]), len(text or ""))
            for i, text in enumerate(texts)]
    return rows


def frame(spark, rows=None, schema=SCHEMA):
    return spark.createDataFrame(odd_documents() if rows is None else rows, schema)

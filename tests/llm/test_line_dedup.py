from orderscope.llm.line_dedup import drop_repeated_lines, normalise
from tests.llm.made_up import frame, odd_documents


def by_hand(rows, unit="\n", least_words=1):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        if text is None:
            out[doc_id] = (None, [])
            continue
        kept, spans, at = [], [], 0
        parts = text.split(unit)
        for i, line in enumerate(parts):
            whole = line + (unit if i < len(parts) - 1 else "")
            if normalise(line) in seen and len(line.split()) >= least_words:
                spans.append((at, at + len(whole)))
            else:
                kept.append(whole)
            seen.add(normalise(line))
            at += len(whole)
        out[doc_id] = ("".join(kept), spans)
    return out


def found(df):
    return {r.doc_id: (r.text, [tuple(s) for s in r.removed_spans]) for r in df.collect()}


def test_odd_documents(spark):
    assert found(drop_repeated_lines(frame(spark))) == by_hand(odd_documents())


def test_repeats_across_and_within_documents(spark):
    texts = ["First line\nSecond line\nfirst  LINE\n", "\nSecond line", "other\n\nsecond line\nlast\U0001F600\nlast\U0001F600 \nend", "a\n\nb\n\na"]
    rows = [(i + 1, text, None, None, 0) for i, text in enumerate(texts)]
    assert found(drop_repeated_lines(frame(spark, rows))) == by_hand(rows)
    assert found(drop_repeated_lines(frame(spark, rows), "\n\n")) == by_hand(rows, "\n\n")


def test_short_lines_stay(spark):
    texts = ["one two\none two three\none two three four", "One two three four\none  two three\none two\n", "one two three\n one two "]
    rows = [(i, text, None, None, 0) for i, text in enumerate(texts)]
    for least_words in (2, 3, 4, 5):
        assert found(drop_repeated_lines(frame(spark, rows), least_words=least_words)) == by_hand(rows, least_words=least_words)


def test_null_ids_clashing_columns_and_no_rows(spark):
    rows = [(None, "same", None, None, 0), (None, "same", None, None, 0), (3, "same", None, None, 0)]
    docs = frame(spark, rows).selectExpr("*", "1 as digest", "2 as removed_spans", "3 as first", "4 as line")
    cleaned = drop_repeated_lines(docs)
    assert sorted((r.doc_id or 0, r.text) for r in cleaned.collect()) == [(0, ""), (0, ""), (3, "same")]
    assert cleaned.columns == ["doc_id", "text", "lang", "source", "n_chars", "digest", "first", "line", "removed_spans"]
    assert drop_repeated_lines(frame(spark, [])).collect() == []


def test_shared_ids_and_equal_rows(spark):
    texts = [(1, "one\ntwo"), (2, "two\nkept here"), (2, "not to be cut"), (5, "twice"), (5, "twice"), (None, "one\nlast"),
             (None, "last")]
    cleaned = drop_repeated_lines(frame(spark, [(doc_id, text, None, None, 0) for doc_id, text in texts])).collect()
    left = sorted((r.doc_id or 9, r.text) for r in cleaned if r.doc_id)
    assert left == [(1, "one\ntwo"), (2, "kept here"), (2, "not to be cut"), (5, ""), (5, "twice")]
    assert sorted(r.text for r in cleaned if r.doc_id is None) == ["", "last"]

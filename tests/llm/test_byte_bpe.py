import hashlib
import random

import pytest
import tiktoken

from orderscope.llm import byte_bpe
from tests.llm.made_up import frame, odd_documents


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_rank_file())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoder_equals_the_library_on_random_texts(ranks, library):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abc é\n1!' \t ü") for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    texts += ["ab" * 700, " " * 300 + "x", "日本語" * 200, "<|endoftext|>", None]
    assert byte_bpe.TextEncoder(ranks).encode(texts) == [library.encode_ordinary(text or "") for text in texts]


def test_equal_ranks_merge_from_the_left(ranks):
    letters = {bytes([b]): b for b in range(256)} | {b"aa": 256}
    assert byte_bpe.PieceEncoder(letters).encode([b"aaaaa", b""]) == [(256, 256, 97), ()]


def test_pieces_merge_alike_alone_and_together(ranks, monkeypatch):
    rng = random.Random(5)
    pieces = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 90))).encode() for _ in range(500)]
    together = byte_bpe.PieceEncoder(ranks).encode(pieces)
    monkeypatch.setattr(byte_bpe, "FEW_PIECES", 10**9)
    assert byte_bpe.PieceEncoder(ranks).encode(pieces) == together


def test_a_million_letters_without_a_space(ranks, library):
    rng = random.Random(8)
    text = "".join(rng.choice("etaoinshrdlu") for _ in range(1_000_000))
    assert byte_bpe.TextEncoder(ranks).encode([text]) == [library.encode_ordinary(text)]


def test_forgetting_words_changes_nothing(ranks, monkeypatch):
    texts = [text for _, text, *_ in odd_documents()]
    expected = byte_bpe.TextEncoder(ranks).encode(texts)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 1)
    encoder = byte_bpe.TextEncoder(ranks)
    assert [encoder.encode([text])[0] for text in texts] == expected


def test_round_trip_of_odd_documents(spark, ranks, library):
    rows = odd_documents()
    found = {r.doc_id: r for r in byte_bpe.token_round_trip(frame(spark, rows), ranks).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark, ranks):
    assert byte_bpe.token_round_trip(frame(spark, []), ranks).collect() == []

"""Byte-level BPE encoding and decoding of text columns.

A text is split by a pattern and each match is encoded on its own: start from
single bytes and keep merging the adjacent pair whose joined bytes have the
lowest rank (leftmost on ties).  Which pair is next comes from a segment tree
over the byte positions: every leaf holds the rank of the pair that starts
there, every inner node the minimum below it, so a merge descends from the
root to the leftmost minimum and then updates the leaves of its live
neighbours in logarithmic time.  Trees of equally sized pieces lie side by
side in NumPy arrays, so one step merges in thousands of pieces at once.

A null text encodes to no ids, like an empty one.  Rows never leave their
partition and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value

ship_by_value(__name__)

# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2**31 - 1)
# Distinct words, and pieces of words, that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 150_000
# Tree nodes held at once while encoding a block of pieces.
NODES_PER_BLOCK = 250_000
# Blocks of fewer pieces are merged piece by piece, as NumPy calls cost more than the few steps of a merge.
FEW_PIECES = 30


def default_rank_file() -> str:
    """The multilingual rank file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceEncoder:
    """Encodes byte pieces by rank-ordered merges, many pieces at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.int64(2**63 - 1))
        self.pair_ranks = np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], NO_PAIR)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair of token ids, ``NO_PAIR`` where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def encode(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each piece; a piece that is a token itself is that token."""
        out: list = [None] * len(pieces)
        by_size: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[i] = (rank,)
            elif not piece:
                out[i] = ()
            else:
                by_size.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for size, members in by_size.items():
            step = max(1, NODES_PER_BLOCK // (2 * size))
            for start in range(0, len(members), step):
                block = members[start:start + step]
                merged = (self._merge([pieces[i] for i in block], size) if len(block) >= FEW_PIECES
                          else [self._merge_one(pieces[i], size) for i in block])
                for i, ids in zip(block, merged):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], size: int) -> list[tuple[int, ...]]:
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        text = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(count, size)
        place = np.arange(size)
        # ids[:, size] is a dead cell that neighbours beyond either end point to.
        ids = np.full((count, size + 1), -1, np.int32)
        ids[:, :size] = np.where(place < lengths[:, None], self.byte_ids[text], -1)
        after = np.minimum(np.tile(np.arange(1, size + 2, dtype=np.int32), (count, 1)), size)
        after[:, :size] = np.where(place + 1 < lengths[:, None], after[:, :size], size)
        before = np.tile(np.arange(-1, size, dtype=np.int32), (count, 1))
        before[:, 0] = size
        tree = np.full((count, 2 * size), NO_PAIR, np.int32)
        has_pair = place + 1 < lengths[:, None]
        rows, cols = np.nonzero(has_pair)
        tree[rows, size + cols] = self.pair_rank(ids[rows, cols], ids[rows, cols + 1])
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        live = np.nonzero(tree[:, 1] != NO_PAIR)[0]
        while len(live):
            best = tree[live, 1]
            node = np.ones(len(live), np.int64)
            for _ in range(size.bit_length() - 1):
                node *= 2
                node += tree[live, node] != best
            at = node - size
            gone = after[live, at]
            following = after[live, gone]
            ids[live, at] = best
            ids[live, gone] = -1
            after[live, at] = following
            before[live, following] = at
            previous = before[live, at]
            self._set(tree, size, live, gone, np.full(len(live), NO_PAIR, np.int32))
            self._set(tree, size, live, at, self._rank_at(ids, live, at, following, size))
            has_previous = previous < size
            rows, previous = live[has_previous], previous[has_previous]
            self._set(tree, size, rows, previous, self._rank_at(ids, rows, previous, at[has_previous], size))
            live = live[tree[live, 1] != NO_PAIR]

        rows, cols = np.nonzero(ids[:, :size] >= 0)
        flat = ids[rows, cols].tolist()
        ends = np.cumsum(np.bincount(rows, minlength=count)).tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]

    def _merge_one(self, piece: bytes, size: int) -> tuple[int, ...]:
        """As :meth:`_merge`, for one piece; its length only adds to the work in proportion, and logarithmically to each merge."""
        count, ranks, none = len(piece), self.ranks, int(NO_PAIR)
        after, before = array("i", range(1, count + 2)), array("i", range(-1, count))
        tree = array("i", [none]) * (2 * size)
        for i in range(count - 1):
            tree[size + i] = ranks.get(piece[i:i + 2], none)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(leaf: int, rank: int) -> None:
            node = leaf + size
            tree[node] = rank
            while node > 1:
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                least = left if left < right else right
                if tree[node] == least:
                    break
                tree[node] = least

        while (best := tree[1]) != none:
            node = 1
            while node < size:
                node = 2 * node + (tree[2 * node] != best)
            at = node - size
            gone = after[at]
            following = after[at] = after[gone]
            put(gone, none)
            if following < count:
                before[following] = at
                put(at, ranks.get(piece[at:after[following]], none))
            else:
                put(at, none)
            if at:
                put(before[at], ranks.get(piece[before[at]:following], none))

        ids, at = [], 0
        while at < count:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return tuple(ids)

    def _rank_at(self, ids, rows, left, right, size) -> np.ndarray:
        ranks = self.pair_rank(ids[rows, left], np.maximum(ids[rows, right], 0))
        return np.where(right < size, ranks, NO_PAIR)

    @staticmethod
    def _set(tree, size, rows, leaf, value) -> None:
        """Point update: change one leaf per row and the minima above it."""
        node = leaf + size
        tree[rows, node] = value
        for _ in range(size.bit_length() - 1):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


class TextEncoder:
    """Splits texts and encodes their pieces, remembering what it has seen.

    No match of the split pattern runs across a space that is followed by a
    non-space, so the words between single spaces can be looked up whole;
    only words not seen before go through the pattern.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pieces_of = regex.compile(pattern).findall
        self.starts_with_space = regex.compile(r"\s").match
        self.encoder = PieceEncoder(ranks)
        # Token ids are kept as packed 32-bit numbers, which take a fraction of the memory of lists.
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        # Words with a space before another space or before the end of the text.
        self.runs: set[str] = {""}

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text."""
        return [np.frombuffer(ids, np.int32).tolist() for ids in self.encode_packed(texts)]

    def encode_packed(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as packed 32-bit numbers."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.runs = {}, {""}
        split = [text.split(" ") if text else [""] for text in texts]
        heads = [words.pop(0) for words in split]
        new = list(set().union(*split).difference(self.words))
        self.runs.update(filter(self.starts_with_space, new))
        self.words.update(zip(new, self._encode_each([" " + word for word in new])))
        # A run of spaces is one piece, so a text that has one is split as a whole.
        whole = [not self.runs.isdisjoint(words) for words in split]
        heads = self._encode_each([text if all_of_it else head for text, head, all_of_it in zip(texts, heads, whole)])
        return [head if all_of_it else head + b"".join(map(self.words.__getitem__, words))
                for head, words, all_of_it in zip(heads, split, whole)]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        if len(self.pieces) > REMEMBERED_WORDS:
            self.pieces = {}
        found = list(map(self.pieces_of, texts))
        new = list(set().union(*found).difference(self.pieces))
        ids = self.encoder.encode([piece.encode() for piece in new])
        self.pieces.update(zip(new, (array("i", piece_ids).tobytes() for piece_ids in ids)))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in found]


def encode(text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """Column of token ids (``array<int>``) of a text column."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)
    encoders: list[TextEncoder] = []

    def ids_of_batch(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(TextEncoder(shared.value, pattern))
        parts = []
        # A few hundred texts at a time keep the split pieces small.
        for start in range(0, len(texts), 500):
            ids = encoders[0].encode_packed(texts.slice(start, 500).to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
            flat = np.frombuffer(b"".join(ids), np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Spark may otherwise encode again for every use of the column.
    return F.arrow_udf(ids_of_batch, "array<int>").asNondeterministic()(text)


def decode(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """Column of the bytes (``binary``) that an ``array<int>`` of token ids stands for."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)
    tables: list[np.ndarray] = []

    def bytes_of_batch(ids: pa.Array) -> pa.Array:
        if not tables:
            table = np.full(max(shared.value.values()) + 1, b"", object)
            for token, rank in shared.value.items():
                table[rank] = token
            tables.append(table)
        return pa.array([b"".join(tables[0][row.values.to_numpy()].tolist()) if row.is_valid else b"" for row in ids],
                        pa.binary())

    return F.arrow_udf(bytes_of_batch, "binary")(token_ids)


def token_round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of its decoded bytes."""
    ids = docs.select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report counts and digests."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_round_trip(docs, read_ranks(rank_file or default_rank_file()))

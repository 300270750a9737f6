"""Remove passages that occur more than once anywhere in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
somewhere else, in the same document or another.  Comparing all starts with
each other is out of reach, so equal strings are first brought together:

1. Every string of ``LENGTH`` bytes is filed under an anchor, the smallest hash
   among its inner ``GRAM``-byte strings (the rightmost on ties).  Neighbouring
   starts mostly share one and form a run.  Equal strings have equal anchors at
   equal places, so a run whose anchor is unique holds no repeats.
2. Runs found again as a whole are repeats throughout.
3. What remains are runs that agree in part.  The texts of the runs of one
   anchor meet in one task, where their suffixes are merge-sorted.  Two
   suffixes are compared in logarithmic time: prefix sums of a polynomial give
   the hash of any stretch, and a binary search finds how far both agree.
   Equal strings end up side by side and are verified byte by byte.

An anchor with very many different runs (the edge of a passage that countless
documents quote) would overload a task.  For those, digests of the single
strings are counted by Spark instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value
from orderscope.operators.materialize import materialize, write_shared

ship_by_value(__name__)

LENGTH = 400
GRAM = 64
HASH_BASE = 0x9E3779B97F4A7C15
# Different runs of one anchor that one task may sort.
CROWDED_ANCHOR = 5000
# Suffixes sorted at once, and bytes of text that a task holds for it; sums over a text take many times its size.
SUFFIXES_PER_SORT, BYTES_HELD = 300_000, 1 << 20
# Bytes searched for anchors at once, so that places fit beside hashes.
BLOCK = 1 << 19
# Texts, and pairs of equal strings, that a task holds as Python or NumPy objects at once.
TEXTS_AT_ONCE, PAIRS_AT_ONCE = 200, 2000

RUNS = "array<struct<first: int, last: int, anchor: bigint, place: int, digest: binary>>"
SPANS = "array<struct<first: int, last: int>>"


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``count``."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def prefix_sums(data: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Sums of ``(byte + 1) * base ** i`` before each place."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])


def find_runs(data: bytes) -> list[dict]:
    """Runs of starts with one anchor: first and last start, anchor hash and place, digest of the whole run."""
    runs = []
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        block = np.frombuffer(data, np.uint8)[at:at + BLOCK + LENGTH - 1]
        sums = prefix_sums(block, powers(HASH_BASE, len(block)))
        value = (sums[GRAM:] - sums[:-GRAM]) * powers(pow(HASH_BASE, -1, 1 << 64), len(block))[:len(block) - GRAM + 1]
        value = (value ^ value >> np.uint64(32)) * np.uint64(HASH_BASE)
        value ^= value >> np.uint64(29)
        least = value >> np.uint64(24) << np.uint64(24) | np.arange(len(value) - 1, -1, -1, dtype=np.uint64)
        span, width = 1, LENGTH - GRAM + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        first = np.nonzero(np.concatenate([[True], least[1:] != least[:-1]]))[0]
        last = np.append(first[1:], len(least)) - 1
        place = len(value) - 1 - (least[first] & np.uint64(0xFFFFFF)).astype(np.int64)
        for a, b, p, hashed in zip((first + at).tolist(), (last + at).tolist(), (place + at).tolist(),
                                   value[place].view(np.int64).tolist()):
            runs.append({"first": a, "last": b, "anchor": hashed, "place": p - a,
                         "digest": xxhash.xxh3_128_digest(data[a:b + LENGTH])})
    return runs


class Suffixes:
    """Merge sort of suffixes, of which the first ``LENGTH`` bytes count."""

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, np.uint8)
        self.sums = prefix_sums(self.data, powers(HASH_BASE, len(text)))
        self.down = powers(pow(HASH_BASE, -1, 1 << 64), len(text) + 1)

    def agree(self, one: np.ndarray, other: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the next ``size`` bytes have equal hashes."""
        return ((self.sums[one + size] - self.sums[one]) * self.down[one]
                == (self.sums[other + size] - self.sums[other]) * self.down[other])

    def before(self, one: np.ndarray, other: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether one suffix sorts before the other; equal ones as ``or_equal`` says."""
        result = or_equal.copy()
        unlike = np.nonzero(~self.agree(one, other, LENGTH))[0]
        one, other = one[unlike], other[unlike]
        common, step = np.zeros(len(one), np.int64), 1 << (LENGTH.bit_length() - 1)
        while step:
            further = common + step
            fits = further < LENGTH
            common = np.where(fits & self.agree(one, other, np.where(fits, further, 0)), further, common)
            step >>= 1
        result[unlike] = self.data[one + common] < self.data[other + common]
        return result

    def sort(self, starts: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Sort ``starts`` within each bin; ``bins`` must be ascending."""
        begins = np.searchsorted(bins, bins, "left")
        ends = np.searchsorted(bins, bins, "right")
        index, width = np.arange(len(starts)), 1
        while len(starts) and width < (ends - begins).max():
            run = (index - begins) // width
            low = np.minimum(begins + (run ^ 1) * width, ends)
            high = np.minimum(low + width, ends)
            sibling, left_run = low.copy(), run % 2 == 0
            while len(open_ := np.nonzero(low < high)[0]):
                middle = (low[open_] + high[open_]) // 2
                # Elements of the left run come first among equals.
                goes_before = self.before(starts[middle], starts[open_], ~left_run[open_])
                low[open_] = np.where(goes_before, middle + 1, low[open_])
                high[open_] = np.where(goes_before, high[open_], middle)
            merged = np.empty_like(starts)
            merged[begins + (run & ~1) * width + (index - begins - run * width) + (low - sibling)] = starts
            starts, width = merged, 2 * width
        return starts

    def repeated(self, starts: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """The ``starts`` whose next ``LENGTH`` bytes are also found at another start of the bin."""
        starts = self.sort(starts, bins)
        same = np.nonzero((bins[1:] == bins[:-1]) & self.agree(starts[1:], starts[:-1], LENGTH))[0]
        for part in range(0, len(same), PAIRS_AT_ONCE):
            pair = same[part:part + PAIRS_AT_ONCE, None]
            span = np.arange(LENGTH)
            if not np.array_equal(self.data[starts[pair] + span], self.data[starts[pair + 1] + span]):
                raise ArithmeticError("two different passages have one hash; choose another HASH_BASE")
        return np.unique(np.concatenate([starts[same], starts[same + 1]]))


def to_spans(starts: np.ndarray) -> list[dict]:
    """Ascending starts as first and last of each unbroken row."""
    cut = np.nonzero(np.diff(starts) != 1)[0]
    return [{"first": int(a), "last": int(b)} for a, b in zip(starts[np.append(0, cut + 1)], starts[np.append(cut, -1)])]


def partly_repeated(rows: list[dict]) -> list[dict]:
    """Repeated starts, counted from the start of the run, of runs with their texts."""
    sizes = np.array([len(row["text"]) for row in rows])
    offsets = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[owner]
    # Equal strings have the anchor at the same place, so each anchor and place is a bin of its own.
    anchors = np.unique([row["anchor"] for row in rows], return_inverse=True)[1]
    bins = anchors[owner] * LENGTH + np.array([row["place"] for row in rows])[owner] - (starts - offsets[owner])
    order = np.argsort(bins, kind="stable")
    starts, bins = starts[order], bins[order]
    suffixes, found, at = Suffixes(b"".join(row["text"] for row in rows)), [], 0
    while at < len(starts):
        # Whole bins, as many as may be sorted at once.
        stop = np.searchsorted(bins, bins[min(at + SUFFIXES_PER_SORT, len(bins)) - 1], "right")
        found.append(suffixes.repeated(starts[at:stop], bins[at:stop]))
        at = stop
    found = np.sort(np.concatenate(found))
    owners = np.searchsorted(offsets, found, "right") - 1
    cuts = np.nonzero(np.diff(owners))[0] + 1
    return [{"digest": rows[owners[part[0]]]["digest"], "spans": to_spans(found[part] - offsets[owners[part[0]]])}
            for part in np.split(np.arange(len(found)), cuts) if len(part)]


def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of runs that arrive in the order of their anchors."""
    schema = pa.schema([("digest", pa.binary()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])
    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size > BYTES_HELD and row["anchor"] != held[-1]["anchor"]:
                yield pa.RecordBatch.from_pylist(partly_repeated(held), schema)
                held, size = [], 0
            held.append(row)
            size += len(row["text"])
    if held:
        yield pa.RecordBatch.from_pylist(partly_repeated(held), schema)


def few_at_once(function):
    """``function`` of Arrow arrays, applied to few rows at a time: a batch of long texts would fill the memory many times over."""
    def of_batch(*columns):
        starts = range(0, max(1, len(columns[0])), TEXTS_AT_ONCE)
        return pa.concat_arrays([function(*(column.slice(start, TEXTS_AT_ONCE) for column in columns)) for start in starts])

    return of_batch


def run_column(text: Column) -> Column:
    """Column of :func:`find_runs` of a text column."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("anchor", pa.int64()), ("place", pa.int32()),
                               ("digest", pa.binary())]))
    of_batch = few_at_once(lambda texts: pa.array([find_runs((text.as_py() or "").encode()) for text in texts], kind))
    return F.arrow_udf(of_batch, RUNS)(text)


def single_digests(text: Column) -> Column:
    """Column of the digest of every ``LENGTH``-byte string of a binary column."""
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([[xxhash.xxh3_128_digest(text[i:i + LENGTH]) for i in range(len(text) - LENGTH + 1)]
                         for text in texts.to_pylist()], pa.list_(pa.binary()))

    return F.arrow_udf(few_at_once(of_batch), "array<binary>")(text)


def cut_runs(text: Column, spans: Column, as_text: bool = False) -> Column:
    """Column of the bytes left of a text, and of the removed places, given spans of repeated starts.

    With ``as_text`` what is left is a string; bytes that form no character are dropped.
    """
    kept_kind, kept_name = (pa.string(), "string") if as_text else (pa.binary(), "binary")
    removed_kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def of_batch(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, spans in zip(texts.to_pylist(), starts.to_pylist()):
            data, gone = (text or "").encode(), []
            for first, last in sorted((span["first"], span["last"]) for span in spans or ()):
                if gone and first <= gone[-1]["stop"]:
                    gone[-1]["stop"] = max(gone[-1]["stop"], last + LENGTH)
                else:
                    gone.append({"start": first, "stop": last + LENGTH})
            begins, ends = [0, *(g["stop"] for g in gone)], [*(g["start"] for g in gone), len(data)]
            left = b"".join([data[a:b] for a, b in zip(begins, ends)])
            kept.append(left.decode(errors="ignore") if as_text else left)
            removed.append(gone)
        return pa.StructArray.from_arrays([pa.array(kept, kept_kind), pa.array(removed, removed_kind)], ["kept", "removed"])

    kind = f"struct<kept: {kept_name}, removed: array<struct<start: int, stop: int>>>"
    return F.arrow_udf(few_at_once(of_batch), kind)(text, spans)


def repeated_starts(runs: DataFrame, texts: DataFrame, crowded_anchor: int) -> DataFrame:
    """``digest`` and ``spans`` of runs that hold repeated starts; spans count from the start of the run."""
    kinds = materialize(runs.groupBy("anchor", "digest").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "mark", "first", "last", "place")).alias("example")))
    whole = kinds.where("times > 1").select("digest", F.array(F.struct(
        F.lit(0).alias("first"), (F.col("example.last") - F.col("example.first")).alias("last"))).alias("spans"))

    variants = materialize(kinds.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("times").alias("fewest"))
                           .where("variants > 1 and fewest = 1").select("anchor", "variants"))
    wanted = (kinds.join(variants, "anchor").select("anchor", "digest", "variants", "example.*")
              .groupBy("id", "mark").agg(F.collect_list(
                  F.struct("anchor", "digest", "variants", "first", "last", "place")).alias("wanted")))
    pieces = write_shared(
        texts.join(wanted, ["id", "mark"]).select(F.encode("text", "utf-8").alias("data"), F.explode("wanted").alias("run"))
        .select("run.anchor", "run.digest", "run.variants", "run.place", F.substring(
            "data", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + LENGTH).alias("text")))
    by_sorting = (pieces.where(F.col("variants") <= crowded_anchor).select("anchor", "digest", "place", "text")
                  .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort_runs, f"digest binary, spans {SPANS}"))

    singles = (pieces.where(F.col("variants") > crowded_anchor)
               .select("digest", F.posexplode(single_digests(F.col("text"))).alias("start", "single")))
    again = materialize(singles.groupBy("single").count().where("count > 1").select("single"))
    by_counting = (singles.join(again, "single").groupBy("digest")
                   .agg(F.collect_set(F.struct(F.col("start").alias("first"), F.col("start").alias("last"))).alias("spans")))
    return materialize(whole.union(by_sorting).union(by_counting))


def remove_repeated_passages(docs: DataFrame, crowded_anchor: int = CROWDED_ANCHOR, as_text: bool = False) -> DataFrame:
    """Add ``kept``, the UTF-8 bytes of a text outside repeated passages, and ``removed``, their places.

    All copies of a passage go, judged on the texts as given.  ``removed``
    lists byte offsets in order, joined where they touch.  Every row is kept,
    and repeated rows count as repeats of each other; ids may be null or
    shared.  Columns named ``kept`` and ``removed`` are replaced.  With
    ``as_text``, ``kept`` is a string; bytes that form no character are dropped.
    """
    docs = docs.drop("kept", "removed")
    key = {"id": F.coalesce("doc_id", F.lit(-2**63)), "mark": F.xxhash64("text")}
    texts = docs.select(*(column.alias(name) for name, column in key.items()), "text")
    all_runs = write_shared(texts.select("id", "mark", F.explode(run_column(F.col("text"))).alias("run"))
                            .select("id", "mark", "run.*"))
    shared_anchors = materialize(all_runs.groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = write_shared(all_runs.join(shared_anchors, "anchor"))
    spans = (runs.join(repeated_starts(runs, texts, crowded_anchor), "digest")
             .select("id", "mark", F.transform("spans", lambda span: F.struct(
                 (span["first"] + F.col("first")).alias("first"), (span["last"] + F.col("first")).alias("last"))).alias("spans"))
             .groupBy("id", "mark").agg(F.flatten(F.collect_set("spans")).alias("spans")))
    # The documents travel as one column, so that theirs may have any names.
    whole = docs.select(*(column.alias(name) for name, column in key.items()), F.struct(*docs.columns).alias("doc"))
    cut = cut_runs(F.col("doc.text"), F.col("spans"), as_text)
    return (whole.join(spans, ["id", "mark"], "left").select("doc", cut.alias("cut"))
            .select("doc.*", "cut.kept", "cut.removed"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, gone: total + gone["stop"] - gone["start"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

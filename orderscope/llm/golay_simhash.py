"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint sums up the word shingles of a text in 64 bits; texts that share
most shingles differ in few bits.  To find all fingerprints within two bits of
each other without comparing all pairs, a fingerprint is cut into three
segments.  Two errors leave at least one segment untouched and, in the segment
after one such, at most one error (in cyclic order).  The binary Golay code of
length 23 is perfect: every word is within three bits of exactly one codeword.
So a segment and its one-bit neighbours decode to at most six codewords, and
two segments one bit apart have a codeword in common.  A key joins the exact
bits of one segment with the codeword index of the next; fingerprints meet
under equal keys and are then compared bit by bit.
"""

from __future__ import annotations

import itertools
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value
from orderscope.llm.components import connected_components
from orderscope.operators.materialize import materialize

ship_by_value(__name__)

MAX_BITS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
# Bit offset and width of the three segments of a fingerprint.
SEGMENTS = ((42, 22), (21, 21), (0, 21))
# Generator polynomial of the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011
# Fingerprints under one key beyond which they are linked through shared neighbours instead of pair by pair.
CROWDED_KEY = 200


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: each bit is set if it is set in over half of the shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint (``bigint``) of a text column; null and wordless texts give 0."""
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle_words) for text in texts], pa.int64())

    return F.arrow_udf(of_batch, "bigint")(text)


def golay_syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return rest


def golay_errors() -> np.ndarray:
    """For each syndrome the only error pattern of at most three bits that has it."""
    patterns = np.array([sum(1 << bit for bit in bits) for n in range(4) for bits in itertools.combinations(range(23), n)])
    table = np.empty(2048, np.int64)
    table[golay_syndromes(patterns)] = patterns
    return table


def segment_keys(fingerprints: np.ndarray, nearby: bool) -> np.ndarray:
    """Three rows of keys per fingerprint: exact segment and codeword index of the next one.

    With ``nearby``, the second segment is also decoded after flipping each of
    its bits, which gives 24 columns with repeats; otherwise there is one.
    """
    errors = golay_errors()
    segments = [(fingerprints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
    flips = np.array([0, *(1 << bit for bit in range(23))] if nearby else [0], np.int64)
    rows = []
    for i in range(3):
        words = segments[(i + 1) % 3][:, None] ^ flips
        codeword = (words ^ errors[golay_syndromes(words)]) >> 11
        rows.append(i << 40 | segments[i][:, None] << 12 | codeword)
    return np.stack(rows, axis=1)


def golay_keys(fingerprints: Column, nearby: bool) -> Column:
    """Distinct keys (``array<bigint>``) of a fingerprint column, see :func:`segment_keys`."""
    def of_batch(values: pa.Array) -> pa.Array:
        keys = np.sort(segment_keys(values.to_numpy(zero_copy_only=False), nearby).reshape(len(values), -1), axis=1)
        first = np.ones(keys.shape, bool)
        first[:, 1:] = keys[:, 1:] != keys[:, :-1]
        ends = np.concatenate([[0], np.cumsum(first.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[first]))

    return F.arrow_udf(of_batch, "array<bigint>")(fingerprints)


def fingerprint_links(fingerprints: DataFrame, crowded_key: int = CROWDED_KEY) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within two bits of each other."""
    probe = fingerprints.select("fingerprint", F.explode(golay_keys(F.col("fingerprint"), False)).alias("key"))
    near = materialize(fingerprints.select(
        F.col("fingerprint").alias("other"), F.explode(golay_keys(F.col("fingerprint"), True)).alias("key")))
    crowded = materialize(near.groupBy("key").count().where(F.col("count") > crowded_key).select("key"))
    pairs = (probe.join(crowded, "key", "left_anti").join(near, "key")
             .where((F.col("fingerprint") < F.col("other"))
                    & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= MAX_BITS))
             .select(F.col("fingerprint").alias("a"), F.col("other").alias("b")))
    # Two fingerprints are within two bits if and only if some value is within one bit of both.
    around = F.array(F.lit(0).cast("bigint"), *(F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(64)))
    spots = (near.join(crowded, "key", "left_semi").select("other").distinct()
             .select("other", F.explode(F.transform(around, lambda flip: F.col("other").bitwiseXOR(flip))).alias("spot")))
    first = materialize(spots.groupBy("spot").agg(F.min("other").alias("a"), F.count("*").alias("n")).where("n > 1"))
    return pairs.union(spots.join(first, "spot").select("a", F.col("other").alias("b")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` of the group.  Every row is kept; other columns are ignored.
    Copies share a fingerprint, so they are merged before any comparison.  A
    null ``doc_id`` never names a group unless all ids in the group are null.
    """
    marked = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(fingerprint_links(distinct.select("fingerprint")))
    rooted = (distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    names = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = materialize(rooted.join(names, "root").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

"""Document fingerprints by winnowing.

Every run of ``gram`` characters has a rolling hash.  From each window of
``window`` neighbouring hashes the smallest is chosen, the rightmost one on
ties, and kept with its position.  Two texts that share ``gram + window - 1``
characters in a row therefore always share a fingerprint entry, wherever the
passage stands, and about two in ``window + 1`` hashes are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value

ship_by_value(__name__)

GRAM = 20
WINDOW = 45
HASH_BASE = 0x9E3779B97F4A7C15
FINGERPRINT = "struct<hashes: array<bigint>, positions: array<int>>"


def rolling_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hash of every ``gram`` neighbouring code points, from prefix sums of a polynomial modulo 2**64."""
    with np.errstate(over="ignore"):
        inverse = np.uint64(pow(HASH_BASE, -1, 1 << 64))
        down = np.cumprod(np.full(len(codes), inverse, np.uint64))
        up = np.cumprod(np.full(len(codes), HASH_BASE, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * down)])
        value = (sums[gram:] - sums[:-gram]) * up[:len(codes) - gram + 1]
        # The high bits of a product depend on all bits of its factors.
        value ^= value >> np.uint64(32)
        return (value * np.uint64(HASH_BASE)) >> np.uint64(32)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes and their positions, in text order.

    A text shorter than ``gram`` is one entry of its whole length; an empty
    or null one has none.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes = rolling_hashes(codes, min(gram, len(codes)))
    # One number orders by hash first and prefers the later position on ties.
    least = hashes << np.uint64(32) | np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
    span, width = 1, min(window, len(hashes))
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    chosen = least[np.concatenate([[True], least[1:] != least[:-1]])]
    positions = len(hashes) - 1 - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return (chosen >> np.uint64(32)).astype(np.int64), positions.astype(np.int32)


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Column of the chosen ``hashes`` and ``positions`` of a text column."""
    def of_batch(texts: pa.Array) -> pa.Array:
        found = [winnow(text.as_py(), gram, window) for text in texts]
        ends = pa.array(np.cumsum([0, *(len(hashes) for hashes, _ in found)]).astype(np.int32))
        columns = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*part, np.zeros(0, kind)]).astype(kind)))
                   for part, kind in zip(zip(*found) if found else ((), ()), (np.int64, np.int32))]
        return pa.StructArray.from_arrays(columns, ["hashes", "positions"])

    return F.arrow_udf(of_batch, FINGERPRINT)(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, 0 to 1; two empty ones are alike."""
    common = F.size(F.array_intersect(one["hashes"], other["hashes"]))
    either = F.size(F.array_union(one["hashes"], other["hashes"]))
    return F.when(either == 0, F.lit(1.0)).otherwise(common / either)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits per chosen hash, in text order."""
    return F.concat_ws("", F.transform(fingerprint["hashes"], lambda value: F.lpad(F.lower(F.hex(value)), 8, "0")))

"""Short codes for vectors: a codebook per part of a vector, fitted on all rows with cover trees.

A vector is cut into equal parts, and each part is replaced with the index of the
nearest entry of its codebook (product quantisation).  Codebooks are fitted by
Lloyd's rounds: assign every part, then move each entry to the mean of its parts.

To assign many parts at once, each batch of rows arranges them in cover trees: a
node covers what lies within its radius, and its children do so with half of it.
Every node knows the sum and the number of its points.  If one entry is nearer to
the centre than any other by more than twice the radius, then by the triangle
inequality it is the nearest to the whole subtree, whose sums go to it at once.
Only what stays ambiguous descends, down to single points, compared exactly.

All arithmetic on components is on whole numbers, so results do not depend on
how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value
from orderscope.operators.materialize import write_shared

ship_by_value(__name__)

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Scaled components up to this size keep all sums of squares within 64 bits.
LARGEST = 2 ** 26


class CoverTrees:
    """A cover tree over the points of each part of a batch, grown level by level in all parts at once."""

    def __init__(self, parts: np.ndarray):
        """``parts`` holds whole numbers: rows, parts, positions within a part."""
        rows, count, width = parts.shape
        keyed = np.column_stack([np.tile(np.arange(count), rows), parts.reshape(-1, width)])
        points, self.point_of, copies = np.unique(keyed, axis=0, return_inverse=True, return_counts=True)
        self.point_of = self.point_of.reshape(rows, count)
        part, place = points[:, 0], points[:, 1:]
        centre = np.searchsorted(part, np.arange(count))
        node = part
        reach = np.sqrt(_squares(place, place[centre[node]]).max(initial=0))
        # Per level: part and centre of each node, radius, number and sum of its points, and the node above it.
        self.levels, self.last = [], node
        above = np.zeros(count, np.int64)
        while True:
            apart = _squares(place, place[centre[node]])
            radius = np.zeros(len(centre))
            np.maximum.at(radius, node, np.sqrt(apart))
            sums = np.stack([_totals(node, copies * place[:, i], len(centre)) for i in range(width)], axis=1)
            self.levels.append((part[centre], place[centre], radius, _totals(node, copies, len(centre)), sums, above))
            self.last = node
            if not radius.any():
                return
            reach /= 2
            centre, node, above = _children(place, centre, node, reach if reach >= 1 else 0)

    def assign(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of every point, and per part and entry the number and sum of the points assigned to it."""
        parts, entries, width = codebooks.shape
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        chosen = None
        for part, centre, radius, count, total, above in self.levels:
            picked = np.full(len(part), -1) if chosen is None else chosen[above]
            open_ = np.flatnonzero(picked < 0)
            apart = _squares(centre[open_][:, None], codebooks[part[open_]])
            nearest = apart.argmin(axis=1)
            if entries > 1:
                two = np.sqrt(np.partition(apart, 1, axis=1)[:, :2])
                # A point alone needs no margin; elsewhere rounding must not decide.
                sure = (radius[open_] == 0) | (two[:, 1] - two[:, 0] > 2 * radius[open_] + 1e-6 * (1 + two[:, 1]))
            else:
                sure = np.ones(len(open_), bool)
            settled = open_[sure]
            picked[settled] = nearest[sure]
            slot = part[settled] * entries + picked[settled]
            np.add.at(counts, slot, count[settled])
            np.add.at(sums, slot, total[settled])
            chosen = picked
        return chosen[self.last], counts.reshape(parts, entries), sums.reshape(parts, entries, width)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances."""
    return ((a - b) ** 2).sum(axis=-1)


def _totals(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sums of whole numbers by group."""
    out = np.zeros(count, np.int64)
    np.add.at(out, groups, values)
    return out


def _children(place: np.ndarray, centre: np.ndarray, node: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
    """Split all nodes into children that cover ``reach`` and whose centres lie further apart than that.

    All nodes pick in step: first their own centre, then the first point not yet covered.
    """
    child, centres, above = np.full(len(place), -1), [], []
    left, picks, made = np.arange(len(place)), centre, 0
    parents = np.arange(len(centre))
    while len(left):
        number = np.full(len(centre), -1)
        number[parents] = made + np.arange(len(parents))
        pick_of = np.full(len(centre), 0)
        pick_of[parents] = picks
        near = _squares(place[left], place[pick_of[node[left]]]) <= reach * reach
        child[left[near]] = number[node[left[near]]]
        centres.append(picks)
        above.append(parents)
        made += len(picks)
        left = left[~near]
        parents, first = np.unique(node[left], return_index=True)
        picks = left[first]
    return np.concatenate(centres), child, np.concatenate(above)


def whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Components scaled to whole numbers, in the shape rows, parts, positions."""
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    if np.abs(flat).max(initial=0) > LARGEST:
        raise ValueError(f"components over {LARGEST // SCALE} are too large for exact sums")
    return flat.astype(np.int64).reshape(len(vectors), parts, len(flat) // max(1, len(vectors) * parts))


def entry_sums(codebooks: np.ndarray):
    """For ``mapInArrow``: per part and entry, how many parts of the batch are nearest to it, and their sum."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, counts, sums = CoverTrees(whole_parts(batch["vector"], len(codebooks))).assign(codebooks)
                part, entry = np.nonzero(counts)
                yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry],
                                                  "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    return of_partition


def codes_of(codebooks: np.ndarray):
    """For ``mapInArrow``: adds the code and its squared error to each row."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = whole_parts(batch["vector"], len(codebooks))
                trees = CoverTrees(parts)
                code = trees.assign(codebooks)[0][trees.point_of]
                error = _squares(parts, codebooks[np.arange(len(codebooks)), code]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], pa.array([row.tobytes().hex() for row in code.astype(np.uint8)]), pa.array(error)],
                    names=["vec_id", "label", "code", "error"])

    return of_partition


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Whole-number codebooks (parts, entries, positions) after so many rounds over all ``rows``.

    They start as the vectors with the smallest ids.  Only sums per entry reach
    the driver, a few numbers whatever the number of rows.
    """
    first = rows.orderBy("vec_id", "vector").select("vector").limit(entries).toArrow()["vector"].combine_chunks()
    codebooks = whole_parts(first, parts).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        moved = (rows.select("vector").mapInArrow(entry_sums(codebooks), "part long, entry long, n long, sums array<long>")
                 .groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(codebooks.shape[2]))))
        codebooks = codebooks.copy()
        for part, entry, n, *sums in moved.collect():
            codebooks[part, entry] = [total // n for total in sums]
    return codebooks


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors, with what each loses and what each label loses.

    ``vectors`` has ``vec_id``, ``vector`` (an array of numbers, all of one
    length, which ``parts`` divides) and ``label``; other columns are ignored.
    Rows without vector and those with components that are null or not finite are
    left out; components over 262,144 in size raise an error.  Returns ``vec_id``,
    ``code`` (two hexadecimal digits a part), ``error`` (squared distance to the
    coded vector, in steps of 1/256), ``label_error`` (the same over all rows of
    the label, nulls together) and ``codebooks_sha256``, a digest of all entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hexadecimal digits: 1 to 256 entries")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & (F.size("vector") > 0)).select("vec_id", "label", "vector")
    codebooks = fit_codebooks(rows, parts, entries, rounds)
    types = dict(rows.dtypes)
    coded = write_shared(rows.mapInArrow(
        codes_of(codebooks), f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings."""
    return vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet").withColumnRenamed("embedding", "vector"))

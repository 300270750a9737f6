"""Nearest neighbours by inner product, searched in forests of random-projection trees.

Vectors are dealt into blocks of bounded size.  Each block grows a forest:
every tree splits its vectors at the median of a random projection, again and
again, down to small leaves.  A query keeps one priority queue for all trees of
a forest, so it always opens the leaf that lies nearest behind a split, whatever
its tree.  What the opened leaves hold is then ranked by exact inner products,
and the best of all blocks are merged.

Trees part vectors by distance, not by inner product.  One more component makes
all vectors equally long, and then both orders agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value

ship_by_value(__name__)

NEIGHBOURS = 20
BLOCK_ROWS = 8192
TREES = 24
LEAF_ROWS = 32
# Queries whose places in all trees are worked out at once.
QUERY_ROWS = 64
# Vectors read from leaves for a query, repeats between trees included, as a share of the block.  On vectors
# with little structure (64 dimensions, neighbours hardly nearer than the rest) 1.5 finds over 95 % of the nearest 20.
EFFORT = 1.5


class Forest:
    """Trees over the distinct vectors of a block, each a complete binary tree stored level by level."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int):
        order = np.argsort(ids, kind="stable")
        self.vectors, which = np.unique(vectors[order] + 0.0, axis=0, return_inverse=True)
        members = np.argsort(which.ravel(), kind="stable")
        self.ids = ids[order][members]
        self.firsts = np.append(np.searchsorted(which.ravel()[members], np.arange(len(self.vectors))), len(ids))
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max()
        self.rough = (self.vectors / self.longest).astype(np.float32)
        fill = np.sqrt(np.maximum(self.longest ** 2 - lengths ** 2, 0))
        self.depth = max(0, int(np.ceil(np.log2(len(self.vectors) / LEAF_ROWS))))
        trees = [self._grow(np.column_stack([self.vectors, fill]), np.random.default_rng((seed, i))) for i in range(TREES)]
        self.directions = np.concatenate([t[0] for t in trees])
        self.splits = np.concatenate([t[1] for t in trees])
        self.leaves = [leaf for t in trees for leaf in t[2]]

    def _grow(self, points: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Directions and split points of the inner nodes, and the rows of each leaf."""
        nodes, directions, splits = [np.arange(len(points))], [], []
        for _ in range(self.depth):
            below = []
            for rows in nodes:
                direction = random.standard_normal(points.shape[1])
                heights = points[rows] @ direction
                half = len(rows) // 2
                parted = np.argpartition(heights, half)
                directions.append(direction / np.linalg.norm(direction))
                splits.append(heights[parted[half]] / np.linalg.norm(direction))
                below += [rows[parted[:half]], rows[parted[half:]]]
            nodes = below
        return np.reshape(directions, (-1, points.shape[1])), np.array(splits), nodes

    def opened(self, beyond: list[float], rows: float) -> list[np.ndarray]:
        """The nearest leaves of all trees that hold ``rows`` together; ``beyond`` says how far past each split a query lies."""
        inner = (1 << self.depth) - 1
        queue = [(0.0, tree, 0) for tree in range(TREES)]
        found = []
        while queue and rows > 0:
            gap, tree, node = heappop(queue)
            while node < inner:
                past = beyond[tree * inner + node]
                heappush(queue, (max(gap, abs(past)), tree, 2 * node + (1 if past >= 0 else 2)))
                node = 2 * node + (2 if past >= 0 else 1)
            found.append(self.leaves[tree * (inner + 1) + node - inner])
            rows -= len(found[-1])
        return found

    def search(self, queries: np.ndarray, own: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and inner products of up to ``count`` nearest vectors of each query, its own id left out."""
        units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        beyond = self.longest * units @ self.directions[:, :-1].T - self.splits
        for query, unit, past, own_id in zip(queries, units, beyond, own):
            seen = np.zeros(len(self.vectors), bool)
            seen[np.concatenate(self.opened(past.tolist(), EFFORT * len(self.vectors)))] = True
            near = np.flatnonzero(seen)
            if len(near) > count + 1:
                # In single precision first, with lengths up to 1: what is about as near as the last stays too.
                products = self.rough[near] @ unit.astype(np.float32)
                near = near[products >= np.partition(products, -count - 1)[-count - 1] - 1e-5]
            products = (self.vectors[near] * query).sum(axis=1)
            # Of equal vectors only the smallest ids can be among the nearest.
            takes = np.minimum(np.diff(self.firsts)[near], count + 1)
            places = np.repeat(self.firsts[near] - np.cumsum(takes) + takes, takes) + np.arange(takes.sum())
            ids, products = self.ids[places], np.repeat(products, takes)
            ids, products = ids[ids != own_id], products[ids != own_id]
            best = np.lexsort((ids, -products))[:count]
            yield ids[best], products[best]


def matrix(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of one length as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def search_blocks(count: int):
    """For ``mapInArrow``: rows come sorted by block, each block's vectors before the queries put to it."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kept, forest = None, [], None
        for batch in batches:
            keys = np.stack([batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                piece = batch.slice(start, end - start)
                ids, vectors = piece["vec_id"].to_numpy(), matrix(piece["vector"])
                if keys[0, start] != block:
                    block, kept, forest = keys[0, start], [], None
                if not keys[1, start]:
                    kept.append((ids, vectors))
                    continue
                if forest is None and kept:
                    forest = Forest(*(np.concatenate(x) for x in zip(*kept)), seed=int(block))
                if forest is None:
                    continue
                found = [pair for i in range(0, len(ids), QUERY_ROWS)
                         for pair in forest.search(vectors[i:i + QUERY_ROWS], ids[i:i + QUERY_ROWS], count)]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(ids, [len(near) for near, _ in found]),
                    "vec_id": np.concatenate([near for near, _ in found]),
                    "score": np.concatenate([products for _, products in found])})

    return of_partition


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector is neither null, empty nor zero, and has only finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).select("vec_id", "vector")


def nearest_neighbours(vectors: DataFrame, asks: Column, count: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``count`` vectors with the largest inner product found for each row where ``asks`` holds.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of numbers, all of one
    length); other columns are ignored.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, in double precision; ties go to the smaller id.  A
    row is never its own neighbour.  Null, empty and zero vectors and those with
    components that are null or not finite take no part, nor do rows without id.

    Each block is a task's work and holds about ``block_rows`` vectors; queries
    pass through in batches, so neither their number nor that of equal vectors
    matters for memory.  Work is proportional to queries times vectors.
    """
    rows = usable(vectors)
    blocks = max(1, -(-rows.count() // block_rows))
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    put = rows.where(asks).select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
                                  F.lit(True).alias("asks"), "vec_id", "vector")
    found = (held.union(put).repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("block", "asks")
             .mapInArrow(search_blocks(count), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").withColumnRenamed("embedding", "vector")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)

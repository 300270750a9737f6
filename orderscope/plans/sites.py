"""Where warehouses would stand nearest to the buyers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..functions.exact import share
from ..functions.geo import great_circle_km
from ..operators.materialize import materialize

ship_by_value(__name__)

SITES = 5
# Independent searches, each from other first sites; the best one counts.
SEARCHES = 32
MOST_MOVES = 100
# Buyers nearer than this to a site (in radians, some 600 m) pull no harder than at this distance.
NEAR = 1e-4


def warehouse_sites(fact: DataFrame, sites: int = SITES) -> DataFrame:
    """The ``sites`` places with the least mean distance from an order's buyer to the nearest of them.

    ``fact`` must carry ``buyer_lat`` and ``buyer_lng``; orders without them are left
    out.  Each site comes with its orders, their mean distance from it, and their
    mean distance from the seller today.  Buyers stand at the middle of their
    postcode, so with fewer places than ``sites`` each place is a site.

    Orders are first summed per place.  Postcodes have five digits, so there are at
    most 100,000 places, and every task can hold them all for a search of its own.
    """
    spark = fact.sparkSession
    places = materialize(fact.where("buyer_lat is not null and buyer_lng is not null").groupBy("buyer_lat", "buyer_lng").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("distance_km").alias("km"), F.count("distance_km").alias("known")))
    lat, lng, orders = (column.to_numpy() for column in places.select("buyer_lat", "buyer_lng", "orders").toArrow().columns)
    if len(orders) > sites:
        shared = spark.sparkContext.broadcast((unit_vectors(lat, lng), orders.astype(float)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for seed in batch["id"].to_pylist():
                    distance, found = place_sites(*shared.value, sites, seed)
                    yield pa.RecordBatch.from_pylist([{"distance": distance, "sites": found.tolist()}], schema=pa.schema(
                        [("distance", pa.float64()), ("sites", pa.list_(pa.list_(pa.float64())))]))

        searches = spark.range(0, SEARCHES, numPartitions=SEARCHES)
        best = np.array(searches.mapInArrow(search, "distance double, sites array<array<double>>").orderBy("distance").first().sites)
        lat, lng = np.degrees(np.arcsin(best[:, 2])), np.degrees(np.arctan2(best[:, 1], best[:, 0]))

    here = F.col("buyer_lat"), F.col("buyer_lng")
    choices = [F.struct(great_circle_km(*here, F.lit(a), F.lit(b)).alias("away"), F.lit(a).alias("lat"), F.lit(b).alias("lng"))
               for a, b in zip(lat.tolist(), lng.tolist())]
    # Without places there is nothing to choose, but the columns stay the same.
    nearest = F.array_min(F.array(*choices or [F.struct(*(F.lit(0.0).alias(name) for name in ("away", "lat", "lng")))]))
    served = places.withColumn("nearest", nearest).groupBy("nearest.lat", "nearest.lng").agg(
        F.sum("orders").alias("orders"), share(F.sum(F.col("orders") * F.col("nearest.away")), F.sum("orders")).alias("avg_distance_km"),
        share(F.sum("km"), F.sum("known")).alias("seller_distance_km"))
    # One row per site.
    busiest_first = F.row_number().over(Window.orderBy(F.desc("orders"), "lat", "lng"))
    return served.select(busiest_first.alias("site"), "lat", "lng", "orders", "avg_distance_km", "seller_distance_km")


def unit_vectors(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """Points on the unit sphere for degrees of latitude and longitude."""
    lat, lng = np.radians(lat), np.radians(lng)
    return np.column_stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def place_sites(points: np.ndarray, weights: np.ndarray, count: int, seed: int) -> tuple[float, np.ndarray]:
    """Mean distance, in radians, and ``count`` sites found from one random choice of first sites.

    The first sites are drawn from ``points``, far ones more likely.  Then each site
    moves to the median of the points nearest to it, until none gains by it.
    """
    rng = np.random.default_rng(seed)
    away_from = lambda sites: np.arccos(np.clip(points @ sites.T, -1, 1))
    sites = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    while len(sites) < count:
        load = weights * away_from(sites).min(axis=1)
        sites = np.vstack([sites, points[rng.choice(len(points), p=load / load.sum())]])
    best = np.inf, sites
    for _ in range(MOST_MOVES):
        away = away_from(sites)
        nearest = away.argmin(axis=1)
        away = away.min(axis=1)
        distance = float((weights * away).sum() / weights.sum())
        if distance > best[0] * (1 - 1e-6):
            break
        best = distance, sites
        # A median balances the pull of its points, which is equally strong at any distance.
        pull = weights / np.maximum(np.sin(away), NEAR)
        sites = np.column_stack([np.bincount(nearest, pull * axis, count) for axis in points.T])
        # A site that serves nobody goes where it saves most.
        sites[np.bincount(nearest, minlength=count) == 0] = points[(weights * away).argmax()]
        sites /= np.linalg.norm(sites, axis=1, keepdims=True)
    return best

"""Approximate nearest neighbours by collision-counting hashing.

Every vector is projected on random directions, and each projection is kept as
one sorted array. A query opens a window around its own place in every array. A
vector that falls into many of the windows is likely close and is verified with
its exact cosine. While the nearest found lie outside the radius that the
windows cover, all windows grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.common import emit

BLOCK_VECTORS = 8192
PROJECTIONS = 48
# A vector at the covered radius falls into 68% of the windows on average.
ENOUGH_COLLISIONS = 24
FIRST_RADIUS, GROWTH = 0.25, 1.2
# Unit vectors lie within this distance on any projection of at most 10^4 dimensions.
APART = 1000.0
FOUND = "query_id long, vec_id long, score double"


class ProjectionIndex:
    """The sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], PROJECTIONS))
        places = (vectors / self.norms[:, None]) @ self.directions
        self.order = np.argsort(places, axis=0, kind="stable").T
        # One array for all projections: each is moved to a range of its own.
        self.shifts = np.arange(PROJECTIONS) * APART
        self.places = (np.take_along_axis(places.T, self.order, axis=1) + self.shifts[:, None]).ravel()
        self.order = self.order.ravel()

    def nearest(self, own: int, vector: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, cosines) of the nearest vectors with another id, nearest first, ties to the smaller id."""
        norm = np.sqrt((vector * vector).sum())
        centres = (vector / norm) @ self.directions + self.shifts
        waiting = self.ids != own
        wanted = min(count, int(waiting.sum()))
        collisions = np.zeros(len(self.ids), np.int64)
        low = high = np.searchsorted(self.places, centres)
        found, scores, radius = np.zeros(0, np.int64), np.zeros(0), FIRST_RADIUS
        while len(found) < wanted or (wanted and 2 - 2 * scores[wanted - 1] > radius * radius):
            wider_low, wider_high = (np.searchsorted(self.places, centres + side * radius) for side in (-1, 1))
            met = [self.order[a:b] for a, b in zip(wider_low, low)] + [self.order[a:b] for a, b in zip(high, wider_high)]
            collisions += np.bincount(np.concatenate(met), minlength=len(self.ids))
            low, high = wider_low, wider_high
            near = np.flatnonzero(waiting & (collisions >= ENOUGH_COLLISIONS))
            waiting[near] = False
            exact = (self.vectors[near] * vector).sum(axis=1) / (self.norms[near] * norm)
            found, scores = np.append(found, self.ids[near]), np.append(scores, exact)
            best = np.lexsort((found, -scores))[:count]
            found, scores = found[best], scores[best]
            radius *= GROWTH
        return found, scores


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``count`` nearest vectors found for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among
    them. score is the cosine in double precision. Vectors that are null, zero,
    or hold null or non-finite components take no part, and vectors are only
    compared with those of their own length. With fewer candidates than
    ``count``, all are returned. Every query visits every block of vectors;
    blocks have a bounded size and queries stream past their index.
    """
    whole = F.col("embedding").cast("array<double>")
    odd = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        ~odd & F.exists(whole, lambda x: x != 0)).select(
        "vec_id", whole.alias("vector"), F.size("embedding").alias("width"), is_query.alias("asks"))
    blocks = max(1, -(-usable.count() // BLOCK_VECTORS))
    entries = usable.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "width",
                            F.lit(0).alias("asking"), "vec_id", "vector")
    asking = usable.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias(
        "block"), "width", F.lit(1).alias("asking"), "vec_id", "vector")
    schema = to_arrow_schema(StructType.fromDDL(FOUND))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            for start, end in zip([0, *edges], [*edges, len(keys)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                ids = part.column(3).to_numpy()
                rows = part.column(4).flatten().to_numpy().reshape(len(ids), -1)
                # A power of two changes no cosine, but keeps the squares of tiny and huge vectors in range.
                rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])
                if tuple(keys[start, :2]) != current:
                    current, held, index = tuple(keys[start, :2]), [], None
                if not keys[start, 2]:
                    held.append((ids, rows))
                    continue
                if index is None and held:
                    index = ProjectionIndex(*map(np.concatenate, zip(*held)))
                    held = []
                if index is not None:
                    for own, row in zip(ids, rows):
                        found, scores = index.nearest(own, row, count)
                        yield emit([[own] * len(found), found, scores], schema)

    near = entries.unionByName(asking).repartition("block", "width").sortWithinPartitions(
        "block", "width", "asking").mapInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")

"""Approximate nearest neighbours by counting collisions in sorted projections.

Every vector is projected onto a number of random lines, and each line keeps its
vectors sorted.  Around a query's own place on a line lies a window; a vector
inside it collides with the query there.  Near vectors collide on most lines.
Those that reach the collision threshold are verified by their true score.  If the
neighbours found do not yet lie within the radius searched, all windows grow
(the same sorted arrays serve every radius).

Nearness is the largest inner product.  It becomes the smallest distance when each
vector gets one more component that brings all to the same length.

Vectors are dealt into blocks and queries into batches; each task indexes one
block and streams one batch through it, and the best of all blocks remain.  A small
sample of all vectors tells how far a query's neighbours can lie at most.  No window
grows beyond that, so a block without near vectors is left early and returns nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.columns import named, stored

LINES = 64
HALF_WIDTH = 1.36  # of a window, in radii: a vector at the radius collides on 83 % of the lines
THRESHOLD = 0.76  # share of the lines on which a candidate collides
FIRST_RADIUS = 0.02  # of the average distance between two vectors: copies and close variants
GROWTH = 12  # a pass over a block costs more than a few more candidates
SPARSE = 1 / 16  # windows that gain a smaller share of a block than this are counted vector by vector


def one_per_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order with their vectors; of those that share an id, the first by its components."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
    order = np.unique(ids, return_index=True)[1]
    return ids[order], vectors[order]


class CollisionIndex:
    """Sorted projections of one block of fewer than 65,536 vectors.  Of those that share an id, one is kept."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11):
        if len(ids) >= 1 << 16:
            raise ValueError(f"{len(ids)} vectors in one block; give blocks fewer than 65,536 rows")
        self.ids, self.vectors = one_per_id(ids, vectors)
        squares = (self.vectors ** 2).sum(axis=1)
        self.longest = squares.max()
        level = np.sqrt(np.maximum(self.longest - squares, 0))
        self.lines = np.random.default_rng(seed).standard_normal((LINES, vectors.shape[1] + 1))
        places = self.vectors @ self.lines[:, :-1].T + level[:, None] * self.lines[:, -1]
        order = np.argsort(places.T, axis=1, kind="stable")
        self.places = np.take_along_axis(places.T, order, axis=1)
        self.order = order.astype(np.int32).ravel()
        # Where each vector stands on each line: it lies in a window if that is between the window's ends.
        self.ranks = np.argsort(order, axis=1).astype(np.uint16)
        # Two vectors of the block lie this far apart on average.
        self.spread = np.sqrt(2 * places.var(axis=0).mean())
        # Copies of one vector have no spread that windows could grow from.
        self.alike = not self.spread > 1e-6 * np.sqrt(self.longest)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int,
               sampled: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the ``k`` best found, best first; never the vector with its own id.

        ``sampled`` is what ``best_in_sample`` found: nothing worse is wanted, and those in this block are candidates.
        """
        known, floors = sampled or (np.empty((len(queries), 0), self.ids.dtype), np.full(len(queries), -np.inf))
        # A score s lies at the squared distance longest + |query|^2 - 2 s.
        reach = self.longest + (queries ** 2).sum(axis=1)
        limits = np.sqrt(np.maximum(reach - 2 * floors, 0))
        centres = self.lines[:, :-1] @ queries.T
        windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # per step, radii and where the windows begin and end

        def window(step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            if step == len(windows):
                radii = np.minimum(self.radius(step), limits)
                windows.append((radii, *(np.array([p.searchsorted(c + shift, side) for p, c in zip(self.places, centres)])
                                         for shift, side in ((-HALF_WIDTH * radii, "left"), (HALF_WIDTH * radii, "right")))))
            return windows[step]

        for i, query in enumerate(queries):
            def own_window(step: int) -> tuple[float, np.ndarray, np.ndarray]:
                radii, low, high = window(step)
                return radii[i], low[:, i], high[:, i]
            yield self._search(query, own_window, own[i], k, self._positions(known[i]), floors[i], reach[i], limits[i])

    def radius(self, step: int) -> float:
        """The radii that a search goes through, unless its limit is smaller."""
        return self.spread * FIRST_RADIUS * GROWTH ** step

    def _inside(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """On how many lines each vector lies in the window."""
        sizes = high - low
        if sizes.sum() < SPARSE * self.ranks.size:
            starts = np.arange(LINES) * len(self.ids) + low
            places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            return np.bincount(self.order[places], minlength=len(self.ids))
        inside = self.ranks - low.astype(np.uint16)[:, None] < sizes.astype(np.uint16)[:, None]  # below low wraps around
        return np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)

    def _positions(self, ids: np.ndarray) -> np.ndarray:
        """Where those of the ids that lie in this block stand."""
        found = np.minimum(self.ids.searchsorted(ids), len(self.ids) - 1)
        return found[self.ids[found] == ids]

    def _search(self, query, window, own, k, found, floor, reach, limit):
        n, step = len(self.ids), 0
        scores = self.vectors[found] @ query
        unchecked = self.ids != own
        unchecked[found] = False
        everything = self.alike or n <= k
        while True:
            radius = np.inf
            if everything:
                new = np.flatnonzero(unchecked)
            else:
                radius, low, high = window(step)
                new = np.flatnonzero((self._inside(low, high) >= THRESHOLD * LINES) & unchecked)
                everything = (high - low).min() == n
            unchecked[new] = False
            found, scores = np.append(found, new), np.append(scores, self.vectors[new] @ query)
            worst = np.partition(scores, -k)[-k] if len(found) > k else scores.min(initial=np.inf)
            if everything or radius >= limit or len(found) >= k and reach - 2 * worst <= radius ** 2:
                best = np.flatnonzero(scores >= max(worst, floor))
                best = best[np.lexsort((self.ids[found[best]], -scores[best]))][:k]
                return self.ids[found[best]], scores[best]
            step += 1


def best_in_sample(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Per query the ids of the ``k`` best of the given vectors, its own left out, and a score all of them reach."""
    if len(ids) <= k:
        return None
    scores = queries @ vectors.T
    scores[own[:, None] == ids] = -np.inf
    best = np.argpartition(scores, -k, axis=1)[:, -k:]
    # Sums in another order may differ in the last digits.
    slack = 1e-9 * np.sqrt((queries ** 2).sum(axis=1) * (vectors ** 2).sum(axis=1).max())
    return ids[best], np.take_along_axis(scores, best, axis=1).min(axis=1) - slack


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, block_rows: int = 8192,
                       batch_queries: int = 8192, sample_rows: int = 4096, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that meets ``queries``.

    Returns query_id, rank (from 1), vec_id and score, ties going to the smaller
    id.  The search covers all other vectors of the same length; a query gets all of
    them if there are fewer than ``k``.  Vectors that are null, zero or not finite
    and rows without an id take no part.  Rows that share an id count as one vector, the
    first by its components; as queries, each is searched and the best of both stay.
    ``queries`` is a condition on the id, named vec_id.

    About ``sample_rows`` vectors, at most an eighth of all, go to every task.  They
    only end searches sooner; every vector is indexed.
    """
    rows = vectors.select(named(id_column).alias("vec_id"), named(vector_column).cast("array<double>").alias("vector"))
    rows = stored(rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))), "neighbour_vectors")
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if(queries)).first()
    blocks, batches = -(-n // block_rows) or 1, -(-n_queries // batch_queries) or 1
    part = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    length = F.size("vector").alias("length")
    # All rows of an id are in the sample or none, and one of them stands for it, as in the index.
    share = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 20)) < int(min(1 / 8, sample_rows / max(n, 1)) * (1 << 20))
    drawn = rows.where(share).groupBy(length, "vec_id").agg(F.min("vector").alias("vector")).toArrow()
    sample = {}
    for size in pc.unique(drawn["length"]):
        same = drawn.filter(pc.equal(drawn["length"], size))
        sample[size.as_py()] = same["vec_id"].to_numpy(), np.array(same["vector"].to_pylist())
    indexed = rows.select(length, part(blocks).alias("block"), every(batches).alias("batch"), F.lit(0).alias("asks"), "vec_id", "vector")
    asked = rows.where(queries).select(length, every(blocks).alias("block"), part(batches).alias("batch"), F.lit(1).alias("asks"), "vec_id", "vector")
    cell = ("length", "block", "batch")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs():
            for batch in batches:
                keys = list(zip(*(batch[c].to_pylist() for c in (*cell, "asks"))))
                starts = [i for i, key in enumerate(keys) if not i or keys[i - 1] != key]
                for a, b in zip(starts, [*starts[1:], len(keys)]):
                    part = batch.slice(a, b - a)
                    yield keys[a], part["vec_id"].to_numpy(), part["vector"].flatten().to_numpy().reshape(b - a, -1)

        for (size, *_), parts in groupby(runs(), key=lambda x: x[0][:-1]):
            index = None
            for asks, part in groupby(parts, key=lambda x: x[0][-1]):
                if not asks:
                    _, ids, found = zip(*part)
                    index = CollisionIndex(np.concatenate(ids), np.concatenate(found))
                elif index is not None:
                    for _, ids, found in part:
                        sampled = best_in_sample(found, ids, *sample[size], k) if size in sample else None
                        best = list(index.search(found, ids, k, sampled))
                        yield pa.record_batch([pa.array(np.repeat(ids, [len(b[0]) for b in best])),
                                               pa.array(np.concatenate([b[0] for b in best])),
                                               pa.array(np.concatenate([b[1] for b in best]))],
                                              names=["query_id", "vec_id", "score"])

    id_type = rows.schema["vec_id"].dataType
    found = (indexed.unionByName(asked).repartition(*cell).sortWithinPartitions(*cell, "asks")
             .mapInArrow(search, T.StructType([T.StructField("query_id", id_type), T.StructField("vec_id", id_type),
                                               T.StructField("score", T.DoubleType())])))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Rows that share a query's id find the same neighbours, which count once.
    ranked = found.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k)
    return ranked.dropDuplicates(["query_id", "rank"]).select(
        "query_id", "rank", "vec_id", "score")

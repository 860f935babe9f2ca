"""Approximate nearest neighbours by inner product, over pruned directed graphs.

Vectors are dealt into shards by hash.  In each shard every vector is linked to
neighbours found by greedy search and thinned out by relaxed distance pruning,
which keeps near ones in different directions.  A query runs a beam search in
each shard; the best of all shards are its answer.

Inner products are no distances, so graphs are built over vectors with one
more component, which gives all of them the same length; among these the nearest
to a query are those with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import written
from tidewater.sources import read_table

DEGREE = 24
BEAM = 80
RELAXED = 1.2
BUILD_BATCH = 256
NEIGHBOURS = 20
QUERY_EVERY = 20
# Shards and their vectors both grow with the square root of all vectors.
SHARD_FACTOR = 16


class Graph:
    """Vectors of one shard, all of the same length, and up to ``DEGREE`` links from each (-1: none)."""

    def __init__(self, points: np.ndarray, links: np.ndarray):
        self.points, self.links = points, links

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """For each query, the ``beam`` nearest points met and all points passed through (-1: none)."""
        n, rows = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(self.points) + 1), bool)
        seen[:, -1] = True  # what a missing link leads to
        near = np.full((n, beam), -1)
        value = np.full((n, beam), -np.inf, np.float32)
        open_ = np.zeros((n, beam), bool)
        near[:, 0], seen[:, 0], open_[:, 0] = 0, True, True
        value[:, 0] = queries @ self.points[0]
        passed = []
        while True:
            best = np.where(open_, value, -np.inf).argmax(1)
            live = np.flatnonzero(open_[rows, best])
            if not len(live):
                break
            at = near[live, best[live]]
            open_[live, best[live]] = False
            step = np.full(n, -1)
            step[live] = at
            passed.append(step)
            found = self.links[at]
            fresh = ~seen[live[:, None], found]
            seen[live[:, None], found] = True
            score = np.einsum("qkd,qd->qk", self.points[found], queries[live], optimize=False)
            score[~fresh] = -np.inf
            values = np.concatenate([value[live], score], axis=1)
            order = np.argpartition(-values, beam - 1, axis=1)[:, :beam]
            value[live] = np.take_along_axis(values, order, 1)
            near[live] = np.take_along_axis(np.concatenate([near[live], found], axis=1), order, 1)
            open_[live] = np.take_along_axis(np.concatenate([open_[live], fresh], axis=1), order, 1)
        return np.where(np.isfinite(value), near, -1), np.stack(passed, axis=1)

    def prune(self, at: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Of each point's candidates, near ones that no kept one is much nearer to."""
        order = np.sort(np.where(candidates == at[:, None], -1, candidates), axis=1)
        order[:, 1:][order[:, 1:] == order[:, :-1]] = -1
        around = self.points[order]
        radius = np.float32((self.points[0] ** 2).sum())
        far = 2 * (radius - np.einsum("pcd,pd->pc", around, self.points[at], optimize=False))
        alive, rows = order >= 0, np.arange(len(at))
        kept = np.full((len(at), DEGREE), -1)
        for k in range(DEGREE):
            best = np.where(alive, far, np.inf).argmin(1)
            ok = alive[rows, best]
            if not ok.any():
                break
            kept[ok, k] = order[ok, best[ok]]
            between = 2 * (radius - np.einsum("pcd,pd->pc", around, around[rows, best], optimize=False))
            alive &= RELAXED * between > far
            alive[rows, best] = False
        return kept

    def link_back(self, at: np.ndarray) -> None:
        """Give every neighbour of the points ``at`` a link to them, pruning where there are too many."""
        to, source = self.links[at].ravel(), np.repeat(at, DEGREE)
        source, to = source[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        source, to = source[order], to[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        offered = np.full((len(nodes), counts.max(initial=0)), -1)
        offered[np.repeat(np.arange(len(nodes)), counts), np.arange(len(to)) - np.repeat(first, counts)] = source
        for i in range(0, len(nodes), BUILD_BATCH):
            part = nodes[i : i + BUILD_BATCH]
            self.links[part] = self.prune(part, np.concatenate([self.links[part], offered[i : i + BUILD_BATCH]], axis=1))


def build_graph(points: np.ndarray, seed: int = 11) -> Graph:
    """Start from random links and renew those of every point twice."""
    rng = np.random.default_rng(seed)
    n = len(points)
    links = np.full((n, DEGREE), -1)
    if n > 1:
        links[:, : DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
    graph = Graph(points, links)
    for _ in range(2):
        order = rng.permutation(n)
        for i in range(0, n, BUILD_BATCH):
            at = order[i : i + BUILD_BATCH]
            near, passed = graph.search(points[at], BEAM)
            graph.links[at] = graph.prune(at, np.concatenate([near, passed, graph.links[at]], axis=1))
            graph.link_back(at)
    return graph


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _build(longest: float):
    def run(table: pa.Table) -> pa.Table:
        vectors = _matrix(table.column("vector")).astype(np.float64)
        vectors /= longest
        extra = np.sqrt(np.maximum(0, 1 - (vectors**2).sum(1)))
        graph = build_graph(np.column_stack([vectors, extra]).astype(np.float32))
        links = pa.FixedSizeListArray.from_arrays(pa.array(graph.links.ravel(), pa.int32()), DEGREE)
        table = table.append_column("place", pa.array(np.arange(len(table)), pa.int32()))
        return table.append_column("links", links.cast(pa.list_(pa.int32())))

    return run


def _search(most: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "score", "ids"]
        if not len(index) or not len(queries):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.float64()), pa.array([], pa.list_(pa.int64()))], names)
        index = index.sort_by("place")
        vectors, asked = _matrix(index.column("vector")), _matrix(queries.column("vector"))
        graph = Graph(vectors.astype(np.float32), _matrix(index.column("links")).astype(np.int64))
        lowest = index.column("ids").combine_chunks()
        lowest = lowest.values.to_numpy()[lowest.offsets.to_numpy()[:-1]]
        rows, places, scores = [], [], []
        for i in range(0, len(asked), BUILD_BATCH):
            part = asked[i : i + BUILD_BATCH]
            near, _ = graph.search(part.astype(np.float32), max(BEAM, most))
            exact = np.einsum("qkd,qd->qk", vectors[near].astype(np.float64), part.astype(np.float64))
            exact[near < 0] = -np.inf
            order = np.lexsort((lowest[near], -exact), axis=1)[:, :most]
            exact, near = np.take_along_axis(exact, order, 1), np.take_along_axis(near, order, 1)
            query, k = np.nonzero(np.isfinite(exact))
            rows.append(query + i)
            places.append(near[query, k])
            scores.append(exact[query, k])
        found = index.column("ids").take(pa.array(np.concatenate(places)))
        return pa.table(
            [queries.column("query_id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(scores)), found], names
        )

    return run


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that can be compared.

    Rows with a null id or vector, a null, infinite or NaN component, or zeros
    only take no part, nor do vectors of another length than most have.
    """
    good = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("vector") == (lengths["n"] if lengths else 0))


def build_index(vectors: DataFrame, most: int = NEIGHBOURS) -> tuple[DataFrame, int]:
    """Graphs over all different vectors, and the number of shards.

    Equal vectors are one point with their least ``most + 1`` ids: an answer holds no more of them.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    points = (
        vectors.withColumn("rank", F.dense_rank().over(by_id))
        .filter(F.col("rank") <= most + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    )
    points = written(points, "neighbour-points")
    size = points.agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square")
    ).first()
    shards = max(1, int(np.ceil(np.sqrt(size["n"]) / SHARD_FACTOR)))
    index = (
        points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
        .repartitionById(shards, "shard")  # a task for each graph
        .groupBy("shard")
        .applyInArrow(_build(float(np.sqrt(size["square"] or 1))), "vector array<double>, ids array<long>, shard int, place int, links array<int>")
    )
    return written(index, "neighbour-graphs"), shards


def nearest(vectors: DataFrame, queries: DataFrame, most: int = NEIGHBOURS) -> DataFrame:
    """The ``most`` vectors with the largest inner product found for each query, but not the query's own.

    Both tables have ``vec_id`` and ``vector``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores are in order of ``vec_id``.
    """
    index, shards = build_index(vectors, most)
    # A task holds a shard and at most about as many queries.
    blocks = max(1, -(-queries.count() * shards // max(1, index.count())))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select(
        F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        every(shards).alias("shard"),
    )
    found = (
        index.withColumn("block", every(blocks))
        .groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInArrow(_search(most + 1), "query_id long, score double, ids array<long>")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.select("query_id", "score", F.explode("ids").alias("vec_id"))
        .filter("vec_id != query_id")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )


def embeddings_nearest(spark, data_dir: str) -> DataFrame:
    """The nearest rows of the table ``embeddings`` to every twentieth of them."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))

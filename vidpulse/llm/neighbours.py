"""Approximate nearest neighbours by inner product, through a low-dimensional index.

Vectors get one more component, which makes them equally long: the largest
inner product is then the smallest Euclidean distance. Stable (Gaussian)
projections to DIMENSIONS numbers are indexed by a kd-tree. Its upper part,
fitted on at most SAMPLE vectors, deals all vectors to cells; each cell has a
tree of its own. For a query, leaves are opened in order of their projected
distance and their vectors verified; a squared projected distance, divided by
the squared distance, follows a chi-square distribution, so the search stops
once a vector nearer than the k-th best so far would have been seen already
with probability CERTAINTY. A query is searched in its own cell first and then
sent on only to the cells that this test cannot rule out.

Equal vectors are indexed once, with their smallest ids, so that a vector that
many rows share costs no more than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import stored
from vidpulse.sources.tables import read_table

K = 20
DIMENSIONS = 12
CERTAINTY = 0.98
LEAF = 64
# Vectors of a cell, and queries that are searched for in it by one task.
CELL = 16_384
QUERIES = 65_536
# Vectors that the borders of the cells are fitted on.
SAMPLE = 65_536
# Queries, and leaves of each, that are worked on at a time.
TOGETHER = 256


def chi_square_below(x: float, dimensions: int) -> float:
    """Chi-square distribution function for an even number of dimensions."""
    term = total = 1.0
    for i in range(1, dimensions // 2):
        term *= x / 2 / i
        total += term
    return 1 - math.exp(-x / 2) * total


def stopping_ratio(certainty: float, dimensions: int) -> float:
    """The ratio of squared distances at which the chi-square test holds."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_below(middle, dimensions) < certainty else (low, middle)
    return high


class Projection:
    """Stable projections of vectors, and of queries, once all vectors are made ``length`` long."""

    def __init__(self, size: int, length: float, dimensions: int = DIMENSIONS, seed: int = 5):
        self.length = length
        self.axes = np.random.default_rng(seed).standard_normal((size + 1, dimensions))

    def vectors(self, vectors: np.ndarray) -> np.ndarray:
        missing = self.length ** 2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.c_[vectors, np.sqrt(np.maximum(missing, 0))] @ self.axes

    def queries(self, queries: np.ndarray) -> np.ndarray:
        return (queries * self.scale(queries)[:, None]) @ self.axes[:-1]

    def scale(self, queries: np.ndarray) -> np.ndarray:
        return self.length / np.sqrt(np.einsum("ij,ij->i", queries, queries))

    def reach(self, queries: np.ndarray, least: np.ndarray, certainty: float) -> np.ndarray:
        """The squared projected distance from which on no product above ``least`` is expected."""
        farthest = 2 * self.length ** 2 - 2 * self.scale(queries) * least
        return stopping_ratio(certainty, self.axes.shape[1]) * np.maximum(farthest, 0)


def box_distances(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    apart = np.zeros((len(at), len(low)))
    for axis in range(at.shape[1]):
        here = at[:, axis, None]
        apart += np.maximum(np.maximum(low[:, axis] - here, here - high[:, axis]), 0) ** 2
    return apart


class Cells:
    """The upper part of the kd-tree: 2 ** ``depth`` cells that halve a sample of projected vectors again and again."""

    def __init__(self, points: np.ndarray, depth: int):
        self.axis, self.cut = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1)
        low, high = np.full((1, points.shape[1]), -np.inf), np.full((1, points.shape[1]), np.inf)
        parts = [points]
        for level in range(depth):
            low, high, halves = low.repeat(2, axis=0), high.repeat(2, axis=0), []
            for i, part in enumerate(parts):
                axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
                cut = float(np.median(part[:, axis])) if len(part) else 0.0
                node = 2 ** level - 1 + i
                self.axis[node], self.cut[node] = axis, cut
                high[2 * i, axis] = low[2 * i + 1, axis] = cut
                halves += [part[part[:, axis] <= cut], part[part[:, axis] > cut]]
            parts = halves
        self.depth, self.low, self.high = depth, low, high

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each projected vector."""
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.cut[node])
        return node - (2 ** self.depth - 1)


class Index:
    """A kd-tree over the projected vectors of a cell: leaves of equal size with their bounding boxes."""

    def __init__(self, vectors: np.ndarray, projection: Projection):
        self.projection, points = projection, projection.vectors(vectors)
        leaves, open_nodes = [], [np.arange(len(vectors))]
        while open_nodes:
            node = open_nodes.pop()
            if len(node) <= LEAF:
                leaves.append(node)
                continue
            axis, half = int(np.ptp(points[node], axis=0).argmax()), len(node) // 2
            node = node[np.argpartition(points[node, axis], half)]
            open_nodes += [node[:half], node[half:]]
        self.order = np.concatenate(leaves)
        self.starts = np.concatenate([[0], np.cumsum([len(leaf) for leaf in leaves])])
        self.low = np.minimum.reduceat(points[self.order], self.starts[:-1])
        self.high = np.maximum.reduceat(points[self.order], self.starts[:-1])
        self.sorted = vectors[self.order]

    def _products(self, queries: np.ndarray, opened: np.ndarray) -> np.ndarray:
        """Inner products of each query with the vectors of the leaves opened for it; a leaf meets all its queries at once."""
        products = np.full((*opened.shape, LEAF), -np.inf)
        by_leaf = opened.ravel().argsort(kind="stable")
        found, begins = np.unique(opened.ravel()[by_leaf], return_index=True)
        for leaf, pairs in zip(found, np.split(by_leaf, begins[1:]), strict=True):
            who, place = np.divmod(pairs, opened.shape[1])
            begin, end = self.starts[leaf], self.starts[leaf + 1]
            products[who, place, :end - begin] = queries[who] @ self.sorted[begin:end].T
        return products.reshape(len(queries), -1)

    def search(self, queries: np.ndarray, k: int, least: np.ndarray, certainty: float = CERTAINTY) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row: the ``k`` rows found nearest to each, of those with products of ``least`` or more."""
        apart = box_distances(self.projection.queries(queries), self.low, self.high)
        leaves = apart.argsort(axis=1)
        rows, best = np.full((len(queries), k), -1), np.repeat(np.nextafter(least, -np.inf)[:, None], k, axis=1)
        active, begin, many = np.arange(len(queries)), 0, 4
        while begin < leaves.shape[1]:
            reach = self.projection.reach(queries[active], best[active].min(axis=1), certainty)
            active = active[apart[active, leaves[active, begin]] < reach]
            if not len(active):
                break
            opened = leaves[active, begin:begin + many]
            products = np.c_[best[active], self._products(queries[active], opened)]
            places = (self.starts[opened][:, :, None] + np.arange(LEAF)).reshape(len(active), -1)
            top = np.argpartition(-products, k - 1, axis=1)[:, :k]
            best[active] = np.take_along_axis(products, top, axis=1)
            rows[active] = np.take_along_axis(np.c_[rows[active], places], top, axis=1)
            begin, many = begin + many, min(2 * many, TOGETHER)
        who, place = np.nonzero((rows >= 0) & (best > -np.inf))
        return who, self.order[rows[who, place]]


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


class Router:
    """Projections and cells for each length of vectors."""

    def __init__(self, distinct: DataFrame):
        measured = distinct.select(F.size("vector").alias("size"), F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x).alias("norm"))
        stats = measured.groupBy("size").agg(F.count("*").alias("n"), F.max("norm").alias("norm")).collect()
        total = sum(row["n"] for row in stats)
        share = min(1.0, SAMPLE / max(total, 1))
        sample = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(1_000_000 * share)).select("vector").limit(2 * SAMPLE).toArrow()
        sizes = np.array([len(vector) for vector in sample.column("vector")], np.int64)
        self.by_size = {}
        for row in stats:
            projection = Projection(row["size"], math.sqrt(row["norm"]))
            picked = sample.filter(pa.array(sizes == row["size"]))
            depth = max(0, math.ceil(math.log2(row["n"] / CELL))) if len(picked) else 0
            points = projection.vectors(_matrix(picked)) if depth else np.empty((0, DIMENSIONS))
            self.by_size[row["size"]] = projection, Cells(points, depth)


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each batch, those with vectors of one length at a time."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector"))
        for size in pc.unique(sizes).to_pylist():
            yield size, batch.filter(pc.equal(sizes, size))


def _search(stock: DataFrame, wanted: DataFrame, router: Broadcast, k: int, certainty: float) -> DataFrame:
    """Search for the queries of each cell in it: query, ids, score.

    Only a cell with very many queries is read by several tasks.
    """
    cell = ["size", "cell"]
    parts = wanted.groupBy(*cell).agg((1 + F.floor(F.count("*") / QUERIES)).cast("int").alias("parts"))
    stock = stock.join(parts, cell).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    wanted = wanted.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("query"), "parts").cast("int"))

    def search(here: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if len(here) and len(there):
            vectors, queries = _matrix(here), _matrix(there)
            index = Index(vectors, router.value.by_size[vectors.shape[1]][0])
            least = there.column("least").to_numpy()
            for begin in range(0, len(queries), TOGETHER):
                some = queries[begin:begin + TOGETHER]
                who, rows = index.search(some, min(k, len(here)), least[begin:begin + TOGETHER], certainty)
                found.append((who + begin, rows, (vectors[rows] * some[who]).sum(axis=1)))
        who, rows, scores = (np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3
        return pa.table({"query": there.column("query").take(pa.array(who)), "ids": here.column("ids").take(pa.array(rows)),
                         "score": pa.array(scores, pa.float64())})

    keys = [*cell, "part"]
    return (stock.select(*keys, "vector", "ids").groupBy(*keys).cogroup(wanted.select(*keys, "vector", "query", "least").groupBy(*keys))
            .applyInArrow(search, "query long, ids array<long>, score double"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K, certainty: float = CERTAINTY) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``: query_id, rank, vec_id, score.

    Both have an id and an array of numbers, in this order. A row is no
    neighbour of a query with its own id. Rows without id, and vectors that are
    null, empty, zero or hold null or non-finite components, take no part; only
    vectors of equal length are compared. Ties go to the smaller id.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(rows.columns[0]).cast("long").alias("id"), F.col(rows.columns[1]).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    # A query may be one of the equal rows itself: k + 1 of them are enough.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = stored(usable(vectors).distinct().withColumn("n", first).where(F.col("n") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    asked = stored(usable(queries).distinct(), "queries")
    router = vectors.sparkSession.sparkContext.broadcast(Router(distinct))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            projection, cells = router.value.by_size[size]
            cell = cells.of(projection.vectors(_matrix(batch)))
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(cell), size)), pa.array(cell)], names=[*batch.schema.names, "size", "cell"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest cell of a query without ``least``, else all others within its reach."""
        for size, batch in _by_size(batches):
            if size not in router.value.by_size:
                continue
            projection, cells = router.value.by_size[size]
            for begin in range(0, len(batch), TOGETHER):
                some = batch.slice(begin, TOGETHER)
                numbers, least = _matrix(some), some.column("least").to_numpy()
                apart = box_distances(projection.queries(numbers), cells.low, cells.high)
                nearest_one = np.arange(apart.shape[1]) == apart.argmin(axis=1)[:, None]
                again = some.column("again").to_numpy(zero_copy_only=False)[:, None]
                who, cell = np.nonzero(np.where(again, ~nearest_one & (apart < projection.reach(numbers, least, certainty)[:, None]), nearest_one))
                yield pa.record_batch([*some.take(pa.array(who)).columns, pa.array(np.full(len(who), size)), pa.array(cell)],
                                      names=[*some.schema.names, "size", "cell"])

    placed = ", size long, cell long"
    stock = stored(distinct.mapInArrow(place, "vector array<double>, ids array<long>" + placed), "cells")
    routed = lambda wanted: stored(wanted.mapInArrow(route, "query long, vector array<double>, least double, again boolean" + placed), "routes")
    asked_once = asked.groupBy("vector").agg(F.min("id").alias("query"))
    none = F.lit(float("-inf"))
    near = stored(_search(stock, routed(asked_once.select("query", "vector", none.alias("least"), F.lit(False).alias("again"))), router, k + 1, certainty), "near")
    # Only products as large as the last of k + 1 found so far are of use from other cells.
    known = near.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).alias("least"))
    onward = asked_once.join(known, "query", "left").select("query", "vector", F.coalesce("least", none).alias("least"), F.lit(True).alias("again"))
    found = near.union(_search(stock, routed(onward), router, k + 1, certainty))

    ranked = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "vec_id"))
    best = (found.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("rank", ranked("query"))
            .where(F.col("rank") <= k + 1).select("query", "vec_id", "score"))
    same = asked.join(asked_once, "vector").select(F.col("id").alias("query_id"), "query")
    return (same.join(best, "query").where("query_id != vec_id").withColumn("rank", ranked("query_id"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))

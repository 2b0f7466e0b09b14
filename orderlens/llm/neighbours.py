"""Approximate nearest neighbours through low-dimensional stable projections.

Vectors are projected onto a few random Gaussian directions. Under such a projection, the squared
distance between two points, divided by their true squared distance, follows a chi-square
distribution. A kd-tree over the projections yields candidates in order of projected distance,
which are verified on the original vectors. The search stops once a closer point beyond the
projected distance reached has become unlikely by that distribution.

The top of the tree is fitted on a bounded sample and splits the space into cells. Every vector
goes to its cell, crowded cells are split further, and a query visits those cells that its
stopping test can't rule out. Each cell then builds its own lower tree, once, and its queries stream
past it: every vector is shuffled once, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIRECTIONS = 8
MISS = 0.03
SAMPLE = 8192
CELL = 8192
LEAF = 256
SEED = 11


def stop_ratio(miss: float = MISS, directions: int = DIRECTIONS) -> float:
    """The ratio of squared projected to squared true distance that a point exceeds with chance ``miss``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        half = (low + high) / 2
        term, total = 1.0, 1.0
        for k in range(1, directions // 2):  # the chi-square tail for an even number of directions
            term *= half / 2 / k
            total += term
        low, high = (half, high) if np.exp(-half / 2) * total > miss else (low, half)
    return high


def split(points: np.ndarray, rows: np.ndarray, leaf: int, low: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
    """Leaves of a kd-tree: rows and the box (open at first) that the cuts leave around them."""
    spread = np.ptp(points[rows], axis=0) if len(rows) else np.zeros(1)
    if len(rows) <= leaf or not spread.max():
        yield rows, low, high
        return
    axis = spread.argmax()
    values = points[rows, axis]
    cut = np.median(values)
    left = values < cut if (values < cut).any() else values <= cut
    if not left.any() or left.all():
        yield rows, low, high
        return
    edge = values[~left].min()
    below, above = high.copy(), low.copy()
    below[axis] = above[axis] = edge
    yield from split(points, rows[left], leaf, low, below)
    yield from split(points, rows[~left], leaf, above, high)


def boxes(points: np.ndarray, leaf: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    open_ = np.full(points.shape[1], np.inf)
    rows, low, high = zip(*split(points, np.arange(len(points)), leaf, -open_, open_))
    return list(rows), np.array(low), np.array(high)


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(-1)


class Cell:
    """The vectors of one cell, or of one part of a crowded one, under a kd-tree of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.ids, self.vectors, self.directions = ids, vectors, directions
        points = vectors @ directions
        self.rows, self.low, self.high = boxes(points, LEAF)
        self.slack = 1e-9 * (1 + np.abs(points).max()) ** 2

    def nearest(self, query: int, vector: np.ndarray, limit: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of up to k nearest vectors found.

        ``limit``: a distance that k vectors of the whole table are known not to exceed.
        """
        away, ratio = box_distances(vector @ self.directions, self.low, self.high), stop_ratio()
        found, distance = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(away, kind="stable"):
            if away[leaf] > ratio * limit ** 2 + self.slack:
                break
            own = self.rows[leaf][self.ids[self.rows[leaf]] != query]
            found = np.concatenate((found, self.ids[own]))
            distance = np.concatenate((distance, np.sqrt(((self.vectors[own] - vector) ** 2).sum(1))))
            best = np.lexsort((found, distance))[:k]
            found, distance = found[best], distance[best]
            if len(found) == k:
                limit = min(limit, distance[-1])
        return found, distance


def search_cells(batches: Iterator[pa.RecordBatch], directions: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Answer queries from rows sorted by cell and part, where the vectors of each part precede its queries.

    Holds the vectors of one part and one batch of queries at a time.
    """
    at, held, cell = None, [], None
    for batch in batches:
        keys = np.stack([batch[name].cast(pa.int32()).to_numpy(zero_copy_only=False) for name in ("cell", "part", "asks")], 1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for first, last in zip(edges[:-1], edges[1:]):
            if first == last:
                continue
            run, (*key, asks) = batch.slice(first, last - first), keys[first]
            if key != at:
                at, held, cell = key, [], None
            ids, vectors = run["vec_id"].to_numpy(), matrix(run["vector"])
            if not asks:
                held.append((ids, vectors))
                continue
            if not held:
                continue
            cell = cell or Cell(*map(np.concatenate, zip(*held)), directions)
            found = [cell.nearest(*query, k) for query in zip(ids, vectors, run["limit"].to_numpy())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(near) for near, _ in found])), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                ["query_id", "vec_id", "score"])


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the vectors that can be compared: not null or zero, finite,
    and of the table's most common length."""
    vector = F.col("embedding").cast("array<double>")
    good = embeddings.where("vec_id is not null").select("vec_id", vector.alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    common = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.where(F.size("vector") == (common["length"] if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def search_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's k nearest vectors found.

    Both tables have vec_id and embedding. A query isn't its own neighbour. Ties go to the smaller
    vec_id. Queries that :func:`usable_vectors` leaves out get no rows.
    """
    spark = embeddings.sparkSession
    vectors, asked = usable_vectors(embeddings), usable_vectors(queries)
    schema = "query_id long, rank int, vec_id long, score double"
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], schema)
    sample_ids, known = np.array([r["vec_id"] for r in sample]), np.array([r["vector"] for r in sample])
    asked = asked.where(F.size("vector") == known.shape[1])
    directions = np.random.default_rng(SEED).standard_normal((known.shape[1], DIRECTIONS))
    total = vectors.count()
    _, low, high = boxes(known @ directions, max(1, len(known) * CELL // max(total, 1)))
    shared = spark.sparkContext.broadcast((sample_ids, known, directions, low, high))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, directions, low, high = shared.value
        for batch in batches:
            points = matrix(batch["vector"]) @ directions
            inside = [np.flatnonzero((low <= p).all(1) & (p < high).all(1))[0] for p in points]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(inside, pa.int32())], ["vec_id", "vector", "cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A query goes to the cells that may hold a point nearer than k points of the sample."""
        ids, known, directions, low, high = shared.value
        ratio = stop_ratio()
        for batch in batches:
            limits, cells = [], []
            for query, vector in zip(batch["vec_id"].to_pylist(), matrix(batch["vector"])):
                distance = np.sort(np.sqrt(((known[ids != query] - vector) ** 2).sum(1)))
                limits.append(distance[k - 1] if len(distance) >= k else np.inf)
                cells.append(np.flatnonzero(box_distances(vector @ directions, low, high) <= ratio * limits[-1] ** 2 + 1e-9))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(limits), pa.array(cells, pa.list_(pa.int32()))],
                                             ["vec_id", "vector", "limit", "cells"])

    placed = vectors.mapInArrow(place, "vec_id long, vector array<double>, cell int")
    crowd = placed.groupBy("cell").agg(F.ceil(F.count("*") / CELL).cast("int").alias("parts"))
    parts = F.broadcast(crowd)  # one row for each cell; their number follows from the bounded sample
    held = (placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), "parts").cast("int"))
            .select("cell", "part", F.lit(False).alias("asks"), "vec_id", "vector", F.lit(0.0).alias("limit")))
    sent = (asked.mapInArrow(visit, "vec_id long, vector array<double>, limit double, cells array<int>")
            .withColumn("cell", F.explode("cells")).join(parts, "cell")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("cell", "part", F.lit(True).alias("asks"), "vec_id", "vector", "limit"))

    rows = held.unionByName(sent).repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
    found = rows.mapInArrow(lambda batches: search_cells(batches, shared.value[2], k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every embedding whose vec_id is divisible by 100."""
    embeddings = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return search_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))

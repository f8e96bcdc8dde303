"""Clustering vectors around centroids by exact distances to shared subvectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.shared import shared_folder
from eventflow.llm.vectors import matrix, whole_numbers

#: Vectors that share dictionaries; bounds what a task holds at once.
CHUNK = 8192

ENCODED = "ids array<long>, widths array<int>, subvectors array<array<long>>, codes array<array<int>>"
SUMS = "cluster int, dimension int, total long, n long, distance long"
ASSIGNED = "vec_id long, cluster int, distance long"


def encode(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Blocks of dimensions as (distinct subvectors, the code of each row's), which give the points back.

    Starts from single dimensions and joins neighbouring blocks while working out a distance for each
    distinct pair costs less than one more lookup a row.
    """
    blocks = []
    for dimension in points.T:
        values, codes = np.unique(dimension, return_inverse=True)
        blocks.append((values[:, None], codes.astype(np.int32)))
    joined = True
    while joined:
        joined, wider = False, []
        while blocks:
            left = blocks.pop(0)
            if blocks:
                (a, x), (b, y) = left, blocks[0]
                pairs, codes = np.unique(x.astype(np.int64) * len(b) + y, return_inverse=True)
                if len(pairs) * (a.shape[1] + b.shape[1]) <= len(points):
                    blocks.pop(0)
                    left = np.hstack([a[pairs // len(b)], b[pairs % len(b)]]), codes.astype(np.int32)
                    joined = True
            wider.append(left)
        blocks = wider
    return blocks


def nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid, the smaller one on a tie, and its squared distance."""
    total, first = np.zeros((len(blocks[0][1]), len(centroids)), np.int64), 0
    for subvectors, codes in blocks:
        part = centroids[:, first : first + subvectors.shape[1]]
        total += ((subvectors[:, None, :] - part) ** 2).sum(axis=2)[codes]
        first += subvectors.shape[1]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def decode(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Ids and blocks of each chunk of vectors."""
    for row in range(batch.num_rows):
        widths = batch["widths"][row].values.to_numpy()
        parts = zip(widths, batch["subvectors"][row].values, batch["codes"][row].values)
        yield batch["ids"][row].values.to_numpy(), [(s.values.to_numpy().reshape(-1, w), c.values.to_numpy()) for w, s, c in parts]


def cluster_vectors(
    vectors: DataFrame, order: Column, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, chunk: int = CHUNK
) -> DataFrame:
    """Assign vectors (vec_id, embedding) to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Components become whole numbers of 1/scale, so every distance and mean is exact and doesn't
    depend on how rows are dealt. The first vectors by ``order`` start as centroids 0, 1, ...; each
    round moves a centroid to the floor of its vectors' mean, and one without vectors stays.

    Blocks of dimensions are dictionary-encoded once, a chunk of vectors at a time. A round works out
    the distance from each distinct subvector to each centroid and adds these up by code.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (its sums over the cluster
    and over all) and centroid. Vectors that are null, have another number of dimensions or a component
    that is null, not finite or beyond 2**27 / scale are left out, as are rows without a vec_id. Repeated
    rows count each time. With fewer vectors than clusters there are as many centroids as vectors.
    """
    shared_folder(vectors.sparkSession)
    points = whole_numbers(vectors.where("vec_id is not null"), [F.col("vec_id").cast("long").alias("vec_id")], scale, dimensions)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, chunk):
                own = batch.slice(first, chunk)
                blocks = encode(matrix(own["point"], dimensions))
                yield pa.RecordBatch.from_arrays([
                    pa.array([own["vec_id"].to_numpy()], pa.list_(pa.int64())), pa.array([[s.shape[1] for s, _ in blocks]], pa.list_(pa.int32())),
                    pa.array([[s.ravel() for s, _ in blocks]], pa.list_(pa.list_(pa.int64()))), pa.array([[c for _, c in blocks]], pa.list_(pa.list_(pa.int32()))),
                ], ["ids", "widths", "subvectors", "codes"])

    encoded = points.mapInArrow(encode_chunks, ENCODED).checkpoint()
    starts = points.orderBy(order, "vec_id", "point").limit(clusters).select("point").collect()
    centroids = np.array([row.point for row in starts], np.int64).reshape(-1, dimensions)

    def sums_by_cluster(now: np.ndarray) -> tuple[np.ndarray, list[list[int]], np.ndarray]:
        """Vectors of each cluster, the sum of each dimension and the sum of distances."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(now), dimensions), np.int64)
            n, distances = np.zeros(len(now), np.int64), np.zeros(len(now), np.int64)
            for batch in batches:
                for _, blocks in decode(batch):
                    cluster, distance = nearest(blocks, now)
                    n += np.bincount(cluster, minlength=len(now))
                    np.add.at(distances, cluster, distance)
                    first = 0
                    for subvectors, codes in blocks:
                        times = np.bincount(cluster * len(subvectors) + codes, minlength=len(now) * len(subvectors)).reshape(len(now), -1)
                        total[:, first : first + subvectors.shape[1]] += times @ subvectors
                        first += subvectors.shape[1]
            number, dimension = (x.ravel().astype(np.int32) for x in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (number, dimension, total.ravel(), n[number], distances[number])], ["cluster", "dimension", "total", "n", "distance"])

        rows = encoded.mapInArrow(add_up, SUMS).groupBy("cluster", "dimension").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n", "distance")]).collect()
        total = [[0] * dimensions for _ in now]
        n, distances = [0] * len(now), [0] * len(now)
        for row in rows:  # clusters x dimensions of them
            total[row.cluster][row.dimension], n[row.cluster], distances[row.cluster] = int(row.total), int(row.n), int(row.distance)
        return n, total, distances

    for _ in range(rounds if len(centroids) else 0):
        n, total, _ = sums_by_cluster(centroids)
        centroids = np.array([[t // count for t in sums] if count else old for count, sums, old in zip(n, total, centroids.tolist())], np.int64)
    inertia = sums_by_cluster(centroids)[2] if len(centroids) else []

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, blocks in decode(batch):
                cluster, distance = nearest(blocks, centroids)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = vectors.sparkSession.createDataFrame(
        [(i, own, sum(inertia), centroid) for i, (own, centroid) in enumerate(zip(inertia, centroids.tolist()))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return encoded.mapInArrow(assign, ASSIGNED).join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

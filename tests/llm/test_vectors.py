"""Clusters and hard negatives against plain loops over made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm.centroids import cluster_vectors, encode, nearest
from eventflow.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, cluster string, score string, point int"


@pytest.fixture(scope="module")
def rows():
    """Vectors with ties, a large group of copies and every kind of vector that takes no part."""
    r = random.Random(5)
    found = [(i, r.randrange(3), [r.choice([-0.5, -0.25, 0.0, 0.3, 0.75]) for _ in range(6)]) for i in range(200)]
    found += [(i, i % 3, found[7][2]) for i in range(200, 300)]
    found += [(300, None, found[3][2]), (301, 1, None), (302, 1, [0.5] * 5 + [None]), (303, 1, [0.5] * 5 + [math.nan]), (304, 1, [math.inf] * 6), (305, 1, []), (None, 1, found[3][2])]
    return found + found[20:23]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*row, "c", "s", 1) for row in rows], SCHEMA).repartition(3)


def whole(vector, scale):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * float(np.float32(x))) for x in vector]


def clusters_by_loops(rows, clusters, rounds):
    points = [(i, whole(v, 1024)) for i, _, v in rows if i is not None]
    points = [(i, p) for i, p in points if p and len(p) == 6]
    centroids = [p for _, p in sorted(points, key=lambda x: (hashlib.sha256(f"3:{x[0]}".encode()).hexdigest(), x[0], x[1]))[:clusters]]

    def closest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [closest(p)[1] for _, p in points]
        for k in range(len(centroids)):
            members = [p for (_, p), o in zip(points, own) if o == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *closest(p)[::-1]) for i, p in points]
    inertia = [sum(d for _, k, d in found if k == j) for j in range(len(centroids))]
    return sorted((i, k, d, inertia[k], sum(inertia), centroids[k]) for i, k, d in found)


def test_clusters_are_those_of_plain_loops(vectors, rows):
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    for clusters, rounds, chunk in ((8, 10, 50), (3, 1, 8192), (1, 0, 7), (400, 2, 100)):
        got = cluster_vectors(vectors, order, clusters, rounds, dimensions=6, chunk=chunk).collect()
        assert sorted(map(tuple, got)) == clusters_by_loops(rows, clusters, rounds)


def test_encoded_blocks_give_the_points_back():
    r = np.random.default_rng(1)
    for points in (r.integers(-9, 9, (500, 6)), np.repeat(r.integers(-9, 9, (3, 6)), 100, axis=0), r.integers(-9, 9, (1, 6))):
        blocks = encode(points)
        assert (np.hstack([subvectors[codes] for subvectors, codes in blocks]) == points).all()
        assert (nearest(blocks, points[:1])[1] == ((points - points[0]) ** 2).sum(axis=1)).all()
    assert len(encode(np.repeat(r.integers(-9, 9, (3, 6)), 100, axis=0))) < 6  # repeated subvectors share a block


def negatives_by_loops(rows, every, positives, negatives):
    own = [(i, label, whole(v, 256)) for i, label, v in rows if i is not None and label is not None]
    own = [x for x in own if x[2] is not None]
    out = []
    for a, label, p in {x[0]: x for x in own if x[0] % every == 0}.values():
        scored = sorted((-sum(x * y for x, y in zip(p, q)), i, other) for i, other, q in own if i != a)
        for minus, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [(i, -s) for s, i, other in scored if other != label and 30 * -minus <= 100 * -s <= 90 * -minus][:negatives]
            out += [(a, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_are_those_of_plain_loops(vectors, rows, monkeypatch):
    monkeypatch.setattr("eventflow.llm.hard_negatives.GUESS_ROWS", 40)
    for every, positives, negatives, at_once in ((10, 5, 10, 8192), (25, 2, 3, 4)):
        got = mine_negatives(vectors, F.col("vec_id") % every == 0, positives, negatives, anchors_at_once=at_once)
        assert sorted(map(tuple, got.collect())) == negatives_by_loops(rows, every, positives, negatives)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(nothing, F.col("vec_id")).count() == 0
    assert mine_negatives(nothing, F.lit(True)).count() == 0

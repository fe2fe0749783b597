from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from anemo.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster int, id string"


def clustered(vectors, clusters, rounds):
    """Plain clustering of {id: vector}."""
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    places = [whole[i] for i in first]

    def nearest(v):
        apart = [sum((a - b) ** 2 for a, b in zip(v, p)) for p in places]
        return apart.index(min(apart)), min(apart)

    for _ in range(rounds):
        members = [[] for _ in places]
        for v in whole.values():
            members[nearest(v)[0]].append(v)
        places = [[sum(c) // len(m) for c in zip(*m)] if m else p for m, p in zip(members, places)]
    return {i: nearest(v) for i, v in whole.items()}, places


@pytest.mark.parametrize("dimensions", [5, 6])
def test_equals_plain_clustering(spark, dimensions):
    rng = random.Random(3)
    vectors = {i: [rng.choice([-1, 0, 2]) + rng.gauss(0, 0.3) for _ in range(dimensions)] for i in range(300)}
    vectors |= {i: [0.5] * dimensions for i in range(300, 420)}
    odd = [[None] * dimensions, [float("nan")] * dimensions, [float("inf")] * dimensions, [1.0], None]
    rows = [(i, v, 1, "x") for i, v in vectors.items()] + [(900 + k, v, None, None) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    members, places = centroids.cluster_vectors(table, clusters=12, rounds=4, dimensions=dimensions)
    expected, expected_places = clustered(vectors, 12, 4)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in members.collect()} == expected
    assert [r["centroid"] for r in places.orderBy("cluster").collect()] == expected_places


def test_few_repeated_huge_and_no_vectors(spark):
    rows = [(1, [0.0, 0.0], 1, "x"), (1, [0.0, 0.0], 1, "x"), (None, [3e38, -3e38], 1, "x")]
    members, places = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2)
    assert members.count() == 3 and places.count() == 2
    for table in (rows[2:], []):
        members, places = centroids.cluster_vectors(spark.createDataFrame(table, SCHEMA), dimensions=2)
        assert members.count() == places.count() == 0

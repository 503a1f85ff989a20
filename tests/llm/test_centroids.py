"""Clusters against plain Python integers."""

import math
import random
from hashlib import sha256

import pytest

from branchbook.llm.centroids import clustered

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, vector string"


def expected(rows, clusters, rounds, dimensions):
    kept = []
    for vec_id, vector, *_ in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(1024 * x) for x in vector]))
    order = sorted(kept, key=lambda r: (r[0] is None, sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for k, own in groups.items():
            centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    placed = [(vec_id, *near(v)[::-1]) for vec_id, v in kept]
    return sorted(
        (vec_id, k, d, sum(e for _, j, e in placed if j == k), sum(e for *_, e in placed),
         sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for vec_id, k, d in placed
    )


@pytest.mark.parametrize("count", [0, 1, 5, 80])
def test_equals_plain_python(spark, count):
    numbers = random.Random(count)
    # Quarters are exact as floats, so both sides see the same components.
    rows = [(k // 2, [numbers.randint(-9, 9) / 4 for _ in range(6)], 1, "kept", None) for k in range(count)]
    rows += rows[:2]
    rows += [(900, None, 1, None, None), (901, [], 1, None, None), (902, [1.0] * 5, 1, None, None),
             (903, [1.0] * 5 + [None], 1, None, None), (904, [1.0] * 5 + [math.nan], 1, None, None),
             (905, [1.0] * 5 + [-math.inf], 1, None, None)]
    got = clustered(spark.createDataFrame(rows, SCHEMA), clusters=4, rounds=3, dimensions=6)
    assert sorted(map(tuple, got.collect())) == expected(rows, 4, 3, 6)


def test_large_components_do_not_overflow(spark):
    rows = [(k, [3e38 * (-1) ** k] * 64, 1, None, None) for k in range(10)]
    found = clustered(spark.createDataFrame(rows, SCHEMA), clusters=1, rounds=2).collect()
    assert [(r.distance, r.inertia) for r in found] == [(2**60, None)] * 10

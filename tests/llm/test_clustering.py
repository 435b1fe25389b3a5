"""K-means over column blocks against plain integer arithmetic on made-up vectors."""

import hashlib

import numpy as np

from ledgerflow.llm import clustering


def plain_k_means(rows, clusters, rounds):
    """``rows``: (vec_id, integers); returns what ``k_means`` promises, one tuple per row."""
    first = sorted(set(rows), key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [list(v) for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        chosen = [nearest(v)[1] for _, v in rows]
        for c in set(chosen):
            members = [v for (_, v), at in zip(rows, chosen, strict=True) if at == c]
            centroids[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    last = [(i, *nearest(v)) for i, v in rows]
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sum(e for _, e, k in last if k == c), sum(e for _, e, _ in last), marks[c]) for i, d, c in last)


def test_clusters_match_plain_arithmetic(spark):
    r = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(np.round(r.normal(size=(120, 6)) + r.integers(0, 3, (120, 1)), 2))]
    rows += [(5, rows[5][1]), (5, rows[6][1]), *[(500, [0.5] * 6)] * 40]  # repeated rows, an id with two vectors
    odd = [(900, None), (901, [1.0] * 5), (902, [None] + [1.0] * 5), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, []), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    scaled = [(i, tuple(int(np.floor(1024 * x)) for x in v)) for i, v in rows]
    for clusters, width in ((8, 4), (3, 6)):
        got = clustering.k_means(spark, table, clusters, rounds=3, dimensions=6, width=width)
        assert sorted(map(tuple, got.collect())) == plain_k_means(scaled, clusters, 3)
    few = clustering.k_means(spark, table.where("vec_id in (1, 2, 900)"), rounds=2, dimensions=6)
    assert sorted(map(tuple, few.collect())) == plain_k_means(scaled[1:3], 8, 2)
    assert clustering.k_means(spark, table.limit(0)).count() == 0

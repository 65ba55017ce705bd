"""Nearest vectors against all pairs."""

import numpy as np
from pyspark.sql import functions as F

from scorewright.llm.vector_search import VantageTree, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score int, shard string"


def plain(rows, k):
    sound = {i: np.array(v, dtype=np.float32).astype(float) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in sound if i % 5 == 0):
        others = [(-float((sound[q] * v).sum()), i) for i, v in sound.items() if i != q and len(v) == len(sound[q])]
        out[q] = [i for _, i in sorted(others)[:k]]
    return out


def test_exact_search_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    # Whole numbers give many ties; lengths differ.
    rows = [(k, rng.integers(-3, 4, 6).astype(float).tolist()) for k in range(900)]
    rows += [(k, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for k in range(900, 1300)]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [2.0, 1.0]]
    rows += [(k, v) for k, v in zip(range(1300, 1340, 5), odd, strict=True)] + [(None, [1.0] * 6), rows[0]]
    vectors = spark.createDataFrame([(*r, 1, 1, "s") for r in rows], SCHEMA)
    found = nearest_vectors(vectors, F.col("vec_id") % 5 == 0, k=7, shard_bytes=12_000).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(got[r.query_id])
    assert got == plain(rows, 7)
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_larger_factors_look_at_less_and_miss_little():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    points = centres[rng.integers(0, 40, 8000)] + rng.normal(size=(8000, 16)) * 0.3
    tree = VantageTree(points, np.arange(8000), leaf_rows=64)
    exact = np.argsort(-(points[:100] @ points.T), axis=1)[:, :10]
    for factor, least in ((1.0, 1.0), (1.5, 0.9)):
        query, row = tree.search(points[:100], 10, factor)
        recall = np.mean([np.isin(exact[q], row[query == q]).mean() for q in range(100)])
        assert recall >= least

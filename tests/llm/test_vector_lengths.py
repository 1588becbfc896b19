"""Neighbours by inner product among vectors of very different lengths."""

import numpy as np

from viewlens.llm.nearest import nearest_neighbours


def test_long_vectors_in_other_directions_are_found(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(3000, 16)) * random.lognormal(0, 1.0, size=(3000, 1))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect()
    best = {(q, int(v)) for q in range(0, 3000, 20) for v in [x for x in np.argsort(-(points @ points[q])) if x != q][:20]}
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.93 * len(best)

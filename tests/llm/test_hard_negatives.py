"""Hard negatives and their score intervals against brute force. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlens.llm.hard_negatives import encode, intervals, mine_hard_negatives, rotation_of

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force(rows, anchors, positives=5, negatives=10, low=30, high=90):
    out = []
    for a in anchors:
        label, vector = rows[a]
        score = {i: int(v @ vector) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == label][:positives]:
            fit = [i for i in order if rows[i][0] != label and low * score[p] <= 100 * score[i] <= high * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def points():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 24)) * 0.2
    rows = [(i, int(i % 6), (centres[i % 6] * draw.uniform(0.2, 3) + draw.normal(size=24) * 0.2).tolist()) for i in range(900)]
    rows += [(900 + i, i % 2, rows[7][2]) for i in range(60)]  # equal vectors under two labels
    return rows + [(960, 1, [0.0] * 24), (961, 9, rows[3][2])]


def test_results_equal_brute_force(spark, points):
    odd = [(970, None, [0.1] * 24), (971, 1, None), (972, 1, [None] * 24), (973, 1, [float("nan")] * 24), (None, 1, [0.1] * 24), (974, 1, [0.5]), points[5], points[5]]
    vectors = spark.createDataFrame(points + odd, SCHEMA).withColumn("code", F.lit("clash")).withColumn("rank", F.lit("clash"))
    chosen = [*range(0, 900, 90), 7, 930, 960, 961]
    anchors = vectors.where(F.col("vec_id").isin([*chosen, 971]))
    rows = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in points}
    assert sorted(map(tuple, mine_hard_negatives(vectors, anchors).collect())) == brute_force(rows, chosen)


def test_intervals_hold_the_true_products():
    draw = np.random.default_rng(4)
    for width in (3, 24, 64):
        vectors = np.floor(draw.normal(size=(300, width)) * draw.uniform(0, 300, size=(300, 1)))
        rotation = rotation_of(width)
        low, high = intervals(vectors[:40], *encode(vectors, rotation), rotation)
        product = vectors[:40] @ vectors.T
        assert (low <= product).all() and (product <= high).all()
        assert (high - low).mean() < 2 * (np.linalg.norm(vectors[:40], axis=1)[:, None] * np.linalg.norm(vectors, axis=1)).mean()


def test_empty_tables_give_no_negatives(spark, points):
    vectors = spark.createDataFrame(points, SCHEMA)
    assert mine_hard_negatives(vectors.where("false"), vectors).count() == 0
    assert mine_hard_negatives(vectors, vectors.where("false")).count() == 0

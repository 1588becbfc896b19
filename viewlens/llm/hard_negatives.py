"""Hard negatives for contrastive training: rows of other labels that score nearly like a match.

Vectors are kept as one-bit codes: the signs of the components after a random rotation, with the
alignment of code and vector. Popcounts between a code and the bit planes of a rotated anchor
estimate their product. By the Cauchy-Schwarz inequality, the part of the vector that lies
outside of its code can't add more than a known residual, so each estimate comes with an interval
that surely holds the true score. Candidates are judged by these intervals, and only those that
may still belong to the result are scored, in whole numbers. No result is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.llm.tables import saved

#: Vectors, and anchors, that one task compares at a time.
PART_ROWS = 4096
#: Anchors whose estimates are held at once.
BLOCK = 64
#: Bits by which an anchor's rotated components are rounded for the popcounts.
PLANES = 5
#: Products of vectors up to this length are exact in double precision.
LONGEST = 2.0**26

CODED = "vec_id long, label long, vector array<double>, code binary, alignment double, length double"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def rotation_of(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]


def encode(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, alignment, length): packed signs of the rotated vectors, the product of each
    direction with its code's, and each vector's length."""
    turned, length = vectors @ rotation, np.linalg.norm(vectors, axis=1)
    alignment = np.abs(turned).sum(axis=1) / (np.maximum(length, 1e-300) * np.sqrt(vectors.shape[1]))
    return np.packbits(turned >= 0, axis=1), np.minimum(alignment, 1.0), length


def intervals(anchors: np.ndarray, codes: np.ndarray, alignment: np.ndarray, length: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lowest, highest) possible product of every anchor with every coded vector."""
    turned = anchors @ rotation
    width = turned.shape[1]
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-300)
    level = np.rint((turned - low) / step).astype(np.uint8)
    # A component of a code is +1 or -1 over the root of the width: twice the sum over its set bits, less that of all.
    held = np.zeros((len(anchors), len(codes)))
    for plane in range(PLANES):
        bits = np.packbits((level >> plane) & 1, axis=1)
        for byte in range(codes.shape[1]):
            held += np.bitwise_count(bits[:, byte, None] & codes[None, :, byte]).astype(np.float64) * 2.0**plane
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    rounded = low + step * level
    along = (2 * (low * ones + step * held) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(width)
    rounding = np.linalg.norm(turned - rounded, axis=1, keepdims=True)
    size = np.linalg.norm(anchors, axis=1, keepdims=True)
    beside = np.sqrt(np.maximum(0.0, size**2 - np.maximum(0.0, np.abs(along) - rounding) ** 2))
    residual = length * (alignment * rounding + np.sqrt(np.maximum(0.0, 1 - alignment**2)) * beside + 1e-9 * size)
    middle = length * alignment * along
    return middle - residual, middle + residual


def _hopeful(low: np.ndarray, high: np.ndarray, sure: np.ndarray, k: int) -> np.ndarray:
    """Which candidates may be among the k best, given those that surely count."""
    if low.shape[1] <= k:
        return np.ones(low.shape, dtype=bool)
    certain = np.where(sure, low, -np.inf)
    return high >= -np.partition(-certain, k - 1, axis=1)[:, k - 1 : k]


def _compared(vectors: DataFrame, anchors: DataFrame, rotation: np.ndarray, found: Callable, schema: str) -> DataFrame:
    """`found(...)` over every part of the vectors with every part of the anchors."""
    sides = [(vectors, vectors.count()), (anchors, anchors.count())]
    parts = [max(1, -(-rows // PART_ROWS)) for _, rows in sides]
    own, other = "vector_part", "anchor_part"
    dealt = []
    for (rows, _), mine, theirs in zip(sides, parts, reversed(parts), strict=True):
        part = F.pmod(F.xxhash64("vec_id"), F.lit(mine)).cast("int").alias(own)
        dealt.append(rows.select(part, F.explode(F.sequence(F.lit(0), F.lit(theirs - 1))).alias(other), *rows.columns).groupBy("vector_part", "anchor_part"))
        own, other = other, own
    shared = vectors.sparkSession.sparkContext.broadcast(rotation)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [c.strip().split(" ")[0] for c in schema.split(",")]
        out = [[np.zeros(0, np.int64)] * len(names)]
        if left.num_rows and right.num_rows:
            codes = np.frombuffer(b"".join(left.column("code").to_pylist()), dtype=np.uint8).reshape(left.num_rows, -1)
            ids, labels, alignment, length = (left.column(c).to_numpy() for c in ("vec_id", "label", "alignment", "length"))
            whole = _matrix(left.column("vector"))
            for at in range(0, right.num_rows, BLOCK):
                some = right.slice(at, BLOCK)
                asked = _matrix(some.column("vector"))
                low, high = intervals(asked, codes, alignment, length, shared.value)
                out += found(ids, labels, whole, some, asked, low, high)
        return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)], names)

    return dealt[0].cogroup(dealt[1]).applyInArrow(compare, schema)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) with every component x as floor(scale * x), one row for each vec_id.

    Left out are rows where vec_id, label, the vector or a component is null, or a component not
    finite. Of rows that share a vec_id the one with the smallest label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.withColumn("vector", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best matches, the rows of other labels that score nearly as high.

    `vectors` has vec_id, label and embedding; `anchors` names some of its rows by vec_id. Vectors
    are taken as whole numbers (see `whole_vectors`), and a row's score is its product with the
    anchor. An anchor's positives are the `positives` best other rows of its label. For each,
    the `negatives` best rows of other labels follow whose score lies between `low` % and `high` %
    of the positive's. Higher scores come first, ties go to the smaller vec_id; where there are
    fewer rows, all count. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Vectors of another length than the commonest, and those
    longer than LONGEST after scaling, take no part. Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    whole = saved(whole.where(square <= LONGEST**2), "whole")
    widths = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if widths is None or not widths["width"]:
        return spark.createDataFrame([], result)
    rotation = rotation_of(widths["width"])
    shared = spark.sparkContext.broadcast(rotation)

    def code(batches):
        for batch in batches:
            codes, alignment, length = encode(_matrix(batch.column("vector")), shared.value)
            packed = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, packed, pa.array(alignment), pa.array(length)], [*batch.schema.names, "code", "alignment", "length"])

    coded = saved(whole.where(F.size("vector") == widths["width"]).mapInArrow(code, CODED), "codes")
    asked = saved(coded.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id").select("vec_id", "label", "vector"), "anchors")

    def matches(ids, labels, whole, some, asked, low_score, high_score):
        """(anchor, positive, score) of the best rows of each anchor's label."""
        anchor, label = (some.column(c).to_numpy() for c in ("vec_id", "label"))
        counts = (labels == label[:, None]) & (ids != anchor[:, None])
        hopeful = counts & _hopeful(low_score, high_score, counts, positives)
        for i, row in enumerate(hopeful):
            at = np.flatnonzero(row)
            scores = whole[at] @ asked[i]
            best = _first(scores, ids[at], positives)
            yield np.full(len(best), anchor[i]), ids[at[best]], scores[best]

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matched = _compared(coded, asked, rotation, matches, "anchor_id long, positive_id long, positive_score long")
    matched = matched.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    lists = matched.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("matches"))
    paired = saved(asked.join(lists, "vec_id").select("vec_id", "label", "vector", F.col("matches.positive_id").alias("positive_ids"), F.col("matches.positive_score").alias("positive_scores")), "matches")

    def near_misses(ids, labels, whole, some, asked, low_score, high_score):
        """(anchor, positive, score, negative, score) of the best rows in each positive's range."""
        anchor, label = (some.column(c).to_numpy() for c in ("vec_id", "label"))
        names, scores = some.column("positive_ids").to_pylist(), some.column("positive_scores").to_pylist()
        other = labels != label[:, None]
        for n in range(positives):
            asks = [i for i in range(len(names)) if len(names[i]) > n]
            if not asks:
                break
            score = np.array([scores[i][n] for i in asks], dtype=np.int64)
            floor, ceiling = (low * score / 100)[:, None], (high * score / 100)[:, None]
            least, most = low_score[asks], high_score[asks]
            possible = other[asks] & (most >= floor) & (least <= ceiling)
            hopeful = possible & _hopeful(least, most, possible & (least >= floor) & (most <= ceiling), negatives)
            for i, row, p in zip(asks, hopeful, score, strict=True):
                at = np.flatnonzero(row)
                s = (whole[at] @ asked[i]).astype(np.int64)
                inside = (low * p <= 100 * s) & (100 * s <= high * p)
                at, s = at[inside], s[inside]
                best = _first(s, ids[at], negatives)
                yield np.full(len(best), anchor[i]), np.full(len(best), names[i][n]), np.full(len(best), p), ids[at[best]], s[best]

    missed = _compared(coded, paired, rotation, near_misses, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = missed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

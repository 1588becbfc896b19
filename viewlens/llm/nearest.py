"""Approximate nearest neighbours by inner product: inverted lists with an adaptive scan.

Vectors are filed in lists by direction, after one more column has brought them all to the
same length: then the largest inner product belongs to the nearest direction. Within each probed list all vectors are rotated at
random and scanned in blocks of columns: after each block a hypothesis test estimates the full
product from the columns seen so far, and candidates that can hardly reach the query's current
best are given up. What remains is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlens.llm.tables import saved

#: Lists and the rotation are fitted on this many vectors at most; every vector is indexed.
SAMPLE_ROWS = 20_000
#: Columns that are added between two tests.
COLUMNS = 16
#: Standard errors that an estimate may lie below the current best before a candidate is given up.
CAUTION = 3.0
#: Vectors, and queries, of one list that one task scans together.
PART_ROWS = 4096


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _levelled(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors over the greatest length, with one more column that makes each as long as the longest.
    A query has 0 there, so its products keep their order."""
    x = x / longest
    return np.column_stack([x, np.sqrt(np.maximum(0.0, 1 - np.einsum("ij,ij->i", x, x)))])


def _centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Directions of spherical k-means."""
    random = np.random.default_rng(7)
    centres = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        own = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        held = np.bincount(own, minlength=lists) > 0
        centres[held] = _unit(sums[held])
    return centres


def _probes(sample: np.ndarray, levelled: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """Lists to probe so that sample vectors find this share of their k nearest others in the sample."""
    step = max(1, len(sample) // 500)
    asked = sample[::step]
    likeness = asked @ sample.T
    likeness[np.arange(len(asked)), np.arange(len(asked)) * step] = -np.inf
    nearest = np.argpartition(-likeness, min(k, len(sample)) - 1, axis=1)[:, :k]
    order = np.argsort(np.argsort(-(asked @ centres[:, :-1].T), axis=1, kind="stable"), axis=1)
    own = np.argmax(levelled @ centres.T, axis=1)
    needed = np.sort(np.take_along_axis(order, own[nearest], axis=1).ravel())
    return int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1


def scan(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, product) of each query's k best among the vectors, its own id left out."""
    width = vectors.shape[1]
    turned, norm = vectors @ rotation, np.linalg.norm(vectors, axis=1)
    out = []
    for at in range(0, len(queries), 128):
        some, own = queries[at : at + 128], query_ids[at : at + 128]
        some_turned, some_norm = some @ rotation, np.linalg.norm(some, axis=1)
        first = some @ vectors[: 8 * k].T  # the current best to beat
        first[own[:, None] == ids[None, : 8 * k]] = -np.inf
        best = np.sort(first, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(some), -np.inf)
        partial = some_turned[:, :COLUMNS] @ turned[:, :COLUMNS].T
        q, v = np.nonzero(own[:, None] != ids[None, :])
        total = partial[q, v]
        for seen in range(COLUMNS, width, COLUMNS):
            error = some_norm[q] * norm[v] * np.sqrt((1 - seen / width) / seen)
            hopeful = total * (width / seen) + CAUTION * error >= best[q]
            q, v = q[hopeful], v[hopeful]
            more = slice(seen, seen + COLUMNS)
            total = total[hopeful] + np.einsum("ij,ij->i", some_turned[q, more], turned[v, more])
        near = total >= best[q] - 1e-9 * (1 + some_norm[q] * norm[v])
        q, v = q[near], v[near]
        exact = np.einsum("ij,ij->i", some[q], vectors[v])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append((own[q[kept]], ids[v[kept]], exact[kept]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is neither null, empty or zero nor holds null or non-finite values."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """For each of `queries`, the k of `vectors` with the largest inner product.

    Both hold vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, which is
    the product of the original vectors in double precision; ties go to the smaller vec_id. A
    query's own vec_id is no candidate. The number of lists grows with the square root of the
    number of vectors. A query probes those whose directions suit it best, as many as it took to
    find the share `recall` of the nearest within the sample. Unusable vectors (see `usable`) and those of another than the commonest length take
    no part. An empty table gives an empty result. Repeated rows are candidates each.
    """
    spark = vectors.sparkSession
    vectors, queries = saved(usable(vectors), "vectors"), usable(queries)
    schema = "query_id long, rank int, vec_id long, score double"
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("count"), F.max(length).alias("longest")).orderBy(F.desc("count"), "width").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    width, rows, longest = sizes["width"], sizes["count"], sizes["longest"] or 1.0
    vectors, queries = (x.where(F.size("embedding") == width) for x in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    sample = _matrix(sample.column("embedding"))
    levelled = _levelled(sample, longest)
    lists = max(1, min(round(rows**0.5 / 2), len(sample) // 8))
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]
    centres = _centres(levelled, lists)
    probes = _probes(sample, levelled, centres, k, recall)
    fitted = spark.sparkContext.broadcast((centres, rotation))

    def file(batches):
        for batch in batches:
            own = np.argmax(_levelled(_matrix(batch.column("embedding")), longest) @ fitted.value[0].T, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), batch.column("vec_id"), batch.column("embedding")], ["list", "vec_id", "embedding"])

    def probe(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                near = np.argsort(-(_matrix(some.column("embedding")) @ fitted.value[0][:, :-1].T), axis=1, kind="stable")[:, :probes]
                rows = pa.array(np.repeat(np.arange(some.num_rows), near.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(near.ravel().astype(np.int32)), some.column("vec_id").take(rows), some.column("embedding").take(rows)], ["list", "vec_id", "embedding"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        else:
            found = scan(_matrix(left.column("embedding")), left.column("vec_id").to_numpy(), _matrix(right.column("embedding")), right.column("vec_id").to_numpy(), fitted.value[1], k)
        return pa.table(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    filed = "list int, vec_id long, embedding array<double>"
    held = saved(vectors.mapInArrow(file, filed), "lists")
    asked = saved(queries.mapInArrow(probe, filed), "probes")
    parts = lambda x, name: x.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))
    grid = parts(held, "v_parts").join(parts(asked, "q_parts"), "list")  # a row for each list: at most an eighth of SAMPLE_ROWS

    def dealt(x: DataFrame, own: str, other: str) -> DataFrame:
        """Each row's place in its list's grid of parts: one part on its own side, all on the other."""
        part = F.pmod(F.xxhash64("vec_id", "embedding"), F.col(f"{own}_parts")).cast("int")
        return x.join(F.broadcast(grid), "list").select("list", part.alias(f"{own}_part"), F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"), "vec_id", "embedding")

    key = ["list", "v_part", "q_part"]
    near = dealt(held, "v", "q").groupBy(key).cogroup(dealt(asked, "q", "v").groupBy(key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

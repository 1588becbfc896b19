"""Similarity join of documents on word n-grams, by partition-and-enumerate signatures.

Two sets whose Jaccard similarity reaches the threshold differ in a bounded number k of
elements. Sizes are cut into bands so that similar sets lie in the same band or in
neighbouring ones, and each band has its own k. The domain of shingles is cut into more than
k parts; k differences can't touch all of them, so similar sets agree on some part (for small
k: on some choice of parts), whose content is a signature. Every pair that shares a signature
is a candidate, and candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.llm.components import connected_components
from viewlens.llm.tables import saved, split_by_ids
from viewlens.llm.words import SET_BITS, SET_MASK, mix, shingle_sets, slices

#: Up to this many differences, choices of parts are signatures; beyond, single parts.
MOST_CHOSEN = 3
#: Wide enough to tell apart texts of some thousand words that just fail to be similar.
SKETCH_BITS = 1024
SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]


def set_ids(keys: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(size, id) of each text's set of shingles. Equal sets have equal ids."""
    bound = np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) << SET_BITS)
    total = np.zeros(len(keys) + 1, dtype=np.uint64)
    np.cumsum(mix(keys & SET_MASK), out=total[1:])
    size = np.diff(bound)
    return size, mix(total[bound[1:]] - total[bound[:-1]] + size.astype(np.uint64)).view(np.int64)


def _sketches(keys: np.ndarray, texts: int) -> np.ndarray:
    """Parities of the shingles that fall in each of SKETCH_BITS bins. Two sets differ in at
    least as many elements as their sketches in bits."""
    where = (keys >> SET_BITS) * np.uint64(SKETCH_BITS) + (mix(keys & SET_MASK) & np.uint64(SKETCH_BITS - 1))
    odd = np.bincount(where.astype(np.int64), minlength=texts * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(texts, SKETCH_BITS // 64)


def _band_ends(most: int, percent: int) -> np.ndarray:
    ends = [1]
    while len(ends) < 3 or ends[-3] < most:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends)


def signatures(keys: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) of every signature of the sets in `keys` (see `shingle_sets`)."""
    out_text, out = [], []
    ends = _band_ends(int(size.max(initial=0)), percent)
    text, code = (keys >> SET_BITS).astype(np.int64), keys & SET_MASK
    total = np.zeros(len(keys) + 1, dtype=np.uint64)
    np.cumsum(mix(code + np.uint64(1)), out=total[1:])
    for step in (0, 1):  # a set meets those of its own band in that band, and smaller ones in theirs' next
        band = np.searchsorted(ends, size) + step
        k = 2 * ends[band] * (100 - percent) // (100 + percent)
        spare = np.where(k > MOST_CHOSEN, -(-12 * k // 100) + 1, 2)
        parts = np.where((k > 0) & (size > 0), k + 1 + spare, 1)
        base = np.concatenate([[0], np.cumsum(parts)])
        part = ((code >> np.uint64(20)) * parts.astype(np.uint64)[text]) >> np.uint64(32)
        held = np.bincount(base[text] + part.astype(np.int64), minlength=base[-1])
        bound = np.concatenate([[0], np.cumsum(held)])
        content = total[bound[1:]] - total[bound[:-1]]
        owner = np.repeat(np.arange(len(size)), parts)
        name = mix((band[owner] * 2**32 + np.arange(len(owner)) - base[owner]).astype(np.uint64))
        # All agreeing parts may be nearly empty only if both sets have more such parts than are
        # spared; only such sets need signatures that many unrelated sets share.
        few = np.zeros(len(owner), dtype=bool)
        for least in (1, 0):
            low = np.bincount(owner[held <= least], minlength=len(size))
            few |= (held == least) & (low > spare)[owner]
        keep = (k > MOST_CHOSEN)[owner] & (size > 0)[owner] & ((held > 1) | few)
        out_text.append(owner[keep])
        out.append(mix(content[keep] + name[keep]))
        for n in range(1, MOST_CHOSEN + 1):
            own = np.flatnonzero((k == n) & (size > 0))
            cells = content[base[own][:, None] + np.arange(n + 3)] if len(own) else np.zeros((0, n + 3), dtype=np.uint64)
            for i, chosen in enumerate(combinations(range(n + 3), 3)):
                label = mix((band[own] * 2**32 + 2**31 + i).astype(np.uint64))
                out_text.append(own)
                out.append(mix(cells[:, chosen].sum(axis=1, dtype=np.uint64) + label))
    return np.concatenate(out_text), np.concatenate(out).view(np.int64)


def _described(docs: DataFrame, n: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            keys = shingle_sets(rows.column("text"), n)
            size, ids = set_ids(keys, rows.num_rows)
            sketch = _sketches(keys, rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(size), pa.array(ids), *(pa.array(x) for x in sketch.T.copy())], ["doc_id", "n_shingles", "set_id", *SKETCH])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, " + ", ".join(f"{s} long" for s in SKETCH))


def _signed(docs: DataFrame, n: int, percent: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for rows in slices(batches):
            keys = shingle_sets(rows.column("text"), n)
            size, ids = set_ids(keys, rows.num_rows)
            fresh = np.zeros(len(ids), dtype=bool)  # copies within a task add no signatures
            fresh[np.unique(ids, return_index=True)[1]] = True
            fresh &= ~np.isin(ids, seen)
            seen = np.concatenate([seen, ids[fresh]])
            text, signature = signatures(keys, np.where(fresh, size, 0), percent)
            yield pa.RecordBatch.from_arrays([pa.array(signature), pa.array(ids[text])], ["signature", "set_id"])

    return docs.select("text").mapInArrow(sign, "signature long, set_id long")


def _compared(pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The rows (a, b) of `pairs(a, b, text_a, text_b)` whose texts really are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half in slices(batches, "text_a"):
            for rows in slices(iter([half]), "text_b"):
                one, two = (shingle_sets(rows.column(c), n) for c in ("text_a", "text_b"))
                (size_1, id_1), (size_2, id_2) = set_ids(one, rows.num_rows), set_ids(two, rows.num_rows)
                both = np.sort(np.concatenate([one, two]))
                shared = both[1:][both[1:] == both[:-1]]
                common = np.bincount((shared >> SET_BITS).astype(np.int64), minlength=rows.num_rows)
                # A repeated doc_id can bring in a text other than the one meant.
                right = (id_1 == rows.column("a").to_numpy()) & (id_2 == rows.column("b").to_numpy())
                similar = right & (100 * common >= percent * (size_1 + size_2 - common))
                yield rows.select(["a", "b"]).filter(pa.array(similar))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _possible(one: Column, two: Column, percent: int) -> Column:
    """Whether two sets can be similar, judged by their sizes and sketches alone."""
    differing = sum((F.bit_count(one[s].bitwiseXOR(two[s])) for s in SKETCH), F.lit(0))
    small, large = F.least(one["n_shingles"], two["n_shingles"]), F.greatest(one["n_shingles"], two["n_shingles"])
    return (100 * small >= percent * large) & (differing * (100 + percent) <= (small + large) * (100 - percent))


def _possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate `pairs(a, b)` of set ids that can be similar, with a document of each set."""
    one, two = (sets.select(F.col("set_id").alias(x), F.col("doc").alias(f"doc_{x}"), F.col("traits").alias(f"traits_{x}")) for x in "ab")
    possible = _possible(F.col("traits_a"), F.col("traits_b"), percent)
    return saved(pairs.join(one, "a").join(two, "b").where(possible).select("a", "b", "doc_a", "doc_b"), "pairs")


def _links(near: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Similar pairs among `near(a, b, doc_a, doc_b)`."""
    involved = saved(near.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct(), "ids")
    _, some = split_by_ids(docs.select("doc_id", "text"), involved)
    texts = saved(some.join(involved, "doc_id"), "texts")
    named = lambda x: texts.select(F.col("doc_id").alias(f"doc_{x}"), F.col("text").alias(f"text_{x}"))
    return saved(_compared(near.join(named("a"), "doc_a").join(named("b"), "doc_b"), n, percent).distinct(), "links")


def _apart(near: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs of `near` that lie in different components of `joined(node, component)`."""
    one, two = (joined.select(F.col("node").alias(x), F.col("component").alias(f"in_{x}")) for x in "ab")
    placed = near.join(one, "a", "left").join(two, "b", "left")
    return placed.where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select(near.columns)


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of n-word shingles have a Jaccard similarity of percent/100 or more.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored): doc_id,
    n_shingles (size of its set) and component_id (smallest doc_id reachable over similar
    pairs, its own included). Words lie between white space and A-Z are lower-cased. A text of
    fewer than n words has its whole word sequence as its one shingle; a null, empty or blank
    text has none and is linked with nothing. Rows with a null doc_id count as documents; the
    smallest known doc_id names their component, null if there is none.

    Copies of a text stand for one set. Each signature first pairs its sets with the smallest
    of them. Of a set's pairs one is compared at first, and the others only if that left them
    apart. A last pass compares all sets that share a signature and are still apart, so no link
    that joins two components is missed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = saved(_described(docs, n), "sets")
    sets = saved(described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc"), F.first(F.struct("n_shingles", *SKETCH)).alias("traits")), "sets")
    lowest = F.min("set_id").over(Window.partitionBy("signature").orderBy("set_id"))
    groups = saved(_signed(docs, n, percent).withColumn("low", lowest).where("set_id != low").distinct(), "groups")
    tried = groups.select(F.col("low").alias("a"), F.col("set_id").alias("b")).distinct()
    near = _possible_pairs(tried, sets, percent)
    nearest = near.groupBy("b").agg(F.min(F.struct("a", "doc_a", "doc_b")).alias("pair")).select("pair.a", "b", "pair.doc_a", "pair.doc_b")
    links = _links(saved(nearest, "pairs"), docs, n, percent)
    joined = connected_components(links)
    others = saved(_apart(near, joined), "pairs")
    if not others.isEmpty():
        links = links.unionByName(_links(others, docs, n, percent))
        joined = connected_components(links)

    members = groups.select("signature", "set_id").unionByName(groups.select("signature", F.col("low").alias("set_id")).distinct())
    members = members.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    apart = members.groupBy("signature").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y")).where("n > 2 and x != y")
    members = saved(members.join(apart.select("signature"), "signature").join(sets.select("set_id", "traits"), "set_id"), "groups")
    one, two = members.alias("one"), members.alias("two")
    # The cheap bounds are part of the join, so a signature that many unlike sets share yields few pairs.
    apart = (F.col("one.signature") == F.col("two.signature")) & (F.col("one.set_id") < F.col("two.set_id")) & (F.col("one.component") != F.col("two.component"))
    missed = one.join(two, apart & _possible(F.col("one.traits"), F.col("two.traits"), percent)).select(F.col("one.set_id").alias("a"), F.col("two.set_id").alias("b"))
    missed = missed.distinct().join(tried, ["a", "b"], "left_anti")
    more = _links(_possible_pairs(missed, sets, percent), docs, n, percent)
    if not more.isEmpty():
        joined = connected_components(links.unionByName(more))

    component = described.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = component.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return component.join(names, "component", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

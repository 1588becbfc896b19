"""Mixing of sources to target weights, by systematic sampling.

Each source gets a share of the words to take. Its documents all expect the same number of
copies; these expectations are summed up along the source's documents from a random offset, and
a document is taken once for every whole number that the sum passes at it. Neighbours in that
order have similar sizes, so the words taken come close to the target, not only the copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.llm.tables import saved

#: Random offsets are multiples of one over this.
OFFSETS = 1 << 20


def count_words(text: Column) -> Column:
    """Number of words between white space (space, tab to carriage return); 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """`sources(source, source_size)` with `target`, the words to take from each.

    The sources, by name with null last, weigh `weights` in turn and share `share` times all
    words. A target stops at `most` times its source's size, and the others share what is left
    by weight, so every target is the lesser of that bound and of weight times one common level.
    Needs share <= most. The windows hold one row per source.
    """
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    weighed = sources.withColumn("weight", weight).withColumn("bound", most * F.col("source_size"))
    # Sources reach their bounds in order of bound over weight. At each, the level if all before it have.
    filling = Window.orderBy(F.col("bound") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("bound").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (share * F.sum("source_size").over(everything) - full) / open_weight)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.struct(F.col("bound") / F.col("weight"), "level"))
    level = F.coalesce(F.min(reached).over(everything)["level"], F.lit(float("inf")))
    return levels.withColumn("target", F.least("bound", F.col("weight") * level)).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0, carried: Sequence[str] = (), seed: int = 1) -> DataFrame:
    """How often each document is taken, so that sources are mixed by weight.

    Returns one row per row of `docs` (doc_id, source, text): doc_id, source, size (words of the
    text), source_size, target (words to take from its source, see `source_targets`), copies and
    the columns named in `carried`. No document is taken more than `most` times, rounded up. The
    same rows and seed give the same copies. A null or empty text has size 0; null is a source of
    its own; rows that repeat count each. Other columns are ignored.

    Documents are placed by one distributed sort, so that a source of any size is spread over
    many tasks; only its number of documents in each sorted part is summed up in one place.
    """
    source = F.col("source").cast("string").alias("source")
    sizes = saved(docs.select(F.col("doc_id").cast("long"), source, count_words(F.col("text").cast("string")).alias("size"), *carried), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)

    # Sizes rise along one random half of a source and fall along the other, which evens out what
    # the larger documents of a step take too much or too little.
    chance = F.xxhash64(F.lit(seed), "doc_id", "size")
    falling = chance % 2 != 0
    order = ["source", falling, F.when(falling, -F.col("size")).otherwise(F.col("size")), chance, "doc_id"]
    placed = saved(sizes.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("place", 33).alias("part")  # the rest counts the rows of a part
    parts = placed.groupBy("source", part).agg(F.min("place").alias("begin"), F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("source").orderBy("part")) - F.col("held")
    parts = parts.select("source", "part", "begin", before.alias("before"))
    parts = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select("p.*", "source_size", "target")

    here = placed.withColumn("part", part).alias("d")
    both = here.join(parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part")))
    expected = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("d.source")), F.lit(OFFSETS)) / OFFSETS
    rank = F.col("before") + F.col("place") - F.col("begin")
    passed = lambda n: F.floor(offset + (expected - F.floor(expected)) * n)
    copies = F.floor(expected) + passed(rank + 1) - passed(rank)
    return both.select("d.doc_id", "d.source", "d.size", "source_size", "target", copies.cast("int").alias("copies"), *(F.col(f"d.{c}") for c in carried))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: doc_id, source and text of every document taken, once per copy.

    Takes the options of `mix_sources`. `copy` counts a document's copies from 1.
    """
    taken = mix_sources(docs, carried=["text"], **options).where("copies > 0")
    return taken.select("doc_id", "source", "text", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))

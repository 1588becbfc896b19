"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.session import run_dir

#: Bits of one row of a bitmap, and bits for each id, which let one other row in sixteen through.
BITMAP_BITS = 32_768
BITS_PER_ID = 16


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back, so that the work
    below it runs once and a lost executor costs no recomputation."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of `docs` whose doc_id is surely not in `ids(doc_id)`, and the others: all whose id
    is in it, and a few more.

    The ids reach the tasks as a bitmap of two bytes for each, so whole texts need no shuffle to be
    told apart. What is left of a join by doc_id then moves the second part only.
    """
    ids = saved(ids.select("doc_id").where("doc_id is not null").distinct(), "ids")
    rows = 1 + ids.count() * BITS_PER_ID // BITMAP_BITS
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(rows * BITMAP_BITS))
    bucket, bits = free_name(docs, "bucket"), free_name(docs, "bits")
    row, at = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    bitmap = ids.groupBy(row.alias(bucket)).agg(F.bitmap_construct_agg(at).alias(bits))
    marked = docs.withColumn(bucket, row).join(F.broadcast(bitmap), bucket, "left")
    byte = F.conv(F.hex(F.substring(F.col(bits), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.col("doc_id").isNotNull() & (F.getbit(byte, (at % 8).cast("int")) == 1), F.lit(False))
    return marked.where(~held).select(docs.columns), marked.where(held).select(docs.columns)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is not in `ids(doc_id)`, unchanged."""
    others, some = split_by_ids(docs, ids)
    return others.unionByName(some.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns))

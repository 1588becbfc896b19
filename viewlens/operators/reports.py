"""Ordered report tables: every row gets a `position` so order survives any consumer.

Positions are computed without a global single-partition sort of the rows:
rows are counted per distinct ordering value (or per date), a running sum over
that small table gives each value's offset, and the offsets are joined back.
The input is saved once first, since both the counts and the rows read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.session import materialize


def position_by_value_desc(df: DataFrame, value: str) -> DataFrame:
    """position = 1 + number of rows with a strictly greater `value`; NULL ranks last.

    The ordered window runs over distinct values only.
    """
    df = materialize(df)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(value).alias("_v"), (1 + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long").alias("position")
    )
    return df.join(offsets, df[value].eqNullSafe(offsets["_v"])).drop("_v")


def _date_offsets(df: DataFrame, date_col: str) -> DataFrame:
    """Rows on earlier dates, per date (one row per date)."""
    per_date = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_date.select(date_col, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))


def position_by_date_then_value_desc(df: DataFrame, date_col: str, value: str) -> DataFrame:
    """Order date ascending, then `value` descending; equal (date, value) share a position."""
    df = materialize(df)
    w = Window.partitionBy(date_col).orderBy(F.col(value).desc())
    ranked = df.withColumn("_r", F.rank().over(w))
    return (
        ranked.join(F.broadcast(_date_offsets(df, date_col)), date_col)
        .withColumn("position", (F.col("_before") + F.col("_r")).cast("long"))
        .drop("_r", "_before")
    )


def position_by_date_then_key(df: DataFrame, date_col: str, key: str) -> DataFrame:
    """Order date ascending, then `key` ascending in byte order; positions are unique."""
    df = materialize(df)
    w = Window.partitionBy(date_col).orderBy(F.col(key).asc())
    ranked = df.withColumn("_r", F.row_number().over(w))
    return (
        ranked.join(F.broadcast(_date_offsets(df, date_col)), date_col)
        .withColumn("position", (F.col("_before") + F.col("_r")).cast("long"))
        .drop("_r", "_before")
    )


def top_by_value_desc(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose position (1 + rows with strictly greater value) is at most n.

    Only the n largest distinct values can qualify, so a distributed top-n of
    the per-value counts picks them; ties at the boundary are all kept.
    """
    df = materialize(df)
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.orderBy(F.col(value).desc()).limit(n)
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = best.select(
        F.col(value).alias("_v"), (1 + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long").alias("position")
    ).where(F.col("position") <= n)
    return df.join(F.broadcast(offsets), df[value] == offsets["_v"]).drop("_v")


def preview(df: DataFrame, order: list, n: int = 5) -> DataFrame:
    """The first n rows in the given order, numbered 1..n."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))

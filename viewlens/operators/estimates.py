"""Cheap estimates for very large audiences: sketches, quantiles and panels.

Distinct boxes are counted with HyperLogLog sketches (Apache DataSketches via
Spark's `hll_sketch_agg`). A sketch is built once per channel and date; the
day's total is the union of that day's channel sketches, so the raw spans are
read only once. At small cardinalities a sketch stays in its exact list/set
mode, so counts below about a thousand are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.operators import metrics

CHANNEL_LG_K = 14  # about 0.8% standard error
DAILY_LG_K = 16  # about 0.4% standard error


def approx_daily_viewers(spans: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    return spans.groupBy(F.col("date").alias("view_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("MAC_ID", lg_k)).alias("approx_viewers")
    )


def approx_channel_reach(spans: DataFrame, lg_k: int = CHANNEL_LG_K) -> DataFrame:
    sketches = spans.groupBy("channel", F.col("date").alias("view_date")).agg(
        F.hll_sketch_agg("MAC_ID", lg_k).alias("sk")
    )
    totals = sketches.groupBy("view_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("approx_total")
    )
    per_channel = sketches.where(F.col("channel").isNotNull()).select(
        "channel", "view_date", F.hll_sketch_estimate("sk").alias("approx_viewers")
    )
    return per_channel.join(F.broadcast(totals), "view_date").select(
        "channel",
        "view_date",
        "approx_viewers",
        "approx_total",
        F.when(F.col("approx_total") > 0, F.col("approx_viewers") / F.col("approx_total")).alias("reach"),
    )


def approx_viewing_quantiles(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of box-day viewing minutes per date.

    `percentile_approx` returns members of the set with rank error at most
    1/accuracy of the count.
    """
    per_box = metrics.device_daily_minutes(spans).where(F.col("MAC_ID").isNotNull())
    q = F.percentile_approx("total_viewing_minutes", [0.5, 0.9, 0.99], accuracy)
    return per_box.groupBy("date").agg(q.alias("q")).select(
        "date",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def heavy_hitter_channels(spans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Named channels holding at least `min_share` of all viewer-minutes, unnamed channels included.

    Per-channel totals are combined map-side, so each task holds one counter
    per channel it has seen (bounded by the channel catalogue, not by rows);
    the shares are then exact.
    """
    per_channel = spans.where(F.col("MAC_ID").isNotNull()).groupBy("channel").agg(F.sum("minutes").alias("m"))
    # One row per channel, so the window without partitions stays small.
    share = F.col("m") / F.sum("m").over(Window.partitionBy())
    return (
        per_channel.select("channel", share.alias("est_share"))
        .where(F.col("channel").isNotNull() & (F.col("est_share") >= min_share))
    )


def panel_boxes(events: DataFrame, rate: float, salt: str = "panel") -> DataFrame:
    """Events of a fixed random panel of boxes: a box is in the panel when the
    hash of its id falls below `rate`, so the same boxes stay in it every day."""
    bucket = F.pmod(F.xxhash64(F.lit(salt), F.col("mac")), F.lit(1_000_000))
    return events.where(F.col("mac").isNotNull() & (bucket < F.lit(int(rate * 1_000_000))))


def panel_hours(spans: DataFrame, rate: float) -> DataFrame:
    """Channel hours per date estimated from panel boxes, scaled by 1 / rate."""
    return (
        spans.where(F.col("channel").isNotNull())
        .groupBy("channel", "date")
        .agg(F.sum("duration").alias("m"), F.count_distinct("MAC_ID").alias("panel_boxes"))
        .select(
            "channel",
            "date",
            "panel_boxes",
            (F.col("m") / 60.0).alias("panel_hours"),
            (F.col("m") / 60.0 / rate).alias("estimated_hours"),
        )
    )

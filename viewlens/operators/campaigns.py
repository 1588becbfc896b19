"""Delivery of advertising campaigns: how many boxes their spots reached, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.session import materialize


def campaign_delivery(spans: DataFrame, spots: DataFrame) -> DataFrame:
    """Boxes that a campaign's spots reached exactly n times, for every n that occurs.

    `spots` has a row per broadcast: campaign, channel and minute (a timestamp; seconds are
    ignored). A spot listed twice counts twice. A box is exposed if it is tuned to exactly that
    channel in that minute, standby included. The NULL box is never exposed, and a spot without
    a channel reaches nobody.

    The spots of a campaign on one channel and date become one sorted array, so a span of
    viewing meets them in one row however many there are, and no minute grid is needed.

    Returns campaign, exposures (from 1), viewers, viewers_at_least (boxes exposed that often or
    more) and reach (viewers_at_least over all boxes of `spans`).
    """
    minute = F.unix_seconds(F.date_trunc("minute", F.col("minute").cast("timestamp")))
    plans = (
        spots.select("campaign", "channel", minute.alias("at"))
        .groupBy("campaign", "channel", F.date_from_unix_date(F.floor(F.col("at") / 86400).cast("int")).alias("date"))
        .agg(F.collect_list("at").alias("spots"))
    )
    on_air = F.filter("spots", lambda at: (at >= F.col("span_start")) & (at < F.col("span_end")))
    seen = spans.where(F.col("MAC_ID").isNotNull()).select("MAC_ID", "channel", "date", "span_start", "span_end")
    # A left join keeps boxes that no spot reached: they count in the denominator.
    boxes = materialize(
        seen.join(plans, ["channel", "date"], "left")
        .groupBy("MAC_ID", "campaign")
        .agg(F.sum(F.coalesce(F.size(on_air), F.lit(0))).alias("exposures"))
    )
    everyone = boxes.agg(F.count_distinct("MAC_ID")).first()[0]
    counts = boxes.where("exposures > 0").groupBy("campaign", "exposures").agg(F.count("*").alias("viewers"))
    at_least = F.sum("viewers").over(Window.partitionBy("campaign").orderBy(F.desc("exposures")))
    return counts.withColumn("viewers_at_least", at_least).withColumn(
        "reach", F.col("viewers_at_least") / F.lit(everyone)
    )

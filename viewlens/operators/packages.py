"""Channel packages for media planning: which channels reach most boxes together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.session import materialize

PACKAGE_SCHEMA = "view_date date, step int, channel string, new_viewers long, package_viewers long, package_reach double"


def channel_package_reach(spans: DataFrame) -> DataFrame:
    """Each date's package, built by adding the channel that reaches most boxes not reached yet.

    Ties go to the smallest channel name; a package is complete when no channel adds a box. Returns
    view_date, step (from 1), channel, new_viewers, package_viewers and package_reach (the
    package's share of the boxes seen on the date). The NULL box and channel are left out.

    Boxes that watched the same channels on a date are counted together once, and every step reads
    these counts. All dates advance in the same step, so the number of steps is the length of the
    longest package, not the number of dates. Between steps the driver holds the packages: a row
    for each date and channel chosen.
    """
    spark = spans.sparkSession
    lineups = (
        spans.where(F.col("MAC_ID").isNotNull())
        .groupBy("date", "MAC_ID")
        .agg(F.sort_array(F.collect_set("channel")).alias("channels"))
        .groupBy("date", "channels")
        .agg(F.count("*").alias("boxes"))
    )
    lineups = materialize(lineups)
    seen = {r["date"]: r["boxes"] for r in lineups.groupBy("date").agg(F.sum("boxes").alias("boxes")).collect()}
    packages: dict = {date: [] for date in seen}
    reached = dict.fromkeys(seen, 0)
    steps: list[tuple] = []
    growing = set(seen)
    while growing:
        chosen = spark.createDataFrame([(date, packages[date]) for date in growing], "date date, package array<string>")
        unreached = lineups.join(F.broadcast(chosen), "date").where(~F.arrays_overlap("channels", "package"))
        gains = unreached.select("date", F.explode("channels").alias("channel"), "boxes").groupBy("date", "channel").agg(F.sum("boxes").alias("gain"))
        best = gains.groupBy("date").agg(F.min(F.struct((-F.col("gain")).alias("loss"), "channel")).alias("b")).collect()
        growing = set()
        for date, (loss, channel) in best:
            packages[date].append(channel)
            reached[date] -= loss
            steps.append((date, len(packages[date]), channel, -loss, reached[date], reached[date] / seen[date]))
            growing.add(date)
    return spark.createDataFrame(steps, PACKAGE_SCHEMA)

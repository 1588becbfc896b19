"""Viewing told apart from sets that were left on with nobody watching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.columns import daypart, is_standby
from viewlens.operators.timeline import MINUTE, day_spans


def attention_limits(intervals: DataFrame, share: float = 0.95, standby_code: str = "SSTAND") -> DataFrame:
    """Minutes after which viewers of each part of the day have nearly always acted again.

    An interval ends when somebody uses the box. `share` of the intervals that begin in a part
    of the day, standby and each box's unfinished last one left out, end within `limit_minutes`.
    """
    watched = intervals.where(~is_standby("code", standby_code) & ~F.col("is_last"))
    minutes = ((F.col("end_secs") - F.col("start_secs")) / MINUTE).cast("long")
    return watched.groupBy(_part("start_secs").alias("daypart")).agg(
        F.percentile_approx(minutes, F.lit(share), F.lit(10_000)).alias("limit_minutes")
    )


def _part(secs: str) -> F.Column:
    return daypart(F.floor((F.col(secs) % 86400) / 3600))


def attended_spans(intervals: DataFrame, limits: DataFrame, standby_code: str = "SSTAND") -> DataFrame:
    """Day spans with `attended`: their viewing minutes while somebody was likely to watch.

    A viewer counts as present from the start of an interval until the limit of its part of the
    day; nobody watches in standby. A part of the day without a limit has none.
    """
    until = F.least("end_secs", F.coalesce(F.col("start_secs") + F.col("limit_minutes") * MINUTE, "end_secs"))
    present = F.when(is_standby("code", standby_code), F.col("start_secs")).otherwise(until)
    # One row for each part of the day.
    limited = intervals.withColumn("daypart", _part("start_secs")).join(F.broadcast(limits), "daypart", "left")
    spans = day_spans(limited.withColumn("present_until", present))
    minutes = (F.least("span_end", "present_until") - F.col("span_start")) / MINUTE
    return spans.withColumn("attended", F.greatest(F.lit(0), F.least("duration", minutes.cast("long"))))


def attended_viewing(spans: DataFrame) -> DataFrame:
    """Hours and reach of each named channel and date, as measured and without unattended time.

    Takes `attended_spans`. Both reaches are shares of the boxes seen on that date. The NULL box
    adds hours but is no viewer.
    """
    levels = (
        spans.rollup("date", "channel")
        .agg(
            (F.sum("duration") / 60).alias("hours"),
            (F.sum("attended") / 60).alias("attended_hours"),
            F.count_distinct("MAC_ID").alias("viewers"),
            F.count_distinct(F.when(F.col("attended") > 0, F.col("MAC_ID"))).alias("attending"),
            F.grouping_id().alias("level"),
        )
        .where(F.col("level") < 3)
    )
    of_day = F.max(F.when(F.col("level") == 1, F.col("viewers"))).over(Window.partitionBy("date"))
    share = lambda n: F.when(F.col("boxes") > 0, F.col(n) / F.col("boxes"))
    return (
        levels.withColumn("boxes", of_day)
        .where((F.col("level") == 0) & F.col("channel").isNotNull())
        .select("channel", "date", "hours", "attended_hours", share("viewers").alias("reach"), share("attending").alias("attended_reach"))
    )


def attended_averages(spans: DataFrame) -> DataFrame:
    """Average minutes per box and date, as measured and without unattended time."""
    per_box = spans.where(F.col("MAC_ID").isNotNull()).groupBy("date", "MAC_ID").agg(F.sum("duration").alias("m"), F.sum("attended").alias("a"))
    return per_box.groupBy("date").agg(F.avg("m").alias("average_minutes"), F.avg("a").alias("attended_minutes"))

"""What channels aired, inferred from the boxes, and how many watched it.

A box that stays on a channel goes on reporting the program it tuned in to. The program that most
fresh events on a channel name within a clock hour is therefore a better guide to what was on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.columns import epoch_date, epoch_timestamp

HOUR = 3600


def aired_programs(kept: DataFrame) -> DataFrame:
    """The program of each named channel and clock hour: channel, hour_secs, program_id.

    `kept` holds one event per box and minute (see `timeline.kept_events`). The program_id on most
    of them wins, the smallest id if several do; hours in which no event names one have no row.
    """
    votes = (
        kept.where(F.col("chname").isNotNull() & F.col("program_id").isNotNull())
        .groupBy(F.col("chname").alias("channel"), (F.col("minute_secs") - F.col("minute_secs") % HOUR).alias("hour_secs"), "program_id")
        .agg(F.count("*").alias("votes"))
    )
    winner = F.min(F.struct((-F.col("votes")).alias("fewest"), "program_id"))
    return votes.groupBy("channel", "hour_secs").agg(winner.alias("w")).select("channel", "hour_secs", "w.program_id")


def hourly_audience(hour_spans: DataFrame) -> DataFrame:
    """Minutes of each box on each named channel and clock hour, from spans cut every hour."""
    return (
        hour_spans.where(F.col("channel").isNotNull())
        .groupBy("channel", (F.col("span_start") - F.col("span_start") % HOUR).alias("hour_secs"), "MAC_ID")
        .agg(F.sum("minutes").alias("minutes"))
    )


def aired_program_audience(hour_spans: DataFrame, aired: DataFrame) -> DataFrame:
    """Audience of each channel, date and program aired, whatever program the boxes report.

    aired_hours: clock hours with the program in which any box was on the channel. viewers and
    viewer_minutes leave the NULL box out. average_audience: viewer_minutes over the minutes of
    the aired hours. Hours without a known program are gathered under a NULL program_id.
    """
    known = F.when(F.col("MAC_ID").isNotNull(), F.col("minutes")).otherwise(0)
    per_hour = hourly_audience(hour_spans).join(aired, ["channel", "hour_secs"], "left")
    return (
        per_hour.groupBy("channel", epoch_date("hour_secs").alias("date"), "program_id")
        .agg(
            F.size(F.collect_set("hour_secs")).cast("long").alias("aired_hours"),  # 24 at most
            F.count_distinct("MAC_ID").alias("viewers"),
            F.sum(known).cast("long").alias("viewer_minutes"),
        )
        .withColumn("average_audience", F.col("viewer_minutes") / (60 * F.col("aired_hours")))
    )


def airings(aired: DataFrame) -> DataFrame:
    """Runs of consecutive hours of one program on a channel: channel, start_secs, end_secs,
    program_id, and the start and program of the airing that ends where this one starts, if any.
    The windows hold a channel's schedule, a row per hour."""
    of_channel = Window.partitionBy("channel").orderBy("hour_secs")
    goes_on = (F.lag("hour_secs").over(of_channel) == F.col("hour_secs") - HOUR) & (F.lag("program_id").over(of_channel) == F.col("program_id"))
    runs = (
        aired.withColumn("begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("run", F.sum("begins").over(of_channel))
        .groupBy("channel", "run", "program_id")
        .agg(F.min("hour_secs").alias("start_secs"), (F.max("hour_secs") + HOUR).alias("end_secs"))
    )
    by_start = Window.partitionBy("channel").orderBy("start_secs")
    joins = F.lag("end_secs").over(by_start) == F.col("start_secs")
    return runs.select(
        "channel",
        "start_secs",
        "end_secs",
        "program_id",
        F.when(joins, F.lag("start_secs").over(by_start)).alias("lead_in_secs"),
        F.when(joins, F.lag("program_id").over(by_start)).alias("lead_in_program_id"),
    )


def program_lead_in(hour_spans: DataFrame, aired: DataFrame) -> DataFrame:
    """How many of an airing's viewers already watched the airing before it on the channel.

    One row per airing (see `airings`), with its viewers (the NULL box left out) and those of them
    who also watched the airing that ends exactly at its start. Without one, the lead-in's program,
    viewers and share are NULL; the share is NULL too where the airing has no viewers.

    Of the airings that a box watched on a channel, the lead-in can only be the one right before,
    so a window finds it without joining audiences with each other.
    """
    runs = airings(aired)
    hours = runs.withColumn("hour_secs", F.explode(F.sequence("start_secs", F.col("end_secs") - HOUR, F.lit(HOUR))))
    audience = hourly_audience(hour_spans).where(F.col("MAC_ID").isNotNull())
    watched = audience.join(hours, ["channel", "hour_secs"]).groupBy("channel", "start_secs", "lead_in_secs", "MAC_ID").agg(F.count("*").alias("seen"))
    before = F.lag("start_secs").over(Window.partitionBy("channel", "MAC_ID").orderBy("start_secs"))
    counts = (
        watched.withColumn("stayed", before == F.col("lead_in_secs"))
        .groupBy("channel", "start_secs")
        .agg(F.count("*").alias("viewers"), F.count_if("stayed").alias("stayed"))
    )
    both = runs.join(counts, ["channel", "start_secs"], "left").withColumn("viewers", F.coalesce("viewers", F.lit(0)).cast("long"))
    inherited = F.when(F.col("lead_in_secs").isNotNull(), F.coalesce("stayed", F.lit(0)).cast("long"))
    return both.select(
        "channel",
        epoch_timestamp("start_secs").alias("start"),
        "program_id",
        ((F.col("end_secs") - F.col("start_secs")) / HOUR).cast("long").alias("hours"),
        "viewers",
        "lead_in_program_id",
        inherited.alias("inherited_viewers"),
        F.when(F.col("viewers") > 0, inherited / F.col("viewers")).alias("inherited_share"),
    )

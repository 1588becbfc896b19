"""Daily audience metrics computed from day spans.

A day span is a stretch of one box's consecutive grid minutes on one state and
one date (see `timeline.day_spans`). Summing `duration` over spans equals
summing the per-row duration over the minute grid; summing `minutes` counts
grid rows; a box's spans never overlap, so summing `minutes` of non-NULL boxes
counts distinct viewer-minutes. None of these needs the grid itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.columns import daypart, epoch_date, epoch_timestamp
from viewlens.session import materialize





def _named(spans: DataFrame, drop_blank: bool = False) -> DataFrame:
    keep = F.col("channel").isNotNull()
    if drop_blank:
        keep = keep & (F.col("channel") != "")
    return spans.where(keep)


def channel_minutes(spans: DataFrame, drop_blank: bool = False) -> DataFrame:
    """Viewing minutes per named channel and date (whole numbers)."""
    return _named(spans, drop_blank).groupBy("channel", "date").agg(
        F.sum("duration").alias("total_minutes")
    )


def viewership_hours(spans: DataFrame, drop_blank: bool = False) -> DataFrame:
    """Hours per named channel and date: whole minutes summed, divided once."""
    return hours_of(channel_minutes(spans, drop_blank))


def hours_of(minutes: DataFrame) -> DataFrame:
    """Viewing minutes per channel and date as hours."""
    return minutes.select("channel", "date", (F.col("total_minutes") / 60.0).alias("total_viewership_hours"))


def channel_minute_changes(spans: DataFrame) -> DataFrame:
    """What spans that begin to count (`counts` = 1) or no longer do (-1) change in the viewing
    minutes and the number of spans per named channel and date."""
    return _named(spans).groupBy("channel", "date").agg(
        F.sum(F.col("counts") * F.col("duration")).alias("total_minutes"), F.sum("counts").alias("spans")
    )


def device_daily_minutes(spans: DataFrame) -> DataFrame:
    """Viewing minutes per box (NULL box included) and date, all channels."""
    return spans.groupBy("MAC_ID", "date").agg(
        F.sum("duration").cast("long").alias("total_viewing_minutes")
    )


def average_viewing_duration(spans: DataFrame) -> DataFrame:
    """Per date: all viewing minutes / distinct non-NULL boxes on the grid; NULL if none."""
    return spans.groupBy("date").agg(
        F.try_divide(F.sum("duration").cast("double"), F.count_distinct("MAC_ID").cast("double")).alias(
            "average_viewing_duration_minutes"
        )
    )


def daily_viewers(spans: DataFrame) -> DataFrame:
    """Distinct non-NULL boxes with any grid row, per date."""
    return spans.groupBy(F.col("date").alias("view_date")).agg(
        F.count_distinct("MAC_ID").alias("total_viewers")
    )


def channel_audience(spans: DataFrame) -> DataFrame:
    """Per channel (NULL included) and date: distinct non-NULL viewers and
    rating points (viewer-minutes of non-NULL boxes), in one aggregate."""
    return spans.groupBy("channel", F.col("date").alias("view_date")).agg(
        F.count_distinct("MAC_ID").alias("unique_viewers_per_channel"),
        F.sum(F.when(F.col("MAC_ID").isNotNull(), F.col("minutes")).otherwise(0))
        .cast("long")
        .alias("trp"),
    )


def channel_viewers(spans: DataFrame) -> DataFrame:
    return channel_audience(spans).select("channel", "view_date", "unique_viewers_per_channel")


def trp(spans: DataFrame) -> DataFrame:
    return channel_audience(spans).select("channel", "view_date", "trp")


def reach_and_trp(spans: DataFrame, reach_decimals: int | None = None) -> DataFrame:
    """Reach (channel viewers / the day's viewers) and rating points per named channel.

    The NULL channel gets no row, but its boxes count in the day's viewers.
    One rollup computes both levels (channel-date and date) in a single pass
    over the spans; a window over each date's rows (one per channel) attaches
    the day's total, so the timeline is built once and no join is needed.
    With `reach_decimals`, reach is rounded half up from the exact fraction
    using integer arithmetic.
    """
    levels = (
        spans.rollup("date", "channel")
        .agg(
            F.count_distinct("MAC_ID").alias("viewers"),
            F.sum(F.when(F.col("MAC_ID").isNotNull(), F.col("minutes")).otherwise(0)).cast("long").alias("trp"),
            F.grouping_id().alias("level"),
        )
        .where(F.col("level") < 3)
    )
    day = Window.partitionBy("date")
    with_total = levels.withColumn(
        "total_viewers", F.max(F.when(F.col("level") == 1, F.col("viewers"))).over(day)
    )
    n = F.col("viewers")
    d = F.col("total_viewers")
    if reach_decimals is None:
        reach = F.when(d > 0, n / d)
    else:
        scale = 10**reach_decimals
        reach = F.when(d > 0, F.floor((2 * scale * n + d) / (2 * d)) / float(scale))
    return with_total.where((F.col("level") == 0) & F.col("channel").isNotNull()).select(
        "channel", F.col("date").alias("view_date"), reach.cast("double").alias("reach"), "trp"
    )


def audience_changes(spans: DataFrame) -> DataFrame:
    """Change in viewers (`dv`) and in presence (`dp`) per channel, date and second `t`.

    Each span adds +1 viewer (if its box is non-NULL) and +1 presence at its start and removes them
    at its end. With a column `counts`, a span counts that many times.
    """
    counts = F.col("counts") if "counts" in spans.columns else F.lit(1)
    viewer = F.when(F.col("MAC_ID").isNotNull(), counts).otherwise(0)
    ends = spans.select(
        "channel",
        "date",
        F.explode(
            F.array(
                F.struct(F.col("span_start").alias("t"), viewer.alias("dv"), counts.alias("dp")),
                F.struct(F.col("span_end").alias("t"), (-viewer).alias("dv"), (-counts).alias("dp")),
            )
        ).alias("b"),
    )
    return ends.groupBy("channel", "date", F.col("b.t").alias("t")).agg(
        F.sum("b.dv").alias("dv"), F.sum("b.dp").alias("dp")
    )


def minute_segments(spans: DataFrame) -> DataFrame:
    """Constant-audience stretches per channel and date, from a sweep over spans."""
    return segments_of(audience_changes(spans))


def segments_of(changes: DataFrame) -> DataFrame:
    """Constant-audience stretches from all changes of a date's audiences.

    A running sum per channel and date gives the audience between consecutive boundaries. Returns
    channel, view_date, seg_start, seg_end (epoch seconds) and viewers, only where some grid row
    exists (presence > 0). A (channel, date) partition holds at most 1441 boundaries, however many
    boxes watch.
    """
    w = Window.partitionBy("channel", "date").orderBy("t")
    running = changes.select(
        "channel",
        "date",
        F.col("t").alias("seg_start"),
        F.lead("t").over(w).alias("seg_end"),
        F.sum("dv").over(w).alias("viewers"),
        F.sum("dp").over(w).alias("present"),
    )
    return running.where((F.col("present") > 0) & F.col("seg_end").isNotNull()).select(
        "channel", F.col("date").alias("view_date"), "seg_start", "seg_end", F.col("viewers").cast("long")
    )


def minute_ratings(spans: DataFrame) -> DataFrame:
    """Distinct non-NULL boxes per channel (NULL included) and minute with any grid row."""
    return ratings_of(minute_segments(spans))


def ratings_of(segments: DataFrame) -> DataFrame:
    """The audience of every minute of constant-audience stretches."""
    return segments.select(
        "channel",
        "view_date",
        F.explode(F.sequence(F.col("seg_start"), F.col("seg_end") - 60, F.lit(60))).alias("m"),
        F.col("viewers").alias("unique_viewers_per_minute"),
    ).select("channel", "view_date", epoch_timestamp("m").alias("datetime"), "unique_viewers_per_minute")


def peak_concurrent_viewers(spans: DataFrame) -> DataFrame:
    """Per named channel and date: the largest minute audience and the first minute reaching it."""
    seg = minute_segments(spans).where(F.col("channel").isNotNull())
    best = F.min(F.struct((-F.col("viewers")).alias("neg"), F.col("seg_start").alias("t")))
    return seg.groupBy("channel", "view_date").agg(best.alias("b")).select(
        "channel",
        "view_date",
        (-F.col("b.neg")).alias("peak_viewers"),
        epoch_timestamp("b.t").alias("peak_minute"),
    )


def dense_rank_in_date(hours: DataFrame, minutes_col: str = "total_minutes") -> DataFrame:
    """Dense rank of channels within their date by whole minutes, descending."""
    w = Window.partitionBy("date").orderBy(F.col(minutes_col).desc())
    return hours.withColumn("rank", F.dense_rank().over(w).cast("int"))


def rank_channels(spans: DataFrame, drop_blank: bool = False) -> DataFrame:
    """Every channel-date with its dense rank; ranks use whole minutes, so float
    sums never split a tie."""
    ranked = dense_rank_in_date(channel_minutes(spans, drop_blank))
    return ranked.select(
        "channel", "date", (F.col("total_minutes") / 60.0).alias("total_viewership_hours"), "rank"
    )


def top_channels(spans: DataFrame, n: int = 10, drop_blank: bool = False) -> DataFrame:
    """Channels with dense rank <= n per date; ties can give more than n rows.
    The rank filter sits next to its window, so Spark plans a per-date group limit."""
    return rank_channels(spans, drop_blank).where(F.col("rank") <= n)


def program_stats(spans: DataFrame) -> DataFrame:
    """Hours and distinct viewers per program id (NULL included) and date, with
    the program name and genre the grid carries."""
    return spans.groupBy("program_id", "date").agg(
        F.max("program_name").alias("program_name"),
        F.max("genre").alias("genre"),
        (F.sum("duration") / 60.0).alias("viewing_hours"),
        F.count_distinct("MAC_ID").alias("viewers"),
    ).select("program_id", "program_name", "genre", "date", "viewing_hours", "viewers")


def genre_daily_hours(spans: DataFrame) -> DataFrame:
    """Hours per genre text (NULL and unmapped together) and date, all channels."""
    return spans.groupBy("genre", "date").agg((F.sum("duration") / 60.0).alias("viewing_hours"))


def top_programs_by_genre(spans: DataFrame, n: int = 5) -> DataFrame:
    """The n most watched programs (dense rank) per genre and date."""
    per_program = (
        spans.where(F.col("program_id").isNotNull() & F.col("genre").isNotNull())
        .groupBy("genre", "date", "program_id")
        .agg(F.sum("duration").alias("m"), F.max("program_name").alias("program_name"))
    )
    w = Window.partitionBy("genre", "date").orderBy(F.col("m").desc())
    return (
        per_program.withColumn("rank", F.dense_rank().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("genre", "date", "program_id", "program_name", (F.col("m") / 60.0).alias("hours"), "rank")
    )


def satellite_share(spans: DataFrame) -> DataFrame:
    """Viewing minutes per satellite feed (NULL included) and date, with the date's share."""
    per_sat = spans.groupBy("sat", "date").agg(F.sum("duration").cast("long").alias("minutes"))
    w = Window.partitionBy("date")
    total = F.sum("minutes").over(w)
    return per_sat.select(
        "sat", "date", "minutes", F.when(total != 0, F.col("minutes") / total).alias("share")
    )


def standby_share(spans: DataFrame, standby_code: str = "SSTAND") -> DataFrame:
    """Grid minutes per named channel and date, and the part spent in standby."""
    standby = F.when(F.col("code") == standby_code, F.col("minutes")).otherwise(0)
    return (
        spans.where(F.col("channel").isNotNull())
        .groupBy("channel", "date")
        .agg(F.sum("minutes").cast("long").alias("grid_minutes"), F.sum(standby).cast("long").alias("standby_minutes"))
        .withColumn("share", F.col("standby_minutes") / F.col("grid_minutes"))
    )


def channel_daypart_hours(daypart_spans: DataFrame) -> DataFrame:
    """Hours per named channel, date and daypart, from spans cut every six hours."""
    hour = F.floor((F.col("span_start") % 86400) / 3600)
    return (
        daypart_spans.where(F.col("channel").isNotNull())
        .withColumn("date", epoch_date("span_start"))
        .withColumn("daypart", daypart(hour))
        .groupBy("channel", "date", "daypart")
        .agg((F.sum("duration") / 60.0).alias("hours"))
    )


def geo_cell_audience(spans: DataFrame) -> DataFrame:
    """Distinct boxes and viewer-minutes per one-degree cell and date."""
    located = spans.where(
        F.col("MAC_ID").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return (
        located.withColumn("cell_lat", F.floor("latitude").cast("int"))
        .withColumn("cell_lon", F.floor("longitude").cast("int"))
        .groupBy("cell_lat", "cell_lon", "date")
        .agg(F.count_distinct("MAC_ID").alias("viewers"), F.sum("minutes").cast("long").alias("viewer_minutes"))
    )


def always_on_boxes(spans: DataFrame, min_full_days: int = 3) -> DataFrame:
    """Boxes with at least `min_full_days` dates holding all 1440 grid minutes."""
    per_day = spans.where(F.col("MAC_ID").isNotNull()).groupBy("MAC_ID", "date").agg(F.sum("minutes").alias("m"))
    return (
        per_day.groupBy("MAC_ID")
        .agg(
            F.count_if(F.col("m") == 1440).cast("long").alias("full_days"),
            F.count(F.lit(1)).cast("long").alias("active_days"),
        )
        .where(F.col("full_days") >= min_full_days)
    )


def span_reach(spans: DataFrame) -> DataFrame:
    """Viewers, reach and hours of each named channel over the whole span.

    One rollup gives per-channel figures and the overall distinct boxes; a
    window over the (one row per channel) result attaches the overall count.
    """
    levels = spans.rollup("channel").agg(
        F.count_distinct("MAC_ID").alias("viewers"),
        (F.sum("duration") / 60.0).alias("hours"),
        F.grouping_id().alias("level"),
    )
    everyone = F.max(F.when(F.col("level") == 1, F.col("viewers"))).over(Window.partitionBy())
    return (
        levels.withColumn("all_boxes", everyone)
        .where((F.col("level") == 0) & F.col("channel").isNotNull())
        .select(
            "channel",
            "viewers",
            F.when(F.col("all_boxes") > 0, F.col("viewers") / F.col("all_boxes")).alias("reach"),
            "hours",
        )
    )


def viewing_frequency(spans: DataFrame) -> DataFrame:
    """Distribution of boxes by how many dates they watched each named channel."""
    days = (
        spans.where(F.col("MAC_ID").isNotNull() & F.col("channel").isNotNull())
        .groupBy("channel", "MAC_ID")
        .agg(F.count_distinct("date").alias("days"))
    )
    return days.groupBy("channel", "days").agg(F.count(F.lit(1)).alias("boxes"))


def cumulative_reach(spans: DataFrame) -> DataFrame:
    """Per named channel and date it was watched: distinct boxes that watched it
    on any date so far, and their share of all boxes seen so far. The NULL box is not
    counted, but dates on which only it watched a channel have their row.

    Each box counts once, on its first date (per channel, and overall); running
    sums over dates then give the cumulative distinct counts without revisiting
    earlier days. Every branch starts from the same distinct (channel, box,
    date) aggregate, so its shuffle is computed once and reused.
    """
    watched = materialize(spans.select("channel", "MAC_ID", "date").distinct())
    seen = watched.where(F.col("MAC_ID").isNotNull())
    named = watched.where(F.col("channel").isNotNull())
    new_viewers = (
        seen.where(F.col("channel").isNotNull())
        .groupBy("channel", "MAC_ID")
        .agg(F.min("date").alias("date"))
        .groupBy("channel", "date")
        .agg(F.count(F.lit(1)).alias("new_viewers"))
    )
    channel_dates = named.select("channel", "date").distinct()
    w = Window.partitionBy("channel").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    per_channel = channel_dates.join(new_viewers, ["channel", "date"], "left").withColumn(
        "cumulative_viewers", F.sum(F.coalesce("new_viewers", F.lit(0))).over(w).cast("long")
    )
    new_boxes = seen.groupBy("MAC_ID").agg(F.min("date").alias("date")).groupBy("date").agg(
        F.count(F.lit(1)).alias("new_boxes")
    )
    # One row per date of the span: a single ordered window is bounded.
    wd = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    so_far = (
        watched.select("date").distinct()
        .join(new_boxes, "date", "left")
        .withColumn("boxes_so_far", F.sum(F.coalesce("new_boxes", F.lit(0))).over(wd))
        .select("date", "boxes_so_far")
    )
    return per_channel.join(F.broadcast(so_far), "date").select(
        "channel",
        F.col("date").alias("view_date"),
        "cumulative_viewers",
        F.when(F.col("boxes_so_far") > 0, F.col("cumulative_viewers") / F.col("boxes_so_far")).alias(
            "cumulative_reach"
        ),
    )


def channel_share(spans: DataFrame) -> DataFrame:
    """Each named channel's share of the date's viewing minutes (all channels,
    NULL included, in the denominator); NULL when the date has no viewing."""
    levels = (
        spans.rollup("date", "channel")
        .agg(F.sum("duration").alias("m"), F.grouping_id().alias("level"))
        .where(F.col("level") < 3)
    )
    day_total = F.max(F.when(F.col("level") == 1, F.col("m"))).over(Window.partitionBy("date"))
    return (
        levels.withColumn("day_minutes", day_total)
        .where((F.col("level") == 0) & F.col("channel").isNotNull())
        .select(
            "channel",
            "date",
            F.col("m").cast("long").alias("minutes"),
            F.when(F.col("day_minutes") > 0, F.col("m") / F.col("day_minutes")).alias("share"),
        )
    )


def program_reach(spans: DataFrame) -> DataFrame:
    """Reach (program viewers / the day's viewers) and rating points (viewer-minutes)
    per non-NULL program id and date, with its name and genre."""
    levels = (
        spans.rollup("date", "program_id")
        .agg(
            F.count_distinct("MAC_ID").alias("viewers"),
            F.sum(F.when(F.col("MAC_ID").isNotNull(), F.col("minutes")).otherwise(0)).cast("long").alias("trp"),
            F.max("program_name").alias("program_name"),
            F.max("genre").alias("genre"),
            F.grouping_id().alias("level"),
        )
        .where(F.col("level") < 3)
    )
    total = F.max(F.when(F.col("level") == 1, F.col("viewers"))).over(Window.partitionBy("date"))
    return (
        levels.withColumn("total_viewers", total)
        .where((F.col("level") == 0) & F.col("program_id").isNotNull())
        .select(
            "program_id",
            "program_name",
            "genre",
            F.col("date").alias("view_date"),
            "viewers",
            F.when(F.col("total_viewers") > 0, F.col("viewers") / F.col("total_viewers")).alias("reach"),
            "trp",
        )
    )


def daypart_reach(daypart_spans: DataFrame) -> DataFrame:
    """Viewers of each named channel per date and daypart, and their share of the day's viewers.

    Takes spans cut every six hours. All dayparts of a date share one denominator, the boxes
    seen on that date; one rollup counts both levels, so the timeline is built once.
    """
    hour = F.floor((F.col("span_start") % 86400) / 3600)
    levels = (
        daypart_spans.select(
            "MAC_ID",
            epoch_date("span_start").alias("view_date"),
            F.struct("channel", daypart(hour).alias("daypart")).alias("slot"),
        )
        .rollup("view_date", "slot")
        .agg(F.count_distinct("MAC_ID").alias("viewers"), F.grouping_id().alias("level"))
        .where(F.col("level") < 3)
    )
    of_day = F.max(F.when(F.col("level") == 1, F.col("viewers"))).over(Window.partitionBy("view_date"))
    return (
        levels.withColumn("total_viewers", of_day)
        .where((F.col("level") == 0) & F.col("slot.channel").isNotNull())
        .select(
            "slot.channel",
            "view_date",
            "slot.daypart",
            "viewers",
            F.when(F.col("total_viewers") > 0, F.col("viewers") / F.col("total_viewers")).alias("reach"),
        )
    )


def channel_loyalty(spans: DataFrame, first_date: dt.date) -> DataFrame:
    """Share of each named channel's viewers who also watched it on the date before.

    `first_date`, where the span begins, has no date before it and gives no rows. A channel
    that only the NULL box watched has no viewers and a NULL loyalty. The window holds one row
    per date that a box watched a channel.
    """
    watched = spans.where(F.col("channel").isNotNull()).select("channel", "MAC_ID", "date").distinct()
    before = F.lag("date").over(Window.partitionBy("channel", "MAC_ID").orderBy("date"))
    returning = F.col("MAC_ID").isNotNull() & (F.date_add("before", 1) == F.col("date"))
    counts = (
        watched.withColumn("before", before)
        .where(F.col("date") > F.lit(first_date))
        .groupBy("channel", F.col("date").alias("view_date"))
        .agg(F.count("MAC_ID").alias("viewers"), F.count_if(returning).alias("returning_viewers"))
    )
    return counts.withColumn(
        "loyalty", F.when(F.col("viewers") > 0, F.col("returning_viewers") / F.col("viewers"))
    )

"""Jobs over the box timeline: each takes (spark, folder of input tables) and
returns a DataFrame. They share one construction of the timeline:

    tune_events -> kept events -> intervals (+ program lookup) -> day spans

and differ only in the final aggregate. The minute grid is expanded only by
jobs whose output lists minutes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import flow, metrics, programs as prog, reports, timeline
from viewlens.session import pin_utc, run_dir
from viewlens.settings import DEFAULT_RULES, GridRules
from viewlens.sources import tables
from viewlens.sources.files import write_grid_parquet

SIX_HOURS = 6 * 3600


# --- shared construction -------------------------------------------------


def enriched_intervals(events: DataFrame, mapping: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """Tuning intervals with program name and genre from one mapping row per id."""
    intervals = timeline.state_intervals(events, rules)
    return prog.lookup(intervals, prog.one_row_per_program(mapping))


def spans_from(events: DataFrame, mapping: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    return timeline.day_spans(enriched_intervals(events, mapping, rules), rules)


def grid_from(events: DataFrame, mapping: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """The published minute grid (twelve columns)."""
    return grid_of(spans_from(events, mapping, rules))


def grid_of(spans: DataFrame) -> DataFrame:
    """The minute grid of day spans.

    Spans are dealt by date before they become minutes, so that writers with a folder for each
    date open few files. Spark splits the dates that are too large for a task.
    """
    return timeline.grid_columns(timeline.expand_grid(spans.hint("rebalance", "date")))


def _inputs(spark: SparkSession, folder: str):
    pin_utc(spark)
    return tables.tune_events(spark, folder), tables.programs(spark, folder)


def spans_for(
    spark: SparkSession, folder: str, rules: GridRules = DEFAULT_RULES, with_programs: bool = False
) -> DataFrame:
    """Day spans of the tables in `folder`; program name and genre only when asked,
    so metrics that never read them skip the mapping lookup."""
    pin_utc(spark)
    events = tables.tune_events(spark, folder)
    if with_programs:
        return spans_from(events, tables.programs(spark, folder), rules)
    return timeline.day_spans(timeline.state_intervals(events, rules), rules)


# --- the grid and its pieces ----------------------------------------------


def minute_level_viewership(spark: SparkSession, folder: str) -> DataFrame:
    """The minute grid, written as Parquet partitioned by date and read back."""
    events, mapping = _inputs(spark, folder)
    path = run_dir(spark, "minute_level_viewership")
    write_grid_parquet(grid_from(events, mapping), path, dealt=True)
    return spark.read.parquet(path).select(*tables.GRID_FIELDS)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The grid saved as date-partitioned Parquet; returns the folder read back with `date`."""
    events, mapping = _inputs(spark, folder)
    path = run_dir(spark, "sink_parquet")
    write_grid_parquet(grid_from(events, mapping), path, dealt=True)
    return spark.read.parquet(path).select(*tables.GRID_FIELDS, "date")


def latest_event_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    events, _ = _inputs(spark, folder)
    return timeline.latest_event_per_minute(events)


def state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    events, _ = _inputs(spark, folder)
    return timeline.state_intervals_table(timeline.state_intervals(events))


def neighbor_times(spark: SparkSession, folder: str) -> DataFrame:
    events, _ = _inputs(spark, folder)
    spans = timeline.day_spans(timeline.state_intervals(events))
    return timeline.neighbor_times(timeline.expand_grid(spans))


def duration_capped(spark: SparkSession, folder: str) -> DataFrame:
    events, _ = _inputs(spark, folder)
    return timeline.sparse_durations(events, cap_minutes=DEFAULT_RULES.cap_minutes, null_code_counts=True)


def duration_uncapped(spark: SparkSession, folder: str) -> DataFrame:
    events, _ = _inputs(spark, folder)
    return timeline.sparse_durations(events, cap_minutes=None, null_code_counts=False)


# --- daily metrics --------------------------------------------------------


def viewership_hours(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.viewership_hours(spans_for(spark, folder))


def top_channels(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_channels(spans_for(spark, folder), n=10)


def rank_channels(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rank_channels(spans_for(spark, folder))


def average_viewing_duration(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_viewing_duration(spans_for(spark, folder))


def device_daily_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.device_daily_minutes(spans_for(spark, folder))


def daily_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_viewers(spans_for(spark, folder))


def channel_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.channel_viewers(spans_for(spark, folder))


def trp(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trp(spans_for(spark, folder))


def reach_and_trp(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.reach_and_trp(spans_for(spark, folder))


def minute_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.minute_ratings(spans_for(spark, folder))


def peak_concurrent_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.peak_concurrent_viewers(spans_for(spark, folder))


def program_stats(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.program_stats(spans_for(spark, folder, with_programs=True))


def genre_daily_hours(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.genre_daily_hours(spans_for(spark, folder, with_programs=True))


def top_programs_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_programs_by_genre(spans_for(spark, folder, with_programs=True), n=5)


def channel_daypart_hours(spark: SparkSession, folder: str) -> DataFrame:
    events, mapping = _inputs(spark, folder)
    intervals = timeline.state_intervals(events)
    return metrics.channel_daypart_hours(timeline.cut_spans(intervals, SIX_HOURS))


def daypart_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Reach of each channel per date and part of the day, for daypart planning."""
    events, _ = _inputs(spark, folder)
    return metrics.daypart_reach(timeline.cut_spans(timeline.state_intervals(events), SIX_HOURS))


def channel_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each channel's viewers who came back from the date before."""
    return metrics.channel_loyalty(spans_for(spark, folder), DEFAULT_RULES.span_start.date())


def satellite_share(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.satellite_share(spans_for(spark, folder))


def standby_share(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.standby_share(spans_for(spark, folder), DEFAULT_RULES.standby_code)


def geo_cell_audience(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.geo_cell_audience(spans_for(spark, folder))


def always_on_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.always_on_boxes(spans_for(spark, folder), min_full_days=3)


def span_reach(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.span_reach(spans_for(spark, folder))


def viewing_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.viewing_frequency(spans_for(spark, folder))


def cumulative_reach(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cumulative_reach(spans_for(spark, folder))


def week_over_week_hours(spark: SparkSession, folder: str, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """Channel hours of the span's first week against its second week."""
    minutes = metrics.channel_minutes(spans_for(spark, folder, rules))
    start = rules.span_start.date()
    week2 = start + dt.timedelta(days=7)
    end = start + dt.timedelta(days=14)
    in_w1 = (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(week2))
    in_w2 = (F.col("date") >= F.lit(week2)) & (F.col("date") < F.lit(end))
    weeks = minutes.groupBy("channel").agg(
        F.sum(F.when(in_w1, F.col("total_minutes")).otherwise(0)).alias("w1"),
        F.sum(F.when(in_w2, F.col("total_minutes")).otherwise(0)).alias("w2"),
    )
    return weeks.select(
        "channel",
        (F.col("w1") / 60.0).alias("week1_hours"),
        (F.col("w2") / 60.0).alias("week2_hours"),
        F.when(F.col("w1") != 0, (F.col("w2") - F.col("w1")) / F.col("w1")).alias("change"),
    )


def historical_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse history and the new span in one daily channel-hours series."""
    warehouse = tables.viewership_warehouse(spark, folder)
    past = (
        warehouse.where(F.col("channel").isNotNull())
        .select("MAC_ID", "datetime", "channel")
        .distinct()
        .groupBy("channel", F.to_date("datetime").alias("date"))
        .agg(F.count(F.lit(1)).alias("wm"))
    )
    span = metrics.channel_minutes(spans_for(spark, folder)).withColumnRenamed("total_minutes", "sm")
    both = past.join(span, ["channel", "date"], "full_outer")
    return both.select(
        "channel",
        "date",
        ((F.coalesce("wm", F.lit(0)) + F.coalesce("sm", F.lit(0))) / 60.0).alias("hours"),
        F.when(F.col("wm").isNotNull() & F.col("sm").isNotNull(), "both")
        .when(F.col("wm").isNotNull(), "warehouse")
        .otherwise("span")
        .alias("source"),
    )


# --- channel flow ---------------------------------------------------------


def _intervals(spark: SparkSession, folder: str) -> DataFrame:
    events, _ = _inputs(spark, folder)
    return timeline.state_intervals(events)


def channel_switches(spark: SparkSession, folder: str) -> DataFrame:
    return flow.channel_switches(timeline.day_spans(_intervals(spark, folder)))


def channel_spells(spark: SparkSession, folder: str) -> DataFrame:
    return flow.channel_spells(_intervals(spark, folder))


def channel_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return flow.channel_transition_matrix(_intervals(spark, folder))


def channel_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    run_dir(spark, "channel_flow_rank")  # makes sure a checkpoint folder is set
    return flow.channel_flow_rank(flow.channel_transition_matrix(_intervals(spark, folder)))


def device_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return flow.device_activity_profile(timeline.day_spans(_intervals(spark, folder)))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return flow.audience_overlap(timeline.day_spans(_intervals(spark, folder)))


# --- ordered reports ------------------------------------------------------


def hours_by_date_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.position_by_date_then_value_desc(viewership_hours(spark, folder), "date", "total_viewership_hours")


def reach_by_date_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.position_by_date_then_key(reach_and_trp(spark, folder), "view_date", "channel")


def report_hours(spark: SparkSession, folder: str) -> DataFrame:
    return reports.position_by_value_desc(viewership_hours(spark, folder), "total_viewership_hours")


def report_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reports.position_by_value_desc(reach_and_trp(spark, folder), "reach")


def report_trp(spark: SparkSession, folder: str) -> DataFrame:
    return reports.position_by_value_desc(reach_and_trp(spark, folder), "trp")


def report_top_devices(spark: SparkSession, folder: str) -> DataFrame:
    per_box = (
        device_daily_minutes(spark, folder)
        .where(F.col("MAC_ID").isNotNull())
        .groupBy("MAC_ID")
        .agg(F.avg("total_viewing_minutes").alias("avg_minutes"))
    )
    return reports.top_by_value_desc(per_box, "avg_minutes", 10)


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview(top_channels(spark, folder), ["date", "rank", "channel"], 5)


def channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each date's viewing minutes per named channel."""
    return metrics.channel_share(spans_for(spark, folder))


def program_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Reach and rating points per program and date."""
    return metrics.program_reach(spans_for(spark, folder, with_programs=True))

"""Estimate jobs: sketch counts, quantiles, heavy hitters and a sampled panel.
Each takes (spark, folder of input tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import estimates, timeline
from viewlens.plans.timeline_jobs import spans_for
from viewlens.session import pin_utc
from viewlens.sources import tables

PANEL_RATE = 0.25


def approx_daily_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_daily_viewers(spans_for(spark, folder))


def approx_channel_reach(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_channel_reach(spans_for(spark, folder))


def approx_viewing_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_viewing_quantiles(spans_for(spark, folder))


def heavy_hitter_channels(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.heavy_hitter_channels(spans_for(spark, folder))


def sampled_panel_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Channel hours per date from a quarter of the boxes, scaled up.

    The panel is chosen before the timeline is built, so only panel boxes'
    events are processed.
    """
    pin_utc(spark)
    events = estimates.panel_boxes(tables.tune_events(spark, folder), PANEL_RATE)
    spans = timeline.day_spans(timeline.state_intervals(events))
    return estimates.panel_hours(spans, PANEL_RATE)

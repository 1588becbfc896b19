"""Model and flag jobs. Each takes (spark, folder of input tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import flow, metrics, models, timeline
from viewlens.plans.timeline_jobs import spans_for
from viewlens.session import pin_utc
from viewlens.sources import tables


def device_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Viewer segments: KMeans over each box's share of viewing per genre."""
    return models.taste_clusters(spans_for(spark, folder, with_programs=True))


def hours_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day viewing hours per channel from a linear trend of its daily hours."""
    return models.hours_forecast(metrics.viewership_hours(spans_for(spark, folder)))


def next_channel_model(spark: SparkSession, folder: str) -> DataFrame:
    """Most likely next channel per current channel and part of the day."""
    pin_utc(spark)
    intervals = timeline.state_intervals(tables.tune_events(spark, folder))
    return models.next_channel_model(models.channel_moves(intervals))


def genre_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Genres for program ids missing from the mapping, from the channels they air on."""
    pin_utc(spark)
    mapping = tables.programs(spark, folder)
    known = mapping.where(F.col("program_id").isNotNull()).select("program_id").distinct()
    return models.infer_genres(spans_for(spark, folder, with_programs=True), known)


def viewing_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes flagged as always on, stuck on one channel, shared, or with clock faults."""
    pin_utc(spark)
    events = tables.tune_events(spark, folder)
    intervals = timeline.state_intervals(events)
    spans = timeline.day_spans(intervals)
    return models.viewing_anomalies(events, spans, flow.channel_spells(intervals))


def placeholder_mac_split(spark: SparkSession, folder: str) -> DataFrame:
    """The separate boxes found behind the shared placeholder id."""
    pin_utc(spark)
    return models.placeholder_boxes(tables.tune_events(spark, folder))


__all__ = [
    "device_taste_clusters",
    "hours_forecast",
    "next_channel_model",
    "genre_inference",
    "viewing_anomalies",
    "placeholder_mac_split",
]

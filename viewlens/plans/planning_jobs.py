"""Jobs for schedulers, planners and auditors: sessions, aired programs, channel packages and
restated figures. Each takes (spark, folder of input tables); jobs that write take the folder to
write to, and use a fresh one in the shared folder if none is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.functions.columns import epoch_timestamp
from viewlens.operators import attention, packages, restatements, schedule, sessions, timeline
from viewlens.plans.timeline_jobs import spans_for
from viewlens.session import materialize, pin_utc, run_dir
from viewlens.sources import files, tables


def viewing_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Continuous viewing of each box; the lengths of the sessions per date go to `<out>/session_lengths`."""
    pin_utc(spark)
    out = out or run_dir(spark, "viewing_sessions")
    found = sessions.viewing_sessions(timeline.state_intervals(tables.tune_events(spark, folder)))
    found.write.mode("overwrite").parquet(f"{out}/sessions")
    found = spark.read.schema(found.schema).parquet(f"{out}/sessions")
    files.write_tsv(sessions.session_lengths(found), f"{out}/session_lengths")
    return found


def _schedule(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(spans cut every hour, programs aired), from kept events that are saved once for both."""
    pin_utc(spark)
    kept = materialize(timeline.kept_events(tables.tune_events(spark, folder)))
    return timeline.cut_spans(timeline.intervals_of(kept), schedule.HOUR), schedule.aired_programs(kept)


def aired_program_audience(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Program audiences by what each channel aired; the inferred schedule goes to `<out>/schedule`."""
    spans, aired = _schedule(spark, folder)
    out = out or run_dir(spark, "aired_program_audience")
    files.write_tsv(aired.select("channel", epoch_timestamp("hour_secs").alias("hour"), "program_id"), f"{out}/schedule")
    return schedule.aired_program_audience(spans, aired)


def program_lead_in(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers that each airing takes over from the program before it."""
    return schedule.program_lead_in(*_schedule(spark, folder))


def channel_package_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Channels that together reach most boxes of a date, added one by one."""
    return packages.channel_package_reach(spans_for(spark, folder))


def hours_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each daily drop changed the viewing hours published before it."""
    pin_utc(spark)
    return restatements.hours_restatements(tables.tune_events(spark, folder))


def unattended_viewing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hours and reach without the time that sets were left on; average viewing per date goes to
    `<out>/average_viewing`, the limits that tell the two apart to `<out>/limits`."""
    pin_utc(spark)
    out = out or run_dir(spark, "unattended_viewing")
    intervals = timeline.intervals_of(materialize(timeline.kept_events(tables.tune_events(spark, folder))))
    limits = materialize(attention.attention_limits(intervals))
    spans = attention.attended_spans(intervals, limits)
    files.write_tsv(limits, f"{out}/limits")
    files.write_tsv(attention.attended_averages(spans), f"{out}/average_viewing")
    return attention.attended_viewing(spans)

"""What counts as an event's time. All texts are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from viewlens.functions.columns import event_time
from viewlens.operators import timeline
from viewlens.sources.tables import TUNE_EVENTS_SCHEMA

REAL = [("2024-01-01", "00:00:00"), ("2024-01-14", "23:59:59"), ("2024-01-10", "12:30:05")]
NOT_REAL = [
    ("2024-01-32", "10:00:00"), ("2024-01-10", "24:00:00"), ("2024-01-10", "10:60:00"), ("2024-01-10", "10:00:60"), ("2023-02-29", "10:00:00"),
    ("2024-01-10", "10:00:00\n"), ("2024-01-10", " 10:00:00"), ("2024-01-10", "10:00"), ("2024-1-10", "10:00:00"), ("2024-01-10", "10:00:00Z"),
    ("2024-01-10", "10:00:00.5"), ("0000-01-10", "10:00:00"), ("2024-01-10", None), (None, "10:00:00"), ("", ""),
]


def test_only_real_times_in_strict_form_count(spark):
    texts = spark.createDataFrame(REAL + NOT_REAL, "eventdate string, eventtime string")
    times = {(r[0], r[1]): r[2] for r in texts.withColumn("t", event_time().cast("timestamp_ntz")).collect()}
    assert {k: v for k, v in times.items() if v is not None} == {(d, t): dt.datetime.fromisoformat(f"{d} {t}") for d, t in REAL}
    events = texts.select(*[F.col(c) if c in texts.columns else F.lit("x").alias(c) for c in TUNE_EVENTS_SCHEMA.names])
    assert {(r.eventdate, r.eventtime) for r in timeline.counting_events(events).collect()} == set(REAL)


def test_kept_events_carry_only_what_outputs_need(spark):
    """Every column of a kept event is sorted and shuffled with it, and parsing by a format is slow."""
    kept = timeline.kept_events(spark.createDataFrame([], TUNE_EVENTS_SCHEMA))
    assert set(kept.columns) == {"mac", "minute_secs", "event_secs", "indextime", "chname", "program_id", "geo_location", "code", "sat", "ts"}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "gettimestamp" not in plan

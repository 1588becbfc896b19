"""The refresh stays equal to a full recompute when drops arrive late or empty a date.

All events are made up for the test.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from viewlens.operators import metrics, timeline
from viewlens.session import run_dir
from viewlens.streaming.incremental import EVENT_FIELDS, HOURS, RATINGS, TimelineStore

COLUMNS = "mac string, eventdate string, eventtime string, chname string, program_id string, geo_location string, code string, sat string, ts string, indextime string, source_file string"


def event(day: str, time: str, channel: str | None, drop: str) -> tuple:
    return ("aa:bb", day, time, channel, None, None, "TUNE", None, None, drop, f"events_{drop}.json")


def hours(frame):
    return {(r.channel, str(r.date), round(r.total_viewership_hours, 6)) for r in frame.collect()}


def drawn_events(seed: int = 5) -> list[list[tuple]]:
    """Four drops of events up to three days late, some in the same minute, some without a box."""
    draw = random.Random(seed)
    drops = []
    for d in range(4):
        day = lambda: f"2024-01-{4 + d - draw.choice([0, 0, 0, 1, 3]):02d}"
        time = lambda: f"{draw.choice([0, 9, 23]):02d}:{draw.choice([0, 1, 30, 59]):02d}:{draw.choice([0, 7]):02d}"
        drops.append(
            [
                (draw.choice(["a", "b", "c", None]), day(), time(), draw.choice(["One", "Two", None]), None, None, draw.choice(["TUNE", "SSTAND", None]), None, None, draw.choice("12"), f"events_{d}.json")
                for _ in range(12)
            ]
        )
    return drops


def test_every_batch_leaves_both_outputs_as_if_computed_anew(spark):
    store = TimelineStore(spark, run_dir(spark, "refresh-test"), compact_every=2)
    so_far = []
    for batch, drop in enumerate(drawn_events()):
        so_far += drop
        store.apply(spark.createDataFrame(drop, COLUMNS), batch, {"hours": HOURS, "ratings": RATINGS})
        spans = timeline.spans_of(spark.createDataFrame(so_far, COLUMNS))
        assert hours(store.published("hours")) == hours(metrics.viewership_hours(spans))
        ratings = store.published("ratings").select("channel", F.col("date").alias("view_date"), "datetime", "unique_viewers_per_minute")
        anew = metrics.minute_ratings(spans)
        assert ratings.exceptAll(anew).isEmpty() and anew.exceptAll(ratings).isEmpty()


def test_a_batch_does_not_read_events_of_days_it_has_none_on(spark):
    store = TimelineStore(spark, run_dir(spark, "refresh-test"))
    first, later = event("2024-01-01", "10:00:00", "One", "1"), event("2024-01-03", "10:00:00", "Two", "2")
    store.apply(spark.createDataFrame([first], COLUMNS), 0, {"hours": HOURS})
    first_day = (dt.date(2024, 1, 1) - dt.date(1970, 1, 1)).days
    # Made unreadable for the test.
    spark.createDataFrame([("no Parquet",)], "value string").write.mode("overwrite").text(f"{store.root}/kept/batch=0/day={first_day}")
    store.apply(spark.createDataFrame([later], COLUMNS), 1, {"hours": HOURS})
    assert hours(store.published("hours")) == hours(metrics.viewership_hours(timeline.spans_of(spark.createDataFrame([first, later], COLUMNS))))


def test_store_saves_only_what_outputs_need():
    """Every field of a saved event is written, read and sorted again by later drops."""
    assert EVENT_FIELDS == ["event_secs", "indextime", "chname", "program_id", "geo_location", "code", "sat"]

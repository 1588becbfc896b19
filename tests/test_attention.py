"""Campaign exposures and attended viewing, with hand-worked values. All events are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from test_planning import events_of
from viewlens.operators import attention, campaigns, timeline

ROWS = [
    ("a", "2024-01-01 10:00:00", "One", "TUNE", "d"),
    ("a", "2024-01-01 10:10:00", "Two", "TUNE", "d"),
    ("a", "2024-01-01 11:50:00", "One", "SSTAND", "d"),
    ("a", "2024-01-02 10:00:00", "One", "TUNE", "d"),
    ("b", "2024-01-01 10:05:00", "One", "TUNE", "d"),
    ("b", "2024-01-01 10:08:00", "Two", "TUNE", "d"),
    ("c", "2024-01-01 10:05:00", None, "TUNE", "d"),
    (None, "2024-01-01 10:05:00", "One", "TUNE", "d"),
]


def test_exposures(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 10, minute, 20)
    spots = [("x", "One", at(5)), ("x", "One", at(5)), ("x", "Two", at(8)), ("x", None, at(5)), ("y", "One", at(10)), ("y", "Three", at(5))]
    spots = spark.createDataFrame(spots, "campaign string, channel string, minute timestamp")
    found = campaigns.campaign_delivery(timeline.spans_of(events_of(spark, ROWS)), spots).collect()
    # Box a sees the doubled spot; b sees it and the one on Two; c is seen nowhere but counts.
    assert sorted(map(tuple, found)) == [("x", 2, 1, 2, 2 / 3), ("x", 3, 1, 1, 1 / 3)]


def test_no_spots(spark):
    spots = spark.createDataFrame([], "campaign string, channel string, minute timestamp")
    assert campaigns.campaign_delivery(timeline.spans_of(events_of(spark, ROWS)), spots).isEmpty()


def test_nobody_watches_after_the_limit_or_in_standby(spark):
    intervals = timeline.state_intervals(events_of(spark, ROWS))
    # Finished morning intervals last 10, 100 and 3 minutes.
    limits = attention.attention_limits(intervals, share=0.6)
    assert [tuple(r) for r in limits.collect()] == [("morning", 10)]
    spans = attention.attended_spans(intervals, limits)
    got = {(r.channel, str(r.date)): r for r in attention.attended_viewing(spans).collect()}
    two = got["Two", "2024-01-01"]
    assert (round(two.hours * 60), round(two.attended_hours * 60)) == (100, 10)
    # 13 minutes of viewing and the 730 of standby until midnight; box b's three minutes end by its next event.
    one = got["One", "2024-01-01"]
    assert (round(one.hours * 60), round(one.attended_hours * 60)) == (743, 13)
    assert got["One", "2024-01-02"].attended_reach == 0
    averages = {str(r.date): r for r in attention.attended_averages(spans).collect()}
    assert averages["2024-01-01"].attended_minutes == spans.where(F.col("date") == "2024-01-01").where("MAC_ID is not null").agg(F.sum("attended")).first()[0] / 3

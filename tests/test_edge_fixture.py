"""The twelve-row edge case table, with expected values worked out by hand
from the duration, tie and channel rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewlens.operators import metrics, timeline
from viewlens.plans.timeline_jobs import grid_from, spans_from
from viewlens.settings import DEFAULT_RULES
from viewlens.sources.tables import PROGRAMS_SCHEMA, TUNE_EVENTS_SCHEMA

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

# Made-up boxes A-E for this test; each row exercises one rule.
EDGE_ROWS = [
    ("A", "2024-01-01", "23:57:10", "News", "p1", "24.5,46.25", "TUNE", "s", "1", "01"),
    ("A", "2024-01-01", "23:57:50", "Sport", "p2", "24.5,46.25", "TUNE", "s", "2", "02"),
    ("A", "2024-01-02", "00:02:05", "News", "p1", "24.5,46.25", "TUNE", "s", "3", "03"),
    ("A", "2024-01-02", "00:04:00", "News", "p1", "24.5,46.25", "TUNE", "s", "4", "04"),
    ("B", "2024-01-01", "23:58:00", "News", "p1", "bad", "SSTAND", "s", "5", "05"),
    ("B", "2024-01-02", "00:01:00", None, None, None, "TUNE", "s", "6", "06"),
    ("B", "2024-01-02", "00:03:30", "Sport", "p9", "24.5", "SSTAND", "s", "7", "07"),
    ("C", "2024-01-02", "10:00:00", "Kids", "p3", "1,2", None, "s", "8", "08"),
    ("C", "2024-01-02", "10:15:00", "", "p3", "1,2", "TUNE", "s", "9", "09"),
    ("D", "2024-01-02", "12:00:00", "Kids", "p3", "1,2", "TUNE", "s", "10", "10"),
    ("D", "2024-01-02", "12:00:00", "Movies", "p3", "1,2", "TUNE", "s", "11", "11"),
    ("E", "2024-01-02", "not-a-time", "News", "p1", "1,2", "TUNE", "s", "12", "12"),
]


@pytest.fixture(scope="module")
def edge(spark):
    events = spark.createDataFrame([r + ("events_20240102.json",) for r in EDGE_ROWS], TUNE_EVENTS_SCHEMA)
    mapping = spark.createDataFrame(
        [("p1", "Morning News", "News"), ("p2", "Match", "Sports"), ("p3", "Cartoons", "Kids")], PROGRAMS_SCHEMA
    )
    return events, mapping


def test_grid_rows_per_box(edge):
    events, mapping = edge
    grid = grid_from(events, mapping)
    counts = {r.MAC_ID: r["count"] for r in grid.groupBy("MAC_ID").count().collect()}
    assert counts == {"A": 8, "B": 6, "C": 16, "D": 1}
    d = grid.where(F.col("MAC_ID") == "D").first()
    assert d.channel == "Movies"  # same second: the greater indextime wins


def test_hours_ranks_reach_and_trp(edge):
    events, mapping = edge
    spans = spans_from(events, mapping)
    minutes = {(r.channel, r.date): r.total_minutes for r in metrics.channel_minutes(spans).collect()}
    assert minutes == {
        ("Sport", D1): 3, ("News", D1): 1,
        ("Kids", D2): 15, ("News", D2): 3, ("Sport", D2): 3, ("", D2): 0, ("Movies", D2): 0,
    }
    ranks = {(r.channel, r.date): r.rank for r in metrics.rank_channels(spans).collect()}
    assert ranks == {
        ("Sport", D1): 1, ("News", D1): 2,
        ("Kids", D2): 1, ("News", D2): 2, ("Sport", D2): 2, ("", D2): 3, ("Movies", D2): 3,
    }
    rt = {(r.channel, r.view_date): (r.reach, r.trp) for r in metrics.reach_and_trp(spans).collect()}
    assert rt == {
        ("Sport", D1): (0.5, 3), ("News", D1): (0.5, 2),
        ("Kids", D2): (0.25, 15), ("News", D2): (0.5, 4), ("Sport", D2): (0.5, 3),
        ("", D2): (0.25, 1), ("Movies", D2): (0.25, 1),
    }


def test_average_and_device_minutes(edge):
    events, mapping = edge
    spans = spans_from(events, mapping)
    avg = {r.date: r.average_viewing_duration_minutes for r in metrics.average_viewing_duration(spans).collect()}
    assert avg == {D1: 2.0, D2: 5.75}
    per_box = {(r.MAC_ID, r.date): r.total_viewing_minutes for r in metrics.device_daily_minutes(spans).collect()}
    assert per_box == {("A", D1): 3, ("B", D1): 1, ("A", D2): 4, ("B", D2): 4, ("C", D2): 15, ("D", D2): 0}


def test_warehouse_rules(edge):
    events, mapping = edge
    rules = DEFAULT_RULES.warehouse_rules()
    spans = timeline.day_spans(timeline.state_intervals(events, rules), rules)
    minutes = {(r.channel, r.date): r.total_minutes for r in metrics.channel_minutes(spans, drop_blank=True).collect()}
    assert minutes[("Kids", D2)] == 0  # a NULL code earns nothing
    assert ("", D2) not in minutes


def test_sparse_durations_capped_and_uncapped(spark):
    # A made-up box: TUNE 10:00, SSTAND 10:30, TUNE 10:35.
    rows = [
        ("X", "2024-01-03", "10:00:00", "a", None, None, "TUNE", None, None, "1", "f"),
        ("X", "2024-01-03", "10:30:00", "a", None, None, "SSTAND", None, None, "2", "f"),
        ("X", "2024-01-03", "10:35:00", "a", None, None, "TUNE", None, None, "3", "f"),
    ]
    events = spark.createDataFrame(rows, TUNE_EVENTS_SCHEMA)
    capped = [r.duration_minutes for r in timeline.sparse_durations(events, cap_minutes=10).orderBy("datetime").collect()]
    uncapped = [
        r.duration_minutes
        for r in timeline.sparse_durations(events, cap_minutes=None, null_code_counts=False).orderBy("datetime").collect()
    ]
    assert capped == [10.0, 30.0, 0.0]
    assert uncapped == [30.0, 30.0, 0.0]


def test_reach_rounding_half_up(spark):
    # 23 of 40 boxes watch channel "c": 0.575 rounds to 0.58.
    rows = [(f"m{i}", 1704096000 if i < 23 else 1704096000, 1704096060, "c" if i < 23 else "z") for i in range(40)]
    spans = spark.createDataFrame(rows, "MAC_ID string, span_start long, span_end long, channel string").select(
        "MAC_ID", "channel", F.lit(D1).alias("date"), F.lit(1).cast("long").alias("minutes")
    )
    got = {r.channel: r.reach for r in metrics.reach_and_trp(spans, reach_decimals=2).collect()}
    assert got["c"] == 0.58


def test_reach_so_far_on_dates_that_only_the_null_box_watched(spark):
    row = lambda box, day, channel: (box, f"2024-01-0{day}", "10:00:00", channel, None, None, "SSTAND", None, None, None, "d")
    # Made-up events: the NULL box alone on the first date, and alone on News on the third.
    events = spark.createDataFrame([row(None, 1, "News"), row("a", 2, "News"), row("b", 2, "Kids"), row(None, 3, "News")], TUNE_EVENTS_SCHEMA)
    spans = timeline.spans_of(events).where("span_start % 86400 = 36000 or MAC_ID is not null or date != '2024-01-02'")
    got = sorted((r.channel, r.view_date.day, r.cumulative_viewers, r.cumulative_reach) for r in metrics.cumulative_reach(spans).collect())
    assert got == [("Kids", 2, 1, 0.5), ("News", 1, 0, None), ("News", 2, 1, 0.5), ("News", 3, 1, 0.5)]

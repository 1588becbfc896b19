"""Properties of the timeline: independent of row order and partitioning,
intervals add up to the grid, and one grid row per box and minute."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewlens.operators import metrics, timeline
from viewlens.settings import GridRules
from viewlens.sources import tables


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return tables.tune_events(spark, f"{data_dir}/odd")


def _hours(events):
    spans = timeline.day_spans(timeline.state_intervals(events))
    return sorted((r.channel, r.date, round(r.total_viewership_hours, 9)) for r in metrics.viewership_hours(spans).collect())


def test_order_and_partitioning_do_not_matter(events):
    shuffled = events.repartition(5, F.rand(seed=3)).orderBy(F.rand(seed=4))
    assert _hours(events) == _hours(shuffled)


def test_interval_minutes_equal_grid_rows(events):
    intervals = timeline.state_intervals(events)
    per_box = intervals.groupBy("MAC_ID").agg(
        F.sum((F.col("end_secs") - F.col("start_secs")) / 60).cast("long").alias("m")
    )
    grid = timeline.expand_grid(timeline.day_spans(intervals)).groupBy("MAC_ID").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("minute_secs").alias("minutes")
    )
    joined = per_box.join(grid, per_box.MAC_ID.eqNullSafe(grid.MAC_ID))
    bad = joined.where((F.col("m") != F.col("rows")) | (F.col("rows") != F.col("minutes")))
    assert joined.count() == per_box.count() and bad.count() == 0


def test_repeated_rows_change_nothing(events):
    assert _hours(events) == _hours(events.unionByName(events))


def test_rules_validation():
    with pytest.raises(ValueError):
        GridRules(cap_minutes=0)
    with pytest.raises(ValueError):
        GridRules(span_start=dt.datetime(2024, 1, 2), span_end=dt.datetime(2024, 1, 1))
    w = GridRules().warehouse_rules()
    assert not w.null_code_counts and w.drop_blank_channel
    assert GridRules().last_date_text == "2024-01-14"

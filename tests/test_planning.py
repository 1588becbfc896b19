"""Sessions, packages and restated hours against brute force and hand-worked values."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from viewlens.operators import metrics, packages, restatements, sessions, timeline
from viewlens.plans import planning_jobs
from viewlens.session import run_dir
from viewlens.sources import files, tables
from viewlens.sources.tables import TUNE_EVENTS_SCHEMA


def events_of(spark, rows):
    """Made-up events (box, date and time, channel, code, drop)."""
    full = [(box, *at.split(), channel, None, None, code, None, None, None, drop) for box, at, channel, code, drop in rows]
    return spark.createDataFrame(full, TUNE_EVENTS_SCHEMA)


def test_sessions_run_across_channels_and_midnight(spark):
    rows = [
        ("a", "2024-01-01 23:50:00", "One", "TUNE", "d"),
        ("a", "2024-01-01 23:58:00", "Two", None, "d"),
        ("a", "2024-01-02 00:05:00", "Two", "SSTAND", "d"),
        ("a", "2024-01-02 00:07:00", None, "sstand", "d"),
        (None, "2024-01-02 10:00:00", None, "SSTAND", "d"),
    ]
    found = sessions.viewing_sessions(timeline.state_intervals(events_of(spark, rows)))
    assert sorted((r.MAC_ID, str(r.start), str(r.end), str(r.date), r.minutes, r.channels) for r in found.collect()) == [
        ("a", "2024-01-01 23:50:00", "2024-01-02 00:05:00", "2024-01-01", 15, 2),
        ("a", "2024-01-02 00:07:00", "2024-01-02 00:08:00", "2024-01-02", 1, 0),
    ]


def test_session_lengths_are_written(spark, data_dir):
    out = run_dir(spark, "sessions-test")
    found = planning_jobs.viewing_sessions(spark, f"{data_dir}/sf0.001", out)
    lengths = files.read_tsv(spark, f"{out}/session_lengths", sessions.session_lengths(found).schema)
    assert lengths.agg(F.sum("sessions")).first()[0] == found.count()
    assert lengths.agg(F.sum(F.col("sessions") * F.col("minutes"))).first()[0] == found.agg(F.sum("minutes")).first()[0]


def test_packages_equal_greedy_choice(spark, data_dir):
    spans = timeline.spans_of(tables.tune_events(spark, f"{data_dir}/odd"))
    audience, seen = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for r in spans.where("MAC_ID is not null").select("date", "channel", "MAC_ID").distinct().collect():
        seen[r.date].add(r.MAC_ID)
        if r.channel is not None:
            audience[r.date][r.channel].add(r.MAC_ID)
    expected = []
    for date, channels in audience.items():
        reached, step = set(), 0
        while gain := {c: len(boxes - reached) for c, boxes in channels.items() if boxes - reached}:
            best = min(gain, key=lambda c: (-gain[c], c.encode()))
            reached |= channels[best]
            step += 1
            expected.append((date, step, best, gain[best], len(reached), pytest.approx(len(reached) / len(seen[date]))))
    assert sorted(map(tuple, packages.channel_package_reach(spans).collect())) == sorted(expected, key=lambda r: r[:2])


def test_no_package_without_named_viewing(spark):
    rows = [("a", "2024-01-01 10:00:00", None, "TUNE", "d"), (None, "2024-01-01 10:00:00", "One", "TUNE", "d")]
    assert packages.channel_package_reach(timeline.spans_of(events_of(spark, rows))).count() == 0


def hours_after_each_drop(events):
    """Full recomputation after every drop: {drop: {(date, channel): minutes}}."""
    drops = sorted(r[0] for r in events.select("source_file").distinct().collect())
    for drop in drops:
        found = metrics.channel_minutes(timeline.spans_of(events.where(F.col("source_file") <= drop))).collect()
        yield drop, {(r.date, r.channel): r.total_minutes for r in found if r.total_minutes}


def restated_by_recomputing(events):
    out, before = [], {}
    for drop, after in hours_after_each_drop(events):
        for date in {d for d, _ in before | after}:
            day = lambda hours: {c: m for (d, c), m in hours.items() if d == date}
            old, new = day(before), day(after)
            changed = sum(old.get(c, 0) != new.get(c, 0) for c in old | new)
            if changed:
                out.append((drop, date, sum(old.values()) / 60, sum(new.values()) / 60, changed))
        before = after
    return sorted(out)


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_restatements_equal_recomputing_after_each_drop(spark, data_dir, table):
    events = tables.tune_events(spark, f"{data_dir}/{table}").cache()
    got = sorted(map(tuple, restatements.hours_restatements(events).collect()))
    expected = restated_by_recomputing(events)
    events.unpersist()  # else later plans over this table read the cached copy
    assert [r[:2] + r[4:] for r in got] == [r[:2] + r[4:] for r in expected]
    assert [x for r in got for x in r[2:4]] == pytest.approx([x for r in expected for x in r[2:4]])


def test_a_late_event_splits_an_interval(spark):
    rows = [
        ("a", "2024-01-01 10:00:00", "One", "TUNE", "1"),
        ("a", "2024-01-01 11:00:00", "One", "TUNE", "1"),
        ("a", "2024-01-01 10:30:00", "Two", "TUNE", "2"),
        ("a", "2024-01-01 10:30:00", "Two", "TUNE", "3"),  # delivered again
    ]
    day = dt.date(2024, 1, 1)
    assert sorted(map(tuple, restatements.hours_restatements(events_of(spark, rows)).collect())) == [("1", day, 0.0, 1.0, 1), ("2", day, 1.0, 1.0, 2)]

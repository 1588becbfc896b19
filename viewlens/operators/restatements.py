"""How published viewing hours changed with each daily drop of events.

A drop adds events anywhere in a box's past: it can end a state that was thought to last longer,
replace the event of a minute, or extend the box's last state. Instead of computing the hours anew
for every drop, one timeline holds all its versions: each interval knows the drop that brought it
about and the drop that ended it. Its viewing time counts for the first and against the second.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.operators import timeline
from viewlens.settings import DEFAULT_RULES, GridRules

VERSIONS = "drop string, counts int, start_secs long, end_secs long, is_first boolean, is_last boolean, channel string, code string"


def interval_versions(minutes: list[int], drops: list[str], states: list[tuple]) -> list[tuple]:
    """(drop, +1 or -1, start, end, first, last, *state) for every interval that a box ever had.

    Takes the box's events in the order of minute and drop, each with the drop from which on it is
    the event of its minute. The full timeline is taken apart drop by drop, from the last to the
    first. So the neighbours of each minute are at hand as they were after that drop, and each
    event is linked and unlinked once.
    """
    starts = sorted(set(minutes))
    place = {m: i for i, m in enumerate(starts)}
    held: list[list[int]] = [[] for _ in starts]  # the events of each minute, the latest last
    brought = defaultdict(list)
    for event, (minute, drop) in enumerate(zip(minutes, drops, strict=True)):
        held[place[minute]].append(event)
        brought[drop].append(place[minute])
    before, after = [i - 1 for i in range(len(starts))], [*range(1, len(starts)), -1]
    ended: list[str | None] = [None] * len(starts)
    out = []
    for drop in sorted(brought, reverse=True):
        changed = set(brought[drop])
        new = [i for i in brought[drop] if len(held[i]) == 1]
        for i in new:
            changed.update(x for x in (before[i], after[i]) if x >= 0)
        for i in changed:
            last = after[i] < 0
            end = starts[i] + timeline.MINUTE if last else starts[after[i]]
            interval = (starts[i], end, before[i] < 0, last, *states[held[i][-1]])
            out.append((drop, 1, *interval))
            if ended[i] is not None:
                out.append((ended[i], -1, *interval))
            ended[i] = drop
        for i in brought[drop]:
            held[i].pop()
        for i in new:
            if before[i] >= 0:
                after[before[i]] = after[i]
            if after[i] >= 0:
                before[after[i]] = before[i]
    return out


def versioned_intervals(events: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """Every interval that the boxes' timelines ever had, with the drop that began (counts = 1) or
    ended it (counts = -1). A box is worked on in one task; it has at most one event per minute
    and drop."""
    rank = F.struct("event_secs", "indextime", *timeline.TIE_BREAK_FIELDS)
    per_drop = timeline.counting_events(events, rules).groupBy("mac", "minute_secs", "source_file").agg(F.max(rank).alias("event"))
    so_far = Window.partitionBy("mac", "minute_secs").orderBy("source_file")
    earlier = F.max("event").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    kept = per_drop.withColumn("earlier", earlier).where("earlier is null or event > earlier")
    kept = kept.select("mac", "minute_secs", F.col("source_file").alias("drop"), F.col("event.chname").alias("channel"), "event.code")
    names = [c.strip().split(" ")[0] for c in VERSIONS.split(",")]

    def versions(box: pa.Table) -> pa.Table:
        minutes, drops, channels, codes = (box.column(c).to_pylist() for c in ("minute_secs", "drop", "channel", "code"))
        order = sorted(range(len(minutes)), key=lambda i: (minutes[i], drops[i]))
        rows = interval_versions([minutes[i] for i in order], [drops[i] for i in order], [(channels[i], codes[i]) for i in order])
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.string(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return kept.groupBy("mac").applyInArrow(versions, VERSIONS)


def hours_restatements(events: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """One row per drop and date whose published channel hours it changed.

    Drops count in the order of their names. hours_before and hours_after are the hours of all
    named channels on the date without and with the drop, and channels_changed is the number of
    channels whose hours differ. The last hours_after of a date are its final hours.
    """
    spans = timeline.day_spans(versioned_intervals(events, rules), rules)
    by_channel = (
        spans.where(F.col("channel").isNotNull())
        .groupBy("drop", "date", "channel")
        .agg(F.sum(F.col("counts") * F.col("duration")).alias("change"))
        .where("change != 0")
    )
    by_date = by_channel.groupBy("drop", "date").agg(F.sum("change").alias("change"), F.count("*").alias("channels_changed"))
    after = F.sum("change").over(Window.partitionBy("date").orderBy("drop"))  # a row per drop
    return by_date.select(
        F.col("drop").alias("source_file"),
        "date",
        ((after - F.col("change")) / 60).alias("hours_before"),
        (after / 60).alias("hours_after"),
        "channels_changed",
    )

"""From raw box events to a per-box timeline of tuning states.

The chain is:

1. `counting_events`: events whose strict time falls in the span.
2. `latest_event_per_minute`: one kept event per box and minute, the latest.
   This is a hash aggregate with map-side partial aggregation, so repeated
   rows and busy boxes shrink before the shuffle, and a box holds at most one
   row per minute afterwards.
3. `state_intervals`: each kept event holds from its minute until the box's
   next kept minute. One window per box; after step 2 a box has at most one
   row per minute of the span, so even a shared placeholder id stays bounded.
4. `day_spans`: intervals cut at midnight, with the viewing duration of the
   span under the duration rule. All daily metrics aggregate these spans.
5. `expand_grid`: the minute grid, one row per box and minute, only for
   outputs that must list minutes.

Times are carried as epoch seconds (long) between steps; timestamps and dates
are derived from them only at the edges, which keeps the arithmetic exact and
independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.columns import (
    SECONDS_PER_DAY,
    epoch_date,
    epoch_timestamp,
    is_standby,
    is_strict_time,
    latitude,
    longitude,
    strict_time,
)
from viewlens.settings import DEFAULT_RULES, GridRules

MINUTE = 60

# Tie-break of events in one box-minute after time and indextime: the other raw
# columns in table order, greatest first (NULL loses). Date and time text are left out, as
# events of one second have the same, and so is source_file, the last, which no output has.
TIE_BREAK_FIELDS = ["chname", "program_id", "geo_location", "code", "sat", "ts"]


def counting_events(events: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """Events whose `eventdate eventtime` is a real strict time inside the span.

    Adds `event_secs` (epoch seconds) and `minute_secs` (floored to the
    minute). A lexicographic range on the date text is added first: it is
    implied by the strict parse, and it reaches the Parquet scan as a pushed
    filter so row groups outside the span are skipped. The form of the text is
    checked once, before the time is read from it.
    """
    secs = F.unix_seconds(strict_time("eventdate", "eventtime"))
    return (
        events.where(
            (F.col("eventdate") >= F.lit(rules.first_date_text))
            & (F.col("eventdate") <= F.lit(rules.last_date_text))
            & is_strict_time("eventdate", "eventtime")
        )
        .withColumn("event_secs", secs)
        .where(
            (F.col("event_secs") >= F.lit(rules.span_start_seconds))
            & (F.col("event_secs") < F.lit(rules.span_end_seconds))
        )
        .withColumn("minute_secs", F.col("event_secs") - F.col("event_secs") % MINUTE)
    )


def kept_events(events: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """One event per box (`mac`) and minute: the latest, then greatest indextime,
    then the other columns in table order, greatest first; NULL loses.

    Returns mac, minute_secs, event_secs and the kept event's other raw columns
    but for its date and time text and its source_file.
    `max` over a struct compares field by field with NULL lowest, which is
    exactly that order; as an aggregate it combines map-side before the shuffle.
    """
    counted = counting_events(events, rules)
    order_key = F.struct(
        F.col("event_secs"),
        F.col("indextime"),
        *[F.col(c) for c in TIE_BREAK_FIELDS],
    )
    return (
        counted.groupBy("mac", "minute_secs")
        .agg(F.max(order_key).alias("k"))
        .select(
            "mac",
            "minute_secs",
            F.col("k.event_secs").alias("event_secs"),
            F.col("k.indextime").alias("indextime"),
            *[F.col(f"k.{c}").alias(c) for c in TIE_BREAK_FIELDS],
        )
    )


def latest_event_per_minute(events: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """The kept event of every box and minute, as a table."""
    k = kept_events(events, rules)
    return k.select(
        F.col("mac").alias("MAC_ID"),
        epoch_timestamp("minute_secs").alias("minute_bucket"),
        epoch_timestamp("event_secs").alias("eventdatetime"),
        "chname",
        "program_id",
        "code",
        "indextime",
    )


def state_intervals(events: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """Tuning intervals: each kept event holds [start_secs, end_secs).

    end_secs is the box's next kept minute, or start + 1 minute for its last.
    Also carries the previous interval's channel (for switch and spell logic),
    first/last flags and the grid's per-event columns.
    """
    return intervals_of(kept_events(events, rules))


def intervals_of(k: DataFrame) -> DataFrame:
    """The tuning intervals of kept events (see `state_intervals`)."""
    w = Window.partitionBy("mac").orderBy("minute_secs")
    nxt = F.lead("minute_secs").over(w)
    prev_start = F.lag("minute_secs").over(w)
    return k.select(
        F.col("mac").alias("MAC_ID"),
        F.col("minute_secs").alias("start_secs"),
        F.coalesce(nxt, F.col("minute_secs") + MINUTE).alias("end_secs"),
        nxt.isNull().alias("is_last"),
        prev_start.isNull().alias("is_first"),
        F.lag("chname").over(w).alias("prev_channel"),
        "event_secs",
        F.col("chname").alias("channel"),
        "program_id",
        latitude("geo_location").alias("latitude"),
        longitude("geo_location").alias("longitude"),
        "code",
        "sat",
        "ts",
        "indextime",
    )


def state_intervals_table(intervals: DataFrame) -> DataFrame:
    """The interval table in its published shape."""
    return intervals.select(
        "MAC_ID",
        "channel",
        "code",
        epoch_timestamp("start_secs").alias("start"),
        F.when(~F.col("is_last"), epoch_timestamp("end_secs")).alias("next_minute"),
        ((F.col("end_secs") - F.col("start_secs")) / MINUTE).cast("long").alias("minutes"),
    ).withColumnRenamed("channel", "chname")


def duration_rule(minutes, first_here, last_here, code, rules: GridRules) -> F.Column:
    """Viewing minutes of a stretch of consecutive grid rows of one state.

    Every grid row earns one minute, except the box's first row when it is
    standby (nothing before it) and the box's last row when it is not standby
    (nothing after it). With `null_code_counts=False` a NULL code earns 0.
    The cap never binds on the grid, where neighbours are one minute apart.
    """
    standby = is_standby(code, rules.standby_code)
    d = (
        minutes
        - F.when(first_here & standby, 1).otherwise(0)
        - F.when(last_here & ~standby, 1).otherwise(0)
    )
    if not rules.null_code_counts:
        d = F.when(code.isNull(), F.lit(0)).otherwise(d)
    return d.cast("long")


def cut_spans(intervals: DataFrame, period_secs: int, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """Cut each interval at multiples of `period_secs` (a day, or part of one).

    One row per piece: span_start, span_end (epoch seconds), minutes (grid rows
    in the piece) and duration (viewing minutes under the duration rule). The
    number of pieces per interval is the number of periods it touches.
    """
    first_p = F.floor(F.col("start_secs") / period_secs)
    last_p = F.floor((F.col("end_secs") - MINUTE) / period_secs)
    pieces = intervals.withColumn("p", F.explode(F.sequence(first_p, last_p)))
    span_start = F.greatest(F.col("start_secs"), F.col("p") * period_secs)
    span_end = F.least(F.col("end_secs"), (F.col("p") + 1) * period_secs)
    pieces = (
        pieces.withColumn("span_start", span_start)
        .withColumn("span_end", span_end)
        .withColumn("minutes", ((F.col("span_end") - F.col("span_start")) / MINUTE).cast("long"))
    )
    first_here = F.col("is_first") & (F.col("span_start") == F.col("start_secs"))
    last_here = F.col("is_last")
    return pieces.withColumn(
        "duration", duration_rule(F.col("minutes"), first_here, last_here, F.col("code"), rules)
    ).drop("p")


def day_spans(intervals: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """Intervals cut at midnight, with `date` and `duration` (see `cut_spans`)."""
    return cut_spans(intervals, SECONDS_PER_DAY, rules).withColumn(
        "date", epoch_date("span_start")
    )


def spans_of(events: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """Day spans straight from raw events."""
    return day_spans(state_intervals(events, rules), rules)


def expand_grid(spans: DataFrame) -> DataFrame:
    """One row per box and minute of each span, with `minute_secs` and per-row
    flags `box_first` / `box_last` (the box's first and last grid minute).

    Each span lies within one day, so one exploded array holds at most 1440
    minutes.
    """
    return (
        spans.withColumn(
            "minute_secs",
            F.explode(F.sequence(F.col("span_start"), F.col("span_end") - MINUTE, F.lit(MINUTE))),
        )
        .withColumn(
            "box_first", F.col("is_first") & (F.col("minute_secs") == F.col("start_secs"))
        )
        .withColumn("box_last", F.col("is_last"))
    )


def grid_columns(grid: DataFrame) -> DataFrame:
    """The published grid columns; program_name and genre when the grid carries them."""
    extra = [c for c in ("program_name", "genre") if c in grid.columns]
    return grid.select(
        "MAC_ID",
        epoch_timestamp("minute_secs").alias("datetime"),
        "channel",
        "program_id",
        "latitude",
        "longitude",
        "code",
        "sat",
        "ts",
        "indextime",
        *extra,
    )


def neighbor_times(grid: DataFrame) -> DataFrame:
    """Previous and next grid minute of every grid row.

    A box's grid rows are consecutive minutes from its first kept minute to its
    last, so the neighbours are one minute away except at the two ends; no
    window over the grid is needed.
    """
    m = F.col("minute_secs")
    return grid.select(
        "MAC_ID",
        epoch_timestamp(m).alias("datetime"),
        F.when(~F.col("box_first"), epoch_timestamp(m - MINUTE)).alias("prev_datetime"),
        F.when(~F.col("box_last"), epoch_timestamp(m + MINUTE)).alias("next_datetime"),
    )


def sparse_durations(
    events: DataFrame,
    rules: GridRules = DEFAULT_RULES,
    cap_minutes: int | None = 10,
    null_code_counts: bool = True,
) -> DataFrame:
    """Duration of each kept event on the sparse per-minute events (no filling).

    Standby: minutes since the box's previous kept minute (0 if none), uncapped.
    Otherwise: minutes to the next kept minute (0 if none), at most
    `cap_minutes` when given. With `null_code_counts=False` a NULL code gives 0.
    """
    k = kept_events(events, rules)
    w = Window.partitionBy("mac").orderBy("minute_secs")
    prev = F.lag("minute_secs").over(w)
    nxt = F.lead("minute_secs").over(w)
    since = F.coalesce((F.col("minute_secs") - prev) / MINUTE, F.lit(0.0))
    until = F.coalesce((nxt - F.col("minute_secs")) / MINUTE, F.lit(0.0))
    if cap_minutes is not None:
        until = F.least(until, F.lit(float(cap_minutes)))
    standby = is_standby("code", rules.standby_code)
    duration = F.when(standby, since).otherwise(until)
    if not null_code_counts:
        duration = F.when(F.col("code").isNull(), F.lit(0.0)).otherwise(duration)
    return k.select(
        F.col("mac").alias("MAC_ID"),
        epoch_timestamp("minute_secs").alias("datetime"),
        "chname",
        "code",
        duration.cast("double").alias("duration_minutes"),
    )

"""Data-quality views of the raw events: validation, lateness, name variants, dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.columns import canonical_channel, event_time, file_date, latitude, longitude
from viewlens.operators.programs import MAPPING_BROADCAST_ROWS
from viewlens.session import bounded_broadcast
from viewlens.settings import DEFAULT_RULES, GridRules
from viewlens.sources.tables import RAW_FIELDS, TUNE_EVENTS_FIELDS

ISSUES = [
    "null_mac",
    "bad_time",
    "out_of_span",
    "null_channel",
    "blank_channel",
    "bad_geo",
    "null_code",
    "unknown_program",
    "repeat",
]


def validate_raw_events(events: DataFrame, programs: DataFrame, rules: GridRules = DEFAULT_RULES) -> DataFrame:
    """Rows per daily drop and issue (a row may have several issues).

    Identical rows are first collapsed with their count (map-side), so each
    distinct row is checked once; 'repeat' counts every copy beyond the first.
    """
    distinct_rows = events.groupBy(*TUNE_EVENTS_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    known = (
        programs.where(F.col("program_id").isNotNull())
        .select("program_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    checked = distinct_rows.join(bounded_broadcast(known, MAPPING_BROADCAST_ROWS), "program_id", "left")
    t = F.unix_seconds(event_time())
    geo = F.col("geo_location")
    flags = {
        "null_mac": F.col("mac").isNull(),
        "bad_time": t.isNull(),
        "out_of_span": t.isNotNull()
        & ((t < rules.span_start_seconds) | (t >= rules.span_end_seconds)),
        "null_channel": F.col("chname").isNull(),
        "blank_channel": F.col("chname") == "",
        "bad_geo": geo.isNotNull() & (latitude(geo).isNull() | longitude(geo).isNull()),
        "null_code": F.col("code").isNull(),
        "unknown_program": F.col("program_id").isNotNull() & F.col("known").isNull(),
    }
    counted = [
        F.struct(F.lit(name).alias("issue"), F.when(cond, F.col("copies")).otherwise(0).alias("rows"))
        for name, cond in flags.items()
    ]
    counted.append(F.struct(F.lit("repeat").alias("issue"), (F.col("copies") - 1).alias("rows")))
    return (
        checked.select("source_file", F.explode(F.array(*counted)).alias("x"))
        .groupBy("source_file", F.col("x.issue").alias("issue"))
        .agg(F.sum("x.rows").cast("long").alias("rows"))
        .where(F.col("rows") > 0)
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows per daily drop and event date, with the drop's delay in days."""
    dated = events.withColumn("event_date", event_time().cast("date")).where(F.col("event_date").isNotNull())
    return (
        dated.groupBy("source_file", "event_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("lag_days", F.datediff(file_date("source_file"), F.col("event_date")).cast("int"))
    )


def channel_name_variants(events: DataFrame) -> DataFrame:
    """Canonical channel names with two or more raw spellings, and their row counts."""
    spellings = (
        events.where(F.col("chname").isNotNull() & (F.col("chname") != ""))
        .groupBy("chname")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("canonical", canonical_channel("chname"))
    )
    return (
        spellings.groupBy("canonical")
        .agg(F.array_sort(F.collect_list("chname")).alias("spellings"), F.sum("n").cast("long").alias("rows"))
        .where(F.size("spellings") >= 2)
    )


BRONZE_KEY = [c for c in RAW_FIELDS if c != "ts"]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per event: rows equal in all columns but ts and source_file are one
    event; keep the copy from the smallest source_file, then smallest ts (NULL last)."""
    pick = F.struct(
        F.col("source_file"), F.col("ts").isNull().alias("ts_null"), F.col("ts")
    )
    return events.groupBy(*BRONZE_KEY).agg(F.min(pick).alias("p")).select(
        *BRONZE_KEY, F.col("p.ts").alias("ts"), F.col("p.source_file").alias("source_file")
    ).select(*TUNE_EVENTS_FIELDS)


def validated(events: DataFrame) -> DataFrame:
    """Adds event_time and the reason a row fails validation (NULL when valid)."""
    return events.withColumn("event_time", event_time()).withColumn(
        "reason",
        F.when(F.col("mac").isNull(), "null_mac").when(F.col("event_time").isNull(), "bad_time"),
    )


def bronze_split(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid events with event_time, quarantined events with reason), after dedup."""
    checked = validated(deduplicate_events(events))
    good = checked.where(F.col("reason").isNull()).select(*TUNE_EVENTS_FIELDS, "event_time")
    bad = checked.where(F.col("reason").isNotNull()).select(*TUNE_EVENTS_FIELDS, "reason")
    return good, bad

"""Jobs that land, check and move raw data: uploads, files, bronze table and
data-quality reports. Each takes (spark, folder of input tables)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.columns import event_time, latitude, longitude
from viewlens.operators import metrics, programs as prog, quality
from viewlens.plans.timeline_jobs import spans_from
from viewlens.session import pin_utc, run_dir
from viewlens.sources import documents as docs
from viewlens.sources import files, tables

METRIC_HOURS_SCHEMA = "channel string, date date, total_viewership_hours double"


# --- raw event columns ---------------------------------------------------


def parse_geo(spark: SparkSession, folder: str) -> DataFrame:
    events = tables.tune_events(spark, folder)
    return events.select("geo_location").distinct().select(
        "geo_location", latitude("geo_location").alias("latitude"), longitude("geo_location").alias("longitude")
    )


def event_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    events = tables.tune_events(spark, folder)
    return events.select("eventdate", "eventtime").distinct().withColumn("eventdatetime", event_time())


def enrich_programs(spark: SparkSession, folder: str) -> DataFrame:
    events, mapping = tables.tune_events(spark, folder), tables.programs(spark, folder)
    return prog.enrich_programs(events, mapping)


# --- uploads --------------------------------------------------------------


def flatten_event_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows of every upload; rejects are written beside them; fails when
    no upload yields an event."""
    uploads = tables.event_documents(spark, folder)
    out = run_dir(spark, "flatten_event_documents")
    docs.parse_uploads(uploads).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    docs.rejects_of(parsed).write.mode("overwrite").parquet(f"{out}/rejects")
    return docs.require_rows(docs.events_of(parsed))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return docs.rejects_of(docs.parse_uploads(tables.event_documents(spark, folder)))


def recover_rejected_uploads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Complete events of broken uploads, added to the saved raw events under `<out>/raw_events`.

    Events of usable and of broken uploads are parts of that table, and a rerun writes both parts
    anew, so every event is saved once. Returns the recovered events."""
    uploads = tables.event_documents(spark, folder)
    saved = f"{out or run_dir(spark, 'recover_rejected_uploads')}/raw_events"
    docs.events_of(docs.parse_uploads(uploads)).write.mode("overwrite").parquet(f"{saved}/uploads=usable")
    recovered = docs.recover_events(uploads)
    recovered.write.mode("overwrite").parquet(f"{saved}/uploads=broken")
    return spark.read.schema(recovered.schema).parquet(f"{saved}/uploads=broken")


# --- files ----------------------------------------------------------------


def sink_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """All raw events written as tab-separated text (overwriting) and read back as text."""
    path = run_dir(spark, "sink_tsv")
    files.write_tsv(tables.tune_events(spark, folder), path)
    return files.read_tsv(spark, path, tables.TUNE_EVENTS_SCHEMA)


def scan_program_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The program mapping as a tab-separated file with a header, read back by name."""
    path = run_dir(spark, "program_mapping")
    files.write_tsv(tables.programs(spark, folder).coalesce(1), path)
    return files.read_tsv(spark, path).select("program_id", "program_name", "genre")


def scan_metric_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing hours saved as tab-separated text, read back with a declared schema."""
    pin_utc(spark)
    hours = metrics.viewership_hours(spans_from(tables.tune_events(spark, folder), tables.programs(spark, folder)))
    path = run_dir(spark, "total_viewership_hours")
    files.write_tsv(hours, path)
    return files.read_tsv(spark, path, _schema(METRIC_HOURS_SCHEMA))


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


def scan_daily_files(
    spark: SparkSession,
    folder: str,
    first: dt.date = dt.date(2024, 1, 1),
    last: dt.date = dt.date(2024, 1, 7),
) -> DataFrame:
    """Raw events of the daily drops from `first` to `last` inclusive."""
    return files.select_drops(tables.tune_events(spark, folder), files.daily_drop_names(first, last))


# --- bronze table -----------------------------------------------------------


def raw_events_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, validated raw events written partitioned by event date, with
    a quarantine of invalid events; returns the written table."""
    pin_utc(spark)
    good, bad = quality.bronze_split(tables.tune_events(spark, folder))
    out = run_dir(spark, "raw_events_bronze")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    (
        good.withColumn("event_date", F.to_date("event_time"))
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(f"{out}/events")
    )
    return spark.read.parquet(f"{out}/events").select(*tables.TUNE_EVENTS_FIELDS, "event_time")


# --- data quality -----------------------------------------------------------


def validate_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return quality.validate_raw_events(tables.tune_events(spark, folder), tables.programs(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return quality.late_arrivals(tables.tune_events(spark, folder))


def channel_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.channel_name_variants(tables.tune_events(spark, folder))


def unmatched_programs(spark: SparkSession, folder: str) -> DataFrame:
    return prog.unmatched_programs(tables.tune_events(spark, folder), tables.programs(spark, folder))


def mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return prog.mapping_conflicts(tables.programs(spark, folder))

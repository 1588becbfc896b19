"""Structured Streaming jobs over landed daily drops and uploads.

Every job reads a landing folder as a file stream and writes through
`foreachBatch`. A micro-batch takes all drops (or groups of uploads) that wait, up
to a bounded size, so catching up with many small files costs few batches:

* the streaming checkpoint records which files each batch covered, so a
  restarted query resumes after the last committed batch;
* each batch writes its rows into folders named by its batch id, with
  overwrite, so a batch that is replayed after a stop replaces its own output
  instead of adding to it. Together this gives exactly-once results.

Drop files land in name order, so the file stream (oldest first) processes
them in that order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import quality, timeline
from viewlens.sources import documents as docs
from viewlens.sources.files import unsorted_folders
from viewlens.sources.tables import EVENT_DOCUMENTS_SCHEMA, TUNE_EVENTS_FIELDS, TUNE_EVENTS_SCHEMA
from viewlens.streaming.incremental import HOURS, RATINGS, TimelineStore


def _stream(spark: SparkSession, landing: str, schema, batch_bytes: int | None = 2**30) -> DataFrame:
    """Each arrival is one sub-folder of `landing` holding Parquet files.

    Batches are cut between files. Without `batch_bytes` a batch takes all that wait, so that the
    files of an arrival stay together.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{landing.rstrip('/')}/*")


def _run(stream: DataFrame, checkpoint: str, handle) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --- uploads -----------------------------------------------------------------


def stream_ingest_documents(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Flatten uploads as they land; events and rejects are appended per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = docs.parse_uploads(batch).persist()
        docs.events_of(parsed).write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        docs.rejects_of(parsed).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        parsed.unpersist()

    _run(_stream(spark, landing, EVENT_DOCUMENTS_SCHEMA), f"{out}/_checkpoint", handle)
    return spark.read.parquet(f"{out}/events").drop("batch")


# --- bronze events -------------------------------------------------------------

KEY = quality.BRONZE_KEY


def _event_day(date_col: str = "eventdate"):
    """Partition key of landed events: 'd' + the date text when it has date form,
    else 'other' (the prefix keeps folder names from being read back as dates)."""
    c = F.col(date_col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(F.lit("d"), c)).otherwise(F.lit("other"))


def stream_raw_events_bronze(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Deduplicated, validated events landed per batch of drops; invalid ones quarantined.

    A batch keeps, per event, its copy from the smallest drop (then smallest
    ts) and drops events already landed by an earlier batch: an anti-join on
    the event key against earlier batches' output, valid and quarantined.
    Output is partitioned by batch and event day, and an event can only repeat
    one with the same date text, so each batch reads only the days it touches
    (a handful per drop), not the whole history.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = quality.deduplicate_events(batch.select(*TUNE_EVENTS_FIELDS)).withColumn("day", _event_day()).cache()
        fresh = landed
        days = [r.day for r in fresh.select("day").distinct().collect()]  # dates of one batch
        for part in ("events", "quarantine"):
            earlier = _read_or_empty(spark, f"{out}/{part}", "batch long, day string")
            if not set(KEY) <= set(earlier.columns):
                continue
            seen = earlier.where((F.col("batch") < batch_id) & F.col("day").isin(days)).select("day", *KEY)
            cond = [fresh["day"] == seen["day"]] + [fresh[k].eqNullSafe(seen[k]) for k in KEY]
            fresh = fresh.join(seen, cond, "left_anti")
        checked = quality.validated(fresh)
        good = checked.where(F.col("reason").isNull()).select(*TUNE_EVENTS_FIELDS, "event_time", "day")
        bad = checked.where(F.col("reason").isNotNull()).select(*TUNE_EVENTS_FIELDS, "reason", "day")
        with unsorted_folders(spark):
            good.write.mode("overwrite").partitionBy("day").parquet(f"{out}/events/batch={batch_id}")
            bad.write.mode("overwrite").partitionBy("day").parquet(f"{out}/quarantine/batch={batch_id}")
        landed.unpersist()

    _run(_stream(spark, landing, TUNE_EVENTS_SCHEMA, batch_bytes=None), f"{out}/_checkpoint", handle)
    return spark.read.parquet(f"{out}/events").select(*TUNE_EVENTS_FIELDS, "event_time")


# --- device state ----------------------------------------------------------------


def stream_device_state(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Current channel and code of every box, from a stateful streaming aggregate.

    Per box the state is the maximum of (minute, then the kept-event order), so
    an event older than the current state never replaces it. The state store
    holds one row per box; each batch's updated boxes are saved per batch and
    the current state is their maximum.
    """
    counted = timeline.counting_events(_stream(spark, landing, TUNE_EVENTS_SCHEMA))
    order = F.struct(
        F.col("minute_secs"),
        F.col("event_secs"),
        F.col("indextime"),
        *[F.col(c) for c in timeline.TIE_BREAK_FIELDS],
    )
    latest = counted.where(F.col("mac").isNotNull()).groupBy("mac").agg(F.max(order).alias("s"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    updates = spark.read.parquet(f"{out}/updates")
    return (
        updates.groupBy("mac")
        .agg(F.max("s").alias("s"))
        .select(
            F.col("mac").alias("MAC_ID"),
            F.timestamp_seconds("s.minute_secs").alias("last_minute"),
            F.col("s.chname").alias("chname"),
            F.col("s.code").alias("code"),
        )
    )


# --- live metrics ----------------------------------------------------------------


def stream_daily_hours(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Channel hours per date, republished for the dates each drop affects."""
    store = TimelineStore(spark, f"{out}/store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id, {"viewership_hours": HOURS})

    _run(_stream(spark, landing, TUNE_EVENTS_SCHEMA), f"{out}/_checkpoint", handle)
    return store.published("viewership_hours").select("channel", "date", "total_viewership_hours")


def stream_minute_ratings(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Minute audiences per channel, with earlier minutes updated by late events."""
    store = TimelineStore(spark, f"{out}/store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id, {"minute_ratings": RATINGS})

    _run(_stream(spark, landing, TUNE_EVENTS_SCHEMA), f"{out}/_checkpoint", handle)
    return store.published("minute_ratings").select(
        "channel", F.col("date").alias("view_date"), "datetime", "unique_viewers_per_minute"
    )

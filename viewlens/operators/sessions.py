"""Viewing sessions: unbroken viewing of a box, whatever channels it passes through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.columns import epoch_date, epoch_timestamp, is_standby


def viewing_sessions(intervals: DataFrame, standby_code: str = "SSTAND") -> DataFrame:
    """One row per stretch of consecutive minutes in which a box is not in standby.

    A box's intervals follow each other without gaps, so a session ends only where a standby
    interval begins. Sessions are told apart by the number of standby intervals before them,
    counted in the window that the intervals were built with, and need no minute grid.

    Returns MAC_ID (NULL is one box), start, end (exclusive), date (of the start), minutes and
    channels (distinct named ones).
    """
    standby = is_standby("code", standby_code)
    passed = F.count_if(standby).over(Window.partitionBy("MAC_ID").orderBy("start_secs"))
    return (
        intervals.withColumn("passed", passed)
        .where(~standby)
        .groupBy("MAC_ID", "passed")
        .agg(
            F.min("start_secs").alias("start_secs"),
            F.max("end_secs").alias("end_secs"),
            F.size(F.collect_set("channel")).cast("long").alias("channels"),
        )
        .select(
            "MAC_ID",
            epoch_timestamp("start_secs").alias("start"),
            epoch_timestamp("end_secs").alias("end"),
            epoch_date("start_secs").alias("date"),
            ((F.col("end_secs") - F.col("start_secs")) / 60).cast("long").alias("minutes"),
            "channels",
        )
    )


def session_lengths(sessions: DataFrame) -> DataFrame:
    """How many sessions of each length (in minutes) began on each date."""
    return sessions.groupBy("date", "minutes").agg(F.count("*").alias("sessions"))

"""Column expressions built only from Spark's built-in functions (no Python UDFs)."""

from viewlens.functions.columns import (
    canonical_channel,
    daypart,
    epoch_date,
    epoch_timestamp,
    event_time,
    file_date,
    is_standby,
    latitude,
    longitude,
    parse_decimal,
)

__all__ = [
    "canonical_channel",
    "daypart",
    "epoch_date",
    "epoch_timestamp",
    "event_time",
    "file_date",
    "is_standby",
    "latitude",
    "longitude",
    "parse_decimal",
]

"""Rules that decide how raw events become a timeline and how minutes are counted."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class GridRules:
    """Options of the timeline and of the duration rule.

    span_start, span_end: the reporting span, wall-clock, end exclusive. Only
        events whose strictly parsed time falls inside it count.
    standby_code: the exact event code that means standby.
    cap_minutes: the longest duration one non-standby row may claim. On the
        filled grid neighbours are one minute apart, so any cap of at least
        one minute leaves grid durations unchanged.
    null_code_counts: whether a row with a NULL code earns viewing time. The
        batch job counts it as non-standby; the warehouse scripts count 0.
    drop_blank_channel: whether '' is dropped from channel metrics, as the
        warehouse scripts do.
    """

    span_start: dt.datetime = dt.datetime(2024, 1, 1)
    span_end: dt.datetime = dt.datetime(2024, 1, 15)
    standby_code: str = "SSTAND"
    cap_minutes: int = 10
    null_code_counts: bool = True
    drop_blank_channel: bool = False

    def __post_init__(self):
        if self.cap_minutes < 1:
            raise ValueError("cap_minutes must be at least one minute")
        if self.span_end <= self.span_start:
            raise ValueError("span_end must be after span_start")

    @property
    def span_start_seconds(self) -> int:
        return _epoch_seconds(self.span_start)

    @property
    def span_end_seconds(self) -> int:
        return _epoch_seconds(self.span_end)

    @property
    def first_date_text(self) -> str:
        return self.span_start.date().isoformat()

    @property
    def last_date_text(self) -> str:
        return (self.span_end - dt.timedelta(seconds=1)).date().isoformat()

    def warehouse_rules(self) -> "GridRules":
        """The warehouse scripts' variant: NULL codes earn nothing, '' is no channel."""
        return replace(self, null_code_counts=False, drop_blank_channel=True)


def _epoch_seconds(value: dt.datetime) -> int:
    return int((value - dt.datetime(1970, 1, 1)).total_seconds())


DEFAULT_RULES = GridRules()

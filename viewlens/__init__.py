"""Audience measurement for set-top-box viewing events, built on Spark DataFrames.

Raw box events become a per-box timeline of tuning states; daily metrics
(viewing hours, top channels, average viewing time, reach and rating points)
are computed from those states cut at midnight, so their cost follows the
number of events rather than the number of box-minutes. The minute-level
grid is only materialised when a caller asks for it.
"""

from viewlens.settings import GridRules, DEFAULT_RULES

__all__ = ["GridRules", "DEFAULT_RULES"]

"""Expected-result SQL (DuckDB dialect) for the pipelines, over views named
tune_events, programs and viewership_warehouse."""

from viewlens.plans.timeline_sql import GRID_CTES, VIEWERSHIP_HOURS_SQL

# After the last drop the published hours equal the full recompute.
DAILY_REFRESH_SQL = VIEWERSHIP_HOURS_SQL

_GRID_ROWS = """
SELECT MAC_ID, CAST(datetime AS TIMESTAMP) AS datetime, channel, program_id, latitude, longitude, code, sat,
       ts, indextime, program_name, genre
FROM grid
"""

_WAREHOUSE_ROWS = """
SELECT MAC_ID, datetime, channel, program_id, latitude, longitude, code, sat, ts, indextime,
       program_name, genre
FROM viewership_warehouse
"""

WAREHOUSE_LOAD_SQL = GRID_CTES + _GRID_ROWS + " UNION ALL " + _WAREHOUSE_ROWS

WAREHOUSE_UPSERT_SQL = (
    GRID_CTES
    + _GRID_ROWS
    + """ UNION ALL
SELECT DISTINCT w.* FROM ("""
    + _WAREHOUSE_ROWS
    + """) w
WHERE NOT EXISTS (SELECT 1 FROM grid g
                  WHERE g.MAC_ID IS NOT DISTINCT FROM w.MAC_ID AND g.datetime = w.datetime)
"""
)

"""Expected-result SQL (DuckDB dialect) for the planning jobs, stated on the literal minute grid."""

from viewlens.plans.timeline_sql import GRID_CTES

VIEWING_SESSIONS_SQL = GRID_CTES + """,
viewing AS (
    SELECT MAC_ID, datetime, channel,
           datetime - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY MAC_ID ORDER BY datetime) AS run
    FROM grid WHERE code IS DISTINCT FROM 'SSTAND'
)
SELECT MAC_ID, min(datetime) AS start, max(datetime) + INTERVAL 1 MINUTE AS end,
       CAST(min(datetime) AS DATE) AS date, count(*) AS minutes, count(DISTINCT channel) AS channels
FROM viewing GROUP BY MAC_ID, run
"""

# The program on most kept events of a channel and clock hour.
SCHEDULE_CTES = GRID_CTES + """,
votes AS (
    SELECT chname AS channel, date_trunc('hour', minute_bucket) AS hour, program_id, count(*) AS n
    FROM kept WHERE chname IS NOT NULL AND program_id IS NOT NULL GROUP BY ALL
),
aired AS (
    SELECT channel, hour, program_id FROM (
        SELECT *, row_number() OVER (PARTITION BY channel, hour ORDER BY n DESC, program_id) AS rn FROM votes)
    WHERE rn = 1
)
"""

AIRED_PROGRAM_AUDIENCE_SQL = SCHEDULE_CTES + """
SELECT g.channel, CAST(g.datetime AS DATE) AS date, a.program_id,
       count(DISTINCT date_trunc('hour', g.datetime)) AS aired_hours,
       count(DISTINCT g.MAC_ID) AS viewers, count(g.MAC_ID) AS viewer_minutes,
       count(g.MAC_ID) / (60 * count(DISTINCT date_trunc('hour', g.datetime))) AS average_audience
FROM grid g LEFT JOIN aired a ON a.channel = g.channel AND a.hour = date_trunc('hour', g.datetime)
WHERE g.channel IS NOT NULL
GROUP BY g.channel, CAST(g.datetime AS DATE), a.program_id
"""

PROGRAM_LEAD_IN_SQL = SCHEDULE_CTES + """,
runs AS (
    SELECT channel, program_id, min(hour) AS start, max(hour) + INTERVAL 1 HOUR AS stop, count(*) AS hours
    FROM (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY channel, program_id ORDER BY hour) AS run
          FROM aired)
    GROUP BY channel, program_id, run
),
seen AS (
    SELECT DISTINCT r.channel, r.start, g.MAC_ID
    FROM runs r JOIN grid g ON g.channel = r.channel AND g.datetime >= r.start AND g.datetime < r.stop
    WHERE g.MAC_ID IS NOT NULL
),
counts AS (SELECT channel, start, count(*) AS viewers FROM seen GROUP BY channel, start),
pairs AS (
    SELECT r.channel, r.start, p.start AS lead_start, p.program_id AS lead_in_program_id
    FROM runs r JOIN runs p ON p.channel = r.channel AND p.stop = r.start
),
inherited AS (
    SELECT p.channel, p.start, count(*) AS n
    FROM pairs p JOIN seen s ON s.channel = p.channel AND s.start = p.start
    JOIN seen t ON t.channel = p.channel AND t.start = p.lead_start AND t.MAC_ID = s.MAC_ID
    GROUP BY p.channel, p.start
)
SELECT r.channel, r.start, r.program_id, r.hours, coalesce(c.viewers, 0) AS viewers, p.lead_in_program_id,
       CASE WHEN p.channel IS NOT NULL THEN coalesce(i.n, 0) END AS inherited_viewers,
       CASE WHEN p.channel IS NOT NULL AND c.viewers > 0 THEN coalesce(i.n, 0) / c.viewers END AS inherited_share
FROM runs r
LEFT JOIN pairs p ON p.channel = r.channel AND p.start = r.start
LEFT JOIN counts c ON c.channel = r.channel AND c.start = r.start
LEFT JOIN inherited i ON i.channel = r.channel AND i.start = r.start
"""

"""Expected-result SQL (DuckDB dialect) for the jobs over existing minute tables, row by row."""

MINUTE_TABLE_METRICS_SQL = """
WITH ordered AS (
    SELECT *, CAST(datetime AS DATE) AS date,
           epoch_us(datetime) - epoch_us(lag(datetime) OVER w) AS since,
           epoch_us(lead(datetime) OVER w) - epoch_us(datetime) AS until
    FROM viewership_warehouse
    WINDOW w AS (PARTITION BY MAC_ID
                 ORDER BY datetime, indextime NULLS FIRST, channel NULLS FIRST, program_id NULLS FIRST,
                          latitude NULLS FIRST, longitude NULLS FIRST, code NULLS FIRST, sat NULLS FIRST,
                          ts NULLS FIRST, program_name NULLS FIRST, genre NULLS FIRST)
),
timed AS (
    SELECT *, CASE WHEN code = 'SSTAND' THEN coalesce(since, 0) / 60e6
                   ELSE least(coalesce(until, 0) / 60e6, 10) END AS duration
    FROM ordered
),
days AS (
    SELECT date, count(DISTINCT MAC_ID) AS boxes, sum(duration) AS viewing FROM timed GROUP BY date
)
SELECT t.channel, t.date, sum(t.duration) / 60 AS total_viewership_hours,
       CASE WHEN any_value(d.boxes) > 0 THEN count(DISTINCT t.MAC_ID) / any_value(d.boxes) END AS reach,
       CAST(count(DISTINCT CASE WHEN t.MAC_ID IS NOT NULL THEN (t.MAC_ID, t.datetime) END) AS BIGINT) AS trp,
       CASE WHEN any_value(d.boxes) > 0 THEN any_value(d.viewing) / any_value(d.boxes) END
         AS average_viewing_duration_minutes
FROM timed t JOIN days d USING (date)
WHERE t.channel IS NOT NULL
GROUP BY t.channel, t.date
"""

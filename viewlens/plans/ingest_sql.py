"""Expected-result SQL (DuckDB dialect) for the ingest and data-quality jobs, over
views named tune_events, programs and event_documents."""

from viewlens.plans.timeline_sql import VIEWERSHIP_HOURS_SQL

STRICT_TIME = r"""CASE WHEN regexp_full_match(eventdate || ' ' || eventtime,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(eventdate || ' ' || eventtime, '%Y-%m-%d %H:%M:%S') END"""

NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

LATITUDE = f"""CASE WHEN regexp_full_match(trim(split_part(geo_location, ',', 1)), {NUMBER})
                THEN CAST(trim(split_part(geo_location, ',', 1)) AS DOUBLE) END"""
LONGITUDE = f"""CASE WHEN regexp_full_match(trim(split_part(geo_location, ',', 2)), {NUMBER})
                THEN CAST(trim(split_part(geo_location, ',', 2)) AS DOUBLE) END"""

PARSE_GEO_SQL = f"""
SELECT geo_location, {LATITUDE} AS latitude, {LONGITUDE} AS longitude
FROM (SELECT DISTINCT geo_location FROM tune_events)
"""

EVENT_TIMESTAMP_SQL = f"""
SELECT eventdate, eventtime, {STRICT_TIME} AS eventdatetime
FROM (SELECT DISTINCT eventdate, eventtime FROM tune_events)
"""

ENRICH_PROGRAMS_SQL = """
SELECT e.*, p.program_name, p.genre
FROM tune_events e LEFT JOIN programs p ON e.program_id = p.program_id
"""

SQL_RAW_DATA_SQL = f"""
SELECT e.*, {LATITUDE} AS latitude, {LONGITUDE} AS longitude, p.program_name,
       {STRICT_TIME} AS eventdatetime
FROM tune_events e LEFT JOIN programs p ON e.program_id = p.program_id
"""

UNMATCHED_PROGRAMS_SQL = """
SELECT program_id, count(*) AS events, count(DISTINCT mac) AS boxes
FROM tune_events
WHERE program_id IS NOT NULL AND program_id NOT IN (SELECT program_id FROM programs WHERE program_id IS NOT NULL)
GROUP BY program_id
"""

MAPPING_CONFLICTS_SQL = """
SELECT program_id, count(*) AS mapping_rows,
       count(DISTINCT (program_name, genre)) AS variants,
       list_sort(list_distinct(list(program_name))) AS names
FROM programs WHERE program_id IS NOT NULL GROUP BY program_id HAVING count(*) >= 2
"""

CHANNEL_NAME_VARIANTS_SQL = r"""
SELECT canonical, list_sort(list(DISTINCT chname)) AS spellings, count(*) AS rows
FROM (SELECT chname, lower(trim(regexp_replace(chname, '\s+', ' ', 'g'))) AS canonical
      FROM tune_events WHERE chname IS NOT NULL AND chname <> '')
GROUP BY canonical HAVING count(DISTINCT chname) >= 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT source_file, event_date, count(*) AS rows,
       CAST(date_diff('day', event_date, strptime(regexp_extract(source_file, '([0-9]{{8}})', 1), '%Y%m%d')::DATE)
            AS INTEGER) AS lag_days
FROM (SELECT *, CAST({STRICT_TIME} AS DATE) AS event_date FROM tune_events)
WHERE event_date IS NOT NULL
GROUP BY source_file, event_date
"""

SCAN_DAILY_FILES_SQL = """
SELECT * FROM tune_events
WHERE source_file IN ('events_20240101.json', 'events_20240102.json', 'events_20240103.json',
                      'events_20240104.json', 'events_20240105.json', 'events_20240106.json',
                      'events_20240107.json')
"""

SINK_TSV_SQL = "SELECT * FROM tune_events"

SCAN_PROGRAM_TSV_SQL = "SELECT program_id, program_name, genre FROM programs"

VALIDATE_RAW_EVENTS_SQL = f"""
WITH t AS (
    SELECT e.*, {STRICT_TIME} AS t, {LATITUDE} AS lat, {LONGITUDE} AS lon,
           (e.program_id IS NOT NULL AND e.program_id NOT IN
                (SELECT program_id FROM programs WHERE program_id IS NOT NULL)) AS unknown,
           row_number() OVER (PARTITION BY e.mac, e.eventdate, e.eventtime, e.chname, e.program_id,
                                           e.geo_location, e.code, e.sat, e.ts, e.indextime, e.source_file) AS copy
    FROM tune_events e
),
issues AS (
    SELECT source_file, 'null_mac' AS issue FROM t WHERE mac IS NULL
    UNION ALL SELECT source_file, 'bad_time' FROM t WHERE t IS NULL
    UNION ALL SELECT source_file, 'out_of_span' FROM t
        WHERE t < TIMESTAMP '2024-01-01' OR t >= TIMESTAMP '2024-01-15'
    UNION ALL SELECT source_file, 'null_channel' FROM t WHERE chname IS NULL
    UNION ALL SELECT source_file, 'blank_channel' FROM t WHERE chname = ''
    UNION ALL SELECT source_file, 'bad_geo' FROM t WHERE geo_location IS NOT NULL AND (lat IS NULL OR lon IS NULL)
    UNION ALL SELECT source_file, 'null_code' FROM t WHERE code IS NULL
    UNION ALL SELECT source_file, 'unknown_program' FROM t WHERE unknown
    UNION ALL SELECT source_file, 'repeat' FROM t WHERE copy > 1
)
SELECT source_file, issue, count(*) AS rows FROM issues GROUP BY ALL
"""

_DEDUP = """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY mac, eventdate, eventtime, chname, program_id, geo_location, code, sat, indextime
        ORDER BY source_file, ts ASC NULLS LAST) AS rn
    FROM tune_events) WHERE rn = 1
"""

RAW_EVENTS_BRONZE_SQL = f"""
SELECT mac, eventdate, eventtime, chname, program_id, geo_location, code, sat, ts, indextime,
       source_file, event_time
FROM (SELECT *, {STRICT_TIME} AS event_time FROM ({_DEDUP}))
WHERE mac IS NOT NULL AND event_time IS NOT NULL
"""

_DOC_KEYS = """
WITH d AS (
    SELECT doc_id, file_name, body, json_valid(body) AS ok FROM event_documents
),
objs AS (SELECT * FROM d WHERE ok AND json_type(body) = 'OBJECT'),
keys AS (
    SELECT o.doc_id, o.file_name, j.key AS batch_key, j.value AS value, j.type AS type
    FROM objs o, json_each(o.body) j
)
"""

FLATTEN_EVENT_DOCUMENTS_SQL = _DOC_KEYS + """,
elems AS (
    SELECT k.doc_id, k.batch_key, e.value AS item
    FROM keys k, json_each(k.value) e
    WHERE k.type = 'ARRAY' AND e.type = 'OBJECT'
)
SELECT doc_id, batch_key,
       item->>'$.mac' AS mac, item->>'$.eventdate' AS eventdate, item->>'$.eventtime' AS eventtime,
       item->>'$.chname' AS chname, item->>'$.program_id' AS program_id,
       item->>'$.geo_location' AS geo_location, item->>'$.code' AS code, item->>'$.sat' AS sat,
       item->>'$.ts' AS ts, item->>'$.indextime' AS indextime
FROM elems
"""

INGEST_REJECTS_SQL = _DOC_KEYS + """
SELECT doc_id, file_name, NULL::VARCHAR AS batch_key,
       CASE WHEN NOT ok THEN 'unparseable' WHEN json_type(body) <> 'OBJECT' THEN 'not_object' ELSE 'empty' END
         AS reason
FROM d WHERE NOT ok OR json_type(body) <> 'OBJECT' OR body::JSON = '{}'::JSON
UNION ALL
SELECT doc_id, file_name, batch_key, 'not_array' FROM keys WHERE type <> 'ARRAY'
"""

# The metric read back from its tab-separated folder equals the metric itself.
SCAN_METRIC_TSV_SQL = VIEWERSHIP_HOURS_SQL

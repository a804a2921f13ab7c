"""Reference SQL (DuckDB dialect) for the feed jobs, written with DuckDB's
JSON and regex functions over the raw tables: an independent statement of
what ``feeds.py`` computes, used to test it."""

SCENARIO_FIRE_EVENTS_SQL = """
SELECT ignition_id,
  strftime(submitted_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(submitted_at) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(submitted_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z' AS event_time,
  'sim_' || ignition_id AS event_id, 'dashboard_sim' AS sensor_id, latitude, longitude,
  coalesce(fallback_temp, 85.0) AS temperature, true AS is_fire, 0.0 AS wind_speed_mph, 0.0 AS wind_direction_deg, 30.0 AS humidity_percent
FROM ignitions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

COMPLETE_WEATHER_OBSERVATIONS_SQL = """
SELECT request_id, latitude, longitude, fetched_at, json_extract_string(body, '$.current.time') AS observed_local,
  CAST(json_extract(body, '$.current.temperature_2m') AS DOUBLE) AS temperature_f,
  CAST(json_extract(body, '$.current.relative_humidity_2m') AS DOUBLE) AS humidity_percent,
  CAST(json_extract(body, '$.current.wind_speed_10m') AS DOUBLE) AS wind_speed_mph,
  CAST(json_extract(body, '$.current.wind_direction_10m') AS DOUBLE) AS wind_direction_deg
FROM (SELECT * FROM (SELECT * FROM weather_payloads WHERE json_valid(body)) WHERE json_type(body) = 'OBJECT')
WHERE json_type(body, '$.current') = 'OBJECT' AND json_type(body, '$.current.time') = 'VARCHAR'
  AND json_type(body, '$.current.temperature_2m') IN ('DOUBLE','BIGINT','UBIGINT')
  AND json_type(body, '$.current.relative_humidity_2m') IN ('DOUBLE','BIGINT','UBIGINT')
  AND json_type(body, '$.current.wind_speed_10m') IN ('DOUBLE','BIGINT','UBIGINT')
  AND json_type(body, '$.current.wind_direction_10m') IN ('DOUBLE','BIGINT','UBIGINT')
"""

USABLE_REGION_HOTSPOTS_SQL = """
SELECT line_id, lat AS latitude, lon AS longitude, coalesce(confidence, 'n/a') AS confidence FROM (
  SELECT line_id, confidence,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM hotspot_rows)
WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
  AND lon BETWEEN -124 AND -114 AND lat BETWEEN 32 AND 42 AND coalesce(confidence, 'n/a') <> 'low'
"""

HOTSPOT_EVENT_IDS_SQL = """
WITH n AS (
  SELECT line_id, acq_date, acq_time,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM hotspot_rows),
h AS (
  SELECT line_id,
    CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon) THEN
      sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(printf('%.4f', lat) || '_' || printf('%.4f', lon) || '_'
           || coalesce(acq_date, '') || '_' || coalesce(acq_time, '')))
    END AS s
  FROM n)
SELECT line_id,
  CASE WHEN s IS NOT NULL THEN
    substr(s, 1, 8) || '-' || substr(s, 9, 4) || '-5' || substr(s, 14, 3) || '-'
    || substr('0123456789abcdef', (((instr('0123456789abcdef', substr(s, 17, 1)) - 1) & 3) | 8) + 1, 1)
    || substr(s, 18, 3) || '-' || substr(s, 21, 12)
  END AS event_id
FROM h
"""

FIRST_HOTSPOT_SIGHTINGS_SQL = f"""
SELECT event_id, line_id FROM (
  SELECT i.event_id, i.line_id,
         row_number() OVER (PARTITION BY i.event_id ORDER BY r.polled_at, r.line_id) AS k
  FROM ({HOTSPOT_EVENT_IDS_SQL}) i JOIN hotspot_rows r USING (line_id)
  WHERE i.event_id IS NOT NULL
) WHERE k = 1
"""

PUBLISHED_HOTSPOT_EVENTS_SQL = f"""
SELECT f.line_id, f.event_id, '2026-10-01T00:00:00Z' AS event_time,
       'nasa_viirs_' || coalesce(r.confidence, 'n/a') AS sensor_id,
       h.latitude, h.longitude, true AS is_fire,
       CASE WHEN regexp_full_match(r.acq_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                 AND regexp_full_match(trim(r.acq_time), '\\d{{3,4}}')
            THEN try_strptime(r.acq_date || ' ' || lpad(trim(r.acq_time), 4, '0'), '%Y-%m-%d %H%M') END AS acq_ts
FROM ({FIRST_HOTSPOT_SIGHTINGS_SQL}) f
JOIN ({USABLE_REGION_HOTSPOTS_SQL}) h USING (line_id)
JOIN hotspot_rows r USING (line_id)
"""

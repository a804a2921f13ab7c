"""Reference SQL (DuckDB dialect) for the alert-table jobs, written with
window functions over the raw ``alert_log`` table: an independent
statement of what the DataFrame code in ``alerts.py`` computes, used to
test it."""

LIVE_ALERT_ROWS_SQL = """
SELECT event_id, event_time, fire_lat, fire_lon, temperature, wind_speed_mph, wind_direction_deg,
       humidity_percent, building_name, building_type, building_geom, ingestion_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id, building_name
                               ORDER BY batch_id DESC, record_id DESC) AS rn
  FROM alert_log
  WHERE event_id IS NOT NULL AND building_name IS NOT NULL
) WHERE rn = 1
"""

ALERT_REJECT_ROWS_SQL = """
SELECT record_id, batch_id,
       CASE WHEN event_id IS NULL THEN 'null_event_id' ELSE 'null_building_name' END AS reason
FROM alert_log
WHERE event_id IS NULL OR building_name IS NULL
"""

ALERT_SOURCE_CLASSES_SQL = f"""
SELECT event_id, building_name,
       CASE WHEN event_id LIKE 'sim_%' OR event_id LIKE 'stress_test_%' THEN 'sim' ELSE 'live' END AS source_class
FROM ({LIVE_ALERT_ROWS_SQL})
"""

ALERT_COUNTS_BY_SOURCE_SQL = f"""
WITH c AS ({ALERT_SOURCE_CLASSES_SQL})
SELECT 'all' AS source, count(*) AS alert_count FROM c
UNION ALL SELECT 'live', count(*) FILTER (WHERE source_class = 'live') FROM c
UNION ALL SELECT 'sim', count(*) FILTER (WHERE source_class = 'sim') FROM c
"""

LIVE_ALERTS_AFTER_PURGE_SQL = f"""
SELECT * FROM ({LIVE_ALERT_ROWS_SQL})
WHERE NOT (event_id LIKE 'sim_%' OR event_id LIKE 'stress_test_%')
"""

EMPTY_LIVE_ALERTS_SQL = f"SELECT * FROM ({LIVE_ALERT_ROWS_SQL}) WHERE false"

NEWEST_500_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, event_id, building_name) AS INTEGER) AS rank,
         *
  FROM ({LIVE_ALERT_ROWS_SQL})
) WHERE rank <= 500
"""

RECENT_ALERT_LATENCY_SQL = f"""
SELECT event_id, building_name, event_time, ingestion_ts,
       CAST(floor(epoch_us(ingestion_ts) / 1000) - floor(epoch_us(event_time) / 1000) AS BIGINT) AS latency_ms
FROM ({LIVE_ALERT_ROWS_SQL})
ORDER BY ingestion_ts DESC, event_id, building_name
LIMIT 500
"""

RECENT_LATENCY_SUMMARY_SQL = f"""
SELECT count(latency_ms) AS n, avg(latency_ms / 1000.0) AS mean_s, min(latency_ms / 1000.0) AS min_s,
       max(latency_ms / 1000.0) AS max_s,
       CASE WHEN count(latency_ms) > 0 THEN avg(latency_ms / 1000.0) < 30 END AS meets_target
FROM ({RECENT_ALERT_LATENCY_SQL})
"""

ARCHIVE_REPORT_SQL = f"""
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE ingestion_ts < TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 7 DAY) AS rows_archived,
       count(*) FILTER (WHERE ingestion_ts >= TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 7 DAY) AS rows_after,
       DATE '2026-10-01' AS archive_date
FROM ({LIVE_ALERT_ROWS_SQL})
"""

RECENT_LATENCY_HISTOGRAM_SQL = f"""
WITH v AS (SELECT CAST(latency_ms AS DOUBLE) AS x FROM ({RECENT_ALERT_LATENCY_SQL}) WHERE latency_ms IS NOT NULL),
     s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v)
SELECT CAST(b AS INTEGER) AS bin, lo + b * ((hi - lo) / 20) AS lower_ms, lo + (b + 1) * ((hi - lo) / 20) AS upper_ms,
       (SELECT count(*) FROM v WHERE least(floor((x - lo) / ((hi - lo) / 20)), 19) = b) AS n
FROM s, range(0, 20) t(b)
WHERE n > 0 AND lo < hi
UNION ALL
SELECT 0, lo, lo, n FROM s WHERE n > 0 AND lo = hi
"""

NEWEST_100_DIGEST_SQL = f"""
WITH t AS (SELECT * FROM ({NEWEST_500_ALERTS_SQL}) WHERE rank <= 100)
SELECT count(*) AS alert_count,
       max(temperature) FILTER (WHERE rank = 1) AS temperature,
       max(humidity_percent) FILTER (WHERE rank = 1) AS humidity_percent,
       max(wind_speed_mph) FILTER (WHERE rank = 1) AS wind_speed_mph,
       max(wind_direction_deg) FILTER (WHERE rank = 1) AS wind_direction_deg,
       coalesce(list(building_name ORDER BY rank) FILTER (WHERE rank <= 5), []) AS top_names,
       coalesce(list(building_type ORDER BY rank) FILTER (WHERE rank <= 5), []) AS top_types
FROM t
"""

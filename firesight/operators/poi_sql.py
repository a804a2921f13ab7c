"""Reference SQL (DuckDB dialect) for picking essential-service map
elements, an independent statement of ``select_essential`` in ``pois.py``."""

ESSENTIAL_ELEMENTS_SQL = """
SELECT DISTINCT type AS element_type, id AS element_id, plat AS lat, plon AS lon FROM (
  SELECT type, id, CASE WHEN type = 'node' THEN lat ELSE center.lat END AS plat, CASE WHEN type = 'node' THEN lon ELSE center.lon END AS plon,
    tags['amenity'] AS am, tags['emergency'] AS em, tags['building'] AS bu FROM map_elements)
WHERE plat IS NOT NULL AND plon IS NOT NULL AND plat BETWEEN 32.5 AND 42.1 AND plon BETWEEN -124.5 AND -114.1
  AND (regexp_matches(coalesce(am, ''), 'hospital|clinic|doctors|school|college|university|fire_station|police|pharmacy')
    OR (type IN ('node','way') AND regexp_matches(coalesce(em, ''), 'hospital|ambulance_station|fire_station'))
    OR (type IN ('node','way') AND regexp_matches(coalesce(bu, ''), 'hospital|school|university|college|clinic|fire_station')))
"""

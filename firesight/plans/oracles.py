"""Reference SQL by job name, for testing jobs against DuckDB over the same
raw tables (registered as views under their table names)."""

from __future__ import annotations

from ..operators import alert_sql as S
from ..operators import feed_sql, poi_sql
from ..sources import message_sql


def oracle_sql() -> dict[str, str]:
    return {
        "upsert_alerts": S.LIVE_ALERT_ROWS_SQL,
        "alert_rejects": S.ALERT_REJECT_ROWS_SQL,
        "filter_alert_source": S.ALERT_SOURCE_CLASSES_SQL,
        "count_alerts": S.ALERT_COUNTS_BY_SOURCE_SQL,
        "purge_simulated": S.LIVE_ALERTS_AFTER_PURGE_SQL,
        "reset_alert_store": S.EMPTY_LIVE_ALERTS_SQL,
        "latest_alerts": S.NEWEST_500_ALERTS_SQL,
        "alert_latency": S.RECENT_ALERT_LATENCY_SQL,
        "latency_summary": S.RECENT_LATENCY_SUMMARY_SQL,
        "archive_alerts": S.ARCHIVE_REPORT_SQL,
        "latency_histogram": S.RECENT_LATENCY_HISTOGRAM_SQL,
        "alert_digest": S.NEWEST_100_DIGEST_SQL,
        "parse_fire_messages": message_sql.PARSED_FIRE_MESSAGES_SQL,
        "filter_fires": message_sql.FIRE_EVENTS_SQL,
        "scenario_events": feed_sql.SCENARIO_FIRE_EVENTS_SQL,
        "normalize_weather": feed_sql.COMPLETE_WEATHER_OBSERVATIONS_SQL,
        "filter_hotspots": feed_sql.USABLE_REGION_HOTSPOTS_SQL,
        "hotspot_ids": feed_sql.HOTSPOT_EVENT_IDS_SQL,
        "new_hotspots": feed_sql.FIRST_HOTSPOT_SIGHTINGS_SQL,
        "hotspots_to_events": feed_sql.PUBLISHED_HOTSPOT_EVENTS_SQL,
        "select_essential_elements": poi_sql.ESSENTIAL_ELEMENTS_SQL,
    }

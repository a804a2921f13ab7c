"""Reference SQL (DuckDB dialect) for parsing fire messages with DuckDB's
JSON functions, an independent statement of ``parse_messages``: a field
keeps its value only when its JSON type is the expected one (text fields
also take numbers), and a message that is not one JSON object is all null."""

_NUMERIC = "('DOUBLE', 'BIGINT', 'UBIGINT')"
_TEXTUAL = "('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')"


def _num(f: str) -> str:
    return f"CASE WHEN ok AND json_type(value, '$.{f}') IN {_NUMERIC} THEN CAST(json_extract(value, '$.{f}') AS DOUBLE) END AS {f}"


def _txt(f: str) -> str:
    return f"CASE WHEN ok AND json_type(value, '$.{f}') IN {_TEXTUAL} THEN json_extract_string(value, '$.{f}') END AS {f}"


PARSED_FIRE_MESSAGES_SQL = f"""
SELECT msg_id, {_txt('event_time')}, {_txt('event_id')}, {_txt('sensor_id')}, {_num('latitude')}, {_num('longitude')},
       {_num('temperature')},
       CASE WHEN ok AND json_type(value, '$.is_fire') = 'BOOLEAN' THEN CAST(json_extract(value, '$.is_fire') AS BOOLEAN) END AS is_fire,
       {_num('wind_speed_mph')}, {_num('wind_direction_deg')}, {_num('humidity_percent')}
FROM (
  SELECT m.msg_id, j.value, j.value IS NOT NULL AS ok
  FROM fire_messages m
  LEFT JOIN (SELECT msg_id, value
             FROM (SELECT msg_id, value FROM fire_messages WHERE json_valid(value))
             WHERE json_type(value) = 'OBJECT') j USING (msg_id)
)
"""

FIRE_EVENTS_SQL = f"SELECT * FROM ({PARSED_FIRE_MESSAGES_SQL}) WHERE is_fire"

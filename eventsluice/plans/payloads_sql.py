"""DuckDB reference queries for :mod:`eventsluice.plans.payloads`."""

from eventsluice.plans import sql
from eventsluice.plans.sql import (
    STAGED,
    STORED,
    count_where,
    is_integer,
    long,
    raw,
    text,
)

_PAYLOADS_PER_TYPE = f"(SELECT evtt AS event_type, count(*) AS payloads FROM {sql.filter_json_objects(STAGED)} GROUP BY evtt)"

WITH_HEADER_OBJECT = f"(SELECT *, {sql.json_object('headers')} AS object FROM {STAGED})"
HEADER_COLUMNS = f"""
    CASE WHEN headers IS NULL THEN 'missing' WHEN object IS NULL THEN 'broken' ELSE 'ok' END AS headers_status,
    {text(raw("'host'"))} AS host, {text(raw("'topic'"))} AS topic,
    {long(text(raw("'attempt'")))} AS attempt, {long(text(raw("'timestamp'")))} AS logged_ms"""

PROMOTED_HEADERS = (
    f"SELECT file_id, chid, tsl, {HEADER_COLUMNS} FROM {WITH_HEADER_OBJECT}"
)

COERCED_IDS = f"""
    SELECT sent_sec, seat, json_key,
        CASE WHEN NOT {is_integer(text("item"))} THEN 'unsupported' WHEN {long(text("item"))} IS NULL THEN 'too_big'
             WHEN json_type = 'string' THEN 'text' ELSE 'number' END AS outcome,
        {long(text("item"))} AS long_value
    FROM {sql.explode_members("(SELECT *, body AS data FROM table_messages)")}
    WHERE json_key IN ('character_ids', 'session_id', 'buy_in_id', 'table_id')"""

DEFAULT_USAGE = f"""
    SELECT evtt, json_key, {count_where("item IS NULL")} AS absent,
        {count_where("json_type(item) = 'NULL'")} AS explicit_null,
        {count_where(f"{text('item')} = CASE json_key WHEN 'ts_client_device' THEN '0' ELSE '' END")} AS like_default,
        count(*) - absent - explicit_null - like_default AS other
    FROM (
        SELECT *, {raw("json_key")} AS item
        FROM (SELECT *, unnest(['value', 'ts_client_device', 'event_name']) AS json_key FROM {sql.filter_json_objects(STAGED)}))
    GROUP BY evtt, json_key"""

KEY_PROFILE = f"""
    SELECT evtt, json_key, json_type, records, records / payloads AS share,
        EXISTS (SELECT 1 FROM promotion_rules r WHERE r.evtt = k.evtt AND r.json_key = k.json_key) AS promoted
    FROM (SELECT evtt, json_key, json_type, count(*) AS records FROM {sql.explode_members(STAGED)} GROUP BY ALL) k
    JOIN {_PAYLOADS_PER_TYPE} ON evtt IS NOT DISTINCT FROM event_type"""

INFERRED_TYPES = f"""
    SELECT evtt, json_key,
        CASE WHEN non_null = 0 THEN 'null' WHEN longs * 20 >= non_null * 19 THEN 'long'
             WHEN doubles * 20 >= non_null * 19 THEN 'double' WHEN booleans * 20 >= non_null * 19 THEN 'boolean'
             ELSE 'string' END AS avro_type,
        non_null,
        non_null - CASE avro_type WHEN 'long' THEN longs WHEN 'double' THEN doubles WHEN 'boolean' THEN booleans
                   ELSE non_null END AS misfits,
        non_null < payloads AS optional
    FROM (
        SELECT evtt, json_key, {count_where("json_type <> 'null'")} AS non_null,
            count({long(text("item"))}) AS longs,
            {count_where(f"json_type IN ('integer', 'fraction') OR {long(text('item'))} IS NOT NULL")} AS doubles,
            {count_where("json_type = 'boolean'")} AS booleans
        FROM {sql.explode_members(STAGED)} GROUP BY evtt, json_key)
    JOIN {_PAYLOADS_PER_TYPE} ON evtt IS NOT DISTINCT FROM event_type"""


def _most_frequent_types(relation: str) -> str:
    return f"""(
        SELECT evtt, json_key, first(json_type ORDER BY n DESC, json_type) AS usual, {sql.total("n")} AS records
        FROM (SELECT evtt, json_key, json_type, count(*) AS n FROM {sql.explode_members(relation)} GROUP BY ALL)
        GROUP BY evtt, json_key)"""


DRIFTED_KEYS = f"""
    SELECT coalesce(b.evtt, a.evtt) AS evtt, coalesce(b.json_key, a.json_key) AS json_key,
        CASE WHEN b.usual IS NULL THEN 'added' WHEN a.usual IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
        b.usual AS before_type, a.usual AS after_type,
        coalesce(b.records, 0) AS before_records, coalesce(a.records, 0) AS after_records
    FROM {_most_frequent_types(STORED)} b FULL JOIN {_most_frequent_types(STAGED)} a
        ON a.evtt IS NOT DISTINCT FROM b.evtt AND a.json_key = b.json_key
    WHERE a.usual IS DISTINCT FROM b.usual"""

DRAFTED_RULES = f"""
    SELECT evtt, json_key, regexp_replace(lower(json_key), '[^a-z0-9]+', '_', 'g') AS column_name,
        CASE avro_type WHEN 'long' THEN 'long' ELSE 'string' END AS column_type,
        CAST(NULL AS VARCHAR) AS default_text, non_null / payloads AS share
    FROM ({INFERRED_TYPES}) JOIN {_PAYLOADS_PER_TYPE} ON evtt = event_type
    ANTI JOIN promotion_rules USING (evtt, json_key)
    WHERE non_null * 10 >= payloads"""

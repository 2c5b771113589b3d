"""DuckDB SQL equivalents of the jobs in :mod:`eventsluice.plans.writes`."""

from eventsluice.plans import sql
from eventsluice.plans.sql import (
    COMMON_COLUMNS,
    EVENT_COLUMNS,
    PARSED_COLUMNS,
    RECORD_COLUMNS,
    STAGED,
    STORED,
)

_WIDENED_LOBBY_EVENTS = "(SELECT * REPLACE (CAST(tss AS BIGINT) AS tss, CAST(tsc AS BIGINT) AS tsc) FROM lobby_events)"

DISTINCT_STAGED_RECORDS = (
    f"SELECT DISTINCT DATE '2024-03-11' AS dt, {RECORD_COLUMNS} FROM {STAGED}"
)

PARSED_LOBBY_EVENTS = f"SELECT DATE '2024-03-11' AS dt, {PARSED_COLUMNS} FROM {sql.parse_events(_WIDENED_LOBBY_EVENTS)} WHERE reason IS NULL"

PROMOTED_MESSAGES = f"""
    SELECT * FROM (
        SELECT body, sent_sec, seat,
            {sql.text_or_empty(sql.raw("'text'"))} AS text,
            {sql.text_or_empty(sql.raw("'session_id'"))} AS sessionId,
            CASE WHEN characters IS NULL THEN 0 ELSE {sql.long(sql.text("characters"))} END AS characterId,
            {sql.text_or_empty(sql.raw("'buy_in_id'"))} AS buyInId,
            {sql.text_or_empty(sql.raw("'table_id'"))} AS tableId
        FROM (SELECT *, {sql.raw("'character_ids'")} AS characters FROM {sql.filter_json_objects("table_messages", "body")}))
    WHERE characterId IS NOT NULL"""

MASKED_RECORDS = rf"""
    SELECT evtt, tss, chid,
        CASE WHEN regexp_full_match(ip, '([0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}')
             THEN regexp_replace(ip, '[0-9]+$', '0') END AS ip_network,
        strlen(data) AS data_bytes, sha256(data) AS data_sha256
    FROM {STAGED}"""

CONSTANT_MESSAGES = (
    "SELECT 'hello' AS body, 999999999999 AS sent_sec, 21 AS seat FROM table_messages"
)

DEVICE_REPORTS = "SELECT * FROM device_reports"

LOBBY_ENVELOPES = f"""
    SELECT {EVENT_COLUMNS}, CAST(NULL AS VARCHAR) AS headers, CAST(NULL AS BIGINT) AS tsl
    FROM {_WIDENED_LOBBY_EVENTS} WHERE data IS NOT NULL"""

RECORDS_PER_BATCH_TIMESTAMP = f"""
    SELECT CAST(batch_time AS DATE) AS dt, strftime(batch_time, '%Y-%m-%d-%-H.%-M.%-S.0') AS stamp, count(*) AS records
    FROM {STAGED} GROUP BY ALL"""

RULE_OUTCOMES = f"""
    SELECT rule_id, chid, tss,
        CASE WHEN is_long AND {sql.long("given")} IS NULL AND (item IS NOT NULL OR default_text IS NOT NULL)
             THEN 'invalid' WHEN item IS NULL THEN 'default' ELSE 'given' END AS status,
        CASE WHEN NOT is_long THEN given END AS string_value,
        CASE WHEN is_long THEN {sql.long("given")} END AS long_value
    FROM (
        SELECT *, CASE WHEN item IS NULL THEN default_text ELSE {sql.text("item")} END AS given
        FROM (SELECT *, column_type = 'long' AS is_long, {sql.raw("json_key")} AS item
              FROM {sql.filter_json_objects(STAGED)} JOIN promotion_rules USING (evtt)))"""

REJECTED_RECORDS = f"SELECT file_id, reason, {RECORD_COLUMNS} FROM {sql.parse_events(STORED)} WHERE reason IS NOT NULL"

RECOVERED_EVENTS = f"SELECT folder_date AS dt, {PARSED_COLUMNS} FROM {sql.parse_events(STORED)} WHERE reason <> 'bad_json'"

BACKFILLED_EVENTS = f"""
    SELECT folder_date AS dt, {PARSED_COLUMNS} FROM {sql.parse_events(f"(SELECT DISTINCT folder_date, {RECORD_COLUMNS} FROM {STORED})")}
    WHERE reason IS NULL AND folder_date BETWEEN DATE '2024-02-28' AND DATE '2024-03-01'"""

LATEST_DELIVERIES = f"""
    SELECT {RECORD_COLUMNS}, CASE WHEN min(is_staged) OVER event = 1 THEN 'inserted'
                          WHEN is_staged = 1 THEN 'updated' ELSE 'kept' END AS action
    FROM (SELECT {RECORD_COLUMNS}, 0 AS is_staged FROM {STORED} UNION ALL SELECT {RECORD_COLUMNS}, 1 FROM {STAGED})
    WINDOW event AS (PARTITION BY {EVENT_COLUMNS})
    QUALIFY row_number() OVER (
        PARTITION BY {EVENT_COLUMNS} ORDER BY tsl DESC NULLS LAST, headers DESC NULLS LAST, is_staged) = 1"""

REPARTITIONED_COUNTS = f"SELECT {sql.EVENT_DATE} AS event_date, folder_date, count(*) AS records FROM {STORED} GROUP BY ALL"

ROUTED_COUNTS = f"""
    SELECT env, game, {sql.total("copies")} AS records_in, count(*) AS records_out
    FROM (SELECT {COMMON_COLUMNS}, data, env, game, count(*) AS copies FROM lobby_events GROUP BY ALL) GROUP BY env, game"""

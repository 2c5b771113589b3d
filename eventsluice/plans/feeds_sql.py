"""DuckDB reference queries for :mod:`eventsluice.plans.feeds`."""

from eventsluice.plans import sql
from eventsluice.plans.sql import (
    COMMON_COLUMNS,
    EVENT_COLUMNS,
    IS_HIDDEN,
    LISTED,
    RECORD_COLUMNS,
    STAGED,
    STORED,
    count_where,
    total,
)
from eventsluice.schemas import RECORD_FIELDS

_INTEGER_FIELDS = ("tss", "tsc", "tzo", "chid", "snn", "tsl")
_NULL_BIGINT = "CAST(NULL AS BIGINT)"

COMMON_FIELDS_OF_ALL_FEEDS = f"""
    SELECT 'staged' AS source, {COMMON_COLUMNS}, tsl, CAST(NULL AS VARCHAR) AS game FROM {STAGED}
    UNION ALL SELECT 'stored', {COMMON_COLUMNS}, tsl, NULL FROM {STORED}
    UNION ALL SELECT 'lobby', {COMMON_COLUMNS}, NULL, game FROM lobby_events"""

_RECORD_COUNTS_PER_BATCH = f"""(
    SELECT {sql.batch_time()} AS batch_time, {IS_HIDDEN} AS is_hidden, {RECORD_COLUMNS}, count(*) AS copies
    FROM staged_events GROUP BY ALL)"""

DAILY_RECONCILIATION = f"""
    SELECT CAST(batch_time AS DATE) AS dt, {total("copies")} AS landed,
        {total("CASE WHEN is_hidden THEN copies END")} AS hidden,
        {total("CASE WHEN NOT is_hidden THEN copies - 1 END")} AS duplicates,
        {count_where("NOT is_hidden AND reason IS NOT NULL")} AS rejected,
        {count_where("NOT is_hidden AND reason IS NULL")} AS parsed
    FROM {sql.parse_events(_RECORD_COUNTS_PER_BATCH)} GROUP BY dt"""

AUDITED_FILES = f"""
    SELECT file_id, coalesce(n, 0) AS records,
        CASE WHEN file_name IS NULL THEN 'unlisted' WHEN {IS_HIDDEN} THEN 'hidden' WHEN n IS NULL THEN 'empty'
             WHEN ends_with(file_name, '.tmp') THEN 'unfinished' ELSE 'ok' END AS status,
        CAST(landed_at AS DATE) > folder_date AS in_old_folder
    FROM staging_files FULL JOIN (SELECT file_id, count(*) AS n FROM staged_events GROUP BY file_id) USING (file_id)"""

COLLECTOR_GAPS = f"""
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM (
        SELECT collector, lag(landed_at) OVER (PARTITION BY collector ORDER BY landed_at) AS gap_start,
            landed_at AS gap_end
        FROM {LISTED} WHERE collector IS NOT NULL)
    WHERE gap_end > gap_start + INTERVAL 3600 SECOND"""

HOURLY_FORECAST = f"""
    WITH volumes AS (
        SELECT evtt, (tss - 1709510400) // 3600 AS hour, count(*) AS volume
        FROM (SELECT DISTINCT {RECORD_COLUMNS} FROM {STAGED}) WHERE evtt IS NOT NULL AND tss >= 1709510400 GROUP BY ALL),
    hours AS (SELECT evtt, unnest(range(120, 168)) AS hour FROM (SELECT DISTINCT evtt FROM volumes WHERE hour < 120))
    SELECT evtt, 1709510400 + 3600 * hour AS hour_start, coalesce(volume, 0) AS actual,
        (SELECT coalesce(sum(past.volume), 0) / 5 FROM volumes past
         WHERE past.evtt = hours.evtt AND past.hour < 120 AND past.hour % 24 = hours.hour % 24) AS expected
    FROM hours LEFT JOIN volumes USING (evtt, hour)"""


def _build_profile_query(field: str) -> str:
    if field in _INTEGER_FIELDS:
        empty_count = _NULL_BIGINT
        max_length = _NULL_BIGINT
        min_value = f"min({field})"
        max_value = f"max({field})"
    else:
        empty_count = count_where(f"{field} = ''")
        max_length = f"max(length({field}))"
        min_value = _NULL_BIGINT
        max_value = _NULL_BIGINT
    return f"""
        SELECT folder_date, '{field}' AS field_name, count(*) AS records, count(*) - count({field}) AS null_values,
            count(DISTINCT {field}) AS distinct_values, {empty_count} AS empties, {max_length} AS max_length,
            {min_value} AS min_value, {max_value} AS max_value
        FROM {STAGED} GROUP BY folder_date"""


FIELD_PROFILE = " UNION ALL ".join(map(_build_profile_query, RECORD_FIELDS))

_DISTINCT_EVENTS = f"(SELECT DISTINCT {EVENT_COLUMNS} FROM {STAGED})"

LOBBY_ACTIVITY = f"""
    SELECT {sql.EVENT_DATE} AS event_date, event_name, value, count(*) AS events, count(DISTINCT chid) AS players
    FROM {sql.parse_events(_DISTINCT_EVENTS)} WHERE evtt = 'lobby' AND {sql.IS_PLAUSIBLE_TSS} AND reason IS NULL GROUP BY ALL"""

CLOCK_OFFSETS = f"""
    SELECT rid, count(*) AS samples, min(device - tss) AS min_offset,
        list_sort(list(device - tss))[(count(*) + 1) // 2] AS median_offset, max(device - tss) AS max_offset
    FROM (SELECT *, {sql.long(sql.text(sql.raw("'ts_client_device'")))} AS device FROM {sql.filter_json_objects(_DISTINCT_EVENTS)})
    WHERE rid <> '' AND device BETWEEN 1 AND 4102444799 AND tss BETWEEN 1 AND 4102444799 GROUP BY rid"""

SESSION_ROOTS = f"""
    WITH RECURSIVE sessions AS (SELECT snid, min(psnid) AS psnid FROM {STAGED} WHERE snid IS NOT NULL GROUP BY snid),
    rooted AS (
        SELECT snid, snid AS root_snid, CAST(0 AS BIGINT) AS depth FROM sessions
        WHERE psnid IS NULL OR psnid NOT IN (SELECT snid FROM sessions)
        UNION ALL SELECT child.snid, root_snid, depth + 1 FROM sessions child JOIN rooted ON child.psnid = rooted.snid)
    SELECT snid, root_snid, depth FROM sessions LEFT JOIN rooted USING (snid)"""

_IS_HIDDEN_OR_TEMP = f"({IS_HIDDEN} OR ends_with(file_name, '.tmp'))"

STRANDED_RECORDS = f"""
    SELECT file_id, file_name, count(*) AS records, count(*) - count(safe.content) AS stranded
    FROM (SELECT DISTINCT file_id, file_name, json_array({RECORD_COLUMNS}) AS content FROM staged_events WHERE {_IS_HIDDEN_OR_TEMP})
    LEFT JOIN (
        SELECT json_array({RECORD_COLUMNS}) AS content FROM staged_events WHERE NOT {_IS_HIDDEN_OR_TEMP}
        UNION SELECT json_array({RECORD_COLUMNS}) FROM {STORED}) safe USING (content)
    GROUP BY file_id, file_name"""

REJECT_REASONS = f"""
    SELECT CAST(landed_at AS DATE) AS dt, ver, reason, count(*) AS records, count(DISTINCT chid) AS players,
        min(data) AS example
    FROM {sql.parse_events(STAGED)} WHERE reason IS NOT NULL GROUP BY ALL"""

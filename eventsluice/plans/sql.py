"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each archived table is exposed as a view of the same name.

DuckDB's JSON parser accepts ``NaN`` and trailing commas, and normalizes numbers such as ``1e3``. The reference queries
are exact only for payloads without these; the tests cover those cases separately.
"""

from eventsluice.schemas import (
    COMMON_FIELDS,
    EVENT_FIELDS,
    PARSED_FIELDS,
    RECORD_FIELDS,
)

COMMON_COLUMNS = ", ".join(COMMON_FIELDS)
EVENT_COLUMNS = ", ".join(EVENT_FIELDS)
RECORD_COLUMNS = ", ".join(RECORD_FIELDS)
PARSED_COLUMNS = ", ".join(PARSED_FIELDS)

IS_HIDDEN = "(left(file_name, 1) IN ('_', '.'))"
IS_PLAUSIBLE_TSS = "(tss BETWEEN 0 AND 4102444799)"
EVENT_DATE = f"CASE WHEN {IS_PLAUSIBLE_TSS} THEN DATE '1970-01-01' + CAST(tss // 86400 AS INT) END"


def batch_time(seconds: int | str = 30) -> str:
    interval_us = f"(CAST({seconds} AS BIGINT) * 1000000)"
    return f"make_timestamp((epoch_us(landed_at) + {interval_us} - 1) // {interval_us} * {interval_us})"


def _exclude_hidden_files(table: str) -> str:
    return (
        f"(SELECT *, {batch_time()} AS batch_time FROM {table} WHERE NOT {IS_HIDDEN})"
    )


STAGED = _exclude_hidden_files("staged_events")
STORED = _exclude_hidden_files("stored_events")
LISTED = _exclude_hidden_files("staging_files")


def json_object(column: str) -> str:
    """Build an expression that returns ``column`` if it is a JSON object and null otherwise."""
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END"


def raw(key_expr: str, object_expr: str = "object") -> str:
    """Build an expression that returns the last JSON value for the key ``key_expr``, or null if the key is missing."""
    return f"list_reverse(json_extract({object_expr}, '$.*'))[list_position(list_reverse(json_keys({object_expr})), {key_expr})]"


def text(json_expr: str) -> str:
    return f"json_extract_string({json_expr}, '$')"


def is_integer(text_expr: str) -> str:
    return f"coalesce(regexp_full_match({text_expr}, '[+-]?[0-9]+'), false)"


def long(text_expr: str) -> str:
    return f"CASE WHEN {is_integer(text_expr)} THEN TRY_CAST({text_expr} AS BIGINT) END"


def text_or_empty(json_expr: str) -> str:
    return f"CASE WHEN {json_expr} IS NULL THEN '' ELSE {text(json_expr)} END"


def filter_json_objects(relation: str, column: str = "data") -> str:
    """Build a subquery that keeps rows where ``column`` is a JSON object and exposes that value as ``object``."""
    return f"(SELECT * FROM (SELECT *, {json_object(column)} AS object FROM {relation}) WHERE object IS NOT NULL)"


def explode_members(relation: str) -> str:
    """Build a subquery with one row per distinct payload key, adding ``json_key``, its value ``item`` and ``json_type``."""
    return f"""(
        SELECT *, CASE json_type(item)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE CASE WHEN {is_integer(text("item"))} THEN 'integer' ELSE 'fraction' END END AS json_type
        FROM (SELECT *, {raw("json_key")} AS item
              FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS json_key FROM {filter_json_objects(relation)})))"""


def parse_events(relation: str) -> str:
    """Build a subquery that adds the parser's four output columns and its reject ``reason``."""
    client_time = long(text("raw_time"))
    return f"""(
        SELECT *, ts_client_device * 10 AS derived, CASE
            WHEN object IS NULL THEN 'bad_json'
            WHEN raw_time IS NOT NULL AND NOT {is_integer(text("raw_time"))} THEN 'bad_client_time'
            WHEN ts_client_device IS NULL THEN 'overflow'
            WHEN tss IS NULL THEN 'null_tss' WHEN tsc IS NULL THEN 'null_tsc' WHEN chid IS NULL THEN 'null_chid'
            END AS reason
        FROM (
            SELECT *, {text_or_empty("raw_value")} AS value, {text_or_empty("raw_name")} AS event_name, CASE
                WHEN raw_time IS NULL THEN 0
                WHEN {client_time} BETWEEN -922337203685477580 AND 922337203685477580 THEN {client_time} END AS ts_client_device
            FROM (
                SELECT *, {raw("'value'")} AS raw_value, {raw("'ts_client_device'")} AS raw_time,
                    {raw("'event_name'")} AS raw_name
                FROM (SELECT *, {json_object("data")} AS object FROM {relation}))))"""


def total(expression: str) -> str:
    """Build a sum expression cast to BIGINT that returns 0 when there are no rows."""
    return f"CAST(coalesce(sum({expression}), 0) AS BIGINT)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"

"""Parsers for the known feeds: events, card-table messages and collector headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.functions.json_text import is_integer
from eventsluice.operators.promote import (
    BAD_JSON,
    REASON_COL,
    Promotion,
    is_object,
    extract_keys,
    promote_keys,
    with_members,
    select_with_reason,
)

EVENT_KEYS = ("value", "ts_client_device", "event_name")
DERIVED_FACTOR = 10
REQUIRED_NUMERIC_FIELDS = ("tss", "tsc", "chid")
# Reject reasons for numeric fields rather than the payload as a whole, in evaluation order.
NUMERIC_REJECT_REASONS = (
    "bad_client_time",
    "overflow",
    *(f"null_{field}" for field in REQUIRED_NUMERIC_FIELDS),
)

MESSAGE_PROMOTIONS = (
    Promotion("text", "text", "string", ""),
    Promotion("session_id", "sessionId", "string", ""),
    Promotion("character_ids", "characterId", "long", 0),
    Promotion("buy_in_id", "buyInId", "string", ""),
    Promotion("table_id", "tableId", "string", ""),
)
HEADER_PROMOTIONS = (
    Promotion("host", "host"),
    Promotion("topic", "topic"),
    Promotion("attempt", "attempt", "long"),
    Promotion("timestamp", "logged_ms", "long"),
)

_MAX_CLIENT_TIME = (2**63 - 1) // DERIVED_FACTOR


def parse_events(
    records: DataFrame, source: str = "data", use_defaults: Column | bool = True
) -> DataFrame:
    """Parse event payloads, adding ``value``, ``ts_client_device``, ``derived``, ``event_name`` and ``reason``.

    Missing keys default to ``''`` or 0 where ``use_defaults`` is true; explicit nulls are never replaced. ``derived`` is
    ten times the client timestamp. ``reason`` is null for a valid record, otherwise ``bad_json`` or the first of
    :data:`NUMERIC_REJECT_REASONS` that applies. Invalid client timestamps are set to null, so a lenient caller can use
    those rows as they are.
    """
    extracted_df, extracted_values = extract_keys(
        with_members(records, source), EVENT_KEYS
    )
    client_time = extracted_values["ts_client_device"]
    default_text, default_time = (
        F.when(F.lit(use_defaults), default) for default in ("", 0)
    )
    extracted_df = extracted_df.withColumn("_time", client_time.long(default_time))
    valid_time = F.when(
        F.col("_time").between(-_MAX_CLIENT_TIME, _MAX_CLIENT_TIME), F.col("_time")
    )
    values = {
        "value": extracted_values["value"].string(default_text),
        "ts_client_device": valid_time,
        "derived": valid_time * DERIVED_FACTOR,
        "event_name": extracted_values["event_name"].string(default_text),
    }
    time_reason = F.when(is_integer(client_time.text), "overflow").otherwise(
        "bad_client_time"
    )
    reason = F.when(~is_object(), BAD_JSON).when(
        client_time.raw.isNotNull() & valid_time.isNull(), time_reason
    )
    for field in REQUIRED_NUMERIC_FIELDS:
        reason = reason.when(
            F.isnull(field) if field in records.columns else F.lit(True),
            f"null_{field}",
        )
    promoted_columns = [
        F.when(is_object(), value).alias(name) for name, value in values.items()
    ]
    return select_with_reason(extracted_df, records.columns, promoted_columns, reason)


def parse_messages(messages_df: DataFrame, source: str = "body") -> DataFrame:
    """Parse card-table messages, keeping all columns and adding five body keys as renamed columns and a ``reason``."""
    return promote_keys(messages_df, source, MESSAGE_PROMOTIONS)


def parse_headers(records: DataFrame) -> DataFrame:
    """Add ``headers_status`` (``missing``, ``broken`` or ``ok``) and the promoted header keys to ``records``.

    Headers are optional, so no record is rejected and no defaults apply. Unparseable values become null.
    """
    status = (
        F.when(F.isnull("headers"), "missing")
        .when(F.col(REASON_COL) == BAD_JSON, "broken")
        .otherwise("ok")
    )
    promoted_columns = (promotion.column for promotion in HEADER_PROMOTIONS)
    return promote_keys(records, "headers", HEADER_PROMOTIONS).select(
        *records.columns, status.alias("headers_status"), *promoted_columns
    )

"""Avro schemas of the datasets, as JSON strings, and their field names."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

AvroField = dict[str, Any]


def optional_field(name: str, avro_type: Any, **attributes: Any) -> AvroField:
    """Build a nullable Avro field."""
    return {"name": name, "type": ["null", avro_type], **attributes}


def optional_fields(field_types: Mapping[str, Any]) -> list[AvroField]:
    """Build a nullable Avro field for each name and type."""
    return [optional_field(name, avro_type) for name, avro_type in field_types.items()]


def record_type(name: str, fields: Iterable[AvroField]) -> dict[str, Any]:
    """Build an Avro record type for use as a field type."""
    return {"type": "record", "name": name, "fields": list(fields)}


def record_schema(name: str, fields: Iterable[AvroField]) -> str:
    """Build an Avro record schema as a JSON string."""
    return json.dumps(record_type(name, fields))


def field_names(schema: str) -> tuple[str, ...]:
    """Return the top-level field names of an Avro record schema, in order."""
    return tuple(field["name"] for field in json.loads(schema)["fields"])


# Fields that collectors add to every event, in wire order.
COMMON_TYPES = {
    "evtt": "string",  # event type
    "tss": "long",  # server time, epoch seconds
    "tsc": "long",  # client time, epoch seconds
    "tzo": "int",  # client UTC offset, minutes
    "bfg": "string",  # account ID
    "rid": "string",  # app install ID
    "chid": "long",  # player character ID
    "plt": "string",  # platform
    "ver": "string",  # client version
    "ip": "string",  # client IP address
    "bld": "string",  # build
    "snid": "string",  # session ID
    "psnid": "string",  # ID of the session being resumed
    "snn": "int",  # session number within the install
}

_COMMON_AVRO_FIELDS = optional_fields(COMMON_TYPES)
_PAYLOAD_AVRO_FIELD = {"name": "data", "type": "string"}
_DELIVERY_AVRO_FIELDS = [
    optional_field("headers", "string", default=None),
    optional_field("tsl", "long", default=None),
]
_PROMOTED_AVRO_FIELDS = optional_fields(
    {
        "value": "string",
        "ts_client_device": "long",
        "derived": "long",
        "event_name": "string",
    }
)

ENVELOPE_SCHEMA = record_schema(
    "Envelope", [*_COMMON_AVRO_FIELDS, _PAYLOAD_AVRO_FIELD, *_DELIVERY_AVRO_FIELDS]
)
OLD_ENVELOPE_SCHEMA = record_schema(
    "Envelope", [*_COMMON_AVRO_FIELDS, _PAYLOAD_AVRO_FIELD]
)
PARSED_EVENT_SCHEMA = record_schema(
    "ParsedEvent", [*_COMMON_AVRO_FIELDS, *_PROMOTED_AVRO_FIELDS]
)

COMMON_FIELDS = tuple(COMMON_TYPES)
# An event is what the client sent; a record is an event plus the collector's delivery metadata.
EVENT_FIELDS = field_names(OLD_ENVELOPE_SCHEMA)
RECORD_FIELDS = field_names(ENVELOPE_SCHEMA)
PARSED_FIELDS = field_names(PARSED_EVENT_SCHEMA)

# Delivery metadata parsed from the collector's headers.
_HEADER_AVRO_FIELDS = optional_fields(
    {"host": "string", "topic": "string", "attempt": "long", "logged_ms": "long"}
)
DELIVERY_SCHEMA = record_schema(
    "Delivery",
    [
        *optional_fields({"chid": "long", "tsl": "long", "headers_status": "string"}),
        *_HEADER_AVRO_FIELDS,
    ],
)

_MESSAGE_AVRO_FIELDS = optional_fields(
    {"body": "string", "sent_sec": "long", "seat": "int"}
)
_PROMOTED_MESSAGE_AVRO_FIELDS = optional_fields(
    {
        "text": "string",
        "sessionId": "string",
        "characterId": "long",
        "buyInId": "string",
        "tableId": "string",
    }
)

MESSAGE_SCHEMA = record_schema("TableMessage", _MESSAGE_AVRO_FIELDS)
PROMOTED_MESSAGE_SCHEMA = record_schema(
    "PromotedTableMessage", [*_MESSAGE_AVRO_FIELDS, *_PROMOTED_MESSAGE_AVRO_FIELDS]
)

_OPERATING_SYSTEM_TYPE = record_type(
    "OperatingSystem", optional_fields({"name": "string", "release": "string"})
)
_DEVICE_TYPE = record_type(
    "Device",
    optional_fields(
        {"model": "string", "memory_mb": "int", "os": _OPERATING_SYSTEM_TYPE}
    ),
)
_SETTING_TYPE = record_type(
    "Setting", optional_fields({"name": "string", "value": "string"})
)

DEVICE_REPORT_SCHEMA = record_schema(
    "DeviceReport",
    optional_fields(
        {
            "report_id": "long",
            "chid": "long",
            "taken_at": {"type": "long", "logicalType": "local-timestamp-micros"},
            "device": _DEVICE_TYPE,
            "frame_ms": {"type": "array", "items": ["null", "double"]},
            "settings": {"type": "array", "items": ["null", _SETTING_TYPE]},
            "crashed": "boolean",
            "wallet": {
                "type": "bytes",
                "logicalType": "decimal",
                "precision": 12,
                "scale": 2,
            },
            "crash_dump": "bytes",
        }
    ),
)

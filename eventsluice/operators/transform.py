"""Callers' own one-to-one transformations."""

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping
from datetime import date, datetime
from decimal import Decimal
from numbers import Integral, Real
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from eventsluice.operators.conform import SchemaMismatch
from eventsluice.schemas import optional_fields, record_schema
from eventsluice.sources.avro import to_struct_type

Record = dict[str, Any]
RecordFunction = Callable[[Record], Mapping[str, Any]]

MASKING_INPUT_FIELDS = ("evtt", "tss", "chid", "ip", "data")
MASKED_SCHEMA = record_schema(
    "MaskedEvent",
    optional_fields(
        {
            "evtt": "string",
            "tss": "long",
            "chid": "long",
            "ip_network": "string",
            "data_bytes": "long",
            "data_sha256": "string",
        }
    ),
)

# The Python values that fit each kind of field, and those among them that don't. Arrow would convert more, with loss.
_COMPATIBLE_TYPES = (
    (pa.types.is_boolean, (bool, np.bool_), ()),
    (pa.types.is_integer, Integral, bool),
    (pa.types.is_floating, Real, bool),
    (pa.types.is_decimal, (Decimal, int), bool),
    (pa.types.is_string, str, ()),
    (pa.types.is_binary, (bytes, bytearray), ()),
    (pa.types.is_date, date, datetime),
    (pa.types.is_timestamp, datetime, ()),
    (pa.types.is_struct, Mapping, ()),
    (pa.types.is_map, (Mapping, list), ()),
    (pa.types.is_list, (list, tuple, np.ndarray), ()),
)

_IPV4_PATTERN = re.compile(r"((?:[0-9]{1,3}\.){3})[0-9]{1,3}")


def map_records(rows: DataFrame, function: RecordFunction, schema: str) -> DataFrame:
    """Apply a Python function from one record to one record, both dictionaries, to every row.

    Its results must have exactly the fields of the Avro ``schema``, with values that fit them at every depth, or the
    job fails. Rows travel in Arrow batches; select only the columns that the function reads. Where column expressions
    can say the same, they are several times faster.
    """
    target = to_struct_type(rows.sparkSession, schema)
    arrow_schema = to_arrow_schema(target)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(
                [function(record) for record in batch.to_pylist()], arrow_schema
            )

    return rows.mapInArrow(apply, target)


def _to_record_batch(
    records: list[Mapping[str, Any]], schema: pa.Schema
) -> pa.RecordBatch:
    names = set(schema.names)
    for record in records:
        if not isinstance(record, Mapping) or record.keys() != names:
            raise SchemaMismatch(
                f"The function returned {record!r:.200}, not a record of {schema.names}"
            )
    return pa.record_batch(
        [
            _to_arrow_array([record[field.name] for record in records], field)
            for field in schema
        ],
        schema,
    )


def _to_arrow_array(values: list, field: pa.Field) -> pa.Array:
    try:
        _validate_values(values, field, field.name)
        return pa.array(values, field.type)
    except (pa.ArrowException, OverflowError, TypeError) as error:
        raise SchemaMismatch(
            f"The function's {field.name} doesn't fit {field.type}: {error}"
        ) from error


def _validate_values(values: list, field: pa.Field, path: str) -> None:
    """Refuse unfit values a column at a time, so that a flat field costs one look at the types in a batch."""
    kind, given = field.type, set(map(type, values))
    if type(None) in given and not field.nullable:
        raise SchemaMismatch(f"The function left the required field {path} null")
    fitting, unfit = next(
        (classes for is_kind, *classes in _COMPATIBLE_TYPES if is_kind(kind)),
        (object, ()),
    )
    for found in given - {type(None)}:
        if not issubclass(found, fitting) or issubclass(found, unfit):
            raise TypeError(f"{path} holds a {found.__name__}")
    if not pa.types.is_nested(kind):
        return
    present = [value for value in values if value is not None]
    if pa.types.is_struct(kind):
        if any(value.keys() != set(kind.names) for value in present):
            raise TypeError(f"{path} must have exactly the fields {kind.names}")
        for child in kind:
            _validate_values(
                [value[child.name] for value in present], child, f"{path}.{child.name}"
            )
    elif pa.types.is_map(kind):
        entries = [
            entry
            for value in present
            for entry in (value.items() if isinstance(value, Mapping) else value)
        ]
        _validate_values([key for key, *_ in entries], kind.key_field, f"{path}.key")
        _validate_values(
            [item for *_, item in entries], kind.item_field, f"{path}.value"
        )
    else:
        _validate_values(
            [item for value in present for item in value], kind.value_field, f"{path}[]"
        )


def replace_with_constants(rows: DataFrame, constants: Mapping[str, Any]) -> DataFrame:
    """As many rows as before, each field holding its constant in its own type. No column of the input is read."""
    return rows.select(
        *(
            F.lit(constants[field.name]).cast(field.dataType).alias(field.name)
            for field in rows.schema
        )
    )


def mask_record(record: Record) -> Record:
    """A record function for sharing events: an IPv4 address becomes its network and the payload a fingerprint."""
    address = _IPV4_PATTERN.fullmatch(record["ip"] or "")
    payload = None if record["data"] is None else record["data"].encode()
    return {
        "evtt": record["evtt"],
        "tss": record["tss"],
        "chid": record["chid"],
        "ip_network": f"{address[1]}0" if address else None,
        "data_bytes": None if payload is None else len(payload),
        "data_sha256": None if payload is None else hashlib.sha256(payload).hexdigest(),
    }

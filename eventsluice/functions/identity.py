"""Digests and hashes used as compact record fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from eventsluice.functions.names import column

# By default, Spark serializes timestamps in the session time zone with only millisecond precision.
_DIGEST_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def record_digest(fields: Sequence[str]) -> Column:
    """Return the 32-byte SHA-256 digest of string and integer fields, a compact key for state and repeated shuffles."""
    return _digest(F.struct(*fields))


def row_digest(schema: StructType) -> Column:
    """Like :func:`record_digest`, but for any field type. Rows that deduplication treats as equal share a digest."""
    return _digest(
        F.struct(
            *(
                _canonicalize(column(field.name), field.dataType).alias(field.name)
                for field in schema
            )
        )
    )


def record_hash(fields: Sequence[str], seed: int = 0) -> Column:
    """Return a fast 64-bit hash for sketches and sampling, where rare collisions are acceptable.

    Spark's hash skips nulls, so ``(null, 'a')`` would collide with ``('a', null)`` without the null flags.
    """
    return F.xxhash64(F.lit(seed), *fields, *(F.isnull(field) for field in fields))


def _digest(record: Column) -> Column:
    # The digest is never null. Coalesce marks it non-nullable so that joins don't recompute it for a null filter.
    return F.coalesce(
        F.unhex(F.sha2(F.to_json(record, _DIGEST_JSON_OPTIONS), 256)), F.lit(b"")
    )


def _canonicalize(value: Column, data_type: DataType) -> Column:
    """Recursively sort map entries by key and normalize negative zero."""
    if isinstance(data_type, StructType):
        fields = (
            _canonicalize(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _canonicalize(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.sort_array(
            F.map_entries(
                F.transform_values(
                    value, lambda _, item: _canonicalize(item, data_type.valueType)
                )
            )
        )
    return (
        F.when(value == 0, F.abs(value)).otherwise(value)
        if isinstance(data_type, FloatType | DoubleType)
        else value
    )

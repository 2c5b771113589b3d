"""Conform DataFrames to an Avro schema, or to each other, by field name."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from eventsluice.functions.names import column
from eventsluice.sources.avro import to_struct_type

# Lossless type conversions.
_WIDER_TYPES = {
    "tinyint": ("int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "string": ("binary",),
}
# Avro encodes defaults of these types differently from what JSON readers expect.
_ENCODED_TYPES = ("binary", "date", "decimal", "timestamp", "timestamp_ntz")
_PLACEHOLDERS = {"string": "", "int": 0, "bigint": 0, "double": 0.0, "boolean": False}


class SchemaMismatch(ValueError):
    """Raised when rows can't be conformed to a schema without losing or fabricating data."""


def conform_to_schema(
    df: DataFrame, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Project ``df`` onto the fields of an Avro schema, in schema order, followed by the columns in ``keep``.

    At every nesting level, fields are matched by name, widened if the cast is lossless, and dropped if not in the
    schema. A missing field takes its default, or null if it has none. An incompatible type raises
    :class:`SchemaMismatch` immediately. A null in a required field fails the job at execution time, so filter out such
    rows first with :func:`check_required_fields`.
    """
    target = to_struct_type(df.sparkSession, schema)
    values = _conform_fields(column, df.schema, target, "")
    for field in target.fields:
        if not field.nullable:
            values[field.name] = _enforce_not_null(values[field.name], field)
    return df.select(*values.values(), *keep).toDF(*values, *keep)


def check_required_fields(df: DataFrame, schema: str) -> Column:
    """Return a reject reason: ``null_<field>`` for the first required top-level field that is null, otherwise null."""
    required = [
        field.name
        for field in to_struct_type(df.sparkSession, schema).fields
        if not field.nullable
    ]
    null_checks = [
        F.when(column(name).isNull(), f"null_{name}")
        for name in required
        if name in df.columns
    ]
    return F.coalesce(*null_checks, F.lit(None).cast("string"))


def union_by_name(
    feeds: Mapping[str, DataFrame], fields: Sequence[str], label: str = "source"
) -> DataFrame:
    """Union feeds with different schemas on the given fields, labelling each row with its feed name.

    Fields missing from a feed are filled with null. Fields whose types differ in width are cast to the widest type.
    """
    projected_dfs = [
        feed_df.select(
            F.lit(name).alias(label),
            *(
                column(field) if field in feed_df.columns else F.lit(None).alias(field)
                for field in fields
            ),
        )
        for name, feed_df in feeds.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df), projected_dfs)


def _conform_fields(
    get_field: Callable[[str], Column],
    source: StructType,
    target: StructType,
    path: str,
) -> dict[str, Column]:
    return {
        field.name: (
            _conform_value(
                get_field(field.name),
                source[field.name].dataType,
                field.dataType,
                path + field.name,
            )
            if field.name in source.names
            else _get_default_value(field, path + field.name)
        )
        for field in target.fields
    }


def _conform_value(
    value: Column, source: DataType, target: DataType, path: str
) -> Column:
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        fields = _conform_fields(value.getField, source, target, f"{path}.")
        return F.when(
            value.isNotNull(),
            F.struct(*(field.alias(name) for name, field in fields.items())),
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return F.transform(
            value,
            lambda item: _conform_value(
                item, source.elementType, target.elementType, f"{path}[]"
            ),
        )
    if (
        isinstance(source, MapType)
        and isinstance(target, MapType)
        and source.keyType == target.keyType
    ):
        return F.transform_values(
            value,
            lambda _, item: _conform_value(
                item, source.valueType, target.valueType, f"{path}[]"
            ),
        )
    if _can_widen(source, target):
        return value.cast(target)
    raise SchemaMismatch(
        f"{path} is {source.simpleString()}, which can't be widened to {target.simpleString()}"
    )


def _enforce_not_null(value: Column, field: StructField) -> Column:
    checked = F.coalesce(value, F.raise_error(f"Required field {field.name} is null"))
    # The placeholder is unreachable. It makes Spark mark the column as non-nullable, avoiding a log warning per file.
    placeholder = _PLACEHOLDERS.get(field.dataType.simpleString())
    return checked if placeholder is None else F.coalesce(checked, F.lit(placeholder))


def _can_widen(source: DataType, target: DataType) -> bool:
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            target.scale >= source.scale
            and target.precision - target.scale >= source.precision - source.scale
        )
    return isinstance(source, NullType) or target.simpleString() in _WIDER_TYPES.get(
        source.simpleString(), ()
    )


def _get_default_value(field: StructField, path: str) -> Column:
    default = json.loads(field.metadata.get("default", "null"))
    if default is None and field.nullable:
        return F.lit(None).cast(field.dataType)
    if default is None or field.dataType.typeName() in _ENCODED_TYPES:
        raise SchemaMismatch(
            f"{path} is missing and has no default that can be filled in"
        )
    return F.get(
        F.from_json(
            F.lit(json.dumps([default])),
            ArrayType(field.dataType),
            {"mode": "FAILFAST"},
        ),
        0,
    )

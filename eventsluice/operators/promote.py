"""Promote the top-level keys of a JSON text column to typed columns."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.functions import json_text
from eventsluice.functions.json_tree import extract_leaves
from eventsluice.functions.names import column
from eventsluice.functions.reuse import built_once

REASON_COL = "reason"
BAD_JSON = "bad_json"
MEMBERS_COL = "_members"


@dataclass(frozen=True)
class Promotion:
    """Maps a JSON ``key`` to a ``column`` of ``type`` ``string`` or ``long``, using ``default`` if the key is missing.

    A string column holds the text of a JSON string, null for an explicit null, and compact JSON for any other value. A
    long column accepts only a JSON integer or a string of optionally signed digits that fits in 64 bits.
    """

    key: str
    column: str
    type: str = "string"
    default: str | int | None = None

    def __post_init__(self):
        if self.type not in ("string", "long"):
            raise ValueError(
                f"Column {self.column} must be a string or a long, not {self.type!r}"
            )


@dataclass(frozen=True)
class ExtractedValue:
    """The value of one payload key, as ``raw`` JSON (null if the key is missing) and as decoded ``text``."""

    raw: Column
    text: Column

    def string(self, default: Column | str | None) -> Column:
        return F.when(self.raw.isNull(), F.lit(default).cast("string")).otherwise(
            self.text
        )

    def long(self, default: Column | int | None) -> Column:
        return F.when(self.raw.isNull(), F.lit(default).cast("long")).otherwise(
            json_text.long_value(self.text)
        )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference. The filter can't be pushed
    below a generator, so exploding a single-element array prevents this without changing the data.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def with_members(df: DataFrame, source: str) -> DataFrame:
    """Parse a JSON column into :data:`MEMBERS_COL`, once per row."""
    return with_column_evaluated_once(df, MEMBERS_COL, _parse_members(source))


@built_once
def _parse_members(source: str) -> Column:
    return json_text.parse_members(column(source))


@built_once
def _get_raw_value(key: str) -> Column:
    return json_text.raw_value(column(MEMBERS_COL), key)


@built_once
def _get_text_value(raw: str) -> Column:
    return json_text.text_value(column(raw))


def is_object() -> Column:
    """Check whether the text parsed by :func:`with_members` was a single strict JSON object."""
    return column(MEMBERS_COL).isNotNull()


def with_key_types(df: DataFrame, source: str) -> DataFrame:
    """Parse like :func:`with_members`, but keep only the keys and their types so that rows can be grouped by them."""
    return df.withColumn(MEMBERS_COL, json_text.type_signature(_parse_members(source)))


def extract_keys(
    parsed_df: DataFrame, keys: Iterable[str]
) -> tuple[DataFrame, dict[str, ExtractedValue]]:
    """Add temporary columns for ``keys`` to the output of :func:`with_members`; return it with an accessor per key."""
    column_names = {
        key: (f"_raw{index}", f"_text{index}")
        for index, key in enumerate(dict.fromkeys(keys))
    }
    raw_columns = {raw: _get_raw_value(key) for key, (raw, _) in column_names.items()}
    text_columns = {text: _get_text_value(raw) for raw, text in column_names.values()}
    extracted_values = {
        key: ExtractedValue(column(raw), column(text))
        for key, (raw, text) in column_names.items()
    }
    return (
        parsed_df.withColumns(raw_columns).withColumns(text_columns),
        extracted_values,
    )


def promote_keys(
    df: DataFrame, source: str, promotions: Sequence[Promotion]
) -> DataFrame:
    """Add one column per promotion and a ``reason`` column that is null for valid rows.

    If ``source`` is not a single strict JSON object, the reason is ``bad_json`` and all promoted columns are null.
    Invalid values in long columns become null, and the reason is ``bad_<column>`` for the first such column.
    """
    extracted_df, extracted_values = extract_keys(
        with_members(df, source), (promotion.key for promotion in promotions)
    )
    values = []
    reason = F.when(~is_object(), BAD_JSON)
    for promotion in promotions:
        extracted = extracted_values[promotion.key]
        if promotion.type == "long":
            value = extracted.long(promotion.default)
            reason = reason.when(
                extracted.raw.isNotNull() & value.isNull(), f"bad_{promotion.column}"
            )
        else:
            value = extracted.string(promotion.default)
        values.append(F.when(is_object(), value).alias(promotion.column))
    return select_with_reason(extracted_df, df.columns, values, reason)


def select_with_reason(
    df: DataFrame,
    original_columns: Sequence[str],
    values: Sequence[Column],
    reason: Column,
) -> DataFrame:
    """Select ``original_columns``, ``values`` and a ``reason`` that can be filtered on without being re-evaluated."""
    validated_df = df.select(
        *map(column, original_columns), *values, reason.alias(REASON_COL)
    )
    if duplicate_names := [
        name for name, count in Counter(validated_df.columns).items() if count > 1
    ]:
        raise ValueError(
            f"The result would have several columns named {duplicate_names[0]}"
        )
    return with_column_evaluated_once(validated_df, REASON_COL, column(REASON_COL))


def get_valid_rows(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the rows with a null ``reason``. With ``strict``, a rejected row fails the job instead of being dropped."""
    is_valid = F.isnull(REASON_COL)
    if strict:
        is_valid = F.when(is_valid, True).otherwise(
            F.raise_error(F.concat(F.lit("Rejected record: "), REASON_COL))
        )
    return validated_df.filter(is_valid).drop(REASON_COL)


def get_rejected_rows(
    validated_df: DataFrame, original_columns: Sequence[str]
) -> DataFrame:
    """Return the rejected rows with their ``reason`` and original columns."""
    return validated_df.filter(F.col(REASON_COL).isNotNull()).select(
        REASON_COL, *map(column, original_columns)
    )


def coerce_to_long(df: DataFrame, source: str, keys: Sequence[str]) -> DataFrame:
    """Return one row per requested key present in a JSON object, with ``json_key``, ``outcome`` and ``long_value``.

    The outcome is ``number`` or ``text`` for a value converted to a long, ``too_big`` for an integer that overflows 64
    bits, and ``unsupported`` for anything else.
    """
    extracted_df, extracted_values = extract_keys(with_members(df, source), keys)
    candidates = [
        F.struct(
            F.lit(key).alias("json_key"),
            extracted.raw.alias("_raw"),
            extracted.text.alias("_text"),
        )
        for key, extracted in extracted_values.items()
    ]
    raw, text = F.col("_raw"), F.col("_text")
    outcome = (
        F.when(~json_text.is_integer(text), "unsupported")
        .when(F.isnull("long_value"), "too_big")
        .otherwise(F.when(json_text.is_string(raw), "text").otherwise("number"))
    )
    return (
        extracted_df.select(*map(column, df.columns), F.inline(F.array(*candidates)))
        .filter(raw.isNotNull())
        .withColumn("long_value", json_text.long_value(text))
        .select(
            *map(column, df.columns), "json_key", outcome.alias("outcome"), "long_value"
        )
    )


def explode_members(parsed_df: DataFrame, with_totals: bool = False) -> DataFrame:
    """Explode the output of :func:`with_members` into one row per distinct top-level key.

    Each row has the decoded ``json_key`` and its ``raw`` value. ``with_totals`` adds a row with a null key for every
    object, so that a single aggregation can also count objects.
    """
    members = json_text.raw_members(column(MEMBERS_COL))
    member = column("_member")
    if with_totals:
        members = F.array_append(members, F.lit(None))
    return (
        parsed_df.withColumn("_member", F.explode(members))
        .withColumns(
            {"json_key": json_text.string_value(member["key"]), "raw": member["raw"]}
        )
        .drop(MEMBERS_COL, "_member")
    )


def flatten(df: DataFrame, source: str, keep: Sequence[str]) -> DataFrame:
    """Flatten JSON objects to one row per leaf: ``keep``, ``path``, ``json_type``, ``text_value`` and ``number_value``.

    A leaf is a scalar or an empty container, and its path is a JSON Pointer. Only nested values are processed in Python.
    """
    raw, leaf = F.col("raw"), F.col("leaf.raw")
    escaped_key = F.replace(
        F.replace("json_key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    json_type = F.col("json_type")
    payloads_df = df.select(*keep, source)
    scalars_df = explode_members(with_members(payloads_df, source)).filter(
        ~json_text.is_container(raw)
    )
    # Only a payload with a second opening bracket can have a nested container, so few payloads are parsed twice.
    nested_df = payloads_df.filter(column(source).rlike(r"\A[^{]*+\{[^\[{]*+[\[{]"))
    containers_df = explode_members(with_members(nested_df, source)).filter(
        json_text.is_container(raw)
    )
    return (
        scalars_df.select(
            *keep, "json_key", F.struct(F.lit("").alias("path"), raw).alias("leaf")
        )
        .union(
            containers_df.select(*keep, "json_key", "raw").select(
                *keep, "json_key", F.explode(extract_leaves(raw))
            )
        )
        .withColumn("json_type", json_text.json_type(leaf))
        .select(
            *keep,
            F.concat(F.lit("/"), escaped_key, "leaf.path").alias("path"),
            F.when(json_type.isin("integer", "fraction"), "number")
            .otherwise(json_type)
            .alias("json_type"),
            F.when(json_type == "string", json_text.string_value(leaf))
            .when(json_type == "boolean", leaf)
            .alias("text_value"),
            F.when(
                json_type.isin("integer", "fraction"), leaf.try_cast("double")
            ).alias("number_value"),
        )
    )

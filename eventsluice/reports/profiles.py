"""Profile envelope fields and JSON payloads to inform promotion rules and schemas.

Payload reports only consider payloads that are a single, strictly valid JSON object. Key counts are computed in one
pass and materialized, so the payload totals they are compared with do not require a second scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventsluice.functions import json_text
from eventsluice.operators.conform import union_by_name
from eventsluice.operators.parse import EVENT_KEYS
from eventsluice.operators.promote import (
    MEMBERS_COL,
    explode_members,
    is_object,
    extract_keys,
    with_members,
    with_key_types,
)
from eventsluice.schemas import RECORD_FIELDS
from eventsluice.session import materialize

# Tolerate a few mismatches as dirty data; any more indicate that the inferred type is wrong.
_MIN_TYPE_MATCH_PERCENT = 95


def profile_fields(
    landed_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Compute null counts, distinct counts, and lengths or ranges of string and integer fields per folder date."""
    is_string = {
        field: isinstance(landed_df.schema[field].dataType, StringType)
        for field in fields
    }
    field_structs = [
        F.struct(
            F.lit(index).alias("field"),
            (F.col(field) if is_string[field] else F.lit(None))
            .cast("string")
            .alias("text"),
            (F.lit(None) if is_string[field] else F.col(field))
            .cast("long")
            .alias("number"),
        )
        for index, field in enumerate(fields)
    ]
    grouped = landed_df.select(
        "folder_date", F.inline(F.array(*field_structs))
    ).groupBy("folder_date", "field", "text", "number")
    is_null = F.isnull("text") & F.isnull("number")
    count = F.col("count")
    empty_count = F.sum(F.when(F.col("text") == "", count).otherwise(0))
    return (
        grouped.count()
        .groupBy("folder_date", "field")
        .agg(
            F.lit(list(fields))[F.col("field")].alias("field_name"),
            F.sum(count).alias("records"),
            F.sum(F.when(is_null, count).otherwise(0)).alias("null_values"),
            F.count_if(~is_null).alias("distinct_values"),
            F.when(
                F.lit([is_string[field] for field in fields])[F.col("field")],
                empty_count,
            ).alias("empties"),
            F.max(F.length("text")).cast("long").alias("max_length"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .drop("field")
    )


def count_default_usage(records_df: DataFrame) -> DataFrame:
    """Count absent, null, default-equivalent and other values for each event type and parsed key."""
    extracted_df, extracted_keys = extract_keys(
        with_members(records_df, "data"), EVENT_KEYS
    )

    def count_usage(key: str) -> Column:
        raw = extracted_keys[key].raw
        text = extracted_keys[key].text
        matches_default = (
            ((text == "0") | (raw == "-0")) if key == "ts_client_device" else text == ""
        )
        return F.struct(
            F.lit(key).alias("json_key"),
            F.count_if(raw.isNull()).alias("absent"),
            F.count_if(raw == "null").alias("explicit_null"),
            F.count_if(matches_default).alias("like_default"),
            F.count_if(~matches_default).alias("other"),
        )

    usage_df = (
        extracted_df.filter(is_object())
        .groupBy("evtt")
        .agg(F.array(*map(count_usage, EVENT_KEYS)).alias("keys"))
    )
    return usage_df.select("evtt", F.inline("keys"))


def profile_keys(records_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count keys by event type and JSON type, with their ``share`` of payloads and whether a rule promotes them."""
    counts_df = _with_payload_totals(
        _count_types(records_df, ["evtt"], with_totals=True)
    )
    promoted_df = rules_df.select(
        "evtt", "json_key", F.lit(True).alias("promoted")
    ).distinct()
    return counts_df.join(promoted_df, ["evtt", "json_key"], "left").select(
        "evtt",
        "json_key",
        "json_type",
        "records",
        (F.col("records") / F.col("payloads")).alias("share"),
        F.col("promoted").isNotNull().alias("promoted"),
    )


def infer_types(
    records_df: DataFrame, min_percent: int = _MIN_TYPE_MATCH_PERCENT
) -> DataFrame:
    """Infer the narrowest Avro type that matches at least ``min_percent`` of non-null values per event type and key."""
    is_optional = F.col("non_null") < F.col("payloads")
    return (
        _infer_types_with_counts(records_df, min_percent)
        .withColumn("optional", is_optional)
        .drop("payloads")
    )


def _infer_types_with_counts(records_df: DataFrame, min_percent: int) -> DataFrame:
    raw = F.col("raw")
    kind = F.col("kind")
    non_null = F.col("non_null")
    is_long = json_text.long_value(F.col("text")).isNotNull()
    counts_df = _with_payload_totals(
        explode_members(with_members(records_df, "data"), with_totals=True)
        .withColumn(
            "text",
            F.when(json_text.is_string(raw), json_text.string_value(raw)).otherwise(
                raw
            ),
        )
        .groupBy(
            "evtt",
            "json_key",
            F.when(is_long, "long").otherwise(json_text.json_type(raw)).alias("kind"),
        )
        .agg(F.count("*").alias("records"))
    )

    def count_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("records")).otherwise(0))

    def build_candidate(avro_type: str, match_count: Column) -> Column:
        return F.struct(
            F.lit(avro_type).alias("avro_type"),
            (non_null - match_count).alias("misfits"),
        )

    type_checks = {
        "long": kind == "long",
        "double": kind.isin("long", "integer", "fraction"),
        "boolean": kind == "boolean",
    }
    best_type = F.when(non_null == 0, build_candidate("null", non_null))
    for name in type_checks:
        best_type = best_type.when(
            F.col(name) * 100 >= non_null * min_percent,
            build_candidate(name, F.col(name)),
        )
    return (
        counts_df.groupBy("evtt", "json_key", "payloads")
        .agg(
            count_where(kind != "null").alias("non_null"),
            *(count_where(cond).alias(name) for name, cond in type_checks.items()),
        )
        .withColumn("best", best_type.otherwise(build_candidate("string", non_null)))
        .select(
            "evtt", "json_key", "best.avro_type", "non_null", "best.misfits", "payloads"
        )
    )


def draft_rules(
    records_df: DataFrame, rules_df: DataFrame, min_percent: int = 10
) -> DataFrame:
    """Draft promotion rules, without IDs, for frequent keys that no existing rule covers.

    A key qualifies if it is non-null in at least ``min_percent`` of its event type's payloads; ``share`` holds the
    actual fraction. The column name is the lowercased key with underscores as separators. The column has no default,
    and its type is long if inferred as such, otherwise string.
    """
    inferred_df = _infer_types_with_counts(records_df, _MIN_TYPE_MATCH_PERCENT).filter(
        F.col("non_null") * 100 >= F.col("payloads") * min_percent
    )
    return (
        inferred_df.filter(F.col("evtt").isNotNull())
        .join(rules_df, ["evtt", "json_key"], "left_anti")
        .select(
            "evtt",
            "json_key",
            F.regexp_replace(F.lower("json_key"), "[^a-z0-9]+", "_").alias(
                "column_name"
            ),
            F.when(F.col("avro_type") == "long", "long")
            .otherwise("string")
            .alias("column_type"),
            F.lit(None).cast("string").alias("default_text"),
            (F.col("non_null") / F.col("payloads")).alias("share"),
        )
    )


def detect_key_drift(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Find keys that were ``added``, ``removed`` or ``retyped``, based on their most frequent type in each input."""
    combined_df = union_by_name(
        {"before": before_df, "after": after_df}, ["evtt", "data"], label="side"
    )
    sort_key = F.struct((-F.col("records")).alias("against"), "json_type")
    side_filters = {side: F.col("side") == side for side in ("before", "after")}
    dominant_types = {
        f"{side}_type": F.min(F.when(is_side, sort_key)).json_type
        for side, is_side in side_filters.items()
    }
    totals = {
        f"{side}_records": F.sum(F.when(is_side, F.col("records")).otherwise(0))
        for side, is_side in side_filters.items()
    }
    drift = (
        F.when(F.isnull("before_type"), "added")
        .when(F.isnull("after_type"), "removed")
        .otherwise("retyped")
    )
    return (
        _count_types(combined_df, ["evtt", "side"])
        .groupBy("evtt", "json_key")
        .agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in (dominant_types | totals).items()
            )
        )
        .filter(~F.col("before_type").eqNullSafe(F.col("after_type")))
        .select("evtt", "json_key", drift.alias("drift"), *dominant_types, *totals)
    )


def _count_types(
    df: DataFrame, group_cols: Sequence[str], with_totals: bool = False
) -> DataFrame:
    """Count ``records`` per group, key and JSON type, pre-aggregating by payload shape to explode fewer rows."""
    shapes_df = with_key_types(df, "data").groupBy(*group_cols, MEMBERS_COL).count()
    return (
        explode_members(shapes_df, with_totals)
        .groupBy(
            *group_cols,
            "json_key",
            json_text.json_type(F.col("raw")).alias("json_type"),
        )
        .agg(F.sum("count").alias("records"))
    )


def _with_payload_totals(key_counts_df: DataFrame) -> DataFrame:
    """Join each key count to its event type's ``payloads`` total, which is stored in the row with a null key."""
    counts_df = materialize(key_counts_df, "keys")
    is_total = F.isnull("json_key")
    totals_df = (
        counts_df.filter(is_total).select("evtt", "records").toDF("_type", "payloads")
    )
    return (
        counts_df.filter(~is_total)
        .join(totals_df, F.col("evtt").eqNullSafe(F.col("_type")))
        .drop("_type")
    )

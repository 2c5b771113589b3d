"""Promote payload keys to columns for each event type, driven by a rules table."""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsluice.functions import json_text
from eventsluice.operators.promote import (
    MEMBERS_COL,
    is_object,
    extract_keys,
    with_members,
)
from eventsluice.schemas import (
    COMMON_FIELDS,
    COMMON_TYPES,
    optional_fields,
    record_schema,
)


@dataclass(frozen=True)
class Rule:
    """Maps ``json_key`` to ``column_name`` for events of type ``evtt``, using ``default_text`` if the key is missing."""

    rule_id: int
    evtt: str
    json_key: str
    column_name: str
    column_type: str
    default_text: str | None

    @property
    def is_long(self) -> bool:
        return self.column_type == "long"


RulesByEventType = dict[str, list[Rule]]


def load_rules(rules_df: DataFrame, max_rules: int = 10_000) -> RulesByEventType:
    """Load the rules for each event type in ID order, sanitizing column names to be unique and valid in Avro.

    Each rule defines a schema column, so the table is collected to the driver. Raises ``ValueError`` if it has more than
    ``max_rules`` rows.
    """
    rows = rules_df.select(*Rule.__dataclass_fields__).limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise ValueError(f"There are more than {max_rules} promotion rules")
    rules_by_type = defaultdict(list)
    for rule in sorted((Rule(*row) for row in rows), key=lambda rule: rule.rule_id):
        used_names = {
            *COMMON_FIELDS,
            *(other.column_name.lower() for other in rules_by_type[rule.evtt]),
        }
        name = re.sub(r"\A(?![A-Za-z_])|[^A-Za-z0-9_]", "_", rule.column_name)
        while name.lower() in used_names:
            name += f"_{abs(rule.rule_id)}"
        rules_by_type[rule.evtt].append(replace(rule, column_name=name))
    return dict(rules_by_type)


def parse_records_with_rules(df: DataFrame, rules: RulesByEventType) -> DataFrame:
    """Return the common fields and parsed payload of records whose type has rules and whose payload is a JSON object."""
    matched_df = df.filter(F.col("evtt").isin(list(rules)))
    return (
        with_members(matched_df, "data")
        .filter(is_object())
        .select(*COMMON_FIELDS, MEMBERS_COL)
    )


def apply_rules(parsed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Select the common fields and one column per rule for a single event type. Invalid values become null."""
    extracted_df, extracted_values = extract_keys(
        parsed_df, (rule.json_key for rule in rules)
    )
    values = []
    for rule in rules:
        text = extracted_values[rule.json_key].string(rule.default_text)
        values.append(
            (json_text.long_value(text) if rule.is_long else text).alias(
                rule.column_name
            )
        )
    return extracted_df.select(*COMMON_FIELDS, *values)


def build_avro_schema(rules: Sequence[Rule]) -> str:
    """Build the Avro schema for the output of :func:`apply_rules`."""
    promoted_types = {
        rule.column_name: "long" if rule.is_long else "string" for rule in rules
    }
    return record_schema(
        "PromotedEvent", optional_fields(COMMON_TYPES | promoted_types)
    )


def get_rule_outcomes(parsed_df: DataFrame, rules: RulesByEventType) -> DataFrame:
    """Return one row per parsed record and matching rule, distinguishing explicit nulls, defaults and invalid values.

    The output columns are ``rule_id``, the common fields, ``status`` (``given``, ``default`` or ``invalid``),
    ``string_value`` and ``long_value``. The rules are a literal in the query plan, so no join or shuffle is needed.
    """
    rule_dicts = {
        evtt: [_rule_to_dict(rule) for rule in event_rules]
        for evtt, event_rules in rules.items()
    }
    rule_schema = (
        "rule_id: long, raw_key: string, is_long: boolean, default_text: string"
    )
    rules_by_type = F.from_json(
        F.lit(json.dumps(rule_dicts)), f"map<string, array<struct<{rule_schema}>>>"
    )
    raw = F.col("raw")
    text = F.col("text")
    is_long = F.col("is_long")
    is_invalid = is_long & F.isnull("long_value") & (raw.isNotNull() | text.isNotNull())
    return (
        parsed_df.select("*", F.inline(F.try_element_at(rules_by_type, F.col("evtt"))))
        .withColumn("raw", json_text.raw_value(F.col(MEMBERS_COL), F.col("raw_key")))
        .withColumn(
            "text",
            F.when(raw.isNull(), F.col("default_text")).otherwise(
                json_text.text_value(raw)
            ),
        )
        .withColumn("long_value", F.when(is_long, json_text.long_value(text)))
        .select(
            "rule_id",
            *COMMON_FIELDS,
            F.when(is_invalid, "invalid")
            .when(raw.isNull(), "default")
            .otherwise("given")
            .alias("status"),
            F.when(~is_long, text).alias("string_value"),
            "long_value",
        )
    )


def _rule_to_dict(rule: Rule) -> dict:
    return vars(rule) | {
        "raw_key": json_text.quote_key(rule.json_key),
        "is_long": rule.is_long,
    }

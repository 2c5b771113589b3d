"""Recover events from malformed JSON payloads that can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.functions import json_text
from eventsluice.functions.json_text import SCALAR, WHITESPACE, STRING
from eventsluice.operators.parse import parse_events
from eventsluice.operators.promote import (
    BAD_JSON,
    REASON_COL,
    with_column_evaluated_once,
)

_MEMBER_PATTERN = rf"{WHITESPACE}{STRING}{WHITESPACE}:{WHITESPACE}{SCALAR}"
# A number at the very end of the text may be truncated, so it doesn't count as complete.
_COMPLETE_MEMBER_PATTERN = (
    rf"{_MEMBER_PATTERN}(?:(?<![0-9])|(?=[ \t\r\n,}}])){WHITESPACE}"
)
_LEADING_MEMBERS_PATTERN = (
    rf"\A{WHITESPACE}\{{({_COMPLETE_MEMBER_PATTERN}(?:,{_COMPLETE_MEMBER_PATTERN})*+)"
)
_BRACKET_OR_TEXT_PATTERN = rf'{STRING}|[\[\]{{}}]|[^"\[\]{{}}]++|(?s:".*+)'
_QUOTED_OR_TEXT_PATTERN = (
    r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++|.++"""
)
_FORM_FIELD_PATTERN = r"[\w.%+~-]++=[^&]*+"


def salvage_events(malformed_df: DataFrame) -> DataFrame:
    """Repair records whose ``data`` is not a strict JSON object, adding ``repair``, the parsed keys and ``recovered``.

    The repair types are:

    - ``single_quoted``: ``{'value': 'shop'}``
    - ``form_encoded``: ``value=shop&ts_client_device=17``
    - ``wrapped_in_list``: an array containing exactly one object
    - ``wrapped_in_string``: an object encoded as a JSON string
    - ``trailing_text``: a complete object followed by extra text
    - ``truncated``: the complete members before the end of the text or the first syntax error
    - ``none``: the payload can't be repaired

    The repaired payload goes through the standard parser, and ``recovered`` indicates whether it accepts the record. A
    key missing from a truncated payload may have been cut off, so it is set to null rather than its default. A truncated
    record is recovered only if at least one promoted key has a value.
    """
    masked_df = with_column_evaluated_once(
        malformed_df, "_masked", _mask_containers(F.col("data"))
    )
    repaired_df = with_column_evaluated_once(
        masked_df, "_mended", _repair_payload(F.col("data"), F.col("_masked"))
    ).select(*malformed_df.columns, "_mended.*")
    is_complete = F.col("repair") != "truncated"
    has_any_value = (
        F.coalesce("value", "event_name").isNotNull()
        | F.col("ts_client_device").isNotNull()
    )
    return parse_events(repaired_df, "repaired_data", use_defaults=is_complete).select(
        *malformed_df.columns,
        F.when(F.col(REASON_COL) == BAD_JSON, "none")
        .otherwise(F.col("repair"))
        .alias("repair"),
        "value",
        "ts_client_device",
        "derived",
        "event_name",
        (F.isnull(REASON_COL) & (is_complete | has_any_value)).alias("recovered"),
    )


def _repair_payload(data: Column, masked: Column) -> Column:
    array_content = F.regexp_extract(
        data, rf"(?s)\A{WHITESPACE}\[(.*)\]{WHITESPACE}\z", 1
    )
    string_content = json_text.string_value(F.regexp_extract(data, STRING, 0))
    leading_object = F.concat(
        F.left(data, F.length(F.regexp_extract(masked, _LEADING_MEMBERS_PATTERN, 0))),
        F.lit("}"),
    )
    repairs = {
        "single_quoted": (
            data.rlike(rf"\A{WHITESPACE}\{{{WHITESPACE}'"),
            _normalize_quotes(data),
        ),
        "form_encoded": (
            data.rlike(rf"\A{_FORM_FIELD_PATTERN}(?:&{_FORM_FIELD_PATTERN})*+\z"),
            _form_to_json(data),
        ),
        "wrapped_in_list": (data.rlike(rf"\A{WHITESPACE}\["), array_content),
        "wrapped_in_string": (
            data.rlike(rf"\A{WHITESPACE}{STRING}{WHITESPACE}\z"),
            string_content,
        ),
        "trailing_text": (
            masked.rlike(rf"{_LEADING_MEMBERS_PATTERN}\}}"),
            leading_object,
        ),
        "truncated": (masked.rlike(_LEADING_MEMBERS_PATTERN), leading_object),
    }
    return F.coalesce(
        *(
            F.when(
                condition,
                F.struct(
                    F.lit(name).alias("repair"), repaired_data.alias("repaired_data")
                ),
            )
            for name, (condition, repaired_data) in repairs.items()
        )
    )


def _mask_containers(data: Column) -> Column:
    """Replace each valid object or array after the first brace, of any depth, with a JSON string of the same length."""

    def mask(container: Column) -> Column:
        is_valid = json_text.is_strict_object(
            F.concat(F.lit('{"":'), container, F.lit("}"))
        )
        filler = F.repeat(F.lit("x"), F.length(container) - 2)
        return F.when(is_valid, F.concat(F.lit('"'), filler, F.lit('"'))).otherwise(
            container
        )

    brace_position = F.instr(data, "{")
    tokens = F.regexp_extract_all(
        F.substr(data, brace_position + 1), F.lit(_BRACKET_OR_TEXT_PATTERN), 0
    )
    return F.concat(
        F.left(data, brace_position),
        json_text.rewrite_outermost(tokens, lambda token: token, mask),
    )


def _normalize_quotes(data: Column) -> Column:
    """Convert single-quoted strings to double-quoted ones, leaving numbers and all other text unchanged."""

    def requote(token: Column) -> Column:
        content = F.regexp_replace(
            F.substr(token, F.lit(2), F.length(token) - 2),
            r"""(?s)\\(['"])|(\\.)""",
            "$1$2",
        )
        quoted = F.concat(
            F.lit('"'), F.replace(content, F.lit('"'), F.lit('\\"')), F.lit('"')
        )
        return F.when(token.startswith("'") & token.endswith("'"), quoted).otherwise(
            token
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(data, F.lit(_QUOTED_OR_TEXT_PATTERN), 0), requote
        ),
        "",
    )


def _form_to_json(form: Column) -> Column:
    def to_json_member(field: Column) -> Column:
        key, value = (
            F.try_url_decode(F.get(F.split(field, "=", 2), index)) for index in (0, 1)
        )
        return F.concat(
            json_text.quote_string(key), F.lit(":"), json_text.quote_string(value)
        )

    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(F.split(form, "&"), to_json_member), ","),
        F.lit("}"),
    )

"""Lossless field extraction from JSON text, using native Spark expressions.

The parsing rules depend on details that Spark's JSON readers discard. ``from_json`` accepts text after the closing
brace, reformats numbers and can't distinguish ``12`` from ``"12"``; ``parse_json`` rejects duplicate keys and loses key
order. :func:`parse_members` therefore validates an object against RFC 8259 and splits it into top-level members, and
the other functions operate on a member's *raw value*: its original JSON text, or SQL null if the key is missing.
"""

import json
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 tokens. Possessive quantifiers avoid backtracking and stack growth on long values.
WHITESPACE = r"[ \t\r\n]*+"
_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*+'
STRING = (
    rf'"{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS})*+"'
)
NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# Packed members are a sequence of <start>"key"<end>value entries. Valid JSON never contains these control characters.
_KEY_START_MARKER = "\x1e"
_KEY_END_MARKER = "\x1f"


def _value_pattern(max_depth: int, string_pattern: str) -> str:
    """Build a regex for a JSON value nested at most ``max_depth`` levels, using ``string_pattern`` for strings."""
    scalar_pattern = f"{string_pattern}|{NUMBER}|true|false|null"
    return (
        f"(?>{scalar_pattern}|{_container_pattern(max_depth, string_pattern)})"
        if max_depth
        else f"(?>{scalar_pattern})"
    )


def _container_pattern(max_depth: int, string_pattern: str) -> str:
    item_pattern = _value_pattern(max_depth - 1, string_pattern) + WHITESPACE
    array_pattern = (
        rf"\[{WHITESPACE}(?:{item_pattern}(?:,{WHITESPACE}(?!\])|(?=\])))*+\]"
    )
    object_pattern = rf'\{{{WHITESPACE}(?:{string_pattern}{WHITESPACE}:{WHITESPACE}{item_pattern}(?:,{WHITESPACE}(?=")|(?=\}})))*+\}}'
    return f"{array_pattern}|{object_pattern}"


SCALAR = _value_pattern(0, STRING)
SHALLOW_VALUE = _value_pattern(2, STRING)

# Matches one member with an unescaped key and a shallow value; otherwise consumes the remaining text without capturing.
_FAST_PATH_MEMBER = (
    rf'(?:\A{WHITESPACE}\{{|(?!\A)){WHITESPACE}("{_UNESCAPED_CHARS}"){WHITESPACE}:{WHITESPACE}({SHALLOW_VALUE}){WHITESPACE}(?:,(?!\z)|\}}{WHITESPACE}\z)'
    r"|(?s:.++)|\A\z"
)
_TOKEN = rf"{STRING}{WHITESPACE}:|{SHALLOW_VALUE}|[\[\]{{}},]"

# Valid token order, assuming all strings have been replaced with "" and there are no empty containers.
_KEY = rf'{WHITESPACE}""{WHITESPACE}:'
_LEAF = rf"""(?:{WHITESPACE}(?:\[|\{{{_KEY}))*+{WHITESPACE}{_value_pattern(0, '""')}{WHITESPACE}(?:[\]}}]{WHITESPACE})*+"""
_TOKEN_ORDER = rf"\A{_LEAF}(?:,(?:{_KEY})?+{_LEAF})*+\z"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def parse_members(text: Column) -> Column:
    """Return a JSON object's top-level members, packed for :func:`raw_value`; null unless it is a single valid object.

    The fast path handles typical payloads in a single regex pass. Other payloads, such as those with escaped keys or
    arbitrarily deep nesting, fall back to a slower path that gives the same result.
    """
    fast_path_result = F.regexp_replace(
        text, _FAST_PATH_MEMBER, f"{_KEY_START_MARKER}$1{_KEY_END_MARKER}$2"
    )
    return _let(
        fast_path_result,
        lambda packed: F.when(~packed.endswith(_KEY_END_MARKER), packed)
        .when(text == "{}", "")
        .when(is_strict_object(text), _pack_members(text)),
    )


def is_strict_object(text: Column) -> Column:
    """Check whether ``text`` is a single valid JSON object. Costs a few passes and one bracket sort at any depth.

    Shallow containers are collapsed to a number, then the remainder is checked for token order and balanced brackets.
    """

    def is_single_value(collapsed_text: Column) -> Column:
        # Treat a comma as closing and reopening its container, so bracket matching also validates its container type.
        commas_expanded = F.replace(
            F.regexp_replace(collapsed_text, f",{_KEY}", "}{"), F.lit(","), F.lit("][")
        )
        brackets = F.regexp_extract_all(commas_expanded, F.lit(r"[\[\]{}]"), 0)
        return (collapsed_text == " 0 ") | (
            collapsed_text.rlike(_TOKEN_ORDER) & _let(brackets, _brackets_balanced)
        )

    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    # An invalid string consumes the remaining text, including the closing brace.
    without_strings = F.regexp_replace(trimmed, f'{STRING}|"(?s:.*+)', '""')
    collapsed = F.regexp_replace(without_strings, _container_pattern(2, '""'), " 0 ")
    return trimmed.startswith("{") & _let(collapsed, is_single_value)


def _brackets_balanced(brackets: Column) -> Column:
    """Check that the k-th opening and k-th closing brackets match when sorted by enclosing depth and position."""

    def sort_by_depth(
        square: str, curly: str, get_depth: Callable[[Column, Column], Column]
    ) -> Column:
        def build_entry(position: Column, rank: Column) -> Column:
            is_square = F.get(brackets, position) == square
            return F.struct(
                get_depth(position, rank).alias("depth"),
                position.alias("at"),
                is_square.alias("is_square"),
            )

        return F.sort_array(
            F.transform(
                _find_indices(brackets, lambda bracket, _: bracket.isin(square, curly)),
                build_entry,
            )
        )

    openers = sort_by_depth("[", "{", lambda position, rank: 2 * rank - position)
    closers = sort_by_depth("]", "}", lambda position, rank: position - 2 * rank - 1)
    return _let(
        openers,
        lambda openers: (F.get(openers, 0)["depth"] == 0)
        & (openers["is_square"] == closers["is_square"]),
    )


def _pack_members(valid_object: Column) -> Column:
    """Tokenize the text between the outer braces and rejoin it with markers around the top-level keys."""

    def encode_token(token: Column) -> Column:
        key = quote_string(_unescape_string(F.btrim(token, F.lit(": \t\r\n"))))
        return (
            F.when(token == ",", "")
            .when(
                token.endswith(":"),
                F.concat(F.lit(_KEY_START_MARKER), key, F.lit(_KEY_END_MARKER)),
            )
            .otherwise(token)
        )

    object_body = F.regexp_extract(valid_object, r"(?s)\{(.*)\}", 1)
    return rewrite_outermost(
        F.regexp_extract_all(object_body, F.lit(_TOKEN), 0),
        encode_token,
        lambda container: container,
    )


def rewrite_outermost(
    tokens: Column,
    rewrite_token: Callable[[Column], Column],
    rewrite_container: Callable[[Column], Column],
) -> Column:
    """Join tokens, applying ``rewrite_container`` to each outermost container's text and ``rewrite_token`` to the rest.

    Runs in linear time at any depth: the k-th closing bracket returns to depth zero if and only if it precedes opening
    bracket k + 1. From the first unmatched opening or closing bracket onwards, all tokens go to ``rewrite_token``.
    """

    def rewrite(
        tokens: Column, open_positions: Column, close_positions: Column
    ) -> Column:
        def slice_tokens(start: Column, stop: Column) -> Column:
            return F.slice(tokens, start + 1, stop - start)

        def rewrite_tokens_after(close_rank: Column, stop: Column) -> Column:
            start = F.coalesce(F.get(close_positions, close_rank) + 1, F.lit(0))
            return F.array_join(
                F.transform(slice_tokens(start, stop), rewrite_token), ""
            )

        def join_segments(outer_close_ranks: Column) -> Column:
            def rewrite_segment(close_rank: Column, index: Column) -> Column:
                prev_close_rank = F.get(outer_close_ranks, index - 1)
                start = F.get(open_positions, F.coalesce(prev_close_rank + 1, F.lit(0)))
                container_text = F.array_join(
                    slice_tokens(start, F.get(close_positions, close_rank) + 1), ""
                )
                return F.concat(
                    rewrite_tokens_after(prev_close_rank, start),
                    _let(container_text, rewrite_container),
                )

            trailing_text = rewrite_tokens_after(
                F.try_element_at(outer_close_ranks, F.lit(-1)), F.size(tokens)
            )
            return F.concat(
                F.array_join(F.transform(outer_close_ranks, rewrite_segment), ""),
                trailing_text,
            )

        def opens_before(rank: Column, position: Column) -> Column:
            return F.coalesce(F.get(open_positions, rank) < position, F.lit(False))

        is_matched = F.transform(
            close_positions, lambda position, rank: opens_before(rank, position)
        )
        matched_positions = F.slice(
            close_positions,
            1,
            F.array_position(F.array_append(is_matched, False), False).cast("int") - 1,
        )
        return _let(
            _find_indices(
                matched_positions,
                lambda position, rank: ~opens_before(rank + 1, position),
            ),
            join_segments,
        )

    def find_brackets_and_rewrite(tokens: Column) -> Column:
        open_positions = _find_indices(tokens, lambda token, _: token.isin("[", "{"))
        close_positions = _find_indices(tokens, lambda token, _: token.isin("]", "}"))
        return _let(
            F.array(open_positions, close_positions),
            lambda positions: rewrite(tokens, positions[0], positions[1]),
        )

    return _let(tokens, find_brackets_and_rewrite)


def _find_indices(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    return F.filter(
        F.transform(items, lambda item, index: F.when(predicate(item, index), index)),
        F.isnotnull,
    )


def quote_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string with minimal escaping, so that equal keys have the same representation."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def quote_key(key: str) -> str:
    """Encode a Python string like :func:`quote_string`. Spark uses uppercase hex digits in Unicode escapes."""
    encoded = json.dumps(key, ensure_ascii=False)
    return re.sub(
        r"\\(?:u(....)|.)",
        lambda escape: f"\\u{escape[1].upper()}" if escape[1] else escape[0],
        encoded,
    )


def _unescape_string(raw_string: Column) -> Column:
    return F.try_parse_json(raw_string).cast("string")


def raw_keys(packed: Column) -> Column:
    """Return the distinct keys of packed members as JSON strings."""
    return F.array_distinct(
        F.regexp_extract_all(
            packed, F.lit(f"{_KEY_START_MARKER}([^{_KEY_END_MARKER}]*+)"), 1
        )
    )


def raw_members(packed: Column) -> Column:
    """Unpack members into an array of structs with ``key`` (a JSON string) and ``raw``, keeping the last per key."""

    def parse_entry(text: Column, position: Column) -> Column:
        key, raw = (F.substring_index(text, _KEY_END_MARKER, side) for side in (1, -1))
        return F.struct(key.alias("key"), position.alias("position"), raw.alias("raw"))

    def keep_last_per_key(sorted_members: Column) -> Column:
        return F.filter(
            sorted_members,
            lambda member, index: ~member["key"].eqNullSafe(
                F.get(sorted_members, index + 1)["key"]
            ),
        )

    entries = F.array_remove(F.split(packed, _KEY_START_MARKER), "")
    return _let(F.sort_array(F.transform(entries, parse_entry)), keep_last_per_key)


def raw_value(packed: Column, key: str | Column) -> Column:
    """Return the raw value of the last occurrence of ``key``, a plain string or an element of :func:`raw_keys`."""
    raw_key = F.lit(quote_key(key)) if isinstance(key, str) else key
    marker = F.concat(F.lit(_KEY_START_MARKER), raw_key, F.lit(_KEY_END_MARKER))
    after_key = F.call_function("substring_index", packed, marker, F.lit(-1))
    # If the key is missing, after_key is the whole string, which starts with a delimiter and so yields null.
    return F.nullif(F.substring_index(after_key, _KEY_START_MARKER, 1), F.lit(""))


def type_signature(packed: Column) -> Column:
    """Reduce each packed value to what :func:`json_type` needs. Most payloads share a few distinct signatures."""
    value_regex = f"{_KEY_END_MARKER}(?:-?+[0-9]++)?+([^{_KEY_START_MARKER}]?+)[^{_KEY_START_MARKER}]*+"
    # Integers reduce to an empty string, so the tilde distinguishes them from missing values.
    return F.regexp_replace(packed, value_regex, f"{_KEY_END_MARKER}$1~")


def is_string(raw: Column) -> Column:
    return raw.startswith('"')


def is_container(raw: Column) -> Column:
    return raw.startswith("{") | raw.startswith("[")


def string_value(raw_string: Column) -> Column:
    """Decode a raw value that is known to be a JSON string."""
    return F.when(raw_string.contains("\\"), _unescape_string(raw_string)).otherwise(
        F.btrim(raw_string, F.lit('"'))
    )


def text_value(raw: Column) -> Column:
    """Convert a raw value to text: decode strings, map JSON null to SQL null, and minify any other value."""
    return (
        F.when(is_string(raw), string_value(raw))
        .when(
            is_container(raw), F.regexp_replace(raw, rf"({STRING})|[ \t\r\n]++", "$1")
        )
        .when(raw != "null", raw)
    )


def is_integer(text: Column) -> Column:
    """Check whether a :func:`text_value` is an optionally signed ASCII integer of any length; false for null."""
    return F.coalesce(text.rlike(r"\A[+-]?+[0-9]++\z"), F.lit(False))


def long_value(text: Column) -> Column:
    """Parse a :func:`text_value` as a 64-bit integer, or return null. Never trims, rounds or wraps on overflow."""
    return F.when(is_integer(text), text.try_cast("long"))


def json_type(raw: Column) -> Column:
    """Classify a raw value as ``string``, ``integer``, ``fraction``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        F.when(is_string(raw), "string")
        .when(raw.startswith("{"), "object")
        .when(raw.startswith("["), "array")
        .when(raw.startswith("n"), "null")
        .when(raw.startswith("t") | raw.startswith("f"), "boolean")
        .when(raw.contains(".") | raw.contains("e") | raw.contains("E"), "fraction")
        .when(raw.isNotNull(), "integer")
    )

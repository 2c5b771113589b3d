"""Two operations that traverse arbitrarily nested JSON, which Spark's built-in expressions cannot do.

Both run on Arrow batches and expect text already validated by :mod:`eventsluice.functions.json_text`.
"""

import decimal
import hashlib
import json
import re
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]|[^\s"\[\]{},:]+')
_NUMBER = re.compile(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE](.+))?")
_EXACT_CONTEXT = decimal.Context(prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX)
_LEAVES_ARROW_TYPE = pa.list_(pa.struct([("path", pa.string()), ("raw", pa.string())]))


def _fold(
    text: str, on_scalar: Callable[[str], Any], on_container: Callable[[str, list], Any]
) -> Any:
    """Fold a JSON document bottom-up using an explicit stack. An object's items alternate between keys and values."""
    stack: list[list] = [[]]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            items = stack.pop()
            stack[-1].append(on_container(token, items))
        else:
            stack[-1].append(on_scalar(token))
    return stack[0][0]


def _canonicalize_scalar(token: str) -> str:
    if token[0] == '"':
        return (
            json.dumps(json.loads(token), ensure_ascii=False)
            if "\\" in token
            else token
        )
    if token[0] in "tfn":
        return token
    sign, integer_part, fraction, exponent = _NUMBER.fullmatch(token).groups("")
    digits = (integer_part + fraction).lstrip("0")
    significand = digits.rstrip("0")
    shift = len(digits) - len(significand) - len(fraction)
    # Use Decimal because an exponent may have thousands of digits, exceeding Python's int/str conversion limit.
    power = (
        f"{_EXACT_CONTEXT.add(decimal.Decimal(exponent), shift):f}"
        if exponent
        else shift
    )
    return f"{sign}{significand}e{power}" if significand else "0"


def _canonicalize_container(bracket: str, items: list[str]) -> str:
    if bracket == "]":
        return f"[{','.join(items)}]"
    return (
        "{"
        + ",".join(map(":".join, sorted(dict(zip(items[::2], items[1::2])).items())))
        + "}"
    )


def digest_of(text: str) -> bytes:
    """Return the canonical SHA-256 digest of a single JSON string. See :func:`meaning_digest`."""
    return hashlib.sha256(
        _fold(text, _canonicalize_scalar, _canonicalize_container).encode(
            "utf-8", "surrogatepass"
        )
    ).digest()


def _to_pointer_segment(raw_key: str) -> str:
    key = (
        json.loads(raw_key).encode("utf-8", "replace").decode()
        if "\\" in raw_key
        else raw_key[1:-1]
    )
    return key.replace("~", "~0").replace("/", "~1")


def _container_leaves(
    bracket: str, items: list[list[tuple[str, str]]]
) -> list[tuple[str, str]]:
    if not items:
        return [("", "[]" if bracket == "]" else "{}")]
    if bracket == "]":
        children = dict(enumerate(items))
    else:
        children = {
            _to_pointer_segment(raw_key): child
            for [(_, raw_key)], child in zip(items[::2], items[1::2])
        }
    return [
        (f"/{segment}{path}", raw)
        for segment, child in children.items()
        for path, raw in child
    ]


def leaves_of(text: str) -> list[tuple[str, str]]:
    """Return the leaves of a single JSON string as ``(path, raw)`` pairs. See :func:`extract_leaves`."""
    return _fold(text, lambda token: [("", token)], _container_leaves)


def _apply_arrow_udf(
    function: Callable[[str], Any],
    arrow_type: pa.DataType,
    spark_type: str,
    valid_json: Column,
) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else function(text) for text in texts.to_pylist()],
            arrow_type,
        )

    return F.arrow_udf(apply, spark_type)(valid_json)


def meaning_digest(valid_json: Column) -> Column:
    """Return the SHA-256 digest of the canonicalized JSON, so that equivalent values have the same digest.

    Whitespace, key order and escaping are ignored. Duplicate keys keep the last value. Numbers compare by exact value.
    """
    return _apply_arrow_udf(digest_of, pa.binary(), "binary", valid_json)


def extract_leaves(valid_json: Column) -> Column:
    """Extract every scalar and empty container, along with its JSON Pointer (RFC 6901) and raw text."""
    return _apply_arrow_udf(
        leaves_of,
        _LEAVES_ARROW_TYPE,
        "array<struct<path: string, raw: string>>",
        valid_json,
    )

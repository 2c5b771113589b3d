"""Pure-Python, per-document reference implementation of the payload rules, and an edge-case JSON generator."""

import json
import random
import re
from fractions import Fraction

_WHITESPACE = re.compile(r"[ \t\r\n]*")

KEYS = ["value", "ts_client_device", "event_name"]
KEYS += ["Value", "", "a/b", "t~", "é", 'q"', "b\\", "\x1e", "\x1f", "k:", "🎲"]
STRINGS = ["", "12", "+12", "012", " 12", "1.5"]
STRINGS += [
    "a b",
    'say "hi"',
    "{[",
    "]}",
    '","value":"x',
    "\\",
    "\n",
    "\x1e",
    "大厅",
    "🎲",
]
LITERALS = [
    "0",
    "-0",
    "12",
    "12.0",
    "1.50",
    "1e3",
    "1E+3",
    "-2.5e-1",
    "100",
    "9223372036854775808",
]
LITERALS += ["true", "false", "null"]


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def is_object(text):
    try:
        return text is not None and isinstance(_DECODER.decode(text), dict)
    except ValueError:
        return False


def parse_raw_items(text):
    """Map each key or index of a valid JSON object or array to its raw value. Duplicate keys keep the last value."""
    position = _WHITESPACE.match(text).end()
    is_array, items = text[position] == "[", {}
    position = _WHITESPACE.match(text, position + 1).end()
    while text[position] not in "]}":
        key = len(items)
        if not is_array:
            key, position = _DECODER.raw_decode(text, position)
            position = _WHITESPACE.match(text, text.index(":", position) + 1).end()
        end = _DECODER.raw_decode(text, position)[1]
        items[key] = text[position:end]
        position = _WHITESPACE.match(text, end).end()
        if text[position] == ",":
            position = _WHITESPACE.match(text, position + 1).end()
    return items


def text_value(raw):
    if raw.startswith('"') or raw == "null":
        return json.loads(raw)
    return "".join(re.findall(r'"(?:[^"\\]|\\.)*"|\S', raw))


def extract_leaves(raw, path=""):
    children = parse_raw_items(raw) if raw.strip()[0] in "[{" else {}
    for key, child in children.items():
        yield from extract_leaves(
            child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
        )
    if path and not children:
        json_type = {
            '"': "string",
            "[": "array",
            "{": "object",
            "t": "boolean",
            "f": "boolean",
            "n": "null",
        }.get(raw[0], "number")
        text = (
            json.loads(raw)
            if json_type == "string"
            else raw if json_type == "boolean" else None
        )
        yield path, json_type, text, float(raw) if json_type == "number" else None


def meaning(raw):
    raw = raw.strip()
    if raw[0] == "{":
        return frozenset(
            (key, meaning(child)) for key, child in parse_raw_items(raw).items()
        )
    if raw[0] == "[":
        return tuple(map(meaning, parse_raw_items(raw).values()))
    return (
        ("string", json.loads(raw))
        if raw[0] == '"'
        else raw if raw[0] in "tfn" else Fraction(raw)
    )


def generate_random_documents(count, seed=7):
    """Generate random JSON objects with varied whitespace and escaping, deliberately corrupting about a third."""
    rng = random.Random(seed)

    def whitespace():
        return rng.choice(["", "", "", " ", "\n\t", "\r "])

    def encode_string(text):
        if rng.random() < 0.1 and text.isascii():
            return '"' + "".join(f"\\u{ord(character):04x}" for character in text) + '"'
        return json.dumps(text, ensure_ascii=rng.random() < 0.3)

    def generate_value(depth):
        draw = rng.random()
        if depth and draw < 0.2:
            return (
                "["
                + whitespace()
                + ",".join(
                    whitespace() + generate_value(depth - 1) + whitespace()
                    for _ in range(rng.randrange(3))
                )
                + "]"
            )
        if depth and draw < 0.45:
            return generate_object(depth - 1)
        return (
            encode_string(rng.choice(STRINGS))
            if rng.random() < 0.5
            else rng.choice(LITERALS)
        )

    def generate_object(depth):
        keys = (
            rng.choice(KEYS[: rng.choice([3, len(KEYS)])])
            for _ in range(rng.randrange(5))
        )
        return (
            "{"
            + whitespace()
            + ",".join(
                f"{whitespace()}{encode_string(key)}{whitespace()}:{whitespace()}{generate_value(depth)}{whitespace()}"
                for key in keys
            )
            + "}"
        )

    def corrupt(text):
        position = rng.randrange(len(text) + 1)
        insertion = rng.choice(
            [
                "",
                "",
                '"',
                ",",
                ":",
                "[",
                "]",
                "{",
                "}",
                "0",
                "-",
                ".",
                "\n",
                "'",
                "\\",
                "\x1e",
                "\x1f",
            ]
        )
        return rng.choice(
            [
                text[:position],
                text[:position] + insertion + text[position:],
                text[:position] + insertion + text[position + 1 :],
            ]
        )

    texts = (
        whitespace() + generate_object(rng.choice([0, 1, 2, 6])) + whitespace()
        for _ in range(count)
    )
    texts = [corrupt(text) if rng.random() < 0.35 else text for text in texts]
    # Corruption can split an escaped surrogate pair, leaving a lone surrogate that Spark strings cannot represent.
    return [text for text in texts if not is_object(text) or _is_encodable(text)]


def _is_encodable(text):
    strings = re.findall(r'"(?:[^"\\]|\\.)*"', text)
    return not any(
        0xD800 <= ord(character) <= 0xDFFF
        for string in strings
        for character in json.loads(string)
    )

"""Compare JSON lookups with a Python reference implementation on synthetic, often deliberately malformed documents."""

import time
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from eventsluice.functions import json_text
from eventsluice.functions.json_tree import digest_of, meaning_digest
from eventsluice.operators.promote import (
    explode_members,
    flatten,
    is_object,
    extract_keys,
    with_members,
    with_key_types,
)
from tests import json_model
from tests.support import assert_same_rows

INVALID_OBJECTS = [
    *(
        None,
        "",
        " ",
        "null",
        "12",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        "}",
        "{}{}",
        "{} x",
        '{"a":1}}',
        '{"a":1},',
        '{"a":1} 0',
    ),
    *("{'a':1}", "{a:1}", '{"a":1,}', '{,"a":1}', '{"a":1,,"b":2}', '{"a"}', '{"a":}'),
    *('{"a":1 "b":2}', '"a":1}', '{"a":1,'),
    *('{"a":NaN}', '{"a":Infinity}', '{"a":01}', '{"a":+1}', '{"a":1.}'),
    *('{"a":.5}', '{"a":1e}', '{"a":True}', '{"a":-}'),
    *(
        '{"a":"\\x"}',
        '{"a":"\\u12"}',
        '{"a":"\n"}',
        '{"a":"x[\n]"}',
        '{"a":1}\x1e',
        '\x1e"a"\x1f1',
        "﻿{}",
        "{\x0c}",
    ),
    *('{"a":[1,]}', '{"a":[1}}', '{"a":{"b":1]}', '{"a":["b":1]}', '{"a":{1}}'),
    *('{"a":1[]}', '{"a":-[]}', '{"a":1/**/}'),
    '{"a":[[[[[[1,]]]]]]}',
    '{"a":[[[[[[1]]]]]}',
]
VALID_OBJECTS = [
    *("{}", " { } ", '{"":0}', '{"value":1,"value":null}'),
    *('{"\\u0076alue":1,"value":2}', '{"value":1,"\\u0076alue":2}'),
    '{"a":{"value":"inner"},"b":"\\"value\\":1"}',
    '{"value": [ 1.50 , "\\u00e9 x" , { "b" : 1e3 } ] }',
    '{"deep":' + '[{"k":' * 40 + "1" + "}]" * 40 + ',"value":"after"}',
    '{"value":"' + 'long \\"' * 20_000 + '"}',
    "{" + ",".join(f'"k{number}":{number}' for number in range(1_500)) + "}",
    "{"
    + ",".join(f'"\\u006b{number}":[[[{number}]]]' for number in range(1_500))
    + "}",
]
DOCUMENTS = [
    *INVALID_OBJECTS,
    *VALID_OBJECTS,
    *json_model.generate_random_documents(4_000),
]
VALID_DOCUMENTS = {
    doc_id: text for doc_id, text in enumerate(DOCUMENTS) if json_model.is_object(text)
}


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(DOCUMENTS)), "number int, data string")


def test_only_strict_json_objects_are_parsed(documents):
    assert not set(VALID_DOCUMENTS.values()) & set(INVALID_OBJECTS) and set(
        VALID_OBJECTS
    ) <= set(VALID_DOCUMENTS.values())
    valid_df = with_members(documents, "data").filter(is_object()).select("data")
    assert_same_rows(valid_df, [(text,) for text in VALID_DOCUMENTS.values()])


def test_members_are_decoded_and_duplicate_keys_keep_last_value(documents):
    members_df = explode_members(with_members(documents, "data")).select(
        "number", "json_key", json_text.text_value(F.col("raw"))
    )
    expected = [
        (doc_id, key, json_model.text_value(raw))
        for doc_id, text in VALID_DOCUMENTS.items()
        for key, raw in json_model.parse_raw_items(text).items()
    ]
    assert_same_rows(members_df, expected)


def test_extract_keys_supports_arbitrary_keys(documents):
    extracted_df, lookups = extract_keys(
        with_members(documents, "data"), json_model.KEYS
    )
    values_df = extracted_df.filter(is_object()).select(
        "number", *(lookup.string("absent") for lookup in lookups.values())
    )
    items_by_doc = {
        doc_id: json_model.parse_raw_items(text)
        for doc_id, text in VALID_DOCUMENTS.items()
    }
    expected = [
        (
            doc_id,
            *(
                json_model.text_value(raw_items[key]) if key in raw_items else "absent"
                for key in json_model.KEYS
            ),
        )
        for doc_id, raw_items in items_by_doc.items()
    ]
    assert_same_rows(values_df, expected)


def test_with_key_types_preserves_all_keys_and_types(documents):
    def get_key_types(parsed_df):
        return explode_members(parsed_df).select(
            "number", "json_key", json_text.json_type(F.col("raw"))
        )

    assert_same_rows(
        get_key_types(with_key_types(documents, "data")),
        get_key_types(with_members(documents, "data")),
    )


def test_keys_are_quoted_identically_in_spark_and_python(spark):
    keys = [*map(chr, range(0x100)), "\\u001e", "\u2028", "🎲"]
    quoted_df = spark.createDataFrame([(key,) for key in keys], "key string").select(
        "key", json_text.quote_string(F.col("key"))
    )
    assert_same_rows(quoted_df, [(key, json_text.quote_key(key)) for key in keys])


def test_flatten_returns_every_leaf(documents):
    expected = [
        (doc_id, *leaf)
        for doc_id, text in VALID_DOCUMENTS.items()
        for leaf in json_model.extract_leaves(text)
    ]
    assert_same_rows(flatten(documents, "data", ["number"]), expected)


def test_digests_match_iff_documents_are_semantically_equal(spark):
    payloads = [
        *VALID_DOCUMENTS.values(),
        '{"a":1000}',
        '{"a":1e3}',
        '{"a":"1000"}',
        '{"a":0.10}',
        '{"a":1e-1}',
        '{"a":-0.0}',
        '{"a":0}',
    ]
    digests_df = spark.createDataFrame(
        [(text,) for text in payloads], "data string"
    ).select("data", meaning_digest(F.col("data")))
    by_digest = defaultdict(set)
    by_canonical_form = defaultdict(set)
    for text, digest in digests_df.collect():
        by_digest[bytes(digest)].add(text)
        by_canonical_form[json_model.meaning(text)].add(text)
    assert set(map(frozenset, by_digest.values())) == set(
        map(frozenset, by_canonical_form.values())
    )


def test_flatten_has_no_nesting_limit(spark):
    depth = 3_000
    df = spark.createDataFrame(
        [(1, '{"a":' + "[" * depth + "7" + "]" * depth + "}")],
        "number int, data string",
    )
    assert_same_rows(
        flatten(df, "data", ["number"]), [(1, "/a" + "/0" * depth, "number", None, 7.0)]
    )


def test_large_payloads_are_fully_parsed_and_rejected_quickly_if_truncated(spark):
    array_payload = (
        '{"value":"start","items":['
        + ",".join(['{"n":[1]}'] * 100_000)
        + '],"event_name":"end"}'
    )
    string_payload = (
        '{"value":"start","text":"' + '\\"' * 500_000 + '","event_name":"end"}'
    )
    payloads = [
        array_payload,
        string_payload,
        array_payload[:-30],
        string_payload[:-31],
    ]
    df = spark.createDataFrame(list(enumerate(payloads)), "number int, data string")
    extracted_df, lookups = extract_keys(with_members(df, "data"), ["event_name"])
    assert_same_rows(
        extracted_df.select("number", lookups["event_name"].text),
        enumerate(["end", "end", None, None]),
    )


def test_wide_payload_with_nested_members_parses_in_linear_time(spark):
    wide_payload = (
        "{" + ",".join(f'"k{number}":[[[{number}]]]' for number in range(40_000)) + "}"
    )
    members_df = explode_members(
        with_members(spark.createDataFrame([(wide_payload,)], "data string"), "data")
    )
    start_time = time.monotonic()
    assert (
        members_df.filter("raw = concat('[[[', substr(json_key, 2), ']]]')").count()
        == 40_000
    )
    assert time.monotonic() - start_time < 30


def test_deeply_nested_payload_is_validated_quickly(spark):
    prefix = '{"k":[' * 100_000
    suffix = "]}" * 100_000
    payloads = [
        f"{prefix}1{suffix}",
        f"{prefix}1{suffix[:-1]}",
        f"{prefix}1{suffix[:1000]}}}]{suffix[1002:]}",
    ]
    df = spark.createDataFrame(list(enumerate(payloads)), "number int, data string")
    start_time = time.monotonic()
    assert_same_rows(
        with_members(df, "data").filter(is_object()).select("number"), [(0,)]
    )
    assert time.monotonic() - start_time < 30


def test_validates_all_short_token_sequences_around_nested_members(spark):
    tokens = "[", "]", "{", "}", ",", '"k":', "[[[1]]]"
    sequences = (
        "".join(sequence)
        for length in range(6)
        for sequence in product(tokens, repeat=length)
    )
    payloads = [
        text
        for sequence in sequences
        for text in (f'{{"a":[[[1]]]{sequence}}}', f'{{"a":[{sequence}]}}')
    ]
    df = spark.createDataFrame([(text,) for text in payloads], "data string")
    expected = [(text,) for text in payloads if json_model.is_object(text)]
    assert_same_rows(df.filter(json_text.is_strict_object(F.col("data"))), expected)


def test_exponents_of_any_length_are_compared_by_value():
    nines = "9" * 5000
    assert (
        digest_of(f"[10e{nines}]")
        == digest_of(f"[1e1{'0' * 5000}]")
        != digest_of(f"[1e{nines}]")
    )
    assert digest_of("[1e-0, 100]") == digest_of("[1, 1E+02]")


def test_json_type_classifies_raw_values(spark):
    types = {
        '"1"': "string",
        "1": "integer",
        "-0": "integer",
        "1.0": "fraction",
        "1E2": "fraction",
        "true": "boolean",
    }
    types |= {"null": "null", "[]": "array", "{}": "object", None: None}
    df = spark.createDataFrame([(raw,) for raw in types], "raw string")
    assert_same_rows(df.select("raw", json_text.json_type(F.col("raw"))), types.items())

"""Test each parsing rule on synthetic payloads, some deliberately malformed."""

import pytest
from pyspark.errors import PySparkException

from eventsluice.operators import rules
from eventsluice.operators.parse import parse_events, parse_headers, parse_messages
from eventsluice.operators.promote import (
    Promotion,
    get_valid_rows,
    coerce_to_long,
    promote_keys,
    get_rejected_rows,
)
from eventsluice.operators.salvage import salvage_events
from eventsluice.plans import sql
from eventsluice.plans.payloads import salvage_broken_payloads
from eventsluice.plans.sql import STORED
from eventsluice.plans.writes import quarantine_salvage_replay
from eventsluice.schemas import PARSED_FIELDS
from eventsluice.session import settings
from eventsluice.sources.tables import TABLE_SCHEMAS
from tests.support import assert_same_rows, create_landed_df, make_record

# Maps the raw JSON value of ts_client_device to the expected timestamp or rejection reason.
CLIENT_TIME_CASES = {
    **dict.fromkeys(
        ['"12"', '"+12"', '"012"', "12", '"\\u00312"', '"' + "0" * 30 + '12"'], 12
    ),
    **dict.fromkeys(["-0", '"0"'], 0),
    "922337203685477580": 922337203685477580,
    '"-922337203685477580"': -922337203685477580,
    **dict.fromkeys(
        ["null", '""', '" 12"', '"12\\n"', '"1.5"', '"abc"', '"+"', '"١٢"'],
        "bad_client_time",
    ),
    **dict.fromkeys(
        ["1.5", "12.0", "1e3", "true", "[12]", '{"sec":12}'], "bad_client_time"
    ),
    **dict.fromkeys(
        ['"922337203685477581"', "-922337203685477581", "9" * 25], "overflow"
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_client_time_rejects_non_integers_and_derived_overflow(spark, ansi):
    records_df = create_landed_df(
        spark,
        [
            make_record(rid=raw, data=f'{{"ts_client_device":{raw}}}')
            for raw in CLIENT_TIME_CASES
        ],
    )
    expected = [
        (
            (raw, None, None, outcome)
            if isinstance(outcome, str)
            else (raw, outcome, outcome * 10, None)
        )
        for raw, outcome in CLIENT_TIME_CASES.items()
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(
            parse_events(records_df).select(
                "rid", "ts_client_device", "derived", "reason"
            ),
            expected,
        )


def test_defaults_apply_only_to_missing_keys(spark):
    cases = {
        "{}": ("", 0, 0, ""),
        '{"value":null,"event_name":null}': (None, 0, 0, None),
        '{"VALUE":"x","extra":{"value":"inner","ts_client_device":"x"}}': (
            "",
            0,
            0,
            "",
        ),
        '{"value":" a ","value":" b ","ts_client_device":"soon","ts_client_device":3}': (
            " b ",
            3,
            30,
            "",
        ),
        '{"value":2.50,"event_name":{ "a" : [ true , "x y" ] }}': (
            "2.50",
            0,
            0,
            '{"a":[true,"x y"]}',
        ),
        '{"value":"null","event_name":"\\"q\\""}': ("null", 0, 0, '"q"'),
    }
    events_df = get_valid_rows(
        parse_events(
            create_landed_df(spark, [make_record(data=data) for data in cases])
        )
    )
    expected = [(data, *values) for data, values in cases.items()]
    assert_same_rows(
        events_df.select("data", "value", "ts_client_device", "derived", "event_name"),
        expected,
    )


def test_reports_first_matching_rejection_reason(spark):
    cases = {
        "bad_json": make_record(data="{'value':'x'}", tss=None),
        "bad_client_time": make_record(data='{"ts_client_device":null}', tss=None),
        "null_tss": make_record(tss=None, tsc=None, chid=None),
        "null_tsc": make_record(tsc=None, chid=None),
        "null_chid": make_record(chid=None),
    }
    records_df = create_landed_df(spark, [*cases.values(), make_record()])
    expected = [
        (reason, *(row[name] for name in records_df.columns))
        for reason, row in cases.items()
    ]
    assert_same_rows(
        get_rejected_rows(parse_events(records_df), records_df.columns), expected
    )


def test_feed_missing_required_numeric_column_is_rejected(spark):
    records_df = spark.createDataFrame([(1, 2, "{}")], "tss int, tsc int, data string")
    assert parse_events(records_df).first().reason == "null_chid"


def test_strict_parsing_raises_on_invalid_record(spark):
    assert (
        get_valid_rows(
            parse_events(create_landed_df(spark, [make_record()])), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="Rejected record: null_chid"):
        get_valid_rows(
            parse_events(
                create_landed_df(spark, [make_record(), make_record(chid=None)])
            ),
            strict=True,
        ).count()


def test_parse_messages_preserves_input_and_adds_promoted_columns(spark):
    body = '{"character_ids": 92 , "text": "test", "session_id": "177372818", "buy_in_id": "152", "table_id": "27773"}'
    rows = [
        (body, 987654321, 10),
        ("{}", None, None),
        ('{"character_ids":null}', 1, 1),
        (None, 2, 2),
    ]
    assert_same_rows(
        parse_messages(spark.createDataFrame(rows, TABLE_SCHEMAS["table_messages"])),
        [
            (*rows[0], "test", "177372818", 92, "152", "27773", None),
            (*rows[1], "", "", 0, "", "", None),
            (*rows[2], "", "", None, "", "", "bad_characterId"),
            (*rows[3], None, None, None, None, None, "bad_json"),
        ],
    )


def test_parse_headers_never_rejects_records(spark):
    cases = {
        None: ("missing", None, None, None, None),
        "host=a": ("broken", None, None, None, None),
        '{"host":7,"topic":null,"attempt":"2","timestamp":12.0}': (
            "ok",
            "7",
            None,
            2,
            None,
        ),
    }
    records_df = spark.createDataFrame(
        [(headers,) for headers in cases], "headers string"
    )
    assert_same_rows(
        parse_headers(records_df),
        [(headers, *values) for headers, values in cases.items()],
    )


def test_promotes_one_key_to_two_columns_from_dotted_column_name(spark):
    df = spark.createDataFrame([('{"id":"007"}',)], "`the.body` string")
    promoted_df = promote_keys(
        df, "the.body", [Promotion("id", "label"), Promotion("id", "number", "long")]
    )
    assert_same_rows(promoted_df, [('{"id":"007"}', "007", 7, None)])
    with pytest.raises(ValueError, match="several columns named the.body"):
        promote_keys(df, "the.body", [Promotion("id", "the.body")])
    with pytest.raises(ValueError, match="string or a long"):
        Promotion("id", "number", "double")


def test_ids_are_coerced_without_rounding_or_overflow(spark):
    cases = {
        "-9223372036854775808": ("number", -(2**63)),
        '"+9223372036854775807"': ("text", 2**63 - 1),
        "9223372036854775808": ("too_big", None),
        '"-9223372036854775809"': ("too_big", None),
        **dict.fromkeys(["null", "12.0", '" 12"', "[1]"], ("unsupported", None)),
    }
    df = spark.createDataFrame(
        [(raw, f'{{"id":{raw}}}') for raw in cases], "raw string, body string"
    )
    coerced_df = coerce_to_long(df, "body", ["id", "absent"]).drop("body")
    assert_same_rows(
        coerced_df, [(raw, "id", *outcome) for raw, outcome in cases.items()]
    )


def test_promotion_rules_return_value_default_or_null(spark):
    rule_rows = [
        (1, "spin", "bet", "bet", "long", "5"),
        (2, "spin", "bet", "Bet", "text", None),
        (3, "spin", "ui.tab", "1st tab", "long", "unknown"),
        (4, "spin", "level", "chid", "long", None),
    ]
    rules_by_type = rules.load_rules(
        spark.createDataFrame(rule_rows, TABLE_SCHEMAS["promotion_rules"])
    )
    assert [rule.column_name for rule in rules_by_type["spin"]] == [
        "bet",
        "Bet_2",
        "_1st_tab",
        "chid_4",
    ]
    payloads = ['{"bet":null,"ui.tab":"3"}', "{}", "broken"]
    records_df = create_landed_df(
        spark,
        [
            make_record(),
            *(
                make_record(evtt="spin", chid=n, data=data)
                for n, data in enumerate(payloads)
            ),
        ],
    )
    parsed_df = rules.parse_records_with_rules(records_df, rules_by_type)
    promoted_df = rules.apply_rules(parsed_df, rules_by_type["spin"]).select(
        "chid", "bet", "Bet_2", "_1st_tab", "chid_4"
    )
    assert_same_rows(promoted_df, [(0, None, None, 3, None), (1, 5, None, None, None)])
    assert_same_rows(
        rules.get_rule_outcomes(parsed_df, rules_by_type).select(
            "chid", "rule_id", "status", "string_value", "long_value"
        ),
        [
            *[
                (0, 1, "invalid", None, None),
                (0, 2, "given", None, None),
                (0, 3, "given", None, 3),
            ],
            *[
                (1, 1, "default", None, 5),
                (1, 2, "default", None, None),
                (1, 3, "invalid", None, None),
            ],
            *[(0, 4, "default", None, None), (1, 4, "default", None, None)],
        ],
    )


def test_salvage_recovers_unambiguous_values_from_malformed_payloads(spark):
    cases = {
        "{'value':'it\\'s','ts_client_device':7}": (
            "single_quoted",
            "it's",
            7,
            70,
            "",
            True,
        ),
        "value=a%20b%22&ts_client_device=7&value=c+d": (
            "form_encoded",
            "c d",
            7,
            70,
            "",
            True,
        ),
        "value=a&ts_client_device=soon": ("form_encoded", "a", None, None, "", False),
        ' [{"event_name":"tap"}] ': ("wrapped_in_list", "", 0, 0, "tap", True),
        '"{\\"value\\":\\"a\\"}"': ("wrapped_in_string", "a", 0, 0, "", True),
        '{"value":"a"} trailing': ("trailing_text", "a", 0, 0, "", True),
        '{"value":"a","ts_client_device":17095': (
            "truncated",
            "a",
            None,
            None,
            None,
            True,
        ),
        '{"ts_client_device":"7"': ("truncated", None, 7, 70, None, True),
        '{"ts_client_device":7,"value":"ha': ("truncated", None, 7, 70, None, True),
        '{"x":{"a":{"b":{"c":1}}},"value":"shop","ts_client_device":5} junk': (
            ("trailing_text", "shop", 5, 50, "", True)
        ),
        '{"value":"old","x":[[[1]]],"value":"new","ts_client_device":5}]}': (
            "trailing_text",
            "new",
            5,
            50,
            "",
            True,
        ),
        '{"value":[[[["]"]], 1]],"x":[[[1,]]],"event_name":"a"}': (
            ("truncated", '[[[["]"]],1]]', None, None, None, True)
        ),
        "{'value':1.50,'event_name':1e3}": ("single_quoted", "1.50", 0, 0, "1e3", True),
        """{'value':'a "b" \\\\',"event_name":"it's"}""": (
            "single_quoted",
            'a "b" \\',
            0,
            0,
            "it's",
            True,
        ),
        '{"fps":30,"val': ("truncated", None, None, None, None, False),
        **dict.fromkeys(
            ["", "null", '"ok"', '{"va', "[{},{}]", "{'a"],
            ("none", None, None, None, None, False),
        ),
    }
    records_df = create_landed_df(
        spark, [make_record(data=data) for data in cases]
    ).select("tss", "tsc", "chid", "data")
    salvaged_df = salvage_events(records_df).drop("tss", "tsc", "chid")
    assert_same_rows(salvaged_df, [(data, *outcome) for data, outcome in cases.items()])


def test_payload_truncated_at_any_offset_never_yields_incorrect_values(spark):
    payload = '{"value":12.50,"goods":[{"qty":2}],"ts_client_device":1709510400,"event_name":"check out"}'
    records_df = create_landed_df(
        spark, [make_record(data=payload[:length]) for length in range(len(payload))]
    )
    salvaged_df = (
        salvage_events(records_df)
        .select("value", "ts_client_device", "event_name")
        .distinct()
    )
    expected = [
        (None, None, None),
        ("12.50", None, None),
        ("12.50", 1709510400, None),
        ("12.50", 1709510400, "check out"),
    ]
    assert_same_rows(salvaged_df, expected)


def test_salvage_covers_all_malformed_stored_payloads_and_writes_recovered_rows(
    spark, data_dir, duck
):
    salvaged_df = salvage_broken_payloads(spark, data_dir)
    malformed_rows = duck.execute(
        f"SELECT file_id, data FROM {STORED} WHERE {sql.json_object('data')} IS NULL"
    ).fetchall()
    assert_same_rows(salvaged_df.select("file_id", "data"), malformed_rows)
    recovered_df = salvaged_df.filter("recovered").select(*PARSED_FIELDS)
    assert_same_rows(
        quarantine_salvage_replay(spark, data_dir).drop("dt"), recovered_df
    )

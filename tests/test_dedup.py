import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventsluice.functions.json_tree import meaning_digest
from eventsluice.operators import dedup
from eventsluice.plans.copies import dedup_equivalent_payloads
from eventsluice.plans.payloads import payload_flatten
from eventsluice.plans.sql import COMMON_COLUMNS, STAGED, STORED
from tests import json_model
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_landed_df,
    make_record,
)


def test_drop_duplicates_keeps_records_that_differ_in_any_field(spark):
    rows = [
        ("test", 1234566, 1),
        ("test", 1234566, 0),
        ("test", 1234566, 0),
        ("Test", 1234566, 0),
    ]
    rows += [(None, None, None), (None, None, None), ("", None, None)]
    deduped_df = dedup.drop_duplicates(
        spark.createDataFrame(rows, "test1 string, test2 long, test3 int").repartition(
            3
        )
    )
    assert_same_rows(deduped_df, set(rows))
    assert_same_rows(dedup.drop_duplicates(deduped_df), set(rows))


def test_map_comparison_ignores_key_order_at_any_depth(spark):
    df = spark.sql("""
        SELECT * FROM VALUES
            (map('a', 1, 'b', 2), array(struct(map('x', map(1, 'p', 2, 'q'), 'y', NULL)))),
            (map('b', 2, 'a', 1), array(struct(map('y', NULL, 'x', map(2, 'q', 1, 'p'))))),
            (map('a', 1, 'b', 2), array(struct(map('x', map(1, 'p', 2, 'Q'), 'y', NULL)))),
            (map(), NULL), (NULL, NULL), (NULL, array())
        AS t(`odd.name`, nested)""")
    assert sorted(
        row[dedup.COPY_COUNT_COL] for row in dedup.count_duplicates(df).collect()
    ) == [1, 1, 1, 1, 2]


def test_nested_nulls_and_doubles_are_compared_by_value(spark):
    nan = float("nan")
    rows = [
        (None, None, None),
        ((None,), None, None),
        ((nan,), [nan, 0.0], ["b", None, "a"]),
        ((nan,), [0.0, nan], []),
    ]
    duplicates = [((nan,), [nan, -0.0], ["a", "b", None]), (None, None, None)]
    reports_df = spark.createDataFrame(
        rows + duplicates,
        "device struct<load: double>, frames array<double>, tags array<string>",
    )
    deduped_df = dedup.drop_duplicates(reports_df, unordered=["tags"]).select(
        F.isnull("device"), "device.load", "frames", "tags"
    )
    assert_same_rows(
        deduped_df,
        [
            (True, None, None, None),
            (False, None, None, None),
            (False, nan, [nan, 0.0], [None, "a", "b"]),
            (False, nan, [0.0, nan], []),
        ],
    )


def test_first_delivery_is_earliest_with_nulls_last(spark):
    deliveries = [
        make_record(landed_at=make_timestamp("00:00:20"), tsl=1, headers="a"),
        make_record(tsl=None, headers="a"),
        make_record(tsl=5, headers=None),
        make_record(tsl=5, headers="z"),
        make_record(tsl=5, headers="z"),
    ]
    first_df = dedup.get_first_deliveries(create_landed_df(spark, deliveries)).select(
        "headers", "tsl", "landed_at", "deliveries"
    )
    assert_same_rows(first_df, [("z", 5, make_timestamp("00:00:10"), 5)])


@pytest.mark.parametrize("gap", [0, 5, 300])
def test_deduplicate_retries_matches_python_reference(spark, gap):
    rng = random.Random(gap)
    timestamps = [None, -(2**63), 2**63 - 1, *range(-10 * gap - 70, 10 * gap + 70)]
    attempts = [
        (rng.choice([None, 1, 2]), rng.choice(timestamps[: rng.choice([3, None])]))
        for _ in range(120)
    ]
    expected = []
    for chid in (None, 1, 2):
        chid_timestamps = [
            tss for attempt_chid, tss in attempts if attempt_chid == chid
        ]
        bursts = []
        for tss in sorted(tss for tss in chid_timestamps if tss is not None):
            if bursts and tss - bursts[-1][-1] <= gap:
                bursts[-1].append(tss)
            else:
                bursts.append([tss])
        expected += [
            (chid, burst[0], burst[-1], len(set(burst)), len(burst)) for burst in bursts
        ]
        expected += (
            [(chid, None, None, 0, chid_timestamps.count(None))]
            if None in chid_timestamps
            else []
        )
    records_df = create_landed_df(
        spark,
        [
            make_record(chid=chid, tss=tss, ip=str(i))
            for i, (chid, tss) in enumerate(attempts)
        ],
    )
    deduped_df = dedup.deduplicate_retries(records_df, gap).select(
        "chid", "first_tss", "last_tss", "tries", "deliveries"
    )
    assert_same_rows(deduped_df, expected)


def test_malformed_payloads_are_deduplicated_by_exact_text(spark):
    json_objects = [
        '{"a":1,"b":"é"}',
        '{ "b":"\\u00e9", "a":1.0 }',
        '{"a":1,"b":"é"}',
        '{"a":"1","b":"é"}',
    ]
    payloads = [*json_objects, "[1]", "[ 1]", "[1]"]
    deduped_df = dedup.deduplicate_equivalent_payloads(
        create_landed_df(spark, [make_record(data=data) for data in payloads])
    )
    assert_same_rows(
        deduped_df.select("data", "spellings", "deliveries"),
        [(payloads[1], 2, 3), (payloads[3], 1, 1), ("[1]", 1, 2), ("[ 1]", 1, 1)],
    )


def test_deduplicated_staged_payloads_match_python_reference(spark, data_dir, duck):
    groups = defaultdict(list)
    for *common_values, data in duck.execute(
        f"SELECT {COMMON_COLUMNS}, data FROM {STAGED}"
    ).fetchall():
        groups[
            tuple(common_values),
            json_model.meaning(data) if json_model.is_object(data) else data,
        ].append(data)
    expected = [
        (*common_values, min(payloads), len(set(payloads)), len(payloads))
        for (common_values, _), payloads in groups.items()
    ]
    assert_same_rows(dedup_equivalent_payloads(spark, data_dir), expected)


def test_flattened_stored_payloads_match_python_reference(spark, data_dir, duck):
    rows = duck.execute(f"SELECT chid, tss, data FROM {STORED}").fetchall()
    expected = [
        (chid, tss, *leaf)
        for chid, tss, data in rows
        if json_model.is_object(data)
        for leaf in json_model.extract_leaves(data)
    ]
    assert_same_rows(payload_flatten(spark, data_dir), expected)


def test_find_new_records_distinguishes_nulls_empty_strings_and_swapped_fields(spark):
    existing = [make_record(rid="a", bfg=None), make_record(rid="b", tsl=1)]
    incoming = [
        *existing,
        make_record(rid=None, bfg="a"),
        make_record(rid="a", bfg=""),
        make_record(rid="b", tsl=2, landed_at=make_timestamp("09:00")),
    ]
    incoming.append(make_record(rid="b", tsl=2, landed_at=make_timestamp("08:00")))
    new_df = dedup.find_new_records(
        create_landed_df(spark, incoming), create_landed_df(spark, existing)
    ).select("rid", "bfg", "tsl", "landed_at")
    assert_same_rows(
        new_df,
        [
            (None, "a", None, make_timestamp("00:00:10")),
            ("a", "", None, make_timestamp("00:00:10")),
            ("b", None, 2, make_timestamp("08:00")),
        ],
    )


def test_payloads_with_single_variant_skip_python_udf(spark, monkeypatch):
    def fail_on_single_variant(data):
        return F.when(data.contains("alone"), F.raise_error("read")).otherwise(
            meaning_digest(data)
        )

    monkeypatch.setattr(
        "eventsluice.operators.dedup.meaning_digest", fail_on_single_variant
    )
    records = [
        make_record(data='{"a":1}'),
        make_record(data='{"a": 1.0}'),
        *[make_record(rid="b", data='{"alone":1}')] * 2,
    ]
    deduped_df = dedup.deduplicate_equivalent_payloads(
        create_landed_df(spark, records)
    ).select("data", "spellings", "deliveries")
    assert_same_rows(deduped_df, [('{"a": 1.0}', 2, 2), ('{"alone":1}', 1, 2)])

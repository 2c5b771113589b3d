"""Tests for report edge cases that the archived tables may not cover."""

from datetime import datetime

import pytest

from eventsluice.reports import delivery, duplicates, profiles
from eventsluice.sources.tables import TABLE_SCHEMAS
from tests.support import (
    DAY,
    assert_same_rows,
    make_timestamp,
    create_landed_df,
    make_record,
)


def create_listing_df(spark, files):
    return spark.createDataFrame(
        [
            (file_id, DAY, name, timestamp, collector, 2)
            for file_id, (name, timestamp, collector) in enumerate(files)
        ],
        TABLE_SCHEMAS["staging_files"],
    )


def test_finds_gaps_over_one_hour_between_visible_files(spark):
    times = ["01:00", "02:00", "03:00:00.001", "03:59", "09:00:01.999"]
    files = [("f", make_timestamp(time), "a") for time in times] + [
        ("_f", make_timestamp("06:00"), "a"),
        ("f", make_timestamp("06:00"), None),
        ("f", make_timestamp("06:00"), "A"),
    ]
    assert_same_rows(
        delivery.find_collector_gaps(create_listing_df(spark, files)),
        [
            ("a", make_timestamp("02:00"), make_timestamp("03:00:00.001"), 3600),
            ("a", make_timestamp("03:59"), make_timestamp("09:00:01.999"), 18061),
        ],
    )


def test_audit_files_assigns_first_matching_status(spark):
    names = ["_empty.tmp", "empty.tmp", "half.tmp", "whole.TMP"]
    files_df = create_listing_df(
        spark,
        [(name, datetime(2024, 3, 4 + (name == "half.tmp")), "a") for name in names],
    )
    assert_same_rows(
        delivery.audit_files(
            files_df,
            create_landed_df(
                spark, [make_record(file_id=file_id) for file_id in (2, 3, 3, 9)]
            ),
        ),
        [
            (0, 0, "hidden", False),
            (1, 0, "empty", False),
            (2, 1, "unfinished", True),
            (3, 2, "ok", False),
            (9, 1, "unlisted", None),
        ],
    )


def test_redelivery_requires_same_records_and_occurrence_counts(spark):
    rids_by_file = {5: "aab", 4: "aba", 3: "baa", 2: "abb", 1: "ab"}
    records = [
        make_record(
            file_id=file_id,
            rid=rid,
            landed_at=make_timestamp("10:00" if file_id > 3 else "11:00"),
        )
        for file_id, rids in rids_by_file.items()
        for rid in rids
    ]
    assert_same_rows(
        duplicates.find_redelivered_files(create_landed_df(spark, records)),
        [(5, 4, 3), (3, 4, 3)],
    )


def test_most_duplicated_records_include_ties_at_cutoff(spark):
    copies_by_rid = {"a": 5, "b": 3, "c": 3, "d": 3, "e": 2, "f": 1}
    records_df = create_landed_df(
        spark,
        [
            make_record(rid=rid, file_id=i % 2)
            for rid, count in copies_by_rid.items()
            for i in range(count)
        ],
    )
    result_df = duplicates.find_most_duplicated_records(records_df, top=2).select(
        "rid", "copies_rank", "copies", "files"
    )
    assert_same_rows(
        result_df, [("a", 1, 5, 2), ("b", 2, 3, 2), ("c", 2, 3, 2), ("d", 2, 3, 2)]
    )


def test_fixed_row_reports_return_zeros_for_empty_input(spark):
    empty_df = create_landed_df(spark, [])
    assert_same_rows(
        duplicates.compare_batch_intervals(empty_df),
        [(seconds, 0, 0, 0, 0) for seconds in (30, 300, 3600, 86400)],
    )
    assert [
        row[1:]
        for row in duplicates.count_near_duplicate_differences(empty_df).collect()
    ] == [(0, 0, 0)] * 13
    assert duplicates.find_most_duplicated_records(empty_df).collect() == []


def test_rejects_batch_intervals_that_are_not_multiples(spark):
    with pytest.raises(ValueError, match="multiple"):
        duplicates.compare_batch_intervals(create_landed_df(spark, []), (30, 45))


def test_infers_type_when_95_percent_of_values_match(spark):
    values_by_type = {
        "long": ['"12"'] * 19 + ["1.5"],
        "double": ["1"] * 18 + ["1.5", "9" * 30],
        "boolean": ["true"] * 19 + ["null"],
        "string": ['"' + "9" * 30 + '"'] * 20,
        "null": ["null"] * 20,
    }
    payloads = [
        "{"
        + ",".join(f'"{key}":{values[i]}' for key, values in values_by_type.items())
        + "}"
        for i in range(20)
    ]
    assert_same_rows(
        profiles.infer_types(
            create_landed_df(spark, [make_record(data=payload) for payload in payloads])
        ).drop("evtt"),
        [
            ("long", "long", 20, 1, False),
            ("double", "double", 20, 0, False),
            ("boolean", "boolean", 19, 0, True),
            ("string", "string", 20, 0, False),
            ("null", "null", 0, 0, True),
        ],
    )


def test_hourly_forecast_is_fitted_on_training_days_only(spark):
    start_epoch = 1_709_510_400
    training_records = [
        make_record(tss=start_epoch + 3 * 3600 + second) for second in range(10)
    ]
    non_training_records = [
        make_record(tss=start_epoch - 21 * 3600),
        make_record(tss=start_epoch + 123 * 3600),
        make_record(evtt="new", tss=start_epoch + 123 * 3600),
    ]
    forecast_df = delivery.hourly_forecast(
        create_landed_df(spark, training_records * 2 + non_training_records),
        datetime(2024, 3, 4),
    )
    assert forecast_df.count() == 48
    assert_same_rows(
        forecast_df.filter("actual > 0 OR expected > 0"),
        [
            ("lobby", start_epoch + 123 * 3600, 1, 2.0),
            ("lobby", start_epoch + 147 * 3600, 0, 2.0),
        ],
    )

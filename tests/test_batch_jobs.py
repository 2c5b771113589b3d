import logging
import re
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException

from eventsluice import schemas
from eventsluice.jobs import store, write
from eventsluice.operators.conform import SchemaMismatch
from eventsluice.operators.rules import load_rules
from eventsluice.operators.transform import mask_record, replace_with_constants
from eventsluice.schemas import (
    ENVELOPE_SCHEMA,
    optional_field,
    optional_fields,
    record_schema,
)
from eventsluice.sinks.dated import DatePartitionedDataset
from eventsluice.sources.avro import read_avro
from eventsluice.sources.folders import read_folders
from eventsluice.sources.tables import TABLE_SCHEMAS
from tests.support import (
    DAY,
    assert_same_rows,
    make_timestamp,
    list_data_files,
    write_landed_file,
    create_landed_df,
    make_record,
)

SIMPLE_SCHEMA = record_schema(
    "Simple", optional_fields({"test1": "string", "test2": "long", "test3": "int"})
)
SIMPLE_COLUMNS = "test1 string, test2 long, test3 int"
NEXT_DAY = date(2024, 3, 5)


def read_date_partition(spark, root, day=DAY):
    return read_avro(spark, f"{root}/{day}")


def test_write_deduplicated_logs_counts_and_is_idempotent(spark, tmp_path, caplog):
    df = spark.createDataFrame(
        [("test", 1234566, 1), ("test", 1234566, 0), ("test", 1234566, 0)],
        SIMPLE_COLUMNS,
    )
    with caplog.at_level(logging.INFO, "eventsluice"):
        counts = write.write_deduplicated(
            df, SIMPLE_SCHEMA, str(tmp_path), make_timestamp("12:00"), write_id="once"
        )
    assert (
        counts.records_in,
        counts.records_out,
        counts.removed,
        counts.sample.test1,
    ) == (3, 2, 1, "test")
    assert "3 records in, 2 out, 1 removed; one is Row(test1='test'" in caplog.text
    assert (
        write.write_deduplicated(
            df, SIMPLE_SCHEMA, str(tmp_path), make_timestamp("12:00"), write_id="once"
        )
        is None
    )
    assert_same_rows(
        read_date_partition(spark, tmp_path),
        [("test", 1234566, 1), ("test", 1234566, 0)],
    )


def test_write_deduplicated_handles_empty_batch(spark, tmp_path):
    counts = write.write_deduplicated(
        spark.createDataFrame([], SIMPLE_COLUMNS), SIMPLE_SCHEMA, str(tmp_path)
    )
    assert counts == write.DedupCounts(0, 0, None) and list_data_files(tmp_path) == []


def test_constants_replace_every_field(spark, tmp_path):
    constants = {"test1": "hello", "test2": 999999999999, "test3": 21}
    input_df = spark.createDataFrame(
        [("test", 1234566, 1), (None, None, None)], SIMPLE_COLUMNS
    )
    write.write_transformed(
        input_df,
        lambda df: replace_with_constants(df, constants),
        SIMPLE_SCHEMA,
        str(tmp_path),
        make_timestamp("12:00"),
    )
    assert_same_rows(
        read_date_partition(spark, tmp_path), [("hello", 999999999999, 21)] * 2
    )


def test_write_mapped_applies_function_to_every_row(spark, tmp_path):
    df = spark.createDataFrame([(1,), (1,), (2,)], "n int")
    write.write_mapped(
        df,
        lambda row: {"test3": row["n"], "test2": None, "test1": "é"},
        SIMPLE_SCHEMA,
        str(tmp_path),
        make_timestamp("12:00"),
    )
    assert_same_rows(
        read_date_partition(spark, tmp_path),
        [("é", None, 1), ("é", None, 1), ("é", None, 2)],
    )


@pytest.mark.parametrize(
    "result",
    [None, {}, {"n": 1, "spare": 1}, {"n": "1"}, {"n": 1.5}, {"n": 2**31}, {"n": None}],
    ids=str,
)
def test_write_mapped_fails_on_schema_mismatch(spark, tmp_path, result):
    schema = record_schema("Number", [{"name": "n", "type": "int"}])
    with pytest.raises(PySparkException, match="SchemaMismatch"):
        write.write_mapped(
            spark.range(0, 1, 1, 1), lambda _: result, schema, str(tmp_path)
        )
    assert list_data_files(tmp_path) == []


@pytest.mark.parametrize(
    ("ip", "network"),
    [
        ("192.0.2.175", "192.0.2.0"),
        ("999.0.2.007", "999.0.2.0"),
        ("192.0.2.1\n", None),
        ("2001:db8::1", None),
        (None, None),
    ],
)
def test_mask_record_derives_network_only_for_plain_ipv4(ip, network):
    masked = mask_record(make_record(ip=ip, data="é"))
    assert (masked["ip_network"], masked["data_bytes"]) == (network, 2)


def test_nested_records_round_trip(spark, tmp_path):
    rows = [
        (None,) * 9,
        (
            1,
            2,
            datetime(2024, 3, 10, 2, 30, 0, 1),
            (None, None, None),
            [],
            [],
            True,
            Decimal("-0.01"),
            b"",
        ),
        (
            1,
            2,
            datetime(1500, 1, 1),
            ("", 0, (None, None)),
            [None, float("nan"), 1e-300],
            [None, (None, "")],
            False,
            None,
            b"\0\xff",
        ),
    ]
    reports_df = spark.createDataFrame(rows, TABLE_SCHEMAS["device_reports"])
    DatePartitionedDataset(spark, str(tmp_path), schemas.DEVICE_REPORT_SCHEMA).append(
        reports_df, make_timestamp("12:00")
    )
    assert read_date_partition(spark, tmp_path).schema == reports_df.schema
    assert_same_rows(read_date_partition(spark, tmp_path), reports_df)


def test_rows_missing_required_field_are_quarantined(spark, tmp_path):
    feed_df = spark.createDataFrame(
        [("demo", "", 7), ("demo", None, 8)], "game string, data string, tss int"
    )
    output_path = str(tmp_path / "out")
    quarantine_path = str(tmp_path / "refused")
    with pytest.raises(SchemaMismatch):
        write.write_validated(
            feed_df.withColumnRenamed("game", "chid"),
            ENVELOPE_SCHEMA,
            output_path,
            quarantine_path,
        )
    assert list_data_files(tmp_path) == []
    assert write.write_validated(
        feed_df, ENVELOPE_SCHEMA, output_path, quarantine_path, make_timestamp("12:00")
    ) == write.SplitCounts(1, 1)
    assert_same_rows(
        read_date_partition(spark, output_path).select("tss", "data", "headers", "tsl"),
        [(7, "", None, None)],
    )
    assert_same_rows(
        read_date_partition(spark, quarantine_path, f"{DAY}/null_data"),
        [("null_data", "demo", None, 8)],
    )


def test_completed_batch_is_not_appended_again(spark, tmp_path):
    first = make_record(landed_at=make_timestamp("07:04:31"))
    second = make_record(landed_at=make_timestamp("23:59:59"))
    assert (
        write.append_batches(create_landed_df(spark, [first, first]), str(tmp_path))
        == 2
    )
    assert (
        write.append_batches(
            create_landed_df(spark, [first, first, second]), str(tmp_path)
        )
        == 1
    )
    result_df = (
        DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA)
        .read()
        .select("dt", "stamp")
    )
    assert_same_rows(
        result_df,
        [(DAY, "2024-03-04-7.5.0.0")] * 2 + [(NEXT_DAY, "2024-03-05-0.0.0.0")],
    )


def test_compaction_can_be_rerun_after_partial_failure(spark, tmp_path, monkeypatch):
    character_ids_by_file = {
        f"{DAY}/a b.avro": [1, 2],
        f"{DAY}/no-dot": [2, 3],
        f"{DAY}/_c.avro": [4],
        f"{DAY}/staging/d.avro": [5],
        f"{NEXT_DAY}/e.avro": [1],
    }
    for name, character_ids in character_ids_by_file.items():
        write_landed_file(
            spark,
            tmp_path / name,
            [make_record(chid=chid) for chid in character_ids],
            make_timestamp("09:00"),
        )
    expected = [(DAY, 1), (DAY, 2), (DAY, 3), (NEXT_DAY, 1)]

    def read_stored_records():
        return read_folders(spark, str(tmp_path)).select("folder_date", "chid")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DatePartitionedDataset, "set_aside", lambda *_: 1 / 0)
        store.compact(spark, str(tmp_path))
    assert_same_rows(read_stored_records().distinct(), expected)

    assert store.compact(spark, str(tmp_path)) == [DAY, NEXT_DAY]
    assert_same_rows(read_stored_records(), expected)
    compacted_files = list_data_files(tmp_path)
    assert (
        len(compacted_files) == 3
        and f"{DAY}/staging/d.avro" in compacted_files
        and (tmp_path / f"{DAY}/_c.avro").exists()
    )
    assert (
        store.compact(spark, str(tmp_path)) == []
        and list_data_files(tmp_path) == compacted_files
    )


def test_merge_inserts_only_new_records(spark, tmp_path):
    write_landed_file(
        spark,
        tmp_path / "2024-02-01/old.avro",
        [make_record(chid=1), make_record(chid=1)],
        make_timestamp("09:00"),
    )
    write_landed_file(
        spark,
        tmp_path / "2024-02-01/_hidden.avro",
        [make_record(chid=2)],
        make_timestamp("09:00"),
    )
    incoming_df = create_landed_df(
        spark,
        [
            make_record(chid=1),
            make_record(chid=2, landed_at=make_timestamp("09:00", NEXT_DAY)),
            make_record(chid=2),
        ],
    )
    assert len(store.merge_new_records(incoming_df, str(tmp_path))) == 1
    assert store.merge_new_records(incoming_df, str(tmp_path)) == []
    result_df = read_folders(spark, str(tmp_path)).select("folder_date", "chid")
    assert_same_rows(
        result_df, [(date(2024, 2, 1), 1), (date(2024, 2, 1), 1), (DAY, 2)]
    )


def test_merge_never_overwrites_newer_record_with_older(spark, tmp_path):
    event_table = store.EventTable(spark, str(tmp_path))
    event_table.merge(
        create_landed_df(
            spark, [make_record(chid=chid, tsl=5, headers="m") for chid in (1, 2, 3)]
        )
    )
    incoming_records = [
        make_record(chid=1, tsl=None, headers="z"),
        make_record(chid=2, tsl=5, headers="n"),
        make_record(chid=3, tsl=5, headers="m"),
        make_record(chid=4),
    ]
    expected = [
        (1, 5, "m", "kept"),
        (2, 5, "n", "updated"),
        (3, 5, "m", "kept"),
        (4, None, None, "inserted"),
    ]
    for _ in range(2):
        event_table.merge(create_landed_df(spark, incoming_records))
        assert_same_rows(
            event_table.read().select("chid", "tsl", "headers", "action"), expected
        )
    assert {row.action for row in event_table.read(since_version=1).collect()} == {
        "kept"
    }


def test_repartition_by_event_date_preserves_folder_date(spark, tmp_path):
    store.repartition_by_event_date(
        create_landed_df(
            spark,
            [
                make_record(tss=86_399),
                make_record(tss=None),
                make_record(tss=1_709_510_400_000),
            ],
        ),
        str(tmp_path),
    )
    assert {name.split("/")[0] for name in list_data_files(tmp_path)} == {
        "1970-01-01",
        "unknown",
    }
    result_df = store.read_repartitioned(spark, str(tmp_path)).select(
        "event_date", "folder_date"
    )
    assert_same_rows(result_df, [(date(1970, 1, 1), DAY), (None, DAY), (None, DAY)])


def test_distinct_routing_keys_never_share_a_folder(spark, tmp_path):
    names = [
        None,
        "",
        "~null",
        "live",
        "Live",
        "live ",
        "live.",
        "a/b",
        "..",
        "_x",
        "café",
        "café",
        "x" * 300,
    ]
    routing_keys = [(name, name) for name in names] + [("a", "b/c"), ("a/b", "c")]
    feed_df = spark.createDataFrame(routing_keys * 2, "env string, game string")
    assert store.route_by_columns(
        feed_df, ["env", "game"], str(tmp_path), make_timestamp("12:00")
    ) == len(routing_keys)
    folders = {name.rpartition("/")[0].lower() for name in list_data_files(tmp_path)}
    assert len(folders) == len(routing_keys) and f"live/live/{DAY}" in folders
    assert {folder.count("/") for folder in folders} == {2}


NESTED_SCHEMA = record_schema(
    "Nested",
    [
        optional_field("number", "long"),
        optional_field("numbers", {"type": "array", "items": "long"}),
        optional_field("counts", {"type": "map", "values": "long"}),
        optional_field(
            "inner",
            {
                "type": "record",
                "name": "Inner",
                "fields": [optional_field("a", "long")],
            },
        ),
    ],
)
VALID_NESTED_RECORD = {
    "number": np.int32(1),
    "numbers": [1],
    "counts": {"a": 1},
    "inner": {"a": None},
}


@pytest.mark.parametrize(
    "unfit",
    [
        *({"number": value} for value in (np.float64(1.5), Decimal("1.5"), True)),
        *({"numbers": value} for value in ([1.5], [None], "12")),
        *({"inner": value} for value in ({"b": 1}, {"a": 1, "b": 1}, {"a": 1.0})),
        {"counts": {"a": 0.5}},
    ],
    ids=str,
)
def test_invalid_values_are_rejected_at_every_nesting_level(spark, tmp_path, unfit):
    record = VALID_NESTED_RECORD | unfit
    with pytest.raises(Exception, match="SchemaMismatch"):
        write.write_mapped(
            spark.range(1), lambda _: record, NESTED_SCHEMA, str(tmp_path)
        )
    assert not list_data_files(tmp_path)


def test_valid_nested_values_are_written(spark, tmp_path):
    record = dict(VALID_NESTED_RECORD)
    write.write_mapped(
        spark.range(1),
        lambda _: record,
        NESTED_SCHEMA,
        str(tmp_path),
        make_timestamp("10:00"),
    )
    assert [
        row.asDict(True) for row in read_date_partition(spark, tmp_path).collect()
    ] == [VALID_NESTED_RECORD]


def test_remaining_records_of_partial_batch_are_appended(spark, tmp_path):
    first = make_record(rid="a")
    second = make_record(rid="b")
    assert write.append_batches(create_landed_df(spark, [first]), str(tmp_path)) == 1
    assert (
        write.append_batches(create_landed_df(spark, [second, second]), str(tmp_path))
        == 2
    )
    assert (
        write.append_batches(
            create_landed_df(spark, [first, second, second]), str(tmp_path)
        )
        == 0
    )


def test_repeated_merge_writes_no_rows(spark, tmp_path):
    event_table = store.EventTable(spark, str(tmp_path))
    records_df = create_landed_df(spark, [make_record(tsl=1), make_record(rid="b")])
    event_table.merge(records_df)
    event_table.merge(records_df)
    [second_merge_path] = tmp_path.glob("*1-changes-*")
    assert (
        spark.read.schema("digest binary").parquet(str(second_merge_path)).count() == 0
    )


def test_load_rules_enforces_max_rules(spark):
    rows = [(rule_id, "spin", "bet", "bet", "long", None) for rule_id in (1, 2)]
    rules_df = spark.createDataFrame(rows, TABLE_SCHEMAS["promotion_rules"])
    with pytest.raises(ValueError, match="more than 1 "):
        load_rules(rules_df, max_rules=1)

from datetime import date

import pytest

from eventsluice.schemas import OLD_ENVELOPE_SCHEMA, RECORD_FIELDS
from eventsluice.session import CHECKPOINT_DIR_SETTING, new_scratch_path, settings
from eventsluice.sources.folders import (
    FILE_METADATA_COLUMNS,
    read_folders,
    watch_folders,
)
from tests.support import (
    DAY,
    assert_same_rows,
    make_timestamp,
    write_landed_file,
    make_record,
)

NEXT_DAY = date(2024, 3, 5)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landed")
    for name in ("x.avro", "_y.avro", ".z.avro", "_k=v.avro", "w.avro.tmp"):
        write_landed_file(
            spark,
            root / f"{DAY}/staging/{name}",
            [make_record(rid=name, tsl=1)],
            make_timestamp("23:00:00.123"),
        )
    write_landed_file(
        spark,
        root / f"{NEXT_DAY}/staging/old.avro",
        [make_record(rid="old", tsl=1)],
        make_timestamp("09:00"),
        OLD_ENVELOPE_SCHEMA,
    )
    write_landed_file(
        spark,
        root / f"{DAY}/stored.avro",
        [make_record(rid="stored")],
        make_timestamp("09:00"),
    )
    return str(root)


def test_reading_staging_folder_skips_hidden_files(spark, root):
    records_df = read_folders(spark, root, [DAY], "/staging/")
    assert records_df.columns == [*FILE_METADATA_COLUMNS, *RECORD_FIELDS]
    assert_same_rows(
        records_df.select("folder_date", "file_name", "landed_at", "rid"),
        [
            (DAY, name, make_timestamp("23:00:00.123"), name)
            for name in ("x.avro", "w.avro.tmp")
        ],
    )


def test_reading_store_skips_nested_staging_folders(spark, root):
    assert_same_rows(read_folders(spark, root).select("rid"), [("stored",)])


def test_reads_old_and_current_envelope_schemas_together(spark, root):
    records_df = read_folders(spark, root, "2024-03-*", "staging")
    assert_same_rows(
        records_df.select("rid", "tsl"),
        [("x.avro", 1), ("w.avro.tmp", 1), ("old", None)],
    )


def test_uses_embedded_schema_when_schema_is_none(spark, root):
    assert (
        read_folders(spark, root, [NEXT_DAY], "staging", schema=None).columns[-1]
        == "data"
    )


@pytest.mark.parametrize("dates", [[date(2020, 1, 1)], []])
def test_missing_date_partition_returns_no_rows(spark, root, dates):
    assert read_folders(spark, root, dates, "staging").collect() == []


def test_stream_can_be_defined_before_source_folders_exist(spark, tmp_path):
    stream_df = watch_folders(spark, str(tmp_path / "not-yet"), [DAY], "staging")
    assert stream_df.isStreaming and stream_df.columns == [
        *FILE_METADATA_COLUMNS,
        *RECORD_FIELDS,
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_SETTING: "hdfs://cluster/shared/"}):
            first_path = new_scratch_path(spark, "job")
            second_path = new_scratch_path(spark, "job")
    assert (
        first_path.startswith("hdfs://cluster/shared/job-")
        and first_path != second_path
    )

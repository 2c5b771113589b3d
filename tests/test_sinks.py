import os
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventsluice import task_files
from eventsluice.filesystem import Folder
from eventsluice.schemas import ENVELOPE_SCHEMA, optional_fields, record_schema
from eventsluice.session import run_jobs_concurrently
from eventsluice.sinks.dated import DatePartitionedDataset
from eventsluice.sources.avro import read_avro
from tests.support import (
    assert_same_rows,
    make_timestamp,
    list_data_files,
    create_landed_df,
    make_record,
)

SIMPLE_SCHEMA = record_schema(
    "Simple", optional_fields({"test1": "string", "test2": "long", "test3": "int"})
)
ROW = ("test", 1234566, 1)


@pytest.fixture
def simple(spark):
    return spark.createDataFrame([ROW], "test1 string, test2 long, test3 int").coalesce(
        1
    )


@pytest.fixture
def three_batches(spark):
    return create_landed_df(
        spark,
        [
            make_record(chid=hour, landed_at=make_timestamp(f"0{hour}:00"))
            for hour in range(3)
        ],
    )


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_rows_round_trip_through_timestamped_snappy_file_in_date_partition(
    spark, tmp_path, simple, through_hadoop
):
    root = tmp_path / "odd [name] {of} 100%"
    dataset = DatePartitionedDataset(spark, str(root), SIMPLE_SCHEMA)
    if through_hadoop:
        dataset.folder.mounted_path = None
    assert (
        dataset.append(simple, datetime(2024, 3, 4, 7, 5, 0, 67_000), write_id="first")
        == 1
    )
    [name] = list_data_files(root)
    assert name.startswith("2024-03-04/2024-03-04-7.5.0.67-first-") and name.endswith(
        ".avro"
    )
    file_bytes = (root / name).read_bytes()
    assert b"avro.codec\x0csnappy" in file_bytes and b'"name":"Simple"' in file_bytes
    result_df = dataset.read().select("dt", "stamp", "test1", "test2", "test3")
    assert_same_rows(result_df, [(date(2024, 3, 4), "2024-03-04-7.5.0.67", *ROW)])


def test_appends_accumulate_unless_write_id_is_reused(spark, tmp_path, simple):
    dataset = DatePartitionedDataset(spark, str(tmp_path), SIMPLE_SCHEMA)
    written_counts = [
        dataset.append(simple, make_timestamp("07:00"), write_id=write_id)
        for write_id in (None, None, "same", "same")
    ]
    assert written_counts == [1, 1, 1, 0]
    assert_same_rows(read_avro(spark, str(tmp_path / "2024-03-04")), [ROW] * 3)
    with pytest.raises(ValueError, match="write id"):
        dataset.append(simple, write_id="../elsewhere")


@pytest.mark.parametrize("stamped_by_column", [False, True])
def test_empty_append_creates_no_files_or_partitions(
    spark, tmp_path, three_batches, stamped_by_column
):
    batch_time = F.col("landed_at") if stamped_by_column else make_timestamp("07:00")
    dataset = DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA)
    assert (
        dataset.append(
            three_batches.filter("chid > 9"), batch_time, gather=stamped_by_column
        )
        == 0
    )
    assert not [path for path in tmp_path.rglob("*") if path.name != "_pending"]
    assert dataset.read().count() == 0


def test_invalid_row_aborts_write_without_publishing_files(spark, tmp_path):
    records_df = create_landed_df(
        spark, [make_record(), make_record(), make_record(data=None)]
    ).repartition(3)
    with pytest.raises(PySparkException, match="Required field data is null"):
        DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA).append(
            records_df, make_timestamp("07:00")
        )
    assert list_data_files(tmp_path) == []


@pytest.mark.parametrize("moved_before_the_crash", [0, 1, 3])
def test_retry_resumes_interrupted_publish_without_rewriting_files(
    spark, tmp_path, three_batches, monkeypatch, moved_before_the_crash
):
    original_move_all = Folder.move_all

    def failing_move_all(folder, moves):
        original_move_all(folder, dict(list(moves.items())[:moved_before_the_crash]))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_all", failing_move_all)
        DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA).append(
            three_batches, F.col("landed_at"), write_id="w"
        )
    published_inodes = {
        name: os.stat(tmp_path / name).st_ino for name in list_data_files(tmp_path)
    }
    assert len(published_inodes) == moved_before_the_crash

    dataset = DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA)
    assert dataset.append(three_batches, F.col("landed_at"), write_id="w") == 0
    assert_same_rows(
        dataset.read().select("chid", "batch_time"),
        [(hour, make_timestamp(f"0{hour}:00")) for hour in range(3)],
    )
    assert all(
        os.stat(tmp_path / name).st_ino == inode
        for name, inode in published_inodes.items()
    )


@pytest.fixture
def many_batches(spark, monkeypatch):
    """Return rows for 40 files and trackers for the driver's listed names and move counts, using a page size of 8."""
    monkeypatch.setattr(task_files, "PAGE_FILES", 8)
    original_walk = Folder.walk
    original_move_all = Folder.move_all
    listed_files = set()
    page_sizes = []

    def spy_walk(folder, name):
        for file_name in original_walk(folder, name):
            listed_files.add(file_name)
            yield file_name

    monkeypatch.setattr(Folder, "walk", spy_walk)
    monkeypatch.setattr(
        Folder,
        "move_all",
        lambda folder, moves: page_sizes.append(len(moves))
        or original_move_all(folder, moves),
    )
    return (
        create_landed_df(
            spark,
            [
                make_record(chid=minute, landed_at=make_timestamp(f"07:{minute:02}"))
                for minute in range(40)
            ],
        ),
        listed_files,
        page_sizes,
    )


def test_write_with_many_files_is_published_by_executors(spark, tmp_path, many_batches):
    (records_df, listed_files, page_sizes), dataset = (
        many_batches,
        DatePartitionedDataset(spark, str(tmp_path / "a b%20[c]"), ENVELOPE_SCHEMA),
    )
    assert dataset.append(records_df, F.col("landed_at")) == 40
    assert not page_sizes and len(listed_files) <= 9
    assert_same_rows(
        dataset.read().select("chid", "batch_time"),
        records_df.select("chid", "landed_at"),
    )


def test_driver_publishes_in_pages_on_unmounted_filesystem(
    spark, hadoop_only_path, many_batches
):
    (records_df, _, page_sizes), dataset = many_batches, DatePartitionedDataset(
        spark, f"{hadoop_only_path}/set", ENVELOPE_SCHEMA
    )
    assert (
        dataset.append(records_df, F.col("landed_at")) == 40 and page_sizes == [8] * 5
    )
    assert_same_rows(
        dataset.read().select("chid", "batch_time"),
        records_df.select("chid", "landed_at"),
    )


def test_retry_completes_publish_after_task_failure(spark, tmp_path, many_batches):
    records_df = many_batches[0]
    dataset = DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA)

    def failing_move_tree(spark, folder, source_dir, get_target):
        first, *_, last = (name for name in folder.walk(source_dir) if get_target(name))
        with suppress(PySparkException):
            task_files.move_tree(
                spark,
                folder,
                source_dir,
                lambda name: 1 / 0 if name == last else get_target(name),
            )
        folder.move_all({first: get_target(first)})
        raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("eventsluice.sinks.dated.move_tree", failing_move_tree)
        dataset.append(records_df, F.col("landed_at"), write_id="w")
    assert 0 < len(list_data_files(tmp_path)) < 40
    assert dataset.append(records_df, F.col("landed_at"), write_id="w") == 0
    assert_same_rows(dataset.read().select("chid"), records_df.select("chid"))


def test_dataset_supports_concurrent_appends(spark, tmp_path, three_batches):
    def append(_):
        DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA).append(
            three_batches, F.col("landed_at")
        )

    run_jobs_concurrently(spark, append, range(24))
    counts_df = (
        DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA)
        .read()
        .groupBy("chid")
        .count()
    )
    assert_same_rows(counts_df, [(hour, 24) for hour in range(3)])


def test_replaced_files_are_archived_not_deleted(spark, tmp_path, simple):
    dataset = DatePartitionedDataset(spark, str(tmp_path), SIMPLE_SCHEMA)
    dataset.append(simple, make_timestamp("07:00"))
    original_files = dataset.files()
    for _ in range(2):
        dataset.replace(
            dataset.files(),
            simple.withColumn("test3", F.lit(2)),
            at=make_timestamp("08:00"),
            write_id="second",
        )
        assert_same_rows(dataset.read().select("test3"), [(2,)])
    assert (tmp_path / "_replaced" / "second" / original_files[0].name).exists()

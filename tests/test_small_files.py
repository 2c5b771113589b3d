"""Tests for job overhead on many small files. All records are synthetic."""

import os
import random
import shutil

import pytest
from py4j.clientserver import ClientServerConnection
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventsluice.filesystem import Folder
from eventsluice.functions.clock import to_epoch_millis
from eventsluice.jobs.store import compact
from eventsluice.operators.parse import parse_headers
from eventsluice.schemas import (
    DELIVERY_SCHEMA,
    ENVELOPE_SCHEMA,
    PARSED_EVENT_SCHEMA,
    RECORD_FIELDS,
)
from eventsluice.session import settings, tune_for_small_files
from eventsluice.sinks.dated import DatePartitionedDataset
from eventsluice.sources import avro
from eventsluice.sources.avro import read_avro
from eventsluice.sources.folders import list_folder_files, read_folders, read_listed
from eventsluice.streaming.copy import start_transform_job
from tests.support import (
    DAY,
    DRAIN_OPTIONS,
    assert_same_rows,
    make_timestamp,
    list_data_files,
    write_landed_file,
    create_landed_df,
    make_record,
)

BATCH_TIMES = [make_timestamp(f"00:0{minute}:30") for minute in range(5)]
FILES_PER_BATCH = 8


@pytest.fixture
def root(spark, tmp_path):
    """Create small files for five batches and configure Spark to read one file per task."""
    write_landed_file(
        spark, template_file := tmp_path / "one.avro", [make_record()], BATCH_TIMES[0]
    )
    (folder := tmp_path / "root" / str(DAY)).mkdir(parents=True)
    for i, batch_time in enumerate(BATCH_TIMES * FILES_PER_BATCH):
        os.utime(
            shutil.copy(template_file, folder / f"{i}.avro"),
            (to_epoch_millis(batch_time) // 1000,) * 2,
        )
    listing_conf = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "2"}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"} | listing_conf):
        yield tmp_path / "root"


def assert_one_file_per_batch(spark, output_path, schema):
    counts_df = (
        DatePartitionedDataset(spark, str(output_path), schema)
        .read()
        .groupBy("batch_time")
        .count()
    )
    assert_same_rows(
        counts_df, [(batch_time, FILES_PER_BATCH) for batch_time in BATCH_TIMES]
    )
    assert len(list_data_files(output_path)) == len(BATCH_TIMES)


def test_read_avro_sends_all_paths_in_one_py4j_call(spark, root, monkeypatch):
    paths = [str(root / name) for name in list_data_files(root)]
    sent_commands = []
    original_send = ClientServerConnection.send_command
    with monkeypatch.context() as patch:
        patch.setattr(
            ClientServerConnection,
            "send_command",
            lambda conn, command: sent_commands.append(command)
            or original_send(conn, command),
        )
        records_df = read_avro(spark, paths, ENVELOPE_SCHEMA)
    assert sum(str(root) in command for command in sent_commands) == 1
    assert records_df.count() == len(paths)
    assert read_avro(spark, [], ENVELOPE_SCHEMA).count() == 0


def test_tuned_session_packs_multiple_small_files_per_partition(spark, root):
    session = tune_for_small_files(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert read_folders(session, str(root)).rdd.getNumPartitions() == 1
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    assert (
        read_folders(tune_for_small_files(session), str(root)).rdd.getNumPartitions()
        == 20
    )


def test_transform_job_writes_one_file_per_batch(spark, root, tmp_path):
    output_path = tmp_path / "headers"
    start_transform_job(
        spark,
        str(root),
        str(output_path),
        parse_headers,
        DELIVERY_SCHEMA,
        options=DRAIN_OPTIONS,
    ).awaitTermination()
    assert_one_file_per_batch(spark, output_path, DELIVERY_SCHEMA)


def test_append_with_gather_avoids_per_batch_folders(spark, tmp_path, monkeypatch):
    records_df = create_landed_df(
        spark,
        [
            make_record(chid=minute, landed_at=make_timestamp(f"07:{minute:02}"))
            for minute in range(40)
        ],
    )
    dataset = DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA)
    original_publish = DatePartitionedDataset._publish
    folders = []

    def spy_publish(*args):
        folders.extend(path for path in tmp_path.rglob("*") if path.is_dir())
        original_publish(*args)

    monkeypatch.setattr(DatePartitionedDataset, "_publish", spy_publish)
    assert dataset.append(records_df, F.col("landed_at"), gather=True) == 40
    assert len(folders) < 10 and len(list_data_files(tmp_path)) == 40
    assert_same_rows(
        dataset.read().select("chid", "batch_time"),
        records_df.select("chid", "landed_at"),
    )


def test_append_with_gather_round_trips_edge_case_values_across_file_splits(
    spark, tmp_path
):
    numbers = [None, 0, -1, 63, 64, -65, 2**31, 2**56, 2**63 - 1, -(2**63)]
    texts = [None, "", "é\0😀", random.Random(0).randbytes(40_000).hex()]
    records = [
        make_record(
            landed_at=BATCH_TIMES[i % 3],
            tss=number,
            tzo=-(2**31),
            rid=text,
            data=text or "",
        )
        for i, number in enumerate(numbers)
        for text in texts
    ]
    records_df = create_landed_df(spark, records * 2)
    dataset = DatePartitionedDataset(
        spark, str(tmp_path / "a b%20[c]"), ENVELOPE_SCHEMA
    )
    small_split_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionBytes": "300k",
    }
    with settings(spark, small_split_conf):
        assert (
            dataset.append(records_df, F.col("landed_at"), gather=True)
            == len(records) * 2
        )
        assert_same_rows(
            dataset.read().select("batch_time", *RECORD_FIELDS),
            records_df.select("landed_at", *RECORD_FIELDS),
        )


def test_append_with_gather_leaves_no_files_on_invalid_row(spark, tmp_path):
    records_df = create_landed_df(
        spark,
        [
            *(make_record(landed_at=batch_time) for batch_time in BATCH_TIMES),
            make_record(data=None),
        ],
    )
    with pytest.raises(PySparkException, match="Required field data is null"):
        DatePartitionedDataset(spark, str(tmp_path), ENVELOPE_SCHEMA).append(
            records_df, F.col("landed_at"), gather=True
        )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_mounted_folder_writes_text_and_markers_without_hadoop(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a b%20[c]"))
    folder.mark("finished/1")
    folder.write_text("newest/1", "é")
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["1"]
    assert folder.is_folder("finished/1") and folder.read_text("newest/1") == "é"


@pytest.fixture
def paths_given(monkeypatch):
    """Record the paths passed to each `read_avro` call."""
    calls = []
    monkeypatch.setattr(
        avro,
        "read_avro",
        lambda *args, **kwargs: calls.append(args[1]) or read_avro(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize("mounted", [True, False])
def test_read_listed_avoids_per_file_lookups_for_whole_folder(
    spark, root, hadoop_only_path, paths_given, mounted
):
    special_chars_root = shutil.copytree(root, root.with_name("a b%20[c]é"))
    (special_chars_root / str(DAY) / "_hidden").touch()
    files_df = list_folder_files(
        spark,
        (
            str(special_chars_root)
            if mounted
            else f"{hadoop_only_path}/{special_chars_root.name}"
        ),
    )
    assert_same_rows(
        read_listed(files_df).select("file_id"), files_df.select("file_id")
    )
    assert list(map(len, paths_given)) == [1]
    subset_df = files_df.filter("file_name != '0.avro'")
    assert_same_rows(
        read_listed(subset_df).select("file_id"), subset_df.select("file_id")
    )


def test_read_avro_files_fails_when_listed_file_is_renamed(spark, root):
    paths = [str(root / name) for name in list_data_files(root)]
    os.rename(paths[0], root / str(DAY) / "other.avro")
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        avro.read_avro_files(spark, paths, ENVELOPE_SCHEMA)


def test_compaction_reads_whole_date_partition_by_folder_path(spark, root, paths_given):
    assert compact(spark, str(root)) == [DAY]
    assert paths_given == [[f"file:{root}/{DAY}"]]
    assert read_folders(spark, str(root)).count() == 1

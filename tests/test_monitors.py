"""Monitor recovery tests: process one file, crash after the upsert, then restart with a second file."""

from dataclasses import replace

import pytest
from eventsluice.sources.folders import watch_folders
from eventsluice.streaming import monitors
from tests.support import (
    DAY,
    DRAIN_OPTIONS,
    make_timestamp,
    write_landed_file,
    create_landed_df,
    make_record,
)

MIDNIGHT_EPOCH_SECONDS = 1_709_510_400


def test_state_store_uses_rocksdb_with_configured_partition_count(spark, tmp_path):
    write_landed_file(
        spark, tmp_path / f"root/{DAY}/1.avro", [make_record()], make_timestamp("10:00")
    )
    original_conf = spark.conf.getAll
    monitor = monitors.EventTimeCounts(spark, str(tmp_path / "table"))
    query = monitor.start(
        watch_folders(spark, str(tmp_path / "root")),
        replace(DRAIN_OPTIONS, state_partitions=3),
    )
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 3
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf

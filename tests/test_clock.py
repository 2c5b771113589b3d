from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventsluice.functions import clock
from eventsluice.session import settings
from eventsluice.sinks.dated import DatePartitionedDataset
from tests.support import assert_same_rows

# (landing time, batch time, formatted timestamp). Los Angeles skips from 02:00 to 03:00 on 10 March 2024 (DST).
BATCH_TIME_CASES = [
    ("2024-03-04 07:04:30.001", "2024-03-04 07:05:00", "2024-03-04-7.5.0.0"),
    ("2024-03-04 07:05:00", "2024-03-04 07:05:00", "2024-03-04-7.5.0.0"),
    ("2024-03-04 23:59:30.000001", "2024-03-05 00:00:00", "2024-03-05-0.0.0.0"),
    ("2024-03-10 02:30:10", "2024-03-10 02:30:30", "2024-03-10-2.30.30.0"),
    ("1969-12-31 23:59:29.5", "1969-12-31 23:59:30", "1969-12-31-23.59.30.0"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_batch_timestamps_ignore_session_time_zone(spark, tmp_path, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        landed_df = spark.createDataFrame(
            [(landed,) for landed, _, _ in BATCH_TIME_CASES], "landed string"
        )
        dataset = DatePartitionedDataset(spark, str(tmp_path))
        dataset.append(
            landed_df, clock.batch_time(F.col("landed").cast("timestamp_ntz"))
        )
        assert_same_rows(
            dataset.read().select(
                "landed", F.col("batch_time").cast("string"), "stamp"
            ),
            BATCH_TIME_CASES,
        )


def test_batch_timestamps_are_unpadded_and_round_trip(spark):
    batch_time = datetime(2024, 3, 10, 2, 5, 9, 67_000)
    formatted = "2024-03-10-2.5.9.67"
    assert clock.format_batch_timestamp(batch_time) == formatted
    assert (
        clock.format_batch_timestamp(
            batch_time.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
        )
        == formatted
    )
    assert clock.parse_batch_timestamp(formatted) == batch_time
    parsed_df = spark.range(1).select(
        clock.parse_batch_timestamp_column(F.lit(formatted)),
        clock.parse_batch_timestamp_column(F.lit("events.avro")),
    )
    assert_same_rows(parsed_df, [(batch_time, None)])


def test_event_date_is_null_for_out_of_range_epoch_seconds(spark):
    expected_dates = {
        -1: None,
        0: date(1970, 1, 1),
        4102444799: date(2099, 12, 31),
        4102444800: None,
        2**63 - 1: None,
        None: None,
    }
    seconds_df = spark.createDataFrame(
        [(epoch_seconds,) for epoch_seconds in expected_dates], "second long"
    )
    assert_same_rows(
        seconds_df.select("second", clock.event_date(F.col("second"))),
        expected_dates.items(),
    )

"""Helpers for building small inputs and comparing results. All test records are synthetic."""

import os
import shutil
import tempfile
from collections import Counter
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, Row

from eventsluice.functions.clock import to_epoch_millis
from eventsluice.operators.conform import conform_to_schema
from eventsluice.schemas import ENVELOPE_SCHEMA, RECORD_FIELDS
from eventsluice.sources.avro import write_avro
from eventsluice.sources.tables import TABLE_SCHEMAS
from eventsluice.streaming.runner import StreamOptions

DAY = date(2024, 3, 4)
DRAIN_OPTIONS = StreamOptions(drain=True, first_start=datetime(2024, 1, 1))


def make_timestamp(time_of_day: str, day: date = DAY) -> datetime:
    return datetime.fromisoformat(f"{day}T{time_of_day}")


def make_record(**fields) -> dict:
    """Build a landed record from defaults that the parser accepts, overriding the given fields."""
    defaults = {
        "evtt": "lobby",
        "tss": 1_709_510_400,
        "tsc": 1_709_510_399,
        "chid": 1,
        "data": "{}",
    }
    file_metadata = {
        "file_id": 1,
        "folder_date": DAY,
        "file_name": "events.avro",
        "landed_at": make_timestamp("00:00:10"),
    }
    return file_metadata | dict.fromkeys(RECORD_FIELDS) | defaults | fields


def create_landed_df(spark, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(records, TABLE_SCHEMAS["staged_events"])


def write_landed_file(
    spark,
    path: Path,
    records: list[dict] | DataFrame,
    modified_at: datetime,
    schema: str = ENVELOPE_SCHEMA,
) -> None:
    """Write a single Avro file to ``path`` and set its mtime to ``modified_at`` (UTC)."""
    df = records if isinstance(records, DataFrame) else create_landed_df(spark, records)
    with tempfile.TemporaryDirectory() as tmp_dir:
        write_avro(
            conform_to_schema(df, schema).repartition(1), f"{tmp_dir}/file", schema
        )
        [part_file] = Path(tmp_dir, "file").glob("part-*")
        mtime_ns = to_epoch_millis(modified_at) * 1_000_000
        os.utime(part_file, ns=(mtime_ns, mtime_ns))
        path.parent.mkdir(parents=True, exist_ok=True)
        shutil.move(part_file, path)


def list_data_files(root: Path) -> list[str]:
    """Return the sorted relative paths of all non-hidden files under ``root``."""
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return sorted(
        str(path) for path in paths if not any(part[0] in "_." for part in path.parts)
    )


def comparable(value):
    """Normalize a value to a hashable form so Spark and DuckDB results can be compared."""
    if isinstance(value, dict):
        return tuple((key, comparable(item)) for key, item in value.items())
    if isinstance(value, Row):
        return comparable(value.asDict())
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    return value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of normalized tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(comparable(tuple(row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, duckdb_conn, sql: str) -> None:
    cursor = duckdb_conn.execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df, cursor.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""Schemas and readers for the archived tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from eventsluice.schemas import COMMON_TYPES
from eventsluice.sources.folders import exclude_hidden_files


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"{name} {column_type}" for name, column_type in column_types.items()
    )


_ORIGIN_SCHEMA = (
    "file_id long, folder_date date, file_name string, landed_at timestamp_ntz"
)
_LANDED_SCHEMA = (
    f"{_ORIGIN_SCHEMA}, {_to_ddl(COMMON_TYPES)}, data string, headers string, tsl long"
)

TABLE_SCHEMAS = {
    # Records that collectors wrote to the staging folders, and the file listing of those folders.
    "staged_events": _LANDED_SCHEMA,
    "staging_files": f"{_ORIGIN_SCHEMA}, collector string, schema_version int",
    # When each staging file became visible in its folder, which may be long after its landed_at.
    "file_listings": "file_id long, listed_at timestamp_ntz",
    # Records in the deduplicated store.
    "stored_events": _LANDED_SCHEMA,
    # Events from a legacy client that sends timestamps as 32-bit integers.
    "lobby_events": f"{_to_ddl(COMMON_TYPES | {'tss': 'int', 'tsc': 'int'})}, data string, env string, game string",
    # Chat messages from card tables; the body is JSON.
    "table_messages": "body string, sent_sec long, seat int",
    # Device health reports with a nested schema.
    "device_reports": """
        report_id long, chid long, taken_at timestamp_ntz,
        device struct<model: string, memory_mb: int, os: struct<name: string, release: string>>,
        frame_ms array<double>, settings array<struct<name: string, value: string>>,
        crashed boolean, wallet decimal(12, 2), crash_dump binary""",
    # Rules for promoting payload keys to columns, by event type.
    "promotion_rules": """
        rule_id long, evtt string, json_key string, column_name string, column_type string, default_text string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed records archived from the staging folders, excluding those from hidden files."""
    return exclude_hidden_files(read_table(spark, data_dir, "staged_events"))


def read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed records archived from the store, excluding those from hidden files."""
    return exclude_hidden_files(read_table(spark, data_dir, "stored_events"))

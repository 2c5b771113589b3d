"""Batch jobs on the archived tables. Each writes to a scratch directory and returns the output read back from it."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice import schemas
from eventsluice.jobs import parse, store, write
from eventsluice.operators import transform
from eventsluice.operators.parse import parse_events
from eventsluice.operators.promote import REASON_COL, get_rejected_rows
from eventsluice.operators.rules import load_rules
from eventsluice.schemas import RECORD_FIELDS, field_names
from eventsluice.session import new_scratch_path
from eventsluice.sinks.dated import DatePartitionedDataset
from eventsluice.sinks.quarantine import Quarantine
from eventsluice.sources.avro import read_avro
from eventsluice.sources.folders import DATE_GLOB
from eventsluice.sources.tables import (
    read_table,
    read_staged_events,
    read_stored_events,
)
from eventsluice.streaming.parse import replay_quarantine, salvage_quarantine

# The start of the day after the archived week.
RUN_TIME = datetime(2024, 3, 11)
BACKFILL_DATES = (date(2024, 2, 28), date(2024, 3, 1))
# Replacement values for the fields of a card-table message.
MESSAGE_CONSTANTS = {"body": "hello", "sent_sec": 999_999_999_999, "seat": 21}


def _make_output_and_quarantine_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_path = new_scratch_path(spark, "job")
    return f"{scratch_path}/output", f"{scratch_path}/quarantine"


def _read_output(
    spark: SparkSession, root: str, schema: str, *placed: str
) -> DataFrame:
    return (
        DatePartitionedDataset(spark, root, schema)
        .read()
        .select(*placed, *field_names(schema))
    )


def dedup_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the staged week as a single batch and write it to the run date's partition."""
    root = new_scratch_path(spark, "store")
    write.write_deduplicated(
        read_staged_events(spark, data_dir).select(*RECORD_FIELDS),
        schemas.ENVELOPE_SCHEMA,
        root,
        RUN_TIME,
    )
    return _read_output(spark, root, schemas.ENVELOPE_SCHEMA, "dt")


def lobby_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy lobby feed into events and quarantine rejected records."""
    output_path, quarantine_path = _make_output_and_quarantine_paths(spark)
    parse.write_parsed_events(
        read_table(spark, data_dir, "lobby_events"),
        output_path,
        quarantine_path,
        RUN_TIME,
    )
    return _read_output(spark, output_path, schemas.PARSED_EVENT_SCHEMA, "dt")


def message_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote five keys of each card-table message body to typed columns and quarantine rejected messages."""
    output_path, quarantine_path = _make_output_and_quarantine_paths(spark)
    parse.write_parsed_messages(
        read_table(spark, data_dir, "table_messages"),
        output_path,
        quarantine_path,
        RUN_TIME,
    )
    return _read_output(spark, output_path, schemas.PROMOTED_MESSAGE_SCHEMA)


def user_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staged records through a Python function that masks IP addresses and hashes payloads."""
    root = new_scratch_path(spark, "masked")
    records = read_staged_events(spark, data_dir).select(
        *transform.MASKING_INPUT_FIELDS
    )
    write.write_mapped(
        records, transform.mask_record, transform.MASKED_SCHEMA, root, RUN_TIME
    )
    return _read_output(spark, root, transform.MASKED_SCHEMA)


def constant_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every field of the card-table messages with a constant, preserving the schema and row count."""
    root = new_scratch_path(spark, "constants")
    messages = read_table(spark, data_dir, "table_messages")
    replace_fields = partial(
        transform.replace_with_constants, constants=MESSAGE_CONSTANTS
    )
    write.write_transformed(
        messages, replace_fields, schemas.MESSAGE_SCHEMA, root, RUN_TIME
    )
    return _read_output(spark, root, schemas.MESSAGE_SCHEMA)


def avro_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nested device reports with their Avro schema and read them back using the schema embedded in the files."""
    reports = read_table(spark, data_dir, "device_reports")
    dataset = DatePartitionedDataset(
        spark, new_scratch_path(spark, "reports"), schemas.DEVICE_REPORT_SCHEMA
    )
    if not dataset.append(reports, RUN_TIME):
        return reports
    return read_avro(spark, dataset.folder.path(RUN_TIME.date().isoformat()))


def schema_checked_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lobby feed with the envelope schema: match columns by name, widen types and reject null payloads."""
    output_path, quarantine_path = _make_output_and_quarantine_paths(spark)
    feed = read_table(spark, data_dir, "lobby_events")
    write.write_validated(
        feed, schemas.ENVELOPE_SCHEMA, output_path, quarantine_path, RUN_TIME
    )
    return _read_output(spark, output_path, schemas.ENVELOPE_SCHEMA)


def batch_stamped_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged week batch by batch and count the records written per batch timestamp."""
    root = new_scratch_path(spark, "store")
    write.append_batches(read_staged_events(spark, data_dir), root)
    output_df = DatePartitionedDataset(spark, root, schemas.ENVELOPE_SCHEMA).read()
    return output_df.groupBy("dt", "stamp").agg(F.count("*").alias("records"))


def promote_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dataset per event type and return each rule's outcome for each staged record of its type."""
    rules = load_rules(read_table(spark, data_dir, "promotion_rules"))
    outcomes = parse.write_by_rules(
        read_staged_events(spark, data_dir),
        rules,
        new_scratch_path(spark, "by-type"),
        RUN_TIME,
    )
    return outcomes.select(
        "rule_id", "chid", "tss", "status", "string_value", "long_value"
    )


def _quarantine_stored_rejects(
    spark: SparkSession, data_dir: str, root: str
) -> DataFrame:
    records = read_stored_events(spark, data_dir).select(
        "file_id", "folder_date", *RECORD_FIELDS
    )
    rejected_df = get_rejected_rows(parse_events(records), records.columns)
    quarantine = Quarantine(spark, root)
    quarantine.keep(rejected_df, F.col("folder_date"))
    return quarantine.read(rejected_df.schema)


def parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored records that fail parsing and return them in full, with their file ID and reject reason."""
    rejected_df = _quarantine_stored_rejects(
        spark, data_dir, new_scratch_path(spark, "quarantine")
    )
    return rejected_df.select("file_id", REASON_COL, *RECORD_FIELDS)


def quarantine_lenient_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from the store's rejected records by allowing invalid numbers to become null."""
    output_path, quarantine_path = _make_output_and_quarantine_paths(spark)
    _quarantine_stored_rejects(spark, data_dir, quarantine_path)
    replay_quarantine(spark, quarantine_path, output_path)
    return _read_output(spark, output_path, schemas.PARSED_EVENT_SCHEMA, "dt")


def quarantine_salvage_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from the store's rejected records by repairing their malformed payloads."""
    output_path, quarantine_path = _make_output_and_quarantine_paths(spark)
    _quarantine_stored_rejects(spark, data_dir, quarantine_path)
    salvage_quarantine(spark, quarantine_path, output_path)
    return _read_output(spark, output_path, schemas.PARSED_EVENT_SCHEMA, "dt")


def backfill_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill parsed events for three past dates from the store."""
    output_path, quarantine_path = _make_output_and_quarantine_paths(spark)
    parse.backfill(
        read_stored_events(spark, data_dir),
        *BACKFILL_DATES,
        output_path,
        quarantine_path,
    )
    return _read_output(spark, output_path, schemas.PARSED_EVENT_SCHEMA, "dt")


def upsert_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event table from the store, upsert the staged week and return each event with its merge action."""
    event_table = store.EventTable(spark, new_scratch_path(spark, "events"))
    initial_version = event_table.merge(read_stored_events(spark, data_dir))
    event_table.merge(read_staged_events(spark, data_dir))
    return event_table.read(since_version=initial_version)


def refile_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition stored records by event date and count them per event date and original processing date."""
    root = new_scratch_path(spark, "by-event-date")
    store.repartition_by_event_date(read_stored_events(spark, data_dir), root)
    return (
        store.read_repartitioned(spark, root)
        .groupBy("event_date", "folder_date")
        .agg(F.count("*").alias("records"))
    )


def route_by_env_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the lobby feed to one deduplicated dataset per environment and game, and count input and output rows."""
    root = new_scratch_path(spark, "routed")
    feed = read_table(spark, data_dir, "lobby_events")
    route_cols = ("env", "game")
    store.route_by_columns(feed, route_cols, root, RUN_TIME)
    output_df = DatePartitionedDataset(spark, root).read_matching(
        f"*/*/{DATE_GLOB}", feed.schema
    )
    route = F.substring_index("folder", "/", len(route_cols)).alias("route")
    output_counts = output_df.groupBy(route).agg(F.count("*").alias("records_out"))
    input_counts = (
        feed.groupBy(*route_cols)
        .agg(F.count("*").alias("records_in"))
        .withColumn("route", store.route_path(route_cols))
    )
    return (
        input_counts.join(output_counts, "route", "left")
        .drop("route")
        .fillna({"records_out": 0})
    )

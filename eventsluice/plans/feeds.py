"""Feed health and player activity queries over the archived tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventsluice.operators.conform import union_by_name
from eventsluice.operators.sampling import sample_distinct
from eventsluice.reports import delivery, players, profiles
from eventsluice.schemas import COMMON_FIELDS
from eventsluice.sources.tables import (
    read_table,
    read_staged_events,
    read_stored_events,
)

STAGED_WEEK_START = datetime(2024, 3, 4)
SAMPLE_SIZE = 100


def common_fields_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged, stored and lobby feeds on their common fields, plus ``tsl`` and ``game`` where present."""
    feeds = {
        "staged": read_staged_events(spark, data_dir),
        "stored": read_stored_events(spark, data_dir),
        "lobby": read_table(spark, data_dir, "lobby_events"),
    }
    return union_by_name(feeds, [*COMMON_FIELDS, "tsl", "game"])


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's landed record count with its hidden, duplicate, rejected and parsed counts."""
    return delivery.reconcile_daily_counts(read_table(spark, data_dir, "staged_events"))


def staging_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staging files with record counts, flagging those that are hidden, empty, unfinished or in an old folder."""
    listing_df = read_table(spark, data_dir, "staging_files")
    return delivery.audit_files(
        listing_df, read_table(spark, data_dir, "staged_events")
    )


def stranded_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hidden or unfinished staging file, count the records missing from both regular files and the store."""
    return delivery.find_stranded_records(
        read_table(spark, data_dir, "staged_events"),
        read_stored_events(spark, data_dir),
    )


def reject_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the parser's reject reasons for staged records per day and client version, with an example payload."""
    return delivery.summarize_reject_reasons(read_staged_events(spark, data_dir))


def collector_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between a collector's deliveries."""
    return delivery.find_collector_gaps(read_table(spark, data_dir, "staging_files"))


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event type's hourly weekend volume with a forecast based on the preceding five days."""
    return delivery.hourly_forecast(
        read_staged_events(spark, data_dir), STAGED_WEEK_START
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null counts, distinct counts, lengths and ranges of every envelope field, per staging folder."""
    return profiles.profile_fields(read_staged_events(spark, data_dir))


def sample_per_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 100 distinct records per event type."""
    return sample_distinct(read_staged_events(spark, data_dir), "evtt", SAMPLE_SIZE)


def lobby_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lobby actions and players per event name and value, directly from the staged records."""
    return players.summarize_lobby_activity(read_staged_events(spark, data_dir))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each install's clock skew relative to the server."""
    return players.compute_clock_skew(read_staged_events(spark, data_dir))


def session_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each session to the root of its chain of resumed sessions."""
    return players.find_session_roots(read_staged_events(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster characters into players by shared installs and accounts, across the stored and staged weeks."""
    return players.cluster_identities(
        read_stored_events(spark, data_dir).unionByName(
            read_staged_events(spark, data_dir)
        )
    )

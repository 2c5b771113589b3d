"""Deduplication queries and duplicate reports over the archived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice.functions.clock import batch_time
from eventsluice.operators import dedup
from eventsluice.reports import duplicates
from eventsluice.sources.tables import read_table, read_staged_events


def dedup_any_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate device reports on all fields, including nested ones, treating ``settings`` as an unordered map."""
    return dedup.drop_duplicates(
        read_table(spark, data_dir, "device_reports"), unordered=["settings"]
    )


def dedup_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first delivery of each staged event, ignoring differences in collector metadata."""
    return dedup.get_first_deliveries(read_staged_events(spark, data_dir))


def dedup_client_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each burst of client retries into one row with its time span, attempt count and delivery count."""
    return dedup.deduplicate_retries(read_staged_events(spark, data_dir))


def dedup_equivalent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged events, ignoring formatting differences between equivalent JSON payloads."""
    return dedup.deduplicate_equivalent_payloads(read_staged_events(spark, data_dir))


def batch_first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one complete record per batch."""
    return dedup.deduplicate_by_key(
        read_staged_events(spark, data_dir),
        batch_time(F.col("landed_at")).alias("batch_time"),
    )


def dedup_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's file count and its record counts before and after deduplication."""
    return duplicates.audit_batches(read_staged_events(spark, data_dir))


def duplicate_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that reach the store each day because they arrive in a later batch."""
    return duplicates.count_cross_batch_duplicates(read_staged_events(spark, data_dir))


def copy_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate arrival delays and the share of duplicates that each deduplication window would catch."""
    return duplicates.summarize_duplicate_delays(read_staged_events(spark, data_dir))


def duplicate_rate_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate rate per platform and client version."""
    return duplicates.compute_duplicate_rate_by_client(
        read_staged_events(spark, data_dir)
    )


def batch_interval_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare duplicates removed and batch sizes for batch intervals of 30 seconds, 5 minutes, 1 hour and 1 day."""
    return duplicates.compare_batch_intervals(read_staged_events(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging files that duplicate the entire content of an earlier file."""
    return duplicates.find_redelivered_files(read_staged_events(spark, data_dir))


def top_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most duplicated records, including ties, for tracing retry storms."""
    return duplicates.find_most_duplicated_records(read_staged_events(spark, data_dir))


def near_copy_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields differ between near-duplicates of one client action, causing deduplication to miss them."""
    return duplicates.count_near_duplicate_differences(
        read_staged_events(spark, data_dir)
    )

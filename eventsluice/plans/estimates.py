"""Approximate queries for monitoring the archived tables without the cost of exact results."""

from pyspark.sql import DataFrame, SparkSession

from eventsluice.operators.seen_filter import SeenFilter
from eventsluice.reports import estimates
from eventsluice.session import new_scratch_path
from eventsluice.sources.tables import read_staged_events, read_stored_events


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate rate of staged records, per day and overall."""
    return estimates.estimate_duplicate_rate(read_staged_events(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active players across the stored and staged weeks."""
    return estimates.estimate_active_players(
        read_stored_events(spark, data_dir).unionByName(
            read_staged_events(spark, data_dir)
        )
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lag quantiles per pipeline hop and platform, to help size the deduplication window."""
    return estimates.estimate_lag_quantiles(read_staged_events(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find characters that account for more than 1% of a day's records, typically guests, bots and retry storms."""
    return estimates.find_heavy_senders(read_staged_events(spark, data_dir))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct strings per payload key, to distinguish categorical values from identifiers."""
    return estimates.estimate_key_cardinality(read_staged_events(spark, data_dir))


def approx_seen_before_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct staged records, using a saved membership filter to flag those that may already be stored."""
    seen_filter = SeenFilter.build(
        read_stored_events(spark, data_dir), new_scratch_path(spark, "seen-filter")
    )
    return seen_filter.screen(read_staged_events(spark, data_dir))

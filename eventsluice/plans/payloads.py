"""JSON parsing and profiling queries over the archived tables."""

from pyspark.sql import DataFrame, SparkSession

from eventsluice.operators import parse, promote, shapes
from eventsluice.operators.salvage import salvage_events
from eventsluice.reports import profiles
from eventsluice.schemas import COMMON_FIELDS
from eventsluice.session import new_scratch_path
from eventsluice.sources.tables import (
    read_table,
    read_staged_events,
    read_stored_events,
)

MESSAGE_ID_KEYS = ("character_ids", "session_id", "buy_in_id", "table_id")


def promote_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged record's collector headers into columns, using null for missing or malformed headers."""
    return parse.parse_headers(
        read_staged_events(spark, data_dir).select("file_id", "chid", "tsl", "headers")
    ).drop("headers")


def coerce_ids_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the IDs in card-table messages to 64-bit integers, reporting the reason for each rejected value."""
    return promote.coerce_to_long(
        read_table(spark, data_dir, "table_messages"), "body", MESSAGE_ID_KEYS
    ).drop("body")


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored payloads into one row per leaf value, with its path."""
    return promote.flatten(
        read_stored_events(spark, data_dir), "data", keep=["chid", "tss"]
    )


def salvage_broken_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored records whose payload is not a JSON object, with any recovered data and the recovery method."""
    records_df = read_stored_events(spark, data_dir).select(
        "file_id", *COMMON_FIELDS, "data"
    )
    malformed_df = (
        promote.with_members(records_df, "data")
        .filter(~promote.is_object())
        .select(*records_df.columns)
    )
    return salvage_events(malformed_df)


def default_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys filled by parser defaults, alongside explicit nulls and values that equal the default."""
    return profiles.count_default_usage(read_staged_events(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event type's payload keys: JSON types, frequency and whether a promotion rule covers them."""
    return profiles.profile_keys(
        read_staged_events(spark, data_dir),
        read_table(spark, data_dir, "promotion_rules"),
    )


def payload_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer an Avro type for each payload key, per event type."""
    return profiles.infer_types(read_staged_events(spark, data_dir))


def draft_promotion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft promotion rules for frequent payload keys that existing rules don't cover."""
    return profiles.draft_rules(
        read_staged_events(spark, data_dir),
        read_table(spark, data_dir, "promotion_rules"),
    )


def payload_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between stored and staged payloads: added keys, removed keys and type changes."""
    return profiles.detect_key_drift(
        read_stored_events(spark, data_dir), read_staged_events(spark, data_dir)
    )


def payload_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the key sets of staged payloads into groups that could each share a parser."""
    return shapes.cluster_shapes(read_staged_events(spark, data_dir))


def predict_missing_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on stored events, save it, and predict the event type of each distinct staged payload."""
    model = shapes.EventTypeModel.train(
        read_stored_events(spark, data_dir), new_scratch_path(spark, "event-type-model")
    )
    return model.predict(read_staged_events(spark, data_dir))

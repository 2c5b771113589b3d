"""Reports on players, their devices and their sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsluice.functions.clock import (
    MAX_VALID_EPOCH_SECONDS,
    event_date,
    is_valid_epoch_seconds,
)
from eventsluice.operators.graph import connected_components, find_roots
from eventsluice.operators.parse import parse_events
from eventsluice.operators.promote import get_valid_rows, extract_keys, with_members
from eventsluice.schemas import EVENT_FIELDS
from eventsluice.session import materialize

# Clock offsets lie within 2**33 seconds, so neither the bucket count nor the offsets per bucket can exceed 2**17.
_BUCKET_BITS = 16


def summarize_lobby_activity(records: DataFrame) -> DataFrame:
    """Count distinct lobby ``events`` and ``players`` per event date, event name and value."""
    lobby_events = (
        records.filter(
            (F.col("evtt") == "lobby") & is_valid_epoch_seconds(F.col("tss"))
        )
        .select(*EVENT_FIELDS)
        .distinct()
    )
    return (
        get_valid_rows(parse_events(lobby_events))
        .groupBy(event_date(F.col("tss")).alias("event_date"), "event_name", "value")
        .agg(F.count("*").alias("events"), F.count_distinct("chid").alias("players"))
    )


def compute_clock_skew(records: DataFrame) -> DataFrame:
    """Compute each install's minimum, exact median and maximum clock offset (device minus server time) in seconds.

    The median (the lower one for an even count) is found in two steps: locate the offset bucket that contains it, then
    select it by rank within that bucket. Both sorts are bounded in size, however many events an install has.
    """

    def is_valid_timestamp(seconds: Column) -> Column:
        return seconds.between(1, MAX_VALID_EPOCH_SECONDS)

    events = (
        records.filter((F.col("rid") != "") & is_valid_timestamp(F.col("tss")))
        .select(*EVENT_FIELDS)
        .distinct()
    )
    extracted_df, values_by_key = extract_keys(
        with_members(events, "data"), ["ts_client_device"]
    )
    device_time = F.col("device_time")
    offset_counts = materialize(
        extracted_df.withColumn(
            "device_time", values_by_key["ts_client_device"].long(None)
        )
        .groupBy(
            "rid",
            F.when(is_valid_timestamp(device_time), device_time - F.col("tss")).alias(
                "offset"
            ),
        )
        .count(),
        "offsets",
    )
    offset_counts = offset_counts.filter(F.col("offset").isNotNull()).withColumn(
        "band", F.shiftright("offset", _BUCKET_BITS)
    )

    install_window = Window.partitionBy("rid")
    running_count_by_bucket = F.sum("count").over(install_window.orderBy("band"))
    median_buckets = (
        offset_counts.groupBy("rid", "band")
        .agg(
            F.sum("count").alias("count"),
            F.min("offset").alias("least"),
            F.max("offset").alias("greatest"),
        )
        .withColumns(
            {
                "samples": F.sum("count").over(install_window),
                "min_offset": F.min("least").over(install_window),
                "max_offset": F.max("greatest").over(install_window),
                "earlier": running_count_by_bucket - F.col("count"),
            }
        )
        .withColumn("place", F.shiftright(F.col("samples") + 1, 1) - F.col("earlier"))
        .filter(F.col("place").between(1, F.col("count")))
        .select("rid", "band", "place", "samples", "min_offset", "max_offset")
    )
    running_count_by_offset = F.sum("count").over(
        Window.partitionBy("rid", "band").orderBy("offset")
    )
    return (
        offset_counts.join(median_buckets, ["rid", "band"])
        .withColumn("earlier", running_count_by_offset - F.col("count"))
        .filter((F.col("place") - F.col("earlier")).between(1, F.col("count")))
        .select(
            "rid",
            "samples",
            "min_offset",
            F.col("offset").alias("median_offset"),
            "max_offset",
        )
    )


def find_session_roots(records: DataFrame) -> DataFrame:
    """Find each session's root and ``depth`` in its chain of resumed sessions.

    A session's parent is its smallest ``psnid``, if that session exists. Root and depth are null for sessions that are
    in a cycle or descend from one.
    """
    sessions = materialize(
        records.filter(F.col("snid").isNotNull())
        .groupBy("snid")
        .agg(F.min("psnid").alias("psnid")),
        "sessions",
    )
    parents = sessions.select(F.col("snid").alias("parent"))
    edges = sessions.join(parents, F.col("psnid") == F.col("parent"), "left")
    return find_roots(edges.select(F.col("snid").alias("node"), "parent")).toDF(
        "snid", "root_snid", "depth"
    )


def cluster_identities(records: DataFrame) -> DataFrame:
    """Cluster characters transitively by shared installs or accounts, using the smallest ``chid`` as the cluster ID.

    Characters that share an install or account are linked to the smallest ID among them instead of pairwise, so the
    edge count is bounded by the number of distinct (character, identifier) pairs in the records.
    """
    identifiers = F.array(
        *(
            F.concat(F.lit(f"{field}:"), F.nullif(F.col(field), F.lit("")))
            for field in ("rid", "bfg")
        )
    )
    character_identifiers = materialize(
        records.filter(F.col("chid").isNotNull())
        .select("chid", F.explode(identifiers).alias("token"))
        .distinct(),
        "uses",
    )
    shared_identifiers = materialize(
        character_identifiers.filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.min("chid").alias("a"), F.count("*").alias("characters"))
        .filter("characters > 1"),
        "shared",
    )
    components = connected_components(
        character_identifiers.join(shared_identifiers, "token").select(
            "a", F.col("chid").alias("b")
        )
    )
    components = materialize(components.toDF("chid", "cluster_id"), "linked")
    cluster_sizes = materialize(
        components.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")),
        "sizes",
    )
    return (
        character_identifiers.select("chid")
        .distinct()
        .join(components.join(cluster_sizes, "cluster_id"), "chid", "left")
        .select(
            "chid",
            F.coalesce("cluster_id", "chid").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )

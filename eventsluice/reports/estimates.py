"""Estimates based on mergeable sketches, using a single scan, fixed memory per group and minimal shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.functions import json_text
from eventsluice.functions.clock import (
    epoch_seconds,
    event_date,
    is_valid_epoch_seconds,
)
from eventsluice.functions.identity import record_hash
from eventsluice.operators.promote import (
    explode_members,
    with_column_evaluated_once,
    with_members,
)
from eventsluice.schemas import RECORD_FIELDS
from eventsluice.session import materialize

# HyperLogLog with 2**15 registers has a relative standard error of about 0.6% and uses 16 to 32 KiB.
_HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a count error below 0.05% of its input size.
_MAX_TRACKED_SENDERS = 8_192


def _build_hll_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias("sketch")


def _estimate_hll_union(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))


def estimate_duplicate_rate(landed_df: DataFrame) -> DataFrame:
    """Count ``records`` and estimate the distinct count and duplicate rate, per landing date and overall (null date)."""
    by_day = landed_df.groupBy(F.col("landed_at").cast("date").alias("day"))
    daily_sketches = materialize(
        by_day.agg(
            F.count("*").alias("records"), _build_hll_sketch(record_hash(RECORD_FIELDS))
        ),
        "days",
    )
    record_count = F.coalesce(F.sum("records"), F.lit(0))
    agg_exprs = record_count.alias("records"), F.least(
        _estimate_hll_union(F.col("sketch")), record_count
    ).alias("distinct_estimate")
    # Unlike a rollup, a global aggregate returns a row even if the input is empty.
    total_df = daily_sketches.agg(*agg_exprs).select(
        F.lit(None).cast("date").alias("dt"), "*"
    )
    counts = (
        daily_sketches.groupBy(F.col("day").alias("dt")).agg(*agg_exprs).union(total_df)
    )
    return counts.withColumn(
        "duplicate_share", 1 - F.try_divide("distinct_estimate", "records")
    )


def estimate_active_players(records: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct characters per event date and over the trailing ``window_days`` ending on that date."""
    daily_sketches = (
        records.filter(F.col("chid").isNotNull() & is_valid_epoch_seconds(F.col("tss")))
        .groupBy(event_date(F.col("tss")).alias("day"))
        .agg(_build_hll_sketch(F.col("chid")))
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", F.col("days_later")).alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "daily_players"
            ),
            _estimate_hll_union(F.col("sketch")).alias("weekly_players"),
        )
        .filter(F.col("daily_players").isNotNull())
    )


def estimate_lag_quantiles(landed_df: DataFrame) -> DataFrame:
    """Estimate lag quantiles in seconds per platform for two hops: ``client`` to server, and server to ``landing``."""
    server_time, client_time = (
        F.when(is_valid_epoch_seconds(F.col(field)), F.col(field))
        for field in ("tss", "tsc")
    )
    lags = {
        "client": server_time - client_time,
        "landing": epoch_seconds(F.col("landed_at")) - server_time,
    }
    hop_stats = [
        F.struct(
            F.lit(hop).alias("hop"),
            F.count(lag).alias("samples"),
            F.percentile_approx(lag, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for hop, lag in lags.items()
    ]
    quantiles = (
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    )
    return (
        landed_df.groupBy("plt")
        .agg(F.array(*hop_stats).alias("hops"))
        .select("plt", F.inline("hops"))
        .filter("samples > 0")
        .select("plt", "hop", "samples", *quantiles)
    )


def find_heavy_senders(landed_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: characters that send more than ``min_share`` of a landing date's records.

    The threshold is 75% of ``min_share`` to allow for sketch error in both directions: no sender above ``min_share`` is
    missed, and none below half of it is returned.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    top_senders = F.call_function(
        "approx_top_k",
        F.col("chid"),
        F.lit(k),
        F.lit(max(_MAX_TRACKED_SENDERS, 50 * k)),
    )
    return (
        landed_df.filter(F.col("chid").isNotNull())
        .groupBy(F.col("landed_at").cast("date").alias("dt"))
        .agg(F.count("*").alias("day_records"), top_senders.alias("top"))
        .select("dt", "day_records", F.inline("top"))
        .filter(F.col("count") > threshold * F.col("day_records"))
        .select(
            "dt",
            F.col("item").alias("chid"),
            "day_records",
            F.col("count").alias("records_estimate"),
        )
    )


def estimate_key_cardinality(records: DataFrame) -> DataFrame:
    """Count string values and estimate their cardinality per event type and payload key."""
    raw_value = F.col("raw")
    value_count = F.count("*")
    # Hash the values first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.xxhash64(json_text.string_value(raw_value)), _HLL_LG_CONFIG_K
    )
    return (
        with_column_evaluated_once(
            explode_members(with_members(records, "data")), "raw", raw_value
        )
        .filter(json_text.is_string(raw_value))
        .groupBy("evtt", "json_key")
        .agg(
            value_count.alias("string_values"),
            F.least(F.hll_sketch_estimate(sketch), value_count).alias(
                "distinct_estimate"
            ),
        )
    )

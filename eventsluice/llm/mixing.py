"""Mix sources to target weights by entropy balancing. Everything runs as Spark SQL expressions.

Among all document sampling rates that meet each source's target word count, entropy balancing picks those closest to 1
in relative entropy. They have the form ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source, so
the rates of long documents deviate further from 1 than those of short ones. The tilts minimise the convex dual, whose
gradient is each source's word count minus its target and whose Hessian is diagonal. Each Newton iteration is one
aggregation over the document counts by source and size. The rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.llm.columns import (
    WORD_PATTERN,
    let,
    join_lookup,
    save_with_metrics,
    with_shuffle_hint,
    text_key,
    text_or_empty,
    unique_column_name,
    with_exclusive_cumsum,
    deduplicate_docs,
)
from eventsluice.session import CheckpointFunction, materialize, workspace

WeightFn = Callable[[Column, Column], Column]
"""Maps a source's name and index to its weight. Sources are indexed in code point order, nulls last."""

_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100
_ROUNDED_TOGETHER = 256


def cyclic_weights(*weights: float) -> WeightFn:
    """Return a weight function that assigns ``weights`` to sources in round-robin order."""
    weight_cycle = [float(weight) for weight in weights]
    return lambda _, position: F.get(
        F.lit(weight_cycle), (position % len(weight_cycle)).cast("int")
    )


def weights_by_name(weights: Mapping[str, float], default: float = 0) -> WeightFn:
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda source, _: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(float(default))
    )


def plan_mix(
    docs: DataFrame, weight_fn: WeightFn, budget: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    The output columns are ``doc_id``, ``source``, ``text_key``, ``size`` (word count), ``source_size``, ``target``,
    ``rate``, ``copies`` and ``taken`` (``size * copies``). ``budget`` times the total word count is allocated to the
    sources by weight. Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed
    to the other sources. Rates are rounded deterministically to copy counts that preserve the targets.

    Rows are deduplicated on ``doc_id``, ``source`` and ``text``. Null is treated as a regular source. A document with
    no words has rate 1, and all documents in a source whose target is 0 have rate 0. Empty input yields an empty plan.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", text_key().alias("text_key"), word_count.alias("size")
    ).distinct()
    with workspace(docs.sparkSession, "mixing") as checkpoint:
        doc_sizes = checkpoint(doc_sizes, "sizes")
        histogram = checkpoint(
            doc_sizes.groupBy("source", "size").agg(F.count("*").alias("count")),
            "cells",
        )
        sources = _solve_tilts(
            histogram,
            _allocate_targets(histogram, weight_fn, budget, max_copies, checkpoint),
            max_copies,
            checkpoint,
        )
        doc_rates = _join_sources(doc_sizes, sources).withColumn(
            "rate", _sampling_rate(max_copies)
        )
        return materialize(_round_rates_to_copies(doc_rates, max_copies), "mix")


def mix(
    docs: DataFrame, weight_fn: WeightFn, budget: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Resample documents according to ``plan_mix``, preserving all columns. Copies keep their ``doc_id``."""
    plan = plan_mix(docs, weight_fn, budget, max_copies).filter("copies > 0")
    plan = plan.select("doc_id", "source", "text_key", "copies")
    join_keys = {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "text_key": text_key(),
    }
    joined, plan_col = join_lookup(
        deduplicate_docs(docs, "source", "text"),
        with_shuffle_hint(plan),
        join_keys,
        "inner",
    )
    copy_col = unique_column_name(joined, "copy")
    return joined.withColumn(
        copy_col, F.explode(F.sequence(F.lit(1), F.col(plan_col)["copies"]))
    ).drop(plan_col, copy_col)


def _allocate_targets(
    histogram: DataFrame,
    weight_fn: WeightFn,
    budget: float,
    max_copies: int,
    checkpoint: CheckpointFunction,
) -> DataFrame:
    """Allocate target word counts to sources by water-filling.

    The level (words per unit of weight) is raised until uncapped sources absorb the excess from capped ones.
    """
    sources = histogram.groupBy("source").agg(
        F.sum("count").alias("n_docs"),
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
    )
    sources = with_exclusive_cumsum(
        sources, [F.asc_nulls_last("source")], F.lit(1), "position", checkpoint
    )
    weight = F.greatest(
        weight_fn(F.col("source"), F.col("position")).cast("double"), F.lit(0.0)
    )
    weighted_sources = sources.withColumn("weight", weight)
    sources, metrics = save_with_metrics(
        weighted_sources, checkpoint, "sources", words=F.sum("source_size")
    )
    cap = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_uncapped = level * F.col("weight") < cap
        agg_exprs = _exact_sum(F.when(is_uncapped, F.col("weight"))), F.sum(
            F.when(~is_uncapped, cap)
        )
        uncapped_weight, capped_words = sources.agg(*agg_exprs).first()
        next_level = (
            (budget * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(level * F.col("weight"), cap.cast("double"))
            )
        level = next_level


def _solve_tilts(
    histogram: DataFrame,
    sources: DataFrame,
    max_copies: int,
    checkpoint: CheckpointFunction,
) -> DataFrame:
    """Solve for each source's tilt using Newton's method on its log word count.

    Falls back to bisection when a step would leave the interval that brackets the root.
    """
    size, target, tilt, low, high = map(
        F.col, ("size", "target", "tilt", "low", "high")
    )
    ratio = F.try_divide(target, F.col("source_size"))
    state = sources.select("source", "n_docs", "source_size", "target").withColumns(
        {
            "tilt": F.lit(0.0),
            "low": F.least(F.log(ratio), F.lit(0.0)),
            "high": F.lit(math.log(max_copies)),
        }
    )
    rate = _sampling_rate(max_copies)
    words = F.col("count") * size * rate
    agg_exprs = _exact_sum(words).alias("words"), _exact_sum(
        F.when(rate < max_copies, words * size)
    ).alias("slope")
    total_words = F.col("words")
    converged = F.abs(total_words - target) <= F.greatest(
        _TOLERANCE * target, F.lit(0.5)
    )
    new_low = F.when(total_words < target, tilt).otherwise(low)
    new_high = F.when(total_words > target, tilt).otherwise(high)
    newton_tilt = tilt + F.try_divide(
        F.log(F.try_divide(target, total_words)) * total_words, F.col("slope")
    )
    new_tilt = (
        F.when(converged, tilt)
        .when(newton_tilt.between(new_low, new_high), newton_tilt)
        .otherwise((new_low + new_high) / 2)
    )
    state_columns = state.columns
    for _ in range(_MAX_ITERATIONS):
        new_state = (
            _join_sources(histogram, state).groupBy(*state_columns).agg(*agg_exprs)
        )
        new_state = new_state.withColumns(
            {"tilt": new_tilt, "low": new_low, "high": new_high, "solved": converged}
        )
        state, metrics = save_with_metrics(
            new_state, checkpoint, "tilts", open=F.count_if(~F.col("solved"))
        )
        state = state.select(*state_columns)
        if not metrics["open"]:
            return state
    raise ArithmeticError(
        f"{metrics['open']} sources miss their target after {_MAX_ITERATIONS} iterations"
    )


def _sampling_rate(max_copies: int) -> Column:
    size, target = F.col("size"), F.col("target")
    return (
        F.when(target <= 0, 0.0)
        .when(size == 0, 1.0)
        .when(target >= max_copies * F.col("source_size"), float(max_copies))
        .otherwise(F.least(F.exp(F.col("tilt") * size), F.lit(float(max_copies))))
    )


def _round_rates_to_copies(doc_rates: DataFrame, max_copies: int) -> DataFrame:
    """Round rates to copy counts, longest document first, carrying the rounding error (in words) forward.

    Each source is hashed into small strata that are rounded independently, so a dominant source doesn't cause skew.
    """
    stratum = F.pmod(
        F.xxhash64("doc_id", "text_key"), F.ceil(F.col("n_docs") / _ROUNDED_TOGETHER)
    )
    members = F.sort_array(
        F.collect_list(F.struct("size", "doc_id", "text_key", "rate")), asc=False
    )
    strata = doc_rates.groupBy(
        "source", "source_size", "target", stratum.alias("stratum")
    ).agg(members.alias("members"))

    def round_with_carry(acc: Column, doc: Column) -> Column:
        size, rate = doc["size"], doc["rate"]
        rounded_rate = F.floor(
            rate + F.coalesce(F.try_divide(acc["owed"], size), F.lit(0.0)) + 0.5
        )
        return let(
            F.greatest(F.lit(0), F.least(F.lit(max_copies), rounded_rate)),
            lambda copies: F.struct(
                (acc["owed"] + (rate - copies) * size).alias("owed"),
                F.array_append(acc["copies"], copies).alias("copies"),
            ),
        )

    initial_acc = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<long>").alias("copies")
    )
    strata = strata.withColumn(
        "copies", F.aggregate("members", initial_acc, round_with_carry)["copies"]
    )
    plan = strata.select(
        "source", "source_size", "target", F.inline(F.arrays_zip("members", "copies"))
    )
    plan = plan.select("*", "members.*").withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return plan.select(
        "doc_id",
        "source",
        "text_key",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        "taken",
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    joined, lookup_col = join_lookup(df, sources, {"source": F.col("source")}, "inner")
    return joined.select(
        *df.columns,
        *(f"{lookup_col}.{name}" for name in sources.columns if name != "source"),
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is independent of row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")

"""Event type prediction and clustering based on a payload's *shape*, i.e. its set of keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice.functions import json_text
from eventsluice.operators.graph import find_roots
from eventsluice.operators.promote import MEMBERS_COL, is_object, with_members
from eventsluice.session import materialize

_PRIOR_FEATURE = "none"
_MODEL_SCHEMA = "clue string, evtt string, confidence double"

# Two shapes with a Jaccard similarity of 0.5 collide in at least one LSH band with 99.9% probability.
_LSH_BANDS = 24
_HASHES_PER_BAND = 2
# Minimum parent-to-child frequency ratio for a shape to count as a variant of its parent.
_SINGLE_KEY_FREQUENCY_RATIO = 3
_MULTI_KEY_FREQUENCY_RATIO = 30


def _get_sorted_keys(members: Column) -> Column:
    return F.sort_array(json_text.raw_keys(members))


@dataclass(frozen=True)
class EventTypeModel:
    """Predicts an event's type from its payload alone.

    The model is a lookup table (``clues``) that maps each feature to its most frequent event type in the training data.
    A payload's features are its full shape, each of its keys, and a prior shared by all payloads. An exact shape match
    takes precedence. Otherwise the highest-confidence key is used, which also works on the readable part of a malformed
    payload.
    """

    clues: DataFrame

    @classmethod
    def train(cls, records_df: DataFrame, path: str) -> "EventTypeModel":
        """Train on the records that have an event type and save the model to a new directory."""
        labelled_df = _with_features(
            records_df.filter(F.col("evtt") != "").select("evtt", "data")
        )
        votes_df = (
            labelled_df.groupBy("features", "evtt")
            .count()
            .withColumn("clue", F.explode(_expand_features(F.col("features"))))
            .groupBy("clue", "evtt")
            .agg(F.sum("count").alias("votes"))
        )
        most_frequent = F.min(F.struct((-F.col("votes")).alias("against"), "evtt"))
        votes_df.groupBy("clue").agg(
            most_frequent.evtt.alias("evtt"),
            # Smooth the denominator by one so that a key seen only once can't outrank a well-supported one.
            (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
        ).write.parquet(path)
        return cls.load(records_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EventTypeModel":
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(path))

    def predict(self, records_df: DataFrame) -> DataFrame:
        """Return each distinct ``data`` value with its ``predicted_evtt``, which is null only if the model is empty."""
        payloads_df = materialize(
            _with_features(records_df.select("data").distinct()), "payloads"
        )
        feature_type = F.substring_index("clue", ":", 1)
        score = (
            F.when(feature_type == "shape", 2.0)
            .when(feature_type == "key", F.col("confidence"))
            .otherwise(0.0)
        )
        best_match = F.min(
            F.when(
                F.col("evtt").isNotNull(), F.struct((-score).alias("weakness"), "evtt")
            )
        )
        # Predict once per distinct shape. Materialize so the join can broadcast the result or split a skewed partition.
        predictions_df = materialize(
            payloads_df.select("features")
            .distinct()
            .withColumn("clue", F.explode(_expand_features(F.col("features"))))
            .join(self.clues, "clue", "left")
            .groupBy("features")
            .agg(best_match.evtt.alias("predicted_evtt")),
            "verdicts",
        )
        return payloads_df.join(predictions_df, "features").select(
            "data", "predicted_evtt"
        )


def _with_features(df: DataFrame) -> DataFrame:
    regex_keys = F.regexp_extract_all(
        "data", F.lit(r"""(?:\A|[{,&])\s*+["']?+(\w++)["']?+\s*+[:=]"""), 1
    )
    fallback_keys = F.transform(
        F.sort_array(F.array_distinct(regex_keys)),
        lambda key: json_text.quote_string(key),
    )
    keys = F.when(is_object(), _get_sorted_keys(F.col(MEMBERS_COL))).otherwise(
        F.coalesce(fallback_keys, F.array())
    )
    features = F.struct(is_object().alias("is_object"), keys.alias("keys"))
    return with_members(df, "data").select(*df.columns, features.alias("features"))


def _expand_features(features: Column) -> Column:
    keys = features["keys"]
    shape_feature = F.when(
        features.is_object, F.concat(F.lit("shape:"), F.array_join(keys, ","))
    )
    key_features = F.transform(keys, lambda key: F.concat(F.lit("key:"), key))
    return F.array_compact(
        F.concat(F.array(F.lit(_PRIOR_FEATURE), shape_feature), key_features)
    )


def cluster_shapes(records_df: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Cluster JSON object payloads by shape similarity, regardless of event type.

    Each shape's parent is the most similar shape that it is a *variant* of, and a cluster consists of all shapes with
    the same root. A variant differs by one key from a shape at least 3 times as frequent, or by several keys from one
    at least 30 times as frequent. Keys are compared case-insensitively. A shape with a missing key or an experiment's
    extra key therefore stays in its parent's cluster, while one with different keys and significant traffic starts a
    new cluster, since it needs its own schema.

    Returns one row per shape: the cluster's ``family_id`` and its root's ``core_keys``; the shape's ``keys``, Jaccard
    ``similarity`` to the root and ``records`` count; its most frequent event type (``usual_evtt``) and one ``example``.
    Candidate parents come from MinHash LSH: a shape is compared only with the most frequent shape in each of its buckets.
    """
    shapes_df = materialize(_count_shapes(records_df), "shapes")
    clusters_df = find_roots(_find_parent_shapes(shapes_df, min_similarity)).select(
        F.col("node").alias("id"), "root"
    )
    roots_df = shapes_df.select("id", "keys", "folded").toDF(
        "root", "core_keys", "core_folded"
    )
    return (
        shapes_df.join(clusters_df, "id")
        .join(roots_df, "root")
        .select(
            F.col("root").alias("family_id"),
            _format_json_array("core_keys"),
            _format_json_array("keys"),
            _jaccard_similarity(F.col("folded"), F.col("core_folded")).alias(
                "similarity"
            ),
            "records",
            "usual_evtt",
            "example",
        )
    )


def _count_shapes(records_df: DataFrame) -> DataFrame:
    length_and_data = F.struct(F.length("data").alias("length"), "data")
    counts_by_type_df = (
        with_members(records_df.select("evtt", "data"), "data")
        .filter(is_object())
        .groupBy(_get_sorted_keys(F.col(MEMBERS_COL)).alias("keys"), "evtt")
        .agg(F.count("*").alias("records"), F.min(length_and_data).alias("shortest"))
    )
    return counts_by_type_df.groupBy("keys").agg(
        F.left(F.sha2(F.array_join("keys", ","), 256), F.lit(32)).alias("id"),
        F.array_distinct(F.transform("keys", lambda key: F.lower(key))).alias("folded"),
        F.sum("records").alias("records"),
        F.min(F.struct((-F.col("records")).alias("against"), "evtt")).evtt.alias(
            "usual_evtt"
        ),
        F.min("shortest").data.alias("example"),
    )


def _find_parent_shapes(shapes_df: DataFrame, min_similarity: float) -> DataFrame:
    """Map each shape (``node``) to the more frequent shape it is a variant of (``parent``), or null if there is none."""

    def min_hash(band_index: Column, hash_index: int) -> Column:
        return F.array_min(
            F.transform(
                "folded", lambda key: F.xxhash64(key, band_index, F.lit(hash_index))
            )
        )

    def hash_band(band_index: Column) -> Column:
        return F.xxhash64(
            band_index,
            *(
                min_hash(band_index, hash_index)
                for hash_index in range(_HASHES_PER_BAND)
            )
        )

    band_hashes = F.transform(F.sequence(F.lit(1), F.lit(_LSH_BANDS)), hash_band)
    banded_df = shapes_df.select(
        "id", "folded", "records", F.explode(band_hashes).alias("band")
    )
    candidates_df = banded_df.groupBy("band").agg(
        F.max(F.struct("records", "id", "folded")).alias("leader")
    )
    keys = F.col("folded")
    candidate_keys = F.col("leader.folded")
    key_diff_count = F.size(F.array_union(keys, candidate_keys)) - F.size(
        F.array_intersect(keys, candidate_keys)
    )
    min_ratio = F.when(key_diff_count <= 1, _SINGLE_KEY_FREQUENCY_RATIO).otherwise(
        _MULTI_KEY_FREQUENCY_RATIO
    )
    similarity = _jaccard_similarity(keys, candidate_keys)
    is_variant = (similarity >= min_similarity) & (
        F.col("leader.records") >= min_ratio * F.col("records")
    )
    eligible_parent = F.when(
        is_variant,
        F.struct(similarity.alias("similarity"), "leader.records", "leader.id"),
    )
    return (
        banded_df.join(materialize(candidates_df, "leaders"), "band")
        .groupBy(F.col("id").alias("node"))
        .agg(F.max(eligible_parent).id.alias("parent"))
    )


def _jaccard_similarity(left: Column, right: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def _format_json_array(column_name: str) -> Column:
    return F.concat(F.lit("["), F.array_join(column_name, ","), F.lit("]")).alias(
        column_name
    )

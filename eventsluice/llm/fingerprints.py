"""Bottom-k fingerprints: the ``k`` smallest hashes of a text's word shingles. Everything runs as Spark SQL expressions.

A sketch is an ascending array of distinct 64-bit hashes. Merging sketches gives the sketch of the union of their sets,
and a full sketch contains every hash of its set up to its largest one. Sketches therefore estimate Jaccard similarity,
containment and the number of distinct shingles with an error of about ``1 / sqrt(k)``, and are exact for smaller sets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsluice.llm.columns import let, text_or_empty, deduplicate_docs, words

DEFAULT_SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_SHINGLES_PER_CHUNK = 4096
_MAX_LONG = 2**63 - 1
_RANGES_PER_PARTITION = 4


def sketch(text: Column, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Compute the sketch of the lowercased text in chunks, so only one chunk's hashes are in memory at a time.

    A text with fewer than five words is a single shingle. Null text or text with no words produces an empty sketch.
    """

    def sketch_words(all_words: Column) -> Column:
        n_shingles = F.greatest(F.size(all_words) - (SHINGLE_WORDS - 1), F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start,
                F.least(chunk_start + (_SHINGLES_PER_CHUNK - 1), n_shingles),
            )
            hashes = F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(all_words, start, SHINGLE_WORDS)),
            )
            return merge(acc, hashes, k)

        chunk_starts = F.sequence(F.lit(1), n_shingles, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(all_words) > 0,
            F.aggregate(chunk_starts, _empty_sketch(), merge_chunk),
        ).otherwise(_empty_sketch())

    return let(words(F.lower(text)), sketch_words)


def merge(left: Column, right: Column, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets. A null sketch is treated as empty."""
    hashes = F.concat(
        F.coalesce(left, _empty_sketch()), F.coalesce(right, _empty_sketch())
    )
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def fingerprint_documents(docs: DataFrame, k: int = DEFAULT_SKETCH_SIZE) -> DataFrame:
    """Return ``doc_id``, ``sketch``, ``fingerprint`` and the estimated ``n_shingles`` for each row.

    Duplicate rows and null ids are preserved, and empty input produces an empty result.
    """
    sketches = docs.select("doc_id", sketch(F.col("text"), k).alias("sketch"))
    hashes = F.col("sketch")
    return sketches.withColumns(
        {
            "fingerprint": to_hex(hashes),
            "n_shingles": estimate_distinct_shingles(hashes, k),
        }
    )


def sketch_with_next(docs: DataFrame, k: int = DEFAULT_SKETCH_SIZE) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and ``sketch``, plus ``next_text`` and ``next_sketch`` in id order.

    This helps find adjacent versions or fragments of a text. The last document wraps around to the first, so a single
    document is paired with itself. Null text is treated as empty, null ids sort last, and ties on id are broken by
    text. Rows are deduplicated, and empty input produces an empty result.

    Texts are shuffled once, partitioned by id range. Rows with a range's first id are also replicated to the previous
    range (flagged ``is_guest``) so that ``lead`` works across range boundaries.
    """
    unique_docs = deduplicate_docs(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), "text"
    )
    sort_key = F.coalesce("doc_id", F.lit(_MAX_LONG))
    n_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = _array_literal(
        [index / n_ranges for index in range(1, n_ranges)], "double"
    )
    min_id, split_points = unique_docs.agg(
        F.min(sort_key), F.percentile_approx(sort_key, quantiles, 10 * n_ranges)
    ).first()
    starts = sorted({min_id or 0, *(split_points or [])})
    lower_bounds = _array_literal(starts, "long")
    range_id = F.col("own")

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step) <= sort_key, index + step
        ).otherwise(index)

    steps = F.lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])
    target_ranges = F.when(
        F.get(lower_bounds, range_id) == sort_key,
        F.array(range_id, F.pmod(range_id - 1, len(starts))),
    ).otherwise(F.array(range_id))
    bucketed = unique_docs.withColumn(
        "own", F.aggregate(steps, F.lit(0), binary_search_step)
    )
    bucketed = bucketed.select(
        "doc_id", "text", F.posexplode(target_ranges).alias("is_guest", "range")
    )
    sketched = bucketed.repartition("range").withColumn(
        "sketch", sketch(F.col("text"), k)
    )
    window = Window.partitionBy("range").orderBy(
        "is_guest", F.asc_nulls_last("doc_id"), "text"
    )
    pairs = sketched.withColumns(
        {f"next_{name}": F.lead(name).over(window) for name in ("text", "sketch")}
    )
    return pairs.filter("is_guest = 0").drop("is_guest", "range")


def compare_with_edited(pairs: DataFrame, k: int = DEFAULT_SKETCH_SIZE) -> DataFrame:
    """Compare each row of ``sketch_with_next`` with its ``edited`` text and with the next document.

    The output columns are ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, the
    Jaccard similarities ``near_edited`` and ``near_next``, ``contained_in_edited`` and the estimated ``n_shingles``.
    """
    original = F.col("sketch")
    edited = F.col("edited_sketch")
    return pairs.withColumn("edited_sketch", sketch(F.col("edited"), k)).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(text_or_empty("edited"), 256).alias("edited_sha256"),
        to_hex(original).alias("fingerprint"),
        to_hex(edited).alias("edited_fingerprint"),
        estimate_jaccard(original, edited, k).alias("near_edited"),
        estimate_jaccard(original, F.col("next_sketch"), k).alias("near_next"),
        estimate_containment(original, edited, k).alias("contained_in_edited"),
        estimate_distinct_shingles(original, k).alias("n_shingles"),
    )


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = DEFAULT_SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per ``keys`` group, such as the parts of a book or the documents of a source.

    For ``k`` up to 1000, Spark limits each task to its ``k`` smallest hashes per group before the window shuffle, so no
    task receives an entire group. Null keys form their own group.
    """
    key_cols = [f"key_{index}" for index in range(len(keys))]
    hashes = (
        sketches.select(*keys, F.explode_outer("sketch"))
        .toDF(*key_cols, "hash")
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("rank", rank).filter(F.col("rank") <= k)
    return (
        bottom_k.groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(*keys, "sketch")
    )


def estimate_jaccard(
    left: Column, right: Column, k: int = DEFAULT_SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1. Two empty sketches have similarity 1."""
    return _compare_sketches(
        left,
        right,
        k,
        lambda n_shared, n_left, n_right: F.try_divide(
            n_shared, n_left + n_right - n_shared
        ),
    )


def estimate_containment(
    left: Column, right: Column, k: int = DEFAULT_SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``left`` that are also in ``right``; 1 if no sampled shingle is missing."""
    return _compare_sketches(
        left, right, k, lambda n_shared, n_left, _: F.try_divide(n_shared, n_left)
    )


def estimate_distinct_shingles(hashes: Column, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the position of the ``k``-th smallest hash in the hash range."""
    normalized_kth_hash = F.get(hashes, k - 1).cast("double") / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), normalized_kth_hash), F.size(hashes).cast("double")
    )


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def from_hex(fingerprint: Column) -> Column:
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))


def _compare_sketches(
    left: Column,
    right: Column,
    k: int,
    metric: Callable[[Column, Column, Column], Column],
) -> Column:
    """Apply ``metric`` to the shared, left and right hash counts, within the range where both sketches are complete."""

    def compare_pair(pair: Column) -> Column:
        left_hashes, right_hashes = pair[0], pair[1]

        def compare_up_to(threshold: Column) -> Column:
            sizes = [
                F.size(F.filter(hashes, lambda value: value <= threshold))
                for hashes in (left_hashes, right_hashes)
            ]
            return F.coalesce(
                metric(F.size(F.array_intersect(left_hashes, right_hashes)), *sizes),
                F.lit(1.0),
            )

        return let(
            F.least(
                F.get(left_hashes, k - 1), F.get(right_hashes, k - 1), F.lit(_MAX_LONG)
            ),
            compare_up_to,
        )

    return let(
        F.array(F.coalesce(left, _empty_sketch()), F.coalesce(right, _empty_sketch())),
        compare_pair,
    )


def _empty_sketch() -> Column:
    return F.array().cast("array<long>")


def _array_literal(numbers: list, element_type: str) -> Column:
    """Build an array column from a single string literal to avoid one JVM call per element."""
    return F.split(F.lit(" ".join(map(str, numbers))), " ").cast(
        f"array<{element_type}>"
    )

"""Sample the documents most similar to a target corpus, using importance resampling on hashed n-grams.

The n-grams of both corpora are counted in a fixed number of hash buckets. A bucket's *log ratio* is the log of how much
more likely it is in the target, and a document's *weight* is the mean log ratio of its features, looked up in that one
array. Adding Gumbel noise and taking the top scores (Gumbel-top-k) samples without replacement in proportion to the
exponentiated weights. A selection algorithm finds the cutoff, so only sampled rows are sorted and no text is shuffled.
Logarithms are stored as fixed-point integers (thousandths), so every sum is exact and independent of partitioning.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_terms,
    split_text_batches,
)
from eventsluice.llm.columns import (
    join_lookup,
    save_with_metrics,
    with_shuffle_hint,
    text_key,
    unique_column_name,
    with_exclusive_cumsum,
)
from eventsluice.llm.selection import compare_to_key, select_key_by_rank
from eventsluice.session import materialize, workspace

_ALPHABET = string.ascii_lowercase + string.digits
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class HashedNgramFeatures:
    """All n-grams of 1 to ``max_words`` words, space-joined and hashed into ``n_buckets`` buckets with CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    max_words: int = 1
    n_buckets: int = 10_000

    def histogram(self, texts: DataFrame) -> np.ndarray:
        """Count the features of the ``text`` column per bucket. Each task emits at most one row per bucket."""
        bucket_counts = (
            texts.select("text")
            .mapInArrow(self._count, "bucket long, n long")
            .groupBy("bucket")
            .sum("n")
        )
        buckets, sums = (
            column.to_numpy() for column in bucket_counts.toArrow().columns
        )
        counts = np.zeros(self.n_buckets, np.int64)
        counts[buckets] = sums
        return counts

    def weigh(
        self, log_ratios: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            counts, sums = [], []
            for buckets, bounds in self._buckets(batch["text"]):
                counts.append(np.diff(bounds))
                sums.append(np.diff(lengths_to_offsets(log_ratios[buckets])[bounds]))
            stats = {
                "n_words": counts[0],
                "n_features": sum(counts),
                "weight": sum(sums) // np.maximum(sum(counts), 1),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_key": batch["text_key"]} | stats
            )

    def _count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(self.n_buckets, np.int64)
        for batch in split_text_batches(batches):
            for buckets, _ in self._buckets(batch["text"]):
                counts += np.bincount(buckets, minlength=self.n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    def _buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the bucket ids of all n-grams and each text's offset into them."""
        words, bounds = split_terms(texts, _ALPHABET)
        yield self._hash(words), bounds
        for ngram_size in range(2, self.max_words + 1):
            counts = np.maximum(np.diff(bounds) - ngram_size + 1, 0)
            starts = concat_ranges(bounds[:-1], counts)
            ngrams = pc.binary_join_element_wise(
                *(words.take(starts + offset) for offset in range(ngram_size)), b" "
            )
            yield self._hash(ngrams), lengths_to_offsets(counts)

    def _hash(self, ngrams: pa.Array) -> np.ndarray:
        encoded = ngrams.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return (
            np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % self.n_buckets
        )[encoded.indices.to_numpy()]


def bucket_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> np.ndarray:
    """Return each bucket's log ratio of target to source probability, with add-one smoothing."""
    source_counts, target_counts = (
        features.histogram(texts) + 1 for texts in (docs, target)
    )
    return np.floor(
        _FIXED_POINT_SCALE
        * np.log(
            target_counts
            * float(source_counts.sum())
            / (source_counts * float(target_counts.sum()))
        )
    ).astype(np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    word_budget: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row.

    Sample ``percent`` percent of the documents with at least ``min_words`` words, rounded down. Sampled rows are ranked
    from 1 by descending score, with ties broken by ascending id; all other rows have a null rank. A null or empty text
    has no features and a weight of 0. A null id gets its noise from the seed alone and sorts last in ties. Duplicate
    rows are counted separately and get the same score; if they straddle the cutoff, only as many as fit are sampled.
    An empty target is treated as a uniform distribution, and empty input gives an empty result.

    If set, ``word_budget`` overrides ``percent``: documents are sampled in the same order, stopping before the first
    one that would exceed the budget.
    """
    compute_weights = partial(features.weigh, bucket_log_ratios(docs, target, features))
    texts = docs.select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"
    )
    weighted = texts.mapInArrow(
        compute_weights,
        "doc_id long, text_key long, n_words long, n_features long, weight long",
    )
    scored = weighted.withColumns(
        {
            "score": F.col("weight") + _gumbel_noise(seed),
            "row": F.monotonically_increasing_id(),
        }
    )
    is_eligible = F.col("n_words") >= min_words
    cost = F.lit(1) if word_budget is None else F.col("n_words")
    sort_cols = [
        -F.col("score"),
        F.isnull("doc_id").cast("long"),
        F.coalesce("doc_id", F.lit(0)),
        F.col("row"),
    ]
    with workspace(docs.sparkSession, "resampling") as save:
        scored, metrics = save_with_metrics(
            scored, save, "scores", cost=F.sum(F.when(is_eligible, cost))
        )
        budget, is_sampled = (
            percent * metrics["cost"] // 100 if word_budget is None else word_budget
        ), is_eligible
        if budget < metrics["cost"]:
            keys = (
                scored.filter(is_eligible)
                .select(*sort_cols, cost)
                .toDF("loss", "no_id", "id", "row", "cost")
            )
            is_sampled &= (
                compare_to_key(
                    sort_cols, select_key_by_rank(keys, budget + 1, save, "cost")
                )
                < 0
            )
        sampled = with_exclusive_cumsum(
            scored.filter(is_sampled), sort_cols, F.lit(1), "rank", save
        )
        sampled = sampled.withColumn("rank", F.col("rank") + 1)
        return materialize(
            scored.filter(~is_sampled)
            .unionByName(sampled, allowMissingColumns=True)
            .drop("row"),
            "draw",
        )


def filter_sampled_docs(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` ranked in a ``resample`` result, with all columns, once per time they were sampled."""
    sample_counts = (
        sample.filter(F.isnotnull("rank")).groupBy("doc_id", "text_key").count()
    )
    joined, lookup_col = join_lookup(
        docs,
        with_shuffle_hint(sample_counts),
        {"doc_id": F.col("doc_id"), "text_key": text_key()},
        "inner",
    )
    copy_col = unique_column_name(joined, "copy")
    copy_idx = F.explode(F.sequence(F.lit(1), F.col(lookup_col)["count"]))
    return (
        joined.dropDuplicates([lookup_col])
        .withColumn(copy_col, copy_idx)
        .drop(lookup_col, copy_col)
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive deterministic Gumbel noise from the first 32 bits of a hash of the seed and ``doc_id``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))

"""Measure how term distributions differ between the sources of a corpus, within each language.

Term frequencies are smoothed and expressed in parts per billion. The divergence of one source from another is the
chi-square sum of ``(p - q)^2 / q`` over the language's vocabulary, computed in integer arithmetic. The term-source
matrix is sparse, so each pair starts from a baseline that assumes all counts are zero, and a single pass over the index
adds the corrections. The cost therefore scales with the number of postings, and the dense matrix is never materialized.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsluice.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from eventsluice.llm.columns import text_or_empty, with_exclusive_cumsum
from eventsluice.llm.term_index import IndexMemoryLimits, index_terms
from eventsluice.session import CheckpointFunction, materialize, workspace

# Limit on the number of (term, source) cells processed per chunk.
_MAX_MATRIX_CELLS = 1 << 19
_PAIR_SUMS_SCHEMA = "language long, source long, other long, value long"


def compute_source_divergence(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    memory_limits: IndexMemoryLimits = IndexMemoryLimits(),
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each source in each language.

    Rows with part ``pair`` hold the divergence from each other source in the language. Rows with part ``term`` hold the
    ``top_terms`` terms most overrepresented in the source relative to the whole language. Rows are ranked by descending
    value, then by item. A language's vocabulary consists of the terms found in at least ``min_docs`` of its documents.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. Sources with no terms are still compared, and
    all values are 0 for a language with an empty vocabulary. Duplicate rows count as separate documents, and empty
    input produces no rows.
    """
    group_cols = text_or_empty("lang").alias("lang"), text_or_empty("source").alias(
        "name"
    )
    normalized_docs = docs.select(*group_cols, "text")
    with workspace(docs.sparkSession, "divergence") as checkpoint:
        groups = _assign_group_ids(normalized_docs, checkpoint)
        frequencies = checkpoint(
            index_terms(
                normalized_docs.join(groups, ["lang", "name"]), min_docs, memory_limits
            ),
            "frequencies",
        )
        # Checkpointed tables are broadcast only if they are small; otherwise Spark splits a skewed language's rows.
        languages = checkpoint(_language_totals(frequencies, groups), "languages")
        postings = frequencies.join(languages, "language")

        baselines = (
            groups.select("language", "source")
            .join(languages, "language")
            .mapInArrow(_compute_baselines, _PAIR_SUMS_SCHEMA)
        )
        partial_sums = baselines.union(
            postings.drop("terms").mapInArrow(_compute_corrections, _PAIR_SUMS_SCHEMA)
        )
        other_sources = groups.select(
            "language", F.col("source").alias("other"), F.col("name").alias("item")
        )
        pairs = partial_sums.groupBy("language", "source", "other").agg(
            F.sum("value").alias("value")
        )
        pairs = _rank_items(pairs.join(other_sources, ["language", "other"]), "pair")

        schema = "language long, source long, item binary, value long"
        terms = postings.mapInArrow(
            partial(_top_overrepresented_terms, top_terms), schema
        )
        terms = _rank_items(terms, "term").filter(F.col("rank") <= top_terms)

        audit = pairs.union(terms).join(groups, ["language", "source"])
        audit = audit.select(
            "lang", F.col("name").alias("source"), "part", "item", "value", "rank"
        )
        return materialize(audit, "audit")


def smoothed_frequency(
    counts: np.ndarray | int, totals: np.ndarray | int
) -> np.ndarray:
    """Return ``1 + floor(10^9 * (count + 1) / total)``. Long division avoids overflow for totals up to 9 * 10^15."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _assign_group_ids(docs: DataFrame, checkpoint: CheckpointFunction) -> DataFrame:
    """Assign each distinct (``lang``, ``name``) a zero-based ``language`` id and a per-language ``source`` id."""
    groups = checkpoint(docs.select("lang", "name").distinct(), "names")
    languages = with_exclusive_cumsum(
        groups.select("lang").distinct(),
        [F.col("lang")],
        F.lit(1),
        "language",
        checkpoint,
    )
    source_id = F.row_number().over(Window.partitionBy("lang").orderBy("name")) - 1
    return checkpoint(
        groups.withColumn("source", source_id).join(languages, "lang"), "groups"
    )


def _language_totals(frequencies: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each language's ``n_terms`` and ``totals``, the per-source denominators (occurrences plus ``n_terms``)."""
    postings = frequencies.select(
        "language", F.inline(F.arrays_zip("sources", "counts")).alias("source", "count")
    )
    occurrences = postings.unionByName(
        groups.select("language", "source", F.lit(0).alias("count"))
    )
    occurrences = occurrences.groupBy("language", "source").agg(
        F.sum("count").alias("count")
    )
    counts_by_source = F.sort_array(F.collect_list(F.struct("source", "count")))[
        "count"
    ]
    vocab_sizes = frequencies.groupBy("language").agg(
        F.sum(F.size("n_sources")).alias("n_terms")
    )
    languages = (
        occurrences.groupBy("language")
        .agg(counts_by_source.alias("totals"))
        .join(vocab_sizes, "language", "left")
    )
    totals = F.transform(
        "totals", lambda count: F.greatest(count + F.col("n_terms"), F.lit(1))
    )
    return languages.fillna(0, "n_terms").withColumn("totals", totals)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("language", "source").orderBy(F.desc("value"), "item")
    )
    columns = F.lit(part).alias("part"), F.col("item").cast("string"), "value", "rank"
    return items.withColumn("rank", rank).select("language", "source", *columns)


class _Postings:
    """The postings in one row of the term index, with the totals for its language."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.language, self.n_terms = (
            batch[name][row].as_py() for name in ("language", "n_terms")
        )
        arrays = (
            batch[name][row].values.to_numpy()
            for name in ("n_sources", "sources", "counts", "totals")
        )
        self.n_sources, self.sources, self.counts, self.totals = arrays
        self.starts = lengths_to_offsets(self.n_sources)[:-1]
        self.terms = np.repeat(np.arange(len(self.n_sources)), self.n_sources)
        self.shares, self.absent = smoothed_frequency(
            self.counts, self.totals[self.sources]
        ), smoothed_frequency(0, self.totals)

    def by_source(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each source id with the indices of its postings, in term order."""
        order = np.argsort(self.sources, kind="stable")
        for indices in np.split(order, run_starts(self.sources[order])[1:]):
            yield int(self.sources[indices[0]]), indices

    def all_shares(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense term-source matrix of smoothed frequencies for ``terms``, and a mask of zero-count cells."""
        indices = concat_ranges(self.starts[terms], self.n_sources[terms])
        cells = (
            np.repeat(np.arange(len(terms)), self.n_sources[terms]),
            self.sources[indices],
        )
        freqs = np.tile(self.absent, (len(terms), 1))
        is_absent = np.ones(freqs.shape, bool)
        freqs[cells], is_absent[cells] = self.shares[indices], False
        return freqs, is_absent


def _compute_baselines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, source, n_terms, totals in zip(
            *batch.select(["language", "source", "n_terms", "totals"])
        ):
            base_freqs = smoothed_frequency(0, totals.values.to_numpy())
            values = n_terms.as_py() * _chi_square(
                base_freqs[source.as_py()], base_freqs
            )
            yield _build_pair_sums_batch(
                language.as_py(), source.as_py(), np.arange(len(base_freqs)), values
            )


def _compute_corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield baseline corrections for each posting: its source vs. all others, and sources lacking the term vs. it."""
    for postings in (
        _Postings(batch, row) for batch in batches for row in range(batch.num_rows)
    ):
        base_freqs = postings.absent
        all_sources = np.arange(len(postings.absent))
        for source, indices in postings.by_source():
            forward = reverse = 0
            for chunk in np.array_split(
                indices, len(indices) * len(base_freqs) // _MAX_MATRIX_CELLS + 1
            ):
                source_freqs, (freqs, is_absent) = postings.shares[
                    chunk, None
                ], postings.all_shares(postings.terms[chunk])
                forward += (
                    _chi_square(source_freqs, freqs)
                    - _chi_square(base_freqs[source], base_freqs)
                ).sum(axis=0)
                reverse += (
                    _chi_square(base_freqs, source_freqs)
                    - _chi_square(base_freqs, base_freqs[source])
                ).sum(axis=0, where=is_absent)
            forward = _build_pair_sums_batch(
                postings.language, source, all_sources, forward
            )
            yield pa.concat_batches(
                [
                    forward,
                    _build_pair_sums_batch(
                        postings.language, all_sources, source, reverse
                    ),
                ]
            )


def _build_pair_sums_batch(
    language: int, source: np.ndarray | int, other: np.ndarray | int, values: np.ndarray
) -> pa.RecordBatch:
    columns = [
        column[source != other]
        for column in np.broadcast_arrays(language, source, other, values)
    ]
    return pa.record_batch(columns, ["language", "source", "other", "value"])


def _top_overrepresented_terms(
    top_terms: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each source's most overrepresented terms per index row, a superset of its global top terms."""
    for batch, row in (
        (batch, row) for batch in batches for row in range(batch.num_rows)
    ):
        postings = _Postings(batch, row)
        total = (postings.totals - postings.n_terms).sum() + postings.n_terms
        language_freqs = smoothed_frequency(
            np.add.reduceat(postings.counts, postings.starts), total
        )[postings.terms]
        scores, is_overrepresented = (
            _chi_square(postings.shares, language_freqs),
            postings.shares > language_freqs,
        )
        candidates = (
            indices[is_overrepresented[indices]] for _, indices in postings.by_source()
        )
        top_indices = np.concatenate(
            [
                indices[np.argsort(-scores[indices], kind="stable")[:top_terms]]
                for indices in candidates
            ]
        )
        yield pa.record_batch(
            {
                "language": np.full(len(top_indices), postings.language),
                "source": postings.sources[top_indices],
                "item": batch["terms"][row].values.take(postings.terms[top_indices]),
                "value": scores[top_indices],
            }
        )

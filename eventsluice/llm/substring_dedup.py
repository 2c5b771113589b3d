"""Exact substring deduplication: remove passages that repeat earlier text, using word-level suffix automata.

The most frequent passages in the corpus are grouped into bounded-size reference shards, whose automata are broadcast.
Documents are matched against them map-side, so sufficiently long matches are resolved without a shuffle. The remaining
candidate text is too large to broadcast. ``repeats`` partitions it into further shards, and each task builds an
automaton per shard and matches the segments against it. The size limits do not affect the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsluice.llm.arrays import (
    binary_array,
    to_byte_buffer,
    coverage_mask,
    hash_ngrams,
    hash_strings,
    isin_sorted,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    split_text_batches,
    find_true_runs,
)
from eventsluice.llm.repeats import (
    Runs,
    PartitionSizes,
    TextUnits,
    WindowOptions,
    find_minimizer_runs,
    select_keyed_texts,
    span_positions,
    with_repeated_spans,
)
from eventsluice.llm.suffix_automaton import SuffixAutomaton

# Maximum windows and bytes per broadcast passage. Longer passages are broadcast in parts.
_PASSAGE_WINDOWS, _PASSAGE_BYTES = 100, 2048
_PASSAGES_PER_SHARD = 250
_FREQUENT_MIN_COUNT = 3


def find_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    broadcast_passages: int = 1000,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (remaining words joined by single spaces) per row.

    A word of ``text`` is removed if it is in a window of ``min_words`` words that also starts earlier, either in a
    document with a smaller ``doc_id`` or in the same document. Windows are matched against the original input. Null
    texts are treated as empty, and null ids sort last. Duplicate rows get the same result; different texts with the
    same id are ordered by hash. At most ``broadcast_passages`` passages of up to 2 KB each are collected and broadcast.
    Each document must fit in a task's memory. Empty input gives an empty result.
    """
    joined, starts, stops, _ = with_repeated_spans(
        docs, _build_window_options(docs, min_words, broadcast_passages), sizes
    )
    docs_with_spans = joined.select(
        F.col("doc_id").cast("long"),
        "text",
        starts.alias("starts"),
        stops.alias("stops"),
    )
    return docs_with_spans.mapInArrow(
        _remove_word_spans, "doc_id long, n_words long, n_removed long, kept string"
    )


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    broadcast_passages: int = 1000,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Remove the words identified by ``find_repeated_words`` from ``text``, keeping all rows and columns.

    Each word is removed along with its trailing whitespace. The rest of the text is unchanged, and nulls stay null.
    """
    joined, starts, stops, spans_col = with_repeated_spans(
        docs, _build_window_options(docs, min_words, broadcast_passages), sizes
    )
    deduplicated_text = F.arrow_udf(_remove_spans, "string")(
        F.col("text"), starts, stops
    )
    return joined.withColumn("text", deduplicated_text).drop(spans_col)


def first_equal_windows(segments: pa.Array, width: int) -> np.ndarray:
    """For each window of ``width`` words in a segment, return the index of its first occurrence across all segments."""
    words, bounds = split_words(segments.view(pa.string()))
    symbols, bounds = _insert_separators(
        words.dictionary_encode().indices.to_numpy(), bounds
    )
    ends = concat_ranges(bounds[:-1] + width - 1, np.diff(bounds) - width)
    window_idx = np.zeros(len(symbols), np.int64)
    window_idx[ends] = np.arange(len(ends))
    return window_idx[np.array(SuffixAutomaton.of(symbols).match(symbols, width))[ends]]


def _build_window_options(
    docs: DataFrame, width: int, broadcast_passages: int
) -> WindowOptions:
    ngram_size = -(-width // 3)
    candidates = select_keyed_texts(docs).mapInArrow(
        partial(_find_frequent_passages, width),
        "passage binary, copies long, doc_id long",
    )
    passages = candidates.groupBy("passage").agg(
        F.sum("copies").alias("copies"), F.min("doc_id").alias("doc_id")
    )
    passages = (
        passages.orderBy(F.desc("copies"), "passage")
        .limit(broadcast_passages)
        .toArrow()
    )
    starts = range(0, len(passages), _PASSAGES_PER_SHARD)
    shards = [
        _build_reference_shard(
            passages.slice(start, _PASSAGES_PER_SHARD), width, ngram_size
        )
        for start in starts
    ]
    find_known_repeats = partial(
        _match_references, docs.sparkSession.sparkContext.broadcast(shards), width
    )
    return WindowOptions(
        width,
        ngram_size,
        _to_word_units,
        first_equal_windows,
        within_text=True,
        bytes_per_unit=6,
        known_repeats=find_known_repeats,
    )


def _find_frequent_passages(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one occurrence of each passage whose windows are frequent within a batch of a few megabytes of text."""
    for batch in split_text_batches(batches):
        units = _to_word_units(batch["text"])
        window_starts = concat_ranges(
            units.bounds[:-1], np.maximum(np.diff(units.bounds) - width + 1, 0)
        )
        hashes = hash_ngrams(units.values, width)[window_starts]
        sorted_hashes = np.sort(hashes)
        lag = _FREQUENT_MIN_COUNT - 1
        is_frequent = pc.is_in(
            hashes,
            pa.array(sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]),
        ).to_numpy(False)
        _, first_idx, counts = np.unique(
            hashes[is_frequent], return_index=True, return_counts=True
        )
        window_counts = np.zeros(len(units.values), np.int64)
        window_counts[window_starts[is_frequent][first_idx]] = counts
        start, stop = find_true_runs(window_counts > 0)
        n_parts = -(-(stop - start) // _PASSAGE_WINDOWS)
        start = np.repeat(start, n_parts) + _PASSAGE_WINDOWS * concat_ranges(0, n_parts)
        stop = np.repeat(stop, n_parts)
        stop = np.minimum(stop, start + _PASSAGE_WINDOWS)
        text_idx = np.searchsorted(units.bounds, start, side="right") - 1
        passages = units.cut(start, stop + width - 1)
        columns = {
            "passage": passages,
            "copies": window_counts[(start + stop) // 2],
            "doc_id": batch["doc_id"].take(text_idx),
        }
        yield pa.record_batch(columns).filter(
            pc.less_equal(pc.binary_length(passages), _PASSAGE_BYTES)
        )


def _build_reference_shard(passages: pa.Table, width: int, ngram_size: int) -> dict:
    """Build a shard from plain values only, so executors without this package can deserialize the broadcast."""
    passages = passages.sort_by("doc_id")
    texts = passages["passage"].combine_chunks().cast(pa.binary()).view(pa.string())
    words, bounds = split_words(texts)
    encoded = words.dictionary_encode()
    symbols, bounds = _insert_separators(encoded.indices.to_numpy(), bounds)
    return {
        "automaton": tuple(SuffixAutomaton.of(symbols)),
        "vocabulary": encoded.dictionary,
        "doc_ids": np.repeat(passages["doc_id"].to_numpy(), np.diff(bounds)),
        "anchors": np.unique(
            find_minimizer_runs(_to_word_units(texts), width, ngram_size).anchor
        ),
    }


def _match_references(
    shards: Broadcast, width: int, units: TextUnits, runs: Runs, doc_ids: np.ndarray
) -> np.ndarray:
    """Flag the runs whose windows all appear in one reference shard under a smaller ``doc_id``."""
    is_known_repeat = np.zeros(len(runs.start), bool)
    for shard in shards.value:
        candidates = np.flatnonzero(
            ~is_known_repeat & isin_sorted(runs.anchor, shard["anchors"])
        )
        if not len(candidates):
            continue
        start = runs.start[candidates]
        n_windows = runs.n_windows[candidates]
        word_mask = coverage_mask(
            len(units.values), start, start + n_windows + width - 1
        )
        words, _ = split_words(units.cut(*find_true_runs(word_mask)).view(pa.string()))
        symbols = (
            pc.index_in(words, shard["vocabulary"]).fill_null(-1).to_numpy().tolist()
        )
        ends = np.array(SuffixAutomaton(*shard["automaton"]).match(symbols, width))
        ends = ends[
            concat_ranges(lengths_to_offsets(word_mask)[start] + width - 1, n_windows)
        ]
        is_repeat = (ends >= 0) & (
            shard["doc_ids"][ends]
            < np.repeat(doc_ids[runs.text[candidates]], n_windows)
        )
        is_known_repeat[candidates] = np.logical_and.reduceat(
            is_repeat, lengths_to_offsets(n_windows)[:-1]
        )
    return is_known_repeat


def _insert_separators(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return symbols and bounds with a unique separator (below -1) after each passage, so no match spans passages."""
    indices = np.arange(len(bounds))
    return np.insert(symbols, bounds[1:], -2 - indices[1:]).tolist(), bounds + indices


def _to_word_units(texts: pa.Array) -> TextUnits:
    words, bounds = split_words(texts)

    def extract_ranges(starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        word_lists = list_array(
            words.take(concat_ranges(starts, stops - starts)),
            lengths_to_offsets(stops - starts),
        )
        return pc.binary_join(word_lists, " ").cast(pa.binary())

    return TextUnits(hash_strings(words), bounds, extract_ranges)


def _remove_word_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words, bounds = split_words(batch["text"])
        keep_mask = ~coverage_mask(
            len(words),
            span_positions(bounds, batch["starts"]),
            span_positions(bounds, batch["stops"]),
        )
        output_bounds = lengths_to_offsets(keep_mask)[bounds]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(bounds),
                "n_removed": np.diff(bounds - output_bounds),
                "kept": pc.binary_join(
                    list_array(words.filter(pa.array(keep_mask)), output_bounds), " "
                ),
            }
        )


def _remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    parts = [pa.array([], pa.string())]
    for batch in split_text_batches(
        [pa.record_batch({"text": texts, "starts": starts, "stops": stops})]
    ):
        data, offsets = to_byte_buffer(batch["text"])
        in_word = (data != 0x20) & (data - np.uint8(0x09) >= 5)
        follows_word = np.append(False, in_word)
        follows_word[offsets] = False
        word_starts = np.append(np.flatnonzero(in_word & ~follows_word[:-1]), len(data))
        bounds = np.searchsorted(word_starts, offsets)
        byte_starts, byte_stops = (
            word_starts[span_positions(bounds, batch[name])]
            for name in ("starts", "stops")
        )
        text_ends = offsets[np.searchsorted(offsets, byte_starts, side="right")]
        keep_mask = ~coverage_mask(
            len(data), byte_starts, np.minimum(byte_stops, text_ends)
        )
        deduplicated = binary_array(
            data[keep_mask], lengths_to_offsets(keep_mask)[offsets]
        ).view(pa.string())
        parts.append(
            pc.if_else(
                batch["text"].is_valid(), deduplicated, pa.scalar(None, pa.string())
            )
        )
    return pa.concat_arrays(parts)

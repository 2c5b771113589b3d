"""Exact substring deduplication with suffix arrays: remove bytes that repeat a substring of an earlier document.

``repeats`` partitions the candidate text so that all occurrences of a substring land in the same shard. Each shard
builds a suffix array by induced sorting. Adjacent suffixes with a long enough common prefix (LCP) mark duplicates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsluice.llm.arrays import (
    binary_array,
    to_byte_buffer,
    coverage_mask,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from eventsluice.llm.induced_sorting import permuted_lcp_array, suffix_array
from eventsluice.llm.repeats import (
    PartitionSizes,
    TextUnits,
    WindowOptions,
    span_positions,
    with_repeated_spans,
)

_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes for each row.

    A UTF-8 byte of ``text`` is removed if it is in a substring of length ``min_bytes`` that also occurs in a document
    with a smaller ``doc_id``. Substrings are matched against the original input and never cross document boundaries.
    A span may split a multi-byte character, so ``kept`` is binary. Null texts are treated as empty. Rows with the same
    id are not deduplicated against each other, and null ids sort last. Empty input produces an empty result. Each task
    holds whole documents in memory.
    """
    window_options = WindowOptions(
        min_bytes,
        max(min_bytes // 2 - 1, 1),
        _to_byte_units,
        first_equal_strings,
        within_text=False,
    )
    joined, starts, stops, _ = with_repeated_spans(docs, window_options, sizes)
    docs_with_spans = joined.select(
        F.col("doc_id").cast("long"),
        "text",
        starts.alias("starts"),
        stops.alias("stops"),
    )
    return docs_with_spans.mapInArrow(_remove_byte_spans, _RESULT_SCHEMA)


def first_equal_strings(segments: pa.Array, width: int) -> np.ndarray:
    """Return the index of the first occurrence of each ``width``-byte substring, indexed across all segments."""
    text, offsets = to_byte_buffer(segments)
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    suffixes = suffix_array(text)
    is_group_start = permuted_lcp_array(text, suffixes)[suffixes] < width
    # Substrings that cross a segment boundary are also in the suffix array, but only get a sentinel index.
    indices = np.full(len(text), len(starts), np.int32)
    indices[starts] = np.arange(len(starts))
    first_indices = np.minimum.reduceat(
        indices[suffixes], np.flatnonzero(is_group_start)
    )
    indices[suffixes] = first_indices[np.cumsum(is_group_start) - 1]
    return indices[starts]


def _to_byte_units(texts: pa.Array) -> TextUnits:
    data, offsets = to_byte_buffer(texts)

    def extract_segments(starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        content = data.tobytes()
        return pa.array(
            [
                content[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            ],
            pa.binary(),
        )

    return TextUnits(data, offsets, extract_segments)


def _remove_byte_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        is_removed = coverage_mask(
            len(data),
            span_positions(offsets, batch["starts"]),
            span_positions(offsets, batch["stops"]),
        )
        # Pad the mask with False after each text so that spans of adjacent texts don't merge.
        padded_offsets = offsets + np.arange(len(offsets))
        edges = np.flatnonzero(
            np.diff(np.insert(is_removed, offsets[1:], False), prepend=False)
        )
        starts, stops = edges[::2], edges[1::2]
        span_offsets = np.searchsorted(starts, padded_offsets)
        text_starts = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
        removed_before = lengths_to_offsets(stops - starts)[span_offsets]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed_before),
                "spans": list_array(spans, span_offsets),
                "kept": binary_array(data[~is_removed], offsets - removed_before),
            }
        )

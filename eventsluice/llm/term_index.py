"""Count term frequencies per source using single-pass in-memory indexing (SPIMI).

Each task adds postings to a block with its own dictionary until the block reaches its memory limit, then spills it as
one term-sorted run per hash shard. All runs of a shard are shuffled to one task for a heap-based k-way merge. Runs are
split into pages that arrive sorted by first term, so the heap holds at most one page per run. A block emits each term
once, regardless of term frequency or source size.
"""

import heapq
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventsluice.llm.arrays import (
    binary_array,
    hash_strings,
    list_array,
    run_starts,
    split_terms,
    sum_by_key,
    split_text_batches,
)

# (key, document frequency, postings), where the key is the term prefixed with its language id.
IndexEntry = tuple[bytes, int, bytes]

_LANGUAGE_DTYPE = np.dtype(">u4")
_POSTING = np.dtype([("source", "<i4"), ("count", "<i8")])
# Memory overhead of a dictionary entry, excluding the key's bytes.
_BYTES_PER_ENTRY = 130
_LOW_BITS, _LOW_MASK = 32, 2**32 - 1
_FREQUENCIES_SCHEMA = "language int, terms array<binary>, n_sources array<long>, sources array<long>, counts array<long>"


@dataclass(frozen=True)
class IndexMemoryLimits:
    """Per-task memory limits. These do not affect the result."""

    block_bytes: int = 48 << 20
    page_terms: int = 1024
    row_postings: int = 50_000


def index_terms(
    texts: DataFrame, min_docs: int, sizes: IndexMemoryLimits = IndexMemoryLimits()
) -> DataFrame:
    """Return per-source frequencies of the terms that occur in at least ``min_docs`` rows of a language.

    ``texts`` has a ``text`` column and zero-based ``language`` and ``source`` ids. A term is a run of ASCII letters and
    non-ASCII characters, with A-Z lowercased. Each output row has a ``language``, a sorted chunk of its ``terms``, the
    number of sources containing each term (``n_sources``), and the corresponding ``sources`` and ``counts``, flattened
    in term order. The number of shards equals the number of shuffle partitions.
    """
    n_shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = texts.select("language", "source", "text")
    pages = docs.mapInArrow(
        partial(spill_runs, n_shards, sizes), "shard int, first_key binary, page binary"
    )
    sorted_pages = pages.repartitionById(n_shards, "shard").sortWithinPartitions(
        "first_key"
    )
    return sorted_pages.select("page").mapInArrow(
        partial(_merge_shard, min_docs, sizes), _FREQUENCIES_SCHEMA
    )


def spill_runs(
    n_shards: int, sizes: IndexMemoryLimits, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = _PostingsBlock()
    for batch in split_text_batches(batches):
        block.add(batch)
        if block.n_bytes >= sizes.block_bytes:
            yield from block.spill(n_shards, sizes.page_terms)
            block = _PostingsBlock()
    yield from block.spill(n_shards, sizes.page_terms)


def merge_pages(pages: Iterable[Iterator[IndexEntry]]) -> Iterator[IndexEntry]:
    """Merge sorted pages and yield their entries in key order. Pages must arrive sorted by their first key."""
    heap = []

    def pop_min() -> IndexEntry:
        _, page_index, entry, remaining = heap[0]
        if next_entry := next(remaining, None):
            heapq.heapreplace(heap, (next_entry[0], page_index, next_entry, remaining))
        else:
            heapq.heappop(heap)
        return entry

    for page_index, page in enumerate(pages):
        first_entry = next(page)
        while heap and heap[0][0] <= first_entry[0]:
            yield pop_min()
        heapq.heappush(heap, (first_entry[0], page_index, first_entry, page))
    while heap:
        yield pop_min()


class _PostingsBlock:
    """An in-memory index block that assigns key ids in insertion order and appends postings unsorted."""

    def __init__(self):
        self.n_bytes = 0
        self._numbers: dict[bytes, int] = {}
        self._postings: list[tuple[np.ndarray, np.ndarray]] = []
        self._documents: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, batch: pa.RecordBatch) -> None:
        terms, term_offsets = split_terms(batch["text"], string.ascii_lowercase)
        encoded = terms.dictionary_encode()
        row_indices = np.repeat(np.arange(batch.num_rows), np.diff(term_offsets))
        term_doc_pairs, counts = np.unique(
            _pack(encoded.indices.to_numpy(), row_indices), return_counts=True
        )
        codes, row_indices = _unpack(term_doc_pairs)
        term_language_pairs = _pack(codes, batch["language"].to_numpy()[row_indices])
        unique_pairs, inverse, n_docs = np.unique(
            term_language_pairs, return_inverse=True, return_counts=True
        )
        codes, languages = _unpack(unique_pairs)
        prefixes = binary_array(
            languages.astype(_LANGUAGE_DTYPE), np.arange(len(languages) + 1)
        )
        key_ids = self._number(
            pc.binary_join_element_wise(prefixes, encoded.dictionary.take(codes), b"")
        )
        self._documents.append((key_ids, n_docs))
        self._postings.append(
            sum_by_key(
                _pack(key_ids[inverse], batch["source"].to_numpy()[row_indices]), counts
            )
        )
        self.n_bytes += sum(
            array.nbytes for array in (*self._documents[-1], *self._postings[-1])
        )

    def spill(self, n_shards: int, page_terms: int) -> Iterator[pa.RecordBatch]:
        if not self._numbers:
            return
        keys = pa.array(self._numbers, pa.binary())
        _, n_docs = sum_by_key(*map(np.concatenate, zip(*self._documents)))
        packed, counts = sum_by_key(*map(np.concatenate, zip(*self._postings)))
        key_ids, sources = _unpack(packed)
        postings = np.rec.fromarrays([sources, counts], dtype=_POSTING)
        posting_lists = binary_array(
            postings, np.append(run_starts(key_ids), len(key_ids))
        )
        shards = (hash_strings(keys) % np.uint64(n_shards)).astype(np.int32)
        entries = pa.record_batch(
            {"shard": shards, "key": keys, "n_docs": n_docs, "postings": posting_lists}
        )
        entries = entries.sort_by([("shard", "ascending"), ("key", "ascending")])
        shard_starts = run_starts(entries["shard"].to_numpy()).tolist()
        for start, stop in zip(shard_starts, [*shard_starts[1:], len(keys)]):
            run, page_offsets = entries[start:stop], range(0, stop - start, page_terms)
            pages = [
                _serialize_page(run.drop_columns("shard").slice(offset, page_terms))
                for offset in page_offsets
            ]
            first_entries = run.take(list(page_offsets))
            yield pa.record_batch(
                {
                    "shard": first_entries["shard"],
                    "first_key": first_entries["key"],
                    "page": pages,
                }
            )

    def _number(self, keys: pa.Array) -> np.ndarray:
        key_to_id = self._numbers
        n_existing = len(self._numbers)
        key_ids = np.array(
            [
                key_to_id.setdefault(key, len(key_to_id))
                for key in keys.to_numpy(zero_copy_only=False)
            ],
            np.int64,
        )
        self.n_bytes += (
            pc.binary_length(keys).to_numpy()[key_ids >= n_existing] + _BYTES_PER_ENTRY
        ).sum()
        return key_ids


def _merge_shard(
    min_docs: int, sizes: IndexMemoryLimits, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = merge_pages(
        _deserialize_page(page.as_buffer())
        for batch in batches
        for page in batch["page"]
    )
    for prefix, entries in groupby(
        _filter_frequent_terms(merged, min_docs),
        lambda entry: entry[0][: _LANGUAGE_DTYPE.itemsize],
    ):
        terms, posting_lists, n_postings = [], [], 0
        for key, postings in entries:
            terms.append(key[_LANGUAGE_DTYPE.itemsize :])
            posting_lists.append(postings)
            n_postings += len(postings) // _POSTING.itemsize
            if n_postings >= sizes.row_postings:
                yield _build_frequency_row(int.from_bytes(prefix), terms, posting_lists)
                terms, posting_lists, n_postings = [], [], 0
        if terms:
            yield _build_frequency_row(int.from_bytes(prefix), terms, posting_lists)


def _filter_frequent_terms(
    entries: Iterable[IndexEntry], min_docs: int
) -> Iterator[tuple[bytes, bytearray]]:
    """Yield the keys that occur in at least ``min_docs`` documents, with their postings.

    A long posting list is compacted by summing counts per source each time it doubles in size.
    """
    for key, group in groupby(entries, itemgetter(0)):
        n_docs = 0
        postings = bytearray()
        max_bytes = 1 << 16
        for _, entry_n_docs, entry_postings in group:
            n_docs += entry_n_docs
            postings += entry_postings
            if len(postings) > max_bytes:
                records = np.frombuffer(postings, _POSTING)
                compacted = np.rec.fromarrays(
                    sum_by_key(records["source"], records["count"]), dtype=_POSTING
                )
                postings = bytearray(compacted.tobytes())
                max_bytes = max(max_bytes, 2 * compacted.nbytes)
        if n_docs >= min_docs:
            yield key, postings


def _build_frequency_row(
    language: int, terms: list[bytes], posting_lists: list[bytearray]
) -> pa.RecordBatch:
    postings = np.frombuffer(b"".join(posting_lists), _POSTING)
    term_indices = np.repeat(
        np.arange(len(terms)),
        [len(posting_list) // _POSTING.itemsize for posting_list in posting_lists],
    )
    packed, counts = sum_by_key(
        _pack(term_indices, postings["source"]), postings["count"]
    )
    term_indices, sources = _unpack(packed)
    columns = {
        "terms": pa.array(terms),
        "n_sources": np.bincount(term_indices),
        "sources": sources,
        "counts": counts,
    }
    list_columns = {
        name: list_array(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"language": pa.array([language], pa.int32())} | list_columns
    )


def _serialize_page(entries: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, entries.schema, options=options) as writer:
        writer.write_batch(entries)
    return sink.getvalue().to_pybytes()


def _deserialize_page(page: pa.Buffer) -> Iterator[IndexEntry]:
    entries = pa.ipc.open_stream(
        page, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in entries.columns)
    )


def _pack(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << _LOW_BITS | low


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> _LOW_BITS, packed & _LOW_MASK

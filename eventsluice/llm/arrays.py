"""NumPy and Arrow helpers for the work inside a task."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

# Odd 64-bit multipliers: the golden ratio, and one with good avalanche behaviour.
_BASE = 0x9E3779B97F4A7C15
_SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text, which bounds the working memory of a task."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)
        release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks, and would otherwise stay at their peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive ranges starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values starts."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of the ranges ``[start, stop)``, which may overlap."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, stops, np.int32(-1))
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the maximal runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    return (
        ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)]
        == values
    )


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one text after the other, and the offsets of the texts in them."""
    texts = combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The consecutive slices of ``data`` between ``offsets``, counted in items, as binary values."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one text after the other, and the offsets of the texts among them."""
    lists = pc.ascii_split_whitespace(combine_chunks(texts).fill_null(""))
    pieces = lists.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    return (
        pieces.filter(pa.array(is_word)),
        lengths_to_offsets(is_word)[
            lengths_to_offsets(lists.value_lengths().to_numpy())
        ],
    )


def split_terms(
    texts: pa.Array | pa.ChunkedArray, alphabet: str
) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, for runs of ``alphabet`` and all beyond ASCII, with A-Z in lower case, as bytes."""
    folded = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    data, text_offsets = to_byte_buffer(texts)
    data = np.where(
        np.isin(folded, list(alphabet.encode())) | (folded >= 0x80), folded, 0
    )[data]
    inside = data > 0
    follows_term = np.concatenate([[False], inside])
    follows_term[text_offsets] = False
    is_start = inside & ~follows_term[:-1]
    offsets = np.append(np.flatnonzero(is_start[inside]), np.count_nonzero(inside))
    return binary_array(data[inside], offsets), np.searchsorted(
        np.flatnonzero(is_start), text_offsets
    )


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the exact sum of the integer values of each."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts, dtype=np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    coded = strings.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[coded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every bit of the result depends on all bits of the value."""
    for _ in range(2):
        values = values ^ (values >> np.uint64(32))
        values *= _SCRAMBLE
    return values ^ (values >> np.uint64(32))


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive values, built by doubling the length."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    single = values.astype(np.uint64)
    grams, done = single, 1
    for bit in f"{length:b}"[1:]:
        grams = grams[:-done] * np.uint64(pow(_BASE, done, 1 << 64)) + grams[done:]
        done *= 2
        if bit == "1":
            grams = grams[:-1] * np.uint64(_BASE) + single[done:]
            done += 1
    return mix64(grams)

"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017).

Each element generates a random permutation of the signature slots, and its candidate value for the ``j``-th slot in
that order is ``j`` plus a uniform fraction. As with MinHash, the probability that two sets match in a slot equals their
Jaccard similarity, but the slots are negatively correlated, which lowers the variance. Processing of a set stops early
once no later candidate can lower any slot's minimum.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventsluice.llm.arrays import (
    combine_chunks,
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    run_starts,
    mix64,
    split_words,
)

_EMPTY_SLOT = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text shorter than ``n_words`` words produces a single shingle of all its words. A text with no words produces none.
    """
    words, word_offsets = split_words(pc.ascii_lower(combine_chunks(texts)))
    # Zero-pad each text so that a short text still forms one full shingle.
    padding = n_words - 1
    hashes = hash_ngrams(
        np.insert(hash_strings(words), np.repeat(word_offsets[1:], padding), 0), n_words
    )
    word_counts = np.diff(word_offsets)
    starts = word_offsets[:-1] + padding * np.arange(len(word_counts))
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), shingle_counts.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Return a row of ``n_slots`` values per set, each with the rank in its upper 16 bits and the fraction in the rest."""
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT)
    set_sizes = np.array([len(elements) for elements in sets])
    # Batch sets of similar size, since they finish at a similar rank. Chunking bounds the permutation table's size.
    order = np.argsort(set_sizes, kind="stable")
    for chunk in np.split(
        order, run_starts(lengths_to_offsets(set_sizes[order])[:-1] >> 16)[1:]
    ):
        signatures[chunk] = _compute_signature_batch(
            np.concatenate([sets[index] for index in chunk]), set_sizes[chunk], n_slots
        )
    return signatures


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` slots to an LSH bucket key, seeded with the band index."""
    bands = signatures.reshape(len(signatures), -1, rows_per_band)
    keys = np.broadcast_to(
        np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2]
    )
    for row in range(rows_per_band):
        keys = mix64(mix64(keys) + bands[:, :, row])
    return keys.view(np.int64)


def _compute_signature_batch(
    elements: np.ndarray, set_sizes: np.ndarray, n_slots: int
) -> np.ndarray:
    signatures = np.full((len(set_sizes), n_slots), _EMPTY_SLOT)
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * n_slots
    for rank in range(n_slots):
        if not len(elements):
            break
        # One step of each element's Fisher-Yates shuffle.
        random = mix64(elements + np.uint64(rank * 0x9E3779B97F4A7C15 % 2**64))
        swap_indices = (
            offsets
            + rank
            + (
                (random & np.uint64(0xFFFF)) * np.uint64(n_slots - rank)
                >> np.uint64(16)
            ).astype(np.int64)
        )
        slot_indices = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * n_slots + slot_indices,
            np.uint64(rank << 48) | random >> np.uint64(16),
        )
        is_active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        offsets = offsets[is_active]
    return signatures

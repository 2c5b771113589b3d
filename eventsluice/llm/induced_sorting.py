"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays, in NumPy.

Standard induction scans place one suffix at a time. Here each step processes all suffixes up to the first empty slot as
a batch, which gives the same order with a few thousand array operations for a million symbols. When batches get too
small to benefit from vectorization, the scan temporarily falls back to a sequential loop.
"""

import numpy as np

_EMPTY_SLOT = -1
_LONGEST_STEP = 1 << 15
_SHORT_STEP = 96
_LOOP_SLOTS = 384


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of small non-negative integers, in lexicographic order."""
    return _sort_suffixes(np.append(text.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its lexicographic predecessor, by byte offset.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous offset. Only the remaining
    (irreducible) pairs are compared (Karkkainen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    predecessors = np.empty(size, np.int64)
    predecessors[suffixes[1:]], predecessors[suffixes[0]] = suffixes[:-1], size
    is_irreducible = (
        (np.roll(text, 1) != text[predecessors - 1])
        | (predecessors == 0)
        | (predecessors == size)
    )
    is_irreducible[0] = True
    uint64_view = np.ndarray(
        size + 1, "<u8", np.append(text, np.zeros(8, np.uint8)), strides=(1,)
    )
    ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(is_irreducible)
    left, right = starts, predecessors[starts]
    while len(starts):
        difference = uint64_view[left] ^ uint64_view[right]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        equal_bytes = np.minimum(equal_bytes, size - np.maximum(left, right))
        ends[starts] = left + equal_bytes
        pending = np.flatnonzero(equal_bytes == 8)
        starts = starts[pending]
        left = left[pending] + 8
        right = right[pending] + 8
    return np.maximum.accumulate(ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type, lms_positions)
    sorted_lms = buckets.induce(lms_positions)
    sorted_lms = sorted_lms[is_lms[sorted_lms]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 == len(ranks):
        return buckets.induce(sorted_lms)
    return buckets.induce(lms_positions[_sort_suffixes(ranks)])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next one). A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    return np.repeat(
        np.append(text[:-1] < text[1:], True)[run_ends], np.diff(run_ends, prepend=-1)
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each substring between consecutive leftmost S-type (LMS) positions, in text order."""
    by_position = np.empty(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=len(text) - 1) + 1
    lengths = by_position[sorted_lms]
    is_new_rank = np.ones(len(sorted_lms), bool)
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    while len(pairs):
        pairs = pairs[
            text[sorted_lms[pairs] + offset] == text[sorted_lms[pairs - 1] + offset]
        ]
        offset += 1
        is_full_match = lengths[pairs] == offset
        is_new_rank[pairs[is_full_match]] = False
        pairs = pairs[~is_full_match]
    by_position[sorted_lms] = np.cumsum(is_new_rank) - 1
    return by_position[lms_positions]


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type suffixes in each bucket."""

    def __init__(
        self, text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
    ):
        self._text = text
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        boundaries = np.cumsum(sizes)
        self._ends = boundaries[1::2]
        self._starts = boundaries[::2] - sizes[::2]
        self._seed_starts = self._ends - np.bincount(
            text[lms_positions], minlength=len(self._ends)
        )
        self._is_larger_slot = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        # The symbol preceding each suffix, or -1 if that position is not of the type (L or S) that the scan induces.
        self._larger_before = np.append(
            np.int32(-1), np.where(is_s_type, np.int32(-1), text)[:-1]
        )
        self._smaller_before = np.append(
            np.int32(-1), np.where(is_s_type, text, np.int32(-1))[:-1]
        )

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the suffix order from the LMS suffixes: L-type in a forward scan, then S-type in a backward scan."""
        size = len(self._text)
        # Unused S-type slots hold suffix 0, which has no preceding symbol and so induces nothing.
        slots = np.where(self._is_larger_slot, np.int32(_EMPTY_SLOT), np.int32(0))
        _append_to_buckets(
            slots, self._seed_starts.copy(), self._text[lms_suffixes], lms_suffixes
        )
        _induce(slots, self._starts.copy(), self._larger_before)
        reversed_slots = np.where(self._is_larger_slot, slots, np.int32(_EMPTY_SLOT))[
            ::-1
        ].copy()
        reversed_slots[-1] = size - 1
        _induce(reversed_slots, size - self._ends, self._smaller_before)
        return reversed_slots[::-1].copy()


def _induce(
    slots: np.ndarray, heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    position, lookahead = 0, 64
    while position < len(slots):
        batch = slots[position : position + lookahead]
        min_index = batch.argmin()
        if batch[min_index] == _EMPTY_SLOT:
            batch = batch[:min_index]
        position = position + len(batch)
        lookahead = min(4 * len(batch) + 256, _LONGEST_STEP)
        symbols = preceding_symbols.take(batch)
        inducing_indices = (symbols >= 0).nonzero()[0]
        if len(inducing_indices):
            _append_to_buckets(
                slots,
                heads,
                symbols.take(inducing_indices),
                batch.take(inducing_indices) - 1,
            )
        if len(batch) < _SHORT_STEP:
            _induce_sequential(
                *map(memoryview, (slots, heads, preceding_symbols)), position
            )
            position += _LOOP_SLOTS


def _induce_sequential(
    slots: memoryview, heads: memoryview, preceding_symbols: memoryview, position: int
) -> None:
    for suffix in slots[position : position + _LOOP_SLOTS]:
        if (symbol := preceding_symbols[suffix]) >= 0:
            head = heads[symbol]
            slots[head], heads[symbol] = suffix - 1, head + 1


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write each suffix at the head of its symbol's bucket, preserving input order, and advance the head pointers."""
    indices = np.arange(len(symbols))
    if len(heads) <= 256:
        counts = np.bincount(symbols, minlength=len(heads))
        heads += counts
        order = symbols.astype(np.uint8).argsort(kind="stable")
        slots[(heads - counts.cumsum()).repeat(counts) + indices] = suffixes.take(order)
        return
    keys = symbols.astype(np.int64) << 32 | indices
    keys.sort()
    symbols = keys >> 32
    bucket_starts = indices.copy()
    bucket_starts[1:] *= symbols[1:] != symbols[:-1]
    slots[heads.take(symbols) + indices - np.maximum.accumulate(bucket_starts)] = (
        suffixes.take(keys & 0xFFFFFFFF)
    )
    np.add.at(heads, symbols, 1)

"""Elias-Fano encoding of a non-decreasing sequence, using about ``2 + log2(largest / count)`` bits per value.

The low bits of each value are packed contiguously. The value at index ``i`` sets bit ``i + high part`` of a bit vector,
so its high part is recovered with *select*, which finds the position of the ``i``-th set bit. The position of every
256th set bit is stored as a 32-bit sample, from which select scans forward one word at a time.
"""

from dataclasses import dataclass

import numpy as np

_SAMPLE_EVERY, _HEAD_BYTES = 256, 20
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values, count = values.astype("<u8"), len(values)
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )[:, :low_width]
        positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(positions[-1] + 1 if count else 0, np.uint8)
        high_bits[positions] = 1
        samples = positions[::_SAMPLE_EVERY].astype("<u4")
        return cls(
            count,
            low_width,
            _pack_bits(low_bits.ravel()),
            _pack_bits(high_bits),
            samples,
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header of five 32-bit integers (count, low width, three array lengths), then the arrays."""
        header = np.array(
            [
                self.count,
                self.low_width,
                len(self.low),
                len(self.high),
                len(self.samples),
            ],
            "<u4",
        )
        return b"".join(
            part.tobytes() for part in (header, self.low, self.high, self.samples)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_width, n_low, n_high, n_samples = np.frombuffer(
            data, "<u4", 5
        ).tolist()
        bits = np.frombuffer(data, "<u8", n_low + n_high, _HEAD_BYTES)
        samples = np.frombuffer(data, "<u4", n_samples, _HEAD_BYTES + bits.nbytes)
        return cls(count, low_width, bits[:n_low], bits[n_low:], samples)

    def values_at(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based ranks without decoding the rest of the sequence."""
        if len(ranks) and not 0 <= ranks.min() <= ranks.max() < self.count:
            raise IndexError(f"There are only {self.count} values")
        word_index, shift = np.divmod(ranks * self.low_width, 64)
        shift = shift.astype(np.uint64)
        low = self.low[word_index] >> shift | (self.low[word_index + 1] << _ONE) << (
            np.uint64(63) - shift
        )
        high = (self._select(ranks) - ranks).astype(np.uint64)
        return high << np.uint64(self.low_width) | low & np.uint64(
            (1 << self.low_width) - 1
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        word_index, shift = np.divmod(
            self.samples[ranks // _SAMPLE_EVERY].astype(np.int64), 64
        )
        to_skip = ranks % _SAMPLE_EVERY + np.bitwise_count(
            self.high[word_index] & (_ONE << shift.astype(np.uint64)) - _ONE
        )
        pending = np.arange(len(ranks))
        while len(pending):
            popcounts = np.bitwise_count(self.high[word_index[pending]])
            in_later_word = to_skip[pending] >= popcounts
            pending = pending[in_later_word]
            to_skip[pending] -= popcounts[in_later_word]
            word_index[pending] += 1
        bits = np.unpackbits(
            self.high[word_index].view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        return 64 * word_index + (
            np.cumsum(bits, axis=1, dtype=np.uint8) <= to_skip[:, None]
        ).sum(axis=1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so that reads spanning two words stay in bounds."""
    words = np.zeros(len(bits) // 64 + 2, "<u8")
    packed = np.packbits(bits, bitorder="little")
    words.view(np.uint8)[: len(packed)] = packed
    return words

"""Encode texts with a ``tokenizers`` file, caching the token ids of each pre-token piece.

A *piece* is a word with its leading whitespace, or the punctuation that follows a letter. If tokens never cross these
boundaries, encoding the pieces separately is equivalent to encoding the whole text, so each worker can encode a piece
once and reuse the cached result.
"""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventsluice.llm.arrays import binary_array, to_byte_buffer, run_starts

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_MEMORY_BYTES, _PIECES_PER_CALL = 48 << 20, 256
# Encoding one piece takes about as long as copying this many cache entries.
_COPIES_PER_ENCODING = 1000
# A space followed by UTF-8 encoded Latin-1 letters.
_PLAIN_WORD_PATTERN = r"\A (?:[A-Za-z]|\xC3[^\x97\xB7])+\z"
_PROBE_TEXT = "It's  a\ttest,\n\n isn't it? Né, a.b%c 12 é \u00a0  x. "
# Punctuation that starts a new piece after a letter. Excludes characters used in contractions and special tokens.
_PUNCTUATION = b'!"#$%&()*,.:;?'
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:], "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class EncodedPieces(NamedTuple):
    """A batch of texts, split into pieces and encoded."""

    data: np.ndarray
    """Concatenated bytes of all texts."""
    byte_offsets: np.ndarray
    """Start offset of each piece in ``data``."""
    ids: np.ndarray
    """Concatenated token ids of all texts."""
    id_offsets: np.ndarray
    """Start offset of each piece in ``ids``."""
    bounds: np.ndarray
    """Index of the first piece of each text."""


class CachingEncoder:
    """A tokenizer with a size-bounded LRU cache of encoded pieces."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = self._ids = pa.array([], pa.binary())
        self._last_used = np.zeros(0, np.int32)
        self._calls = 0
        # Sorted hashes of the cached pieces, and the cache index for each hash.
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)
        if (
            self.pieces(pa.array([_PROBE_TEXT])).ids.tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer doesn't encode a text as it encodes its words"
            )

    def pieces(self, texts: pa.Array) -> EncodedPieces:
        data, text_offsets = to_byte_buffer(texts)
        byte_offsets = _find_split_offsets(data, text_offsets)
        dict_encoded = binary_array(data, byte_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return EncodedPieces(
            data,
            byte_offsets,
            ids.view("<u4"),
            id_offsets // 4,
            np.searchsorted(byte_offsets, text_offsets),
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and each text's offset into them."""
        pieces = self.pieces(texts)
        offsets = pieces.id_offsets[pieces.bounds]
        return np.insert(pieces.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces as bytes. Cache hits are compared by value to rule out hash collisions."""
        if (
            0
            < len(pieces)
            <= min(len(self._pieces) // _COPIES_PER_ENCODING, _PIECES_PER_CALL)
        ):
            return self._encode(pieces)
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget_older_half()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, pieces.to_numpy(False)),
            np.uint64,
            len(pieces),
        )
        order = np.argsort(hashes)
        cache_indices = np.full(len(pieces), -1)
        if len(self._pieces):
            candidates = self._places[np.searchsorted(self._hashes[:-1], hashes[order])]
            cache_indices[order] = np.where(
                pc.equal(self._pieces.take(candidates), pieces.take(order)),
                candidates,
                -1,
            )
        if len(misses := order[cache_indices[order] < 0]):
            cache_indices[misses] = self._remember(pieces.take(misses), hashes[misses])
        self._calls += 1
        self._last_used[cache_indices] = self._calls
        return self._ids.take(cache_indices)

    def _remember(self, pieces: pa.Array, sorted_hashes: np.ndarray) -> np.ndarray:
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(False)
        words = pieces.filter(is_plain)
        other_pieces = pieces.filter(~is_plain)
        cache_indices = (
            len(self._pieces)
            + np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        ids = *map(self._encode_words, _batch_pieces(words)), *map(
            self._encode, _batch_pieces(other_pieces)
        )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, words, other_pieces]
        ), pa.concat_arrays([self._ids, *ids])
        self._last_used = np.append(self._last_used, np.zeros(len(pieces), np.int32))
        insert_at = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes, self._places = np.insert(
            self._hashes, insert_at, sorted_hashes
        ), np.insert(self._places, insert_at, cache_indices)
        return cache_indices

    def _forget_older_half(self) -> None:
        retained = np.argsort(self._last_used, kind="stable")[
            len(self._last_used) // 2 + 1 :
        ]
        old_to_new = np.full(len(self._last_used), -1, np.int32)
        old_to_new[retained] = np.arange(len(retained))
        self._pieces, self._ids = self._pieces.take(retained), self._ids.take(retained)
        self._last_used, cache_indices = (
            self._last_used[retained],
            old_to_new[self._places],
        )
        self._hashes, self._places = (
            self._hashes[cache_indices >= 0],
            cache_indices[cache_indices >= 0],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as one concatenated text, which takes half the time.

        Falls back to encoding them separately if the tokenizer finds a different number of words.
        """
        text = to_byte_buffer(words)[0].tobytes().decode(errors="replace")
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        starts = run_starts(np.array(encoding.word_ids))
        return (
            binary_array(ids, np.append(starts, len(ids)))
            if len(starts) == len(words)
            else self._encode(words)
        )

    def _encode(self, pieces: pa.Array) -> pa.Array:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())


class BroadcastTokenizer:
    """A tokenizer definition that is read on the driver and broadcast, so executors don't need the file.

    ``path`` defaults to ``DEFAULT_TOKENIZER_FILE`` in the folder set by the ``TOKENIZER_DIR`` environment variable.
    Special tokens are not added, but any that appear literally in a text are recognised, as is the default in the
    ``tokenizers`` library.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> CachingEncoder:
        """Return the worker's encoder, which is stored in the broadcast value so that later tasks reuse its cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        return worker_state["encoder"]


def _batch_pieces(pieces: pa.Array) -> list[pa.Array]:
    return [
        pieces.slice(start, _PIECES_PER_CALL)
        for start in range(0, len(pieces), _PIECES_PER_CALL)
    ]


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find the offsets of text boundaries, ASCII whitespace after non-whitespace, and punctuation after a Latin-1 letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero((data[1:] < 0x40) & (data[:-1] > 0x20)) + 1
    next_byte = data[candidates]
    prev_byte = data[candidates - 1]
    prev_two_bytes = data[candidates - 2].astype(np.uint16) << 8 | prev_byte
    is_space = ((next_byte == 0x20) | (next_byte - np.uint8(0x09) < 5)) & ~np.isin(
        prev_two_bytes, _UNICODE_SPACE_SUFFIXES, kind="table"
    )
    # U+00C0 to U+00FF have the UTF-8 lead byte C3. All are letters except the multiplication and division signs.
    is_letter = ((prev_byte | 0x20) - np.uint8(ord("a")) < 26) | (
        prev_two_bytes >> 8 == 0xC3
    ) & (prev_byte | 0x20 != 0xB7)
    is_boundary[candidates] = is_space | is_letter & np.isin(
        next_byte, list(_PUNCTUATION), kind="table"
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

"""Tokenise a batch of texts into words and shingles, represented as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotejo.llm.batches import lengths_to_offsets, ranges, wrap_texts, to_utf8_buffer

SPACE = ord(" ")
# The odd integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WHITESPACE_TO_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_SYMBOLS_TO_SPACE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + HASH_MULTIPLIER
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class HashedTexts:
    """Word or shingle hashes for a batch of texts, stored as a flat array with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of hashes in each text."""
        return np.diff(self.offsets)

    def shingles(self, width: int) -> HashedTexts:
        """Return all shingles of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
        padded_offsets = lengths_to_offsets(self.lengths + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[ranges(padded_offsets[:-1], self.lengths)] = self.values
        counts = np.maximum(self.lengths - width + 1, np.minimum(self.lengths, 1))
        return HashedTexts(
            hash_ngrams(padded, width)[ranges(padded_offsets[:-1], counts)],
            lengths_to_offsets(counts),
        )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_ngrams]
    for offset in range(1, width):
        combined = combined * HASH_MULTIPLIER + hashes[offset : offset + num_ngrams]
    return mix64(combined)


def hash_whitespace_tokens(texts: pa.Array) -> HashedTexts:
    """Split on ASCII whitespace and hash the ASCII-lowercased tokens."""
    return _words(texts, _WHITESPACE_TO_SPACE)


def hash_alphanumeric_tokens(texts: pa.Array) -> HashedTexts:
    """Hash the alphanumeric tokens, ignoring case."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return _words(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7f\pL\pM\pN]", " "),
        _SYMBOLS_TO_SPACE,
    )


def _words(texts: pa.Array, translation_table: bytes) -> HashedTexts:
    """Split texts into words and hash each word by summing the hashes of its 8-byte chunks."""
    data, offsets = to_utf8_buffer(wrap_texts(texts, "", " "))
    data = data.translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    chunk_counts = (ends - starts + 7) >> 3
    positions = np.repeat(starts, chunk_counts) + 8 * ranges(0, chunk_counts)
    remaining = (np.repeat(ends, chunk_counts) - positions).astype(np.uint64)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[positions]
    trimmed_chunks = chunks << (8 * (8 - np.minimum(remaining, 8)))
    prefix_sums = np.cumsum(mix64(trimmed_chunks + remaining * HASH_MULTIPLIER))[
        np.cumsum(chunk_counts) - 1
    ]
    return HashedTexts(
        np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(starts, offsets)
    )

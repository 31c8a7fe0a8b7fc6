"""Byte-level BPE encoding and decoding, using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that re-encoding its
bytes yields the same pair (Berglund and van der Merwe, 2023). Among the tokens ending at a given byte, exactly one is
therefore compatible with the last token of the preceding prefix. A table of these last tokens represents the encoding
of every prefix. Appending bytes only adds entries, and an edit preserves all entries before it.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Hashable, Mapping, Sequence
from itertools import compress, count, pairwise
from math import inf
from operator import ne
from pathlib import Path
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cotejo.llm.batches import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffer,
    with_arrow_columns,
)

# Pre-tokenization pattern published with the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Whitespace after non-whitespace always marks a piece boundary, regardless of the surrounding text.
_SAFE_BOUNDARY_PATTERN = r"\S\s"
# UTF-8 lead bytes of all non-ASCII whitespace, for two-byte and three-byte sequences.
_TWO_BYTE_BLANKS = [0xC2]
_THREE_BYTE_BLANKS = [0xE1, 0xE2, 0xE3]
_BYTES_PER_SLICE = 4 * 2**20
_BYTES_PER_MEMO = 64 * 2**20
_START = -1


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its ID per line. Lower IDs are merged first."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class _BoundedCache(dict):
    """Memoization cache that computes values on first access and evicts all entries when over its memory limit."""

    def __init__(self, compute: Callable) -> None:
        self._compute, self._bytes = compute, 0

    def __missing__(self, key: Hashable) -> object:
        if self._bytes + getsizeof(self) > _BYTES_PER_MEMO:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute(key)
        self._bytes += getsizeof(key) + getsizeof(value)
        return value


class Tokenizer:
    """Byte-level BPE tokenizer. The ranks must include all 256 single bytes. Special tokens are not supported."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("The ranks must include every single byte.")
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [self._bytes.get(rank) for rank in range(max(self._bytes) + 1)], pa.binary()
        )
        self._beginnings = {
            token[:end] for token in ranks for end in range(len(token) + 1)
        }
        self._longest = max(map(len, ranks))
        self._recent = b"", [_START]
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._states, self._merges = _BoundedCache(self._state), _BoundedCache(
            self._merge_history
        )
        self._fits, self._packed = _BoundedCache(self._stay_apart), _BoundedCache(
            self._packed_ids
        )

    def _merge_history(self, token: int) -> list[tuple[bytes, bytes, float]]:
        """Return ``(first part, last part, next merge rank)`` for each BPE step on a token's bytes."""
        parts = [bytes([byte]) for byte in self._bytes[token]]
        history = []
        while True:
            merges = (
                (self._ranks.get(a + b, inf), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            rank, index = min(merges, default=(inf, 0))
            history.append((parts[0], parts[-1], rank))
            if rank == inf:
                return history
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check whether two tokens are compatible: both are fully built before any merge crosses their boundary."""
        if pair[0] == _START:
            return True
        left_steps = iter(self._merges[pair[0]])
        right_steps = iter(self._merges[pair[1]])
        (_, left_suffix, left_rank), (right_prefix, _, right_rank) = next(
            left_steps
        ), next(right_steps)
        while (
            not left_rank
            > self._ranks.get(left_suffix + right_prefix, inf)
            <= right_rank
        ):
            if right_rank < left_rank:
                right_prefix, _, right_rank = next(right_steps)
            elif left_rank < inf:
                _, left_suffix, left_rank = next(left_steps)
            else:
                return True
        return False

    def _state(self, suffix: bytes) -> tuple[_BoundedCache, list[tuple[int, int]]]:
        """Build a state of the token-matching automaton: its byte transitions and the tokens ending at it."""

        def get_next_state(byte: int) -> tuple:
            extended = suffix + bytes([byte])
            return self._states[
                next(
                    extended[i:]
                    for i in range(len(extended))
                    if extended[i:] in self._beginnings
                )
            ]

        candidates = [
            suffix[i:] for i in range(len(suffix)) if suffix[i:] in self._ranks
        ]
        reachable = [
            token
            for token in candidates
            if self._merges[self._ranks[token]][-1][0] == token
        ]
        return _BoundedCache(get_next_state), [
            (self._ranks[token], -len(token)) for token in reachable
        ]

    def last_tokens(
        self, data: bytes, prefix_table: Sequence[int] = (_START,)
    ) -> list[int]:
        """Return a table whose entry ``i`` is the last token of ``data[:i]``, reusing all of ``prefix_table``."""
        table = list(prefix_table)
        is_compatible = self._fits
        prefix_len = len(prefix_table) - 1
        transitions, _ = self._states[b""]
        for byte in data[max(prefix_len - self._longest, 0) : prefix_len]:
            transitions, _ = transitions[byte]
        for byte in data[prefix_len:]:
            transitions, matches = transitions[byte]
            for token, offset in matches:
                if offset == -1 or is_compatible[table[offset], token]:
                    table.append(token)
                    break
        return table

    def tokens_of(self, table: Sequence[int]) -> list[int]:
        """Reconstruct the token sequence by backtracking through a last-token table."""
        tokens, end = [], len(table) - 1
        while end:
            tokens.append(token := table[end])
            end -= len(self._bytes[token])
        return tokens[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one piece, reusing the previous piece's last-token table for their common prefix."""
        data, (prev_data, table) = piece.encode(), self._recent
        if data in self._ranks:
            return array("i", [self._ranks[data]]).tobytes()
        prefix_len = next(
            compress(count(), map(ne, data, prev_data)), min(len(data), len(prev_data))
        )
        self._recent = data, (table := self.last_tokens(data, table[: prefix_len + 1]))
        return array("i", self.tokens_of(table)).tobytes()

    def _packed_ids(self, text: str) -> bytes:
        if text.removeprefix(" ").isalpha() or len(pieces := self._split(text)) == 1:
            return self._encode_piece(text)
        return b"".join(map(self._packed.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token IDs."""
        return np.frombuffer(self._packed_ids(text), np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts. Each distinct word is encoded once, in sorted order to reuse prefix tables."""
        words, offsets = _words(texts)
        dict_encoded = words.dictionary_encode()
        sort_order = pc.sort_indices(dict_encoded.dictionary)
        distinct_words = dict_encoded.dictionary.take(sort_order).to_numpy(
            zero_copy_only=False
        )
        packed = pa.array(
            map(self._packed.__getitem__, distinct_words), pa.large_binary()
        )
        ids, byte_offsets = to_utf8_buffer(
            packed.take(np.argsort(sort_order)[dict_encoded.indices])
        )
        return to_list_array(np.frombuffer(ids, np.int32), byte_offsets[offsets] // 4)

    def edit(
        self, text: str, ids: np.ndarray, start: int, end: int, replacement: str
    ) -> np.ndarray:
        """Return the token IDs after replacing ``text[start:end]``, re-encoding only the words around the edit."""
        left_boundary = regex.search(
            _SAFE_BOUNDARY_PATTERN, text, regex.REVERSE, endpos=start
        )
        right_boundary = regex.search(_SAFE_BOUNDARY_PATTERN, text, pos=end)
        span_start = left_boundary.start() + 1 if left_boundary else 0
        span_end = right_boundary.start() + 1 if right_boundary else len(text)
        byte_offsets = lengths_to_offsets(
            pc.binary_length(self._spellings.take(ids)).to_numpy()
        )
        token_start, token_end = np.searchsorted(
            byte_offsets,
            [len(text[:span_start].encode()), len(text[:span_end].encode())],
        )
        return np.concatenate(
            [
                ids[:token_start],
                self.encode(text[span_start:start] + replacement + text[end:span_end]),
                ids[token_end:],
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or null if the list is null or contains a null or unknown ID."""
        values = ids.values
        in_range_ids = pc.if_else(
            pc.and_(pc.greater_equal(values, 0), pc.less(values, len(self._spellings))),
            values,
            None,
        )
        decoded = pc.binary_join(
            to_list_array(self._spellings.take(in_range_ids), ids.offsets.to_numpy()),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and the word offset of each text.

    Splits occur before a space or line feed only when the preceding character is guaranteed not to be whitespace.
    """
    raw, offsets = to_utf8_buffer(texts)
    data = np.frombuffer(raw, np.uint8)
    candidates = 3 + np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n")))
    may_follow_whitespace = np.isin(data[candidates - 2], _TWO_BYTE_BLANKS) | np.isin(
        data[candidates - 3], _THREE_BYTE_BLANKS
    )
    boundaries = np.sort(
        np.concatenate(
            [
                candidates[(data[candidates - 1] > ord(" ")) & ~may_follow_whitespace],
                offsets,
            ]
        )
    )
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw)
    )
    return words, np.searchsorted(boundaries, offsets)


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. With ``round_trip``, also add the ``decoded`` bytes.

    Null texts are treated as empty and produce no tokens. Rows are encoded independently, so duplicates and nulls
    elsewhere have no effect. Existing columns with the output names are replaced.
    """

    def build_kernel() -> Callable[[pa.RecordBatch], Columns]:
        tokenizer = Tokenizer(ranks)

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            ids = tokenizer.encode_all(batch["text"].fill_null(""))
            return [ids, tokenizer.decode(ids)] if round_trip else [ids]

        return encode_batch

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return with_arrow_columns(docs, ["text"], build_kernel, schema, _BYTES_PER_SLICE)


def decode_tokens(rows: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into ``decoded`` bytes, or null if the list is null or contains a null or unknown ID."""

    def build_kernel() -> Callable[[pa.RecordBatch], Columns]:
        tokenizer = Tokenizer(ranks)
        return lambda batch: [tokenizer.decode(batch["token_ids"])]

    return with_arrow_columns(rows, ["token_ids"], build_kernel, "decoded binary")


def apply_edits(rows: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``edited_text`` and ``edited_ids`` to rows with ``text`` and ``token_ids``, re-encoding incrementally.

    Code points in ``[edit_start, edit_end)`` are replaced with ``replacement``. A null start appends to the text.
    Positions are clamped to the text bounds, an end that is null or before the start is set to the start, and null
    texts are treated as empty.
    """
    input_cols = ["text", "token_ids", "edit_start", "edit_end", "replacement"]

    def build_kernel() -> Callable[[pa.RecordBatch], Columns]:
        tokenizer = Tokenizer(ranks)

        def edit_batch(batch: pa.RecordBatch) -> Columns:
            edited_texts, edited_ids = [], []
            for text, ids, start, end, replacement in zip(
                *(batch[name].to_pylist() for name in input_cols)
            ):
                text, replacement = text or "", replacement or ""
                start = len(text) if start is None else min(max(start, 0), len(text))
                end = min(max(end or 0, start), len(text))
                original_ids = (
                    tokenizer.encode(text) if ids is None else np.array(ids, np.int32)
                )
                edited_texts.append(text[:start] + replacement + text[end:])
                edited_ids.append(
                    tokenizer.edit(text, original_ids, start, end, replacement)
                )
            return [
                edited_texts,
                to_list_array(
                    np.concatenate(edited_ids),
                    lengths_to_offsets([len(ids) for ids in edited_ids]),
                ),
            ]

        return edit_batch

    return with_arrow_columns(
        rows, input_cols, build_kernel, "edited_text string, edited_ids array<int>"
    )

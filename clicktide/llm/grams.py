"""Hash the words and word n-grams of a batch of texts into flat arrays of 64-bit values."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ngrams(NamedTuple):
    """N-gram occurrences as parallel arrays: hash, row in the batch and starting word position."""

    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray

    def take(self, indexer: np.ndarray) -> Ngrams:
        return Ngrams(*(values[indexer] for values in self))

    @staticmethod
    def concatenate(parts: list[Ngrams]) -> Ngrams:
        return Ngrams(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class WordHashes:
    """Hashes of ASCII-lowercased words. Text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordHashes:
        # Pad with spaces to separate the texts and keep 8-byte reads in bounds at any word.
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), "", " " * 8
        )
        offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2]
        return cls(
            _hash_ranges(data, starts, ends - starts), np.searchsorted(starts, offsets)
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    @cached_property
    def positions(self) -> np.ndarray:
        return concat_ranges(self.lengths).astype(np.int32)

    def of_row(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def ngrams(self, n: int) -> Ngrams:
        """Return all n-grams of ``n`` words in order, without crossing text boundaries."""
        starts = np.flatnonzero(self.positions + n <= self.lengths[self.rows])
        hashes = _hash_windows(self.hashes, n)[starts].view(np.int64)
        return Ngrams(hashes, self.rows[starts], self.positions[starts])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and every row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return mask


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks, vectorized across all ranges."""
    unaligned = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return _mix_hashes(
            _mix_hashes(unaligned[offsets] << excess_bits) + remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_chunks)
    chunk_offsets = 8 * (concat_ranges(extra_chunks) + 1)
    np.add.at(
        hashes,
        range_ids,
        hash_chunks(
            starts[range_ids] + chunk_offsets, lengths[range_ids] - chunk_offsets
        ),
    )
    return hashes


def _hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of size ``n`` from its two halves, which overlap if ``n`` is odd."""
    if n == 1:
        return hashes
    half_hashes = _hash_windows(hashes, (n + 1) // 2)
    offset = n // 2
    return _mix_hashes(
        half_hashes[:-offset] * _GOLDEN_RATIO_64 + half_hashes[offset:] + np.uint64(n)
    )

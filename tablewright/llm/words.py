"""Vectorised word splitting and hashing on the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)

# The two sets of bytes that can separate words.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Word ``i`` spans ``sizes[i]`` bytes from ``starts[i]``; text ``j`` starts at word ``offsets[j]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> Words:
        """Split the texts on separator bytes. ``lower`` lowercases ASCII letters only."""
        content = RaggedArray.of_bytes(texts)
        raw = content.values.tobytes()
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(raw.translate(word_byte_table), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[content.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        # The padding lets the last word be read eight bytes at a time.
        data = np.frombuffer(
            (raw.translate(_LOWER_CASE) if lower else raw) + bytes(8), np.uint8
        )
        return cls(
            data, starts, ends - starts, np.searchsorted(starts, content.offsets)
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            value = blocks[starts] & _LEADING_BYTE_MASKS[np.minimum(sizes, 8)]
            return mix64(value + sizes.view(np.uint64) * _GOLDEN_RATIO_64)

        hashes = hash_blocks(self.starts, self.sizes)
        long_words = np.flatnonzero(self.sizes > 8)
        n_extra_blocks = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        byte_offsets = 8 * ranges(1, n_extra_blocks)
        extra_hashes = hash_blocks(
            self.starts[word_indices] + byte_offsets,
            self.sizes[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return RaggedArray(hashes, self.offsets)

    def distinct(self) -> tuple[RaggedArray, RaggedArray]:
        """Return the bytes of the distinct words and each text's indices into them."""
        unique_positions, codes = factorize(self.hashes().values)
        return self.spelled(unique_positions), RaggedArray(codes, self.offsets)

    def spelled(self, indices: np.ndarray) -> RaggedArray:
        """Return the bytes of the words at ``indices``."""
        sizes = self.sizes[indices]
        return RaggedArray.of_lengths(
            self.data[ranges(self.starts[indices], sizes)], sizes
        )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning one position per distinct value and each value's code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_positions = np.empty(len(encoded.dictionary), np.int64)
    unique_positions[codes] = np.arange(len(codes))
    return unique_positions, codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every bit affects all others."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _GOLDEN_RATIO_64 + second)


def ngram_hashes(word_hashes: RaggedArray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Only valid where :func:`has_full_ngram` is true."""
    hashes = word_hashes.values.copy()
    for step in range(1, n):
        hashes[:-step] = chain(hashes[:-step], word_hashes.values[step:])
    return hashes


def has_full_ngram(words: RaggedArray, n: int) -> np.ndarray:
    """Return whether the n-gram starting at each word fits within its text."""
    mask = np.ones(len(words.values), bool)
    n_trailing = np.minimum(words.lengths, n - 1)
    mask[ranges(words.offsets[1:] - n_trailing, n_trailing)] = False
    return mask


def distinct_per_text(items: RaggedArray) -> RaggedArray:
    """Deduplicate each text's values and sort them in ascending order."""
    values = items.values.copy()
    for start, end in pairwise(items.offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[items.offsets[:-1][items.lengths > 0]] = True
    return RaggedArray(values, items.offsets).where(is_first)


def shingle_sets(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Return each text's distinct ``n``-word shingles as sorted signed hashes.

    A text with fewer than ``n`` words forms a single shingle, and a text with no words has none.
    """
    hashes = ngram_hashes(word_hashes, n)
    is_shingle = has_full_ngram(word_hashes, n)
    for length in range(1, n):
        starts = word_hashes.offsets[:-1][word_hashes.lengths == length]
        hashes[starts] = reduce(
            chain, (word_hashes.values[starts + step] for step in range(length))
        )
        is_shingle[starts] = True
    return distinct_per_text(
        RaggedArray(hashes.view(np.int64), word_hashes.offsets).where(is_shingle)
    )

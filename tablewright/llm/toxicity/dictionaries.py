"""Toxic and ordinary zstandard dictionaries, and the compression cost of text windows under each."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence, Sized
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tablewright.llm.ragged import RaggedArray
from tablewright.llm.words import NOT_ALPHANUMERIC, Words, factorize

# zstd stores tiny inputs raw. This suffix always compresses, so the window before it does too.
_WINDOW_SUFFIX = b" " + bytes(24)
_FILLER = b"\x01" * 8
_COMPRESSION_LEVEL = 6


class Thresholds(NamedTuple):
    """A window is toxic if the toxic dictionary saves at least ``saving`` bytes and needs at most ``rest``."""

    saving: int
    rest: int


@dataclass(frozen=True)
class Dictionaries:
    """The contents of two raw-content dictionaries, for windows of ``window_words`` words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    @classmethod
    def train(
        cls,
        toxic_windows: pa.Array,
        ordinary_windows: pa.Array,
        window_words: int,
        n_bytes: int,
    ) -> Dictionaries:
        """Build each dictionary from the windows of its class, which must be ranked best first.

        Half of the ordinary dictionary is reserved for rarer windows that are spelled like toxic ones.
        """
        ordinary_windows = ordinary_windows.filter(
            pc.invert(pc.is_in(ordinary_windows, toxic_windows))
        )
        common = _truncate_to_bytes(ordinary_windows, n_bytes // 2)
        initial = cls(
            _build_dictionary_content(_truncate_to_bytes(toxic_windows, n_bytes)),
            _build_dictionary_content(common),
            window_words,
        )
        remaining = ordinary_windows[len(common) :]
        is_confusable = (
            _compute_compression_costs(initial.ordinary, remaining)
            - _compute_compression_costs(initial.toxic, remaining)
            > 1
        )
        confusable = _truncate_to_bytes(remaining.filter(is_confusable), n_bytes // 2)
        return cls(
            initial.toxic,
            _build_dictionary_content(pa.concat_arrays([common, confusable])),
            window_words,
        )

    def count_toxic(
        self, texts: pa.Array, thresholds: Sequence[Thresholds]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's window count and its toxic window count under each threshold pair."""
        return WindowCounter(self, thresholds).count(texts)

    def judge(self, windows: pa.Array, thresholds: Sequence[Thresholds]) -> np.ndarray:
        """Return whether each window is toxic under each threshold pair."""
        toxic_cost = _compute_compression_costs(self.toxic, windows)
        saving = np.zeros(len(windows), np.int64)
        is_candidate = toxic_cost <= max(threshold.rest for threshold in thresholds)
        saving[is_candidate] = (
            _compute_compression_costs(self.ordinary, windows.filter(is_candidate))
            - toxic_cost[is_candidate]
        )
        return np.column_stack(
            [(saving >= max(t.saving, 1)) & (toxic_cost <= t.rest) for t in thresholds]
        )


@dataclass(frozen=True)
class WindowCounter:
    """Counts toxic windows in successive batches of texts, caching recent classifications.

    The cache is direct-mapped: a window's hash selects one of a fixed number of slots. A window
    evicted by a collision is compressed again, so the counts never depend on earlier batches.
    """

    dictionaries: Dictionaries
    choices: Sequence[Thresholds]
    n_slots: int = 1 << 22

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        """The cache: a hash and one bit per threshold pair in each slot, allocated lazily in the task."""
        n_bytes = math.ceil(len(self.choices) / 8)
        return np.zeros(self.n_slots, np.uint64), np.zeros(
            (self.n_slots, n_bytes), np.uint8
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's window count and its toxic window count under each threshold pair."""
        return self.count_in(split_words(texts))

    def count_in(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`count`, but on :func:`split_words` output, which all window sizes can share."""
        windows = _build_windows(words, self.dictionaries.window_words)
        flags = RaggedArray(self._verdicts(windows), windows.offsets)
        flagged = flags.where(flags.values.any(axis=1))
        is_toxic = np.unpackbits(flagged.values, axis=1, count=len(self.choices))
        return flags.lengths, np.column_stack(
            [flagged.sums(column) for column in is_toxic.T]
        )

    def _verdicts(self, windows: Words) -> np.ndarray:
        cached_hashes, cached_flags = self._memory
        hashes = windows.hashes().values
        slots = (hashes % self.n_slots).view(np.int64)
        flags = cached_flags.take(slots, axis=0)
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        unique_positions, codes = factorize(hashes[misses])
        new_positions = misses[unique_positions]
        is_toxic = self.dictionaries.judge(
            windows.spelled(new_positions).to_bytes(), self.choices
        )
        new_flags = np.packbits(is_toxic, axis=1)
        flags[misses] = new_flags.take(codes, axis=0)
        cached_hashes[slots[new_positions]] = hashes[new_positions]
        has_slot = cached_hashes[slots[new_positions]] == hashes[new_positions]
        cached_flags[slots[new_positions[has_slot]]] = new_flags[has_slot]
        return flags


def split_words(texts: pa.Array) -> Words:
    """Split the texts into lowercase words."""
    return Words.split(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def split_windows(texts: pa.Array, window_words: int) -> Words:
    """Return the lowercase sliding window starting at each word, truncated at the end of its text."""
    return _build_windows(split_words(texts), window_words)


def _build_windows(words: Words, window_words: int) -> Words:
    if window_words == 1:
        return words
    text_ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
    last_word = np.minimum(np.arange(len(text_ends)) + window_words, text_ends) - 1
    return words._replace(
        sizes=words.starts[last_word] + words.sizes[last_word] - words.starts
    )


def _truncate_to_bytes(windows: pa.Array, n_bytes: int) -> pa.Array:
    sizes = pc.binary_length(windows).to_numpy() + len(b"  \0")
    return windows[: np.searchsorted(np.cumsum(sizes), n_bytes)]


def _build_dictionary_content(windows: pa.Array) -> bytes:
    """Concatenate the windows with the top-ranked last, where back-references are shortest."""
    return (
        b"".join(b" %b \0" % window for window in reversed(windows.to_pylist()))
        + _FILLER
    )


def _compute_compression_costs(
    dictionary_content: bytes, windows: pa.Array
) -> np.ndarray:
    """Return each window's compressed size in bytes, minus that of an empty window."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            dictionary_content, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL, min_match=3, write_content_size=False
        ),
    )
    padded = pc.binary_join_element_wise(b" ", windows, _WINDOW_SUFFIX, b"")
    lengths = np.fromiter(
        map(len, _compress_each(compressor, padded)), np.int64, len(padded)
    )
    return lengths - len(compressor.compress(b" " + _WINDOW_SUFFIX))


def _compress_each(
    compressor: zstandard.ZstdCompressor, values: pa.Array
) -> Iterable[Sized]:
    """Compress each value separately, in one call on the Arrow buffer if the backend supports it."""
    if not len(values) or "multi_compress_to_buffer" not in zstandard.backend_features:
        return map(compressor.compress, values.to_pylist())
    content = RaggedArray.of_bytes(values)
    segments = np.column_stack([content.offsets[:-1], content.lengths]).tobytes()
    buffer = zstandard.BufferWithSegments(content.values, segments)
    return compressor.multi_compress_to_buffer(buffer)

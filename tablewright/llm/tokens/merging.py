"""Vectorized byte-pair encoding (BPE) over a batch of sequences.

All sequences are stored in one ragged array. In each iteration, every sequence merges its own
lowest-ranked pair, and sequences with no applicable merges are removed from the active set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tablewright.llm.ragged import RaggedArray, ranges, run_start_mask


class MergeRules:
    """BPE merge rules as ``(left, right, merged)`` symbol ids, ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(rules, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(_pair_keys(left, right))
        self._no_rule = len(rules)
        # Merging all occurrences of a pair at once is correct only if no merge creates a lower-ranked pair.
        rank_by_symbol = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        if any(
            rank_by_symbol.get(symbol, -1) >= rank
            for rank, rule in enumerate(rules)
            for symbol in rule[:2]
        ):
            raise ValueError("a merge uses a symbol that only a later merge makes")

    def apply(self, sequences: RaggedArray) -> RaggedArray:
        """Return the symbols of each sequence after applying all merges."""
        symbols = sequences.values.astype(np.int32)
        seq_ids = sequences.owners().astype(np.int32)
        ranks = self._ranks(symbols, seq_ids, np.arange(len(symbols)))
        # Each finished sequence is written to the output buffer at its original offset.
        output = np.empty_like(symbols)
        lengths = np.zeros_like(sequences.lengths)
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(seq_ids))
            active_lengths = np.diff(starts, append=len(symbols))
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, active_lengths)
            keep_mask = target_ranks < self._no_rule

            is_done = min_ranks == self._no_rule
            done_ids = seq_ids[starts[is_done]]
            lengths[done_ids] = active_lengths[is_done]
            output[ranges(sequences.offsets[done_ids], lengths[done_ids])] = symbols[
                ~keep_mask
            ]

            merge_positions = _drop_overlaps(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            ranks[merge_positions], keep_mask[merge_positions + 1] = -1, False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            seq_ids = seq_ids[keep_indices]
            ranks = ranks[keep_indices]
            new_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate(
                [new_positions, new_positions[new_positions > 0] - 1]
            )
            ranks[stale_positions] = self._ranks(symbols, seq_ids, stale_positions)
        return RaggedArray.of_lengths(
            output[ranges(sequences.offsets[:-1], lengths)], lengths
        )

    def _ranks(
        self, symbols: np.ndarray, seq_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            _pair_keys(symbols[positions], symbols[next_positions])
        )
        is_mergeable = (
            (ranks >= 0)
            & (next_positions > positions)
            & (seq_ids[next_positions] == seq_ids[positions])
        )
        return np.where(is_mergeable, ranks, self._no_rule).astype(np.int32)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 0x9E3779B1 + right


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in ``aaaa``), starting from the left."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]

"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of words, the k-gram with the minimum hash is selected as a fingerprint, so
texts that share a window also share a fingerprint within it. Documents are joined to the benchmark
on fingerprint. Each match is expanded to the few windows that contain it, and only windows that
also occur in a benchmark item are kept.

Both joins use deduplicated benchmark keys, so boilerplate common to many items and documents does
not cause a many-to-many join explosion. Item ids are looked up last, for confirmed matches only.

Tasks first prefilter their fingerprints with a fixed-size bitmap, which keeps nearly all of the
corpus out of the join regardless of benchmark size.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.ragged import RaggedArray
from tablewright.llm.rows import (
    TEXT,
    join_results,
    spread,
    sanitized_text,
    with_struct_fields,
    with_row_key,
)
from tablewright.llm.tasks import Fields, map_texts
from tablewright.llm.words import NOT_ALPHANUMERIC, Words, ngram_hashes, has_full_ngram
from tablewright.operators.relational.joins import join_lookup
from tablewright.workspace import broadcast_if_small, stage

_SCHEMA = """n_words bigint, seeds array<struct<
    fingerprint bigint, span int, position bigint, before array<bigint>, after array<bigint>>>"""


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z
    lowercased. ``gram_words`` and ``bitmap_bits`` affect performance but not results.
    """

    window_words: int = 10
    gram_words: int = 6
    bitmap_bits: int = 1 << 27

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words, self.bitmap_bits) < 1:
            raise ValueError("windows, grams and the bitmap must not be empty")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` is how many of the document's ``n_words`` fall in a matching window; any match makes
    it ``contaminated``. ``spans`` holds the matched ranges as end-exclusive word offsets, and
    ``items`` the sorted ids of the matched items, as strings. Texts with no words never match.
    Items with the same id are treated as one. Items with a null id count toward ``n_hit`` but are
    not listed in ``items``.
    """
    keyed_docs, key = with_row_key(docs)
    word_counts, matches, item_windows = _search(keyed_docs, key, benchmark, config)
    item_matches = _join_benchmark(
        matches.select(key, "window").distinct(), item_windows, "window"
    )
    items = item_matches.groupBy(key).agg(
        F.array_sort(F.collect_set("item_id")).alias("items")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    results = word_counts.join(
        _compute_coverage(matches, key).join(items, key), key, "left"
    ).select(
        key,
        "n_words",
        *named(
            n_hit=n_hit,
            spans=F.coalesce("spans", F.array()),
            items=F.coalesce("items", F.array()),
            contaminated=n_hit > 0,
        ),
    )
    return join_results(keyed_docs, results, key)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop documents that share a window with the benchmark, leaving other rows unchanged."""
    keyed_docs, key = with_row_key(docs)
    _, matches, _ = _search(keyed_docs, key, benchmark, config)
    contaminated_keys = stage(matches.select(key).distinct())
    return join_results(
        keyed_docs, broadcast_if_small(contaminated_keys), key, "left_anti"
    )


def _search(
    docs: DataFrame, key: str, benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document word counts, matching windows with their offsets, and each item's windows."""
    items = with_struct_fields(benchmark.select("item_id", TEXT), _item_seeds(config))
    item_seeds = stage(items.select(F.col("item_id").cast("string"), F.inline("seeds")))
    fingerprinted = with_struct_fields(
        spread(docs.select(key, TEXT)), _document_seeds(item_seeds, config)
    )
    staged_docs = stage(fingerprinted.drop(TEXT))

    doc_seeds = staged_docs.select(key, F.inline("seeds"))
    candidates = _join_benchmark(
        doc_seeds, item_seeds.select("fingerprint"), "fingerprint"
    )
    item_windows = _expand_seeds_to_windows(item_seeds, "item_id").select(
        "window", "item_id"
    )
    matches = _join_benchmark(
        _expand_seeds_to_windows(candidates, key),
        item_windows.select("window"),
        "window",
    )
    return staged_docs.select(key, "n_words"), stage(matches), item_windows


def _join_benchmark(df: DataFrame, benchmark_df: DataFrame, on: str) -> DataFrame:
    """Join to the deduplicated benchmark rows, broadcasting if small and salting keys otherwise."""
    deduped_df = stage(benchmark_df.distinct())
    hinted_df = broadcast_if_small(deduped_df)
    return (
        join_lookup(df, deduped_df, on)
        if hinted_df is deduped_df
        else df.join(hinted_df, on)
    )


def _expand_seeds_to_windows(seeds: DataFrame, id_col: str) -> DataFrame:
    """Return the ``window`` hash, ``start`` and ``end`` of each window containing a seed k-gram."""
    context_size = F.size("before")
    lead = F.col("lead")
    context = [F.slice("before", 1, lead), F.slice("after", 1, context_size - lead)]
    window = F.xxhash64("fingerprint", "span", lead, *context)
    start = F.col("position") - lead
    exploded = seeds.withColumn("lead", F.explode(F.sequence(F.lit(0), context_size)))
    return exploded.select(
        id_col, *named(window=window, start=start, end=start + F.col("span"))
    )


def _compute_coverage(matches: DataFrame, key: str) -> DataFrame:
    """Merge each document's matching windows into ``spans`` and count their words as ``n_hit``."""
    windows = matches.groupBy(key).agg(
        F.collect_set(F.struct("start", "end")).alias("windows")
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return windows.select(key, _merged(F.col("windows")).alias("spans")).withColumn(
        "n_hit", n_hit
    )


def _item_seeds(config: WinnowingConfig) -> Column:
    """Compute each benchmark item's fingerprints, using that item's window length."""

    def compute_seeds(texts: pa.Array) -> Fields:
        words = Words.split(texts, NOT_ALPHANUMERIC, lower=True).hashes()
        item_spans = np.repeat(
            np.minimum(words.lengths, config.window_words), words.lengths
        )
        fingerprint_groups = []
        for span in np.unique(item_spans).tolist():
            positions, fingerprints = winnow(words, span, config.gram_words)
            matches_span = item_spans[positions] == span
            fingerprint_groups.append(
                (span, positions[matches_span], fingerprints[matches_span])
            )
        return _with_context(
            words, fingerprint_groups, config.gram_words, beyond_text=0
        )

    return map_texts(compute_seeds, _SCHEMA, sanitized_text())


def _document_seeds(item_seeds: DataFrame, config: WinnowingConfig) -> Column:
    """Compute document fingerprints for each window length in ``item_seeds``.

    A bitmap prefilter keeps only the fingerprints that may occur in ``item_seeds``.
    """
    spans = [row.span for row in item_seeds.select("span").distinct().collect()]
    n_blocks = -(-config.bitmap_bits // 64)
    bit_index = F.pmod("fingerprint", F.lit(64 * n_blocks))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    blocks = (
        item_seeds.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(mask)).toArrow()
    )
    bitmap = np.zeros(n_blocks, np.int64)
    bitmap[blocks.column(0).to_numpy()] = blocks.column(1).to_numpy()

    def compute_seeds(texts: pa.Array) -> Fields:
        words = Words.split(texts, NOT_ALPHANUMERIC, lower=True).hashes()
        fingerprint_groups = []
        for span in spans:
            positions, fingerprints = winnow(words, span, config.gram_words)
            bit_indices = fingerprints % (64 * n_blocks)
            may_match = (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 > 0
            fingerprint_groups.append(
                (span, positions[may_match], fingerprints[may_match])
            )
        return _with_context(
            words, fingerprint_groups, config.gram_words, beyond_text=1
        )

    return map_texts(compute_seeds, _SCHEMA, sanitized_text())


def winnow(
    words: RaggedArray, span: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum-hash k-gram (rightmost on ties)."""
    gram_words = min(span, gram_words)
    gram_hashes = ngram_hashes(words, gram_words).view(np.int64)
    min_hashes = gram_hashes.copy()
    min_offsets = np.zeros(len(gram_hashes), np.int32)
    for step in range(1, span - gram_words + 1):
        np.minimum(min_hashes[:-step], gram_hashes[step:], out=min_hashes[:-step])
        is_min = min_hashes[:-step] == gram_hashes[step:]
        np.maximum(
            min_offsets[:-step], is_min * np.int32(step), out=min_offsets[:-step]
        )
    starts = np.flatnonzero(has_full_ngram(words, span))
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[starts + min_offsets[starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, gram_hashes[positions]


def _with_context(
    words: RaggedArray,
    fingerprint_groups: Iterable[tuple[int, np.ndarray, np.ndarray]],
    gram_words: int,
    beyond_text: int,
) -> Fields:
    """Group fingerprints by text and attach the context words within window range, nearest first.

    Positions outside the text are padded with ``beyond_text``. The two sides of the join use
    different padding values, so padding never matches.
    """
    hashes = words.values.view(np.int64)
    text_index_chunks = []
    seeds = []
    for span, positions, fingerprints in fingerprint_groups:
        text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        text_start = words.offsets[text_indices, None]
        text_end = words.offsets[text_indices + 1, None]
        steps = np.arange(max(span - gram_words, 0))
        fields = {
            "fingerprint": fingerprints,
            "span": np.full(len(positions), span, np.int32),
            "position": positions - text_start[:, 0],
        }
        for side, deltas in {"before": -1 - steps, "after": gram_words + steps}.items():
            context_positions = positions[:, None] + deltas
            in_bounds = (text_start <= context_positions) & (
                context_positions < text_end
            )
            context = np.where(
                in_bounds, hashes.take(context_positions, mode="clip"), beyond_text
            )
            fields[side] = RaggedArray(
                context.ravel(), np.arange(len(positions) + 1) * len(steps)
            ).to_lists()
        text_index_chunks.append(text_indices)
        seeds.append(pa.StructArray.from_arrays(list(fields.values()), list(fields)))
    if not seeds:
        return {"n_words": words.lengths, "seeds": [[]] * len(words.lengths)}
    order = np.argsort(text_indices := np.concatenate(text_index_chunks))
    offsets = RaggedArray.of_owners(
        order, text_indices[order], len(words.lengths)
    ).offsets
    seeds_by_text = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(seeds).take(order)
    )
    return {"n_words": words.lengths, "seeds": seeds_by_text}


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a gap occurs wherever the next start exceeds an end.
    """
    starts = F.sort_array(spans.start)
    ends = F.sort_array(spans.end)

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(*named(start=start, end=end))

    candidate_gaps = F.zip_with(ends, F.slice(starts, 2, F.size(spans)), make_span)
    gaps = F.filter(candidate_gaps, lambda gap: gap.start < gap.end)
    min_start = F.array_min(spans.start)
    max_end = F.array_max(spans.end)
    return F.zip_with(
        F.array_prepend(gaps.end, min_start),
        F.array_append(gaps.start, max_end),
        make_span,
    )

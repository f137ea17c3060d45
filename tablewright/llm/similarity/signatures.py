"""Size-aware signatures (Deng, Tao and Li, 2018): similar sets always share at least one.

A large set is added to the posting list of each shingle in its prefix. A small set enumerates the
two-element subsets of its prefix instead, which produces more rows but much shorter posting lists
for frequent shingles. The size boundary between small and large sets minimizes the estimated cost.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.similarity.sets import SimilarityConfig, shingle_frequency

# The subset count is quadratic in prefix length, so larger sets use single shingles regardless of cost.
MAX_SMALL_SET_SIZE = 128

# Cost of comparing two sets within a tile, relative to shuffling one signature.
_COMPARISON_COST = 0.03


def choose_size_boundary(sets_df: DataFrame, config: SimilarityConfig) -> int:
    """Return the size boundary that maximizes the estimated savings from subset enumeration."""
    prefix_length = _prefix_length(config.least_overlap(F.col("size")))
    max_list_length = shingle_frequency(F.element_at("shared", prefix_length))
    next_frequency = shingle_frequency(
        F.element_at("shared", F.least(prefix_length + 1, F.size("shared")))
    )
    list_cost = prefix_length + _COMPARISON_COST * max_list_length
    selectivity = F.least(next_frequency / max(sets_df.count(), 1), F.lit(1))
    subset_cost = (
        prefix_length * (prefix_length + 1) / 2
        + _COMPARISON_COST * max_list_length * selectivity
    )
    small_sets_df = sets_df.where(F.col("size") <= MAX_SMALL_SET_SIZE)
    savings_by_size = sorted(
        small_sets_df.groupBy("size").agg(F.sum(list_cost - subset_cost)).collect()
    )
    cumulative_savings = accumulate(saving for _, saving in savings_by_size)
    return max(
        [(0.0, 0), *zip(cumulative_savings, (size for size, _ in savings_by_size))]
    )[1]


def generate_signatures(
    sets_df: DataFrame, config: SimilarityConfig, boundary: int
) -> DataFrame:
    """Return one row per set and ``signature``.

    Matching sets share a signature flagged ``probes`` for the larger and ``indexed`` for the smaller.
    """
    size = F.col("size")
    probe_length = _prefix_length(config.least_overlap(size))
    index_length = _prefix_length(config.least_overlap_with_larger(size))
    prefixes_df = sets_df.select(
        "row",
        "size",
        "novelty",
        *named(
            prefix=F.slice("shared", 1, probe_length + 1),
            n_probed=probe_length,
            n_indexed=index_length,
        ),
    )
    exploded_df = prefixes_df.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    )
    position = F.col("place")
    passthrough_cols = ["row", "size", "novelty"]

    # A set that can match on a single shared shingle cannot rely on two-element subsets.
    probes_lists = (size > boundary) | (config.least_overlap(size) < 2)
    can_match_large_set = size >= config.least_overlap(F.lit(boundary + 1))
    is_indexed = position < F.col("n_indexed")
    single_signatures_df = exploded_df.where(
        (probes_lists & (position < F.col("n_probed")))
        | (can_match_large_set & is_indexed)
    ).select(
        *passthrough_cols,
        *named(signature=F.col("shingle"), probes=probes_lists, indexed=is_indexed),
    )

    subset_signatures_df = (
        exploded_df.where(size <= boundary)
        .withColumn("earlier", F.explode(F.slice("prefix", 1, position)))
        .select(
            *passthrough_cols,
            F.xxhash64("earlier", "shingle").alias("signature"),
            *named(probes=F.lit(True), indexed=position <= F.col("n_indexed")),
        )
    )
    return single_signatures_df.union(subset_signatures_df)


def _prefix_length(min_overlap: Column) -> Column:
    """Return the prefix length that includes a shingle from any overlap of at least ``min_overlap``."""
    return (F.size("shared") - min_overlap + 1).cast("int")

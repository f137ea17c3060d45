"""Filter texts down to match candidates and build their shingle sets in a global order.

A shingle unique to one text cannot appear in any intersection. A text with too many unique shingles
cannot reach the threshold, which prunes most of a corpus before any full set is staged or joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.rows import ID, TEXT, spread, sanitized_text, with_struct_fields
from tablewright.llm.tasks import Fields, map_texts
from tablewright.llm.words import Words, shingle_sets
from tablewright.operators.relational.joins import join_lookup
from tablewright.workspace import (
    broadcast_if_small,
    delete_staged,
    release_shuffle_files,
    stage,
)

# Sketches sample enough of the hash space to prune texts with this fraction of unique shingles.
_SCREENING_FRACTION = 0.6

# The top byte of an ordered shingle encodes its log frequency, with this many levels per doubling.
_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard index of their shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors for pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(self, overlap, size, other_size):
        """Check whether two sets with this overlap meet the threshold. Accepts columns or arrays."""
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
        numerator, denominator = self.ratio
        return F.ceil(size * numerator / denominator)

    def least_overlap_with_larger(self, size: Column) -> Column:
        """Return the minimum overlap needed to match a set of equal or greater size."""
        numerator, denominator = self.ratio
        return F.ceil(size * 2 * numerator / (numerator + denominator))


def build_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Stage each ``row`` with its id, text ``digest``, shingle set ``size`` and sketch, ``lowest``.

    The sketch holds all shingles whose hash falls in a fixed range that is the same for every text.
    """
    sample_fraction = (1 - config.threshold) / _SCREENING_FRACTION
    n_words = config.shingle_words
    max_hash = min(int(max(sample_fraction, 0.05) * 2**64), 2**64 - 1) - 2**63

    def compute_sketches(batch: pa.Array) -> Fields:
        sets = shingle_sets(Words.split(batch, lower=True).hashes(), n_words)
        return {
            "size": sets.lengths,
            "lowest": sets.where(sets.values <= max_hash).to_lists(),
        }

    text = F.coalesce(TEXT, F.lit(""))
    digest = F.struct(*named(high=F.xxhash64(text), low=F.xxhash64(F.lit(1), text)))
    sketch = map_texts(
        compute_sketches, "size bigint, lowest array<bigint>", sanitized_text()
    )
    sketches_df = with_struct_fields(spread(texts_df), sketch)
    return stage(
        sketches_df.select("row", ID, digest.alias("digest"), "size", "lowest")
    )


def screen_candidates(
    sketches_df: DataFrame, distinct_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``row`` key of each distinct text whose sketch does not rule out a match."""
    shingle_owners_df = (
        sketches_df.select(
            F.col("digest.high").alias("holder"), F.explode("lowest").alias("shingle")
        )
        .groupBy("shingle")
        .agg(*named(holder=F.min("holder"), last=F.max("holder")))
    )
    unique_counts_df = (
        shingle_owners_df.where("holder = last")
        .groupBy("holder")
        .agg(F.count("*").alias("n_own"))
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    with_counts_df = distinct_df.withColumn("holder", F.col("digest.high")).join(
        unique_counts_df, "holder", "left"
    )
    is_candidate = max_overlap >= config.least_overlap(F.col("size"))
    candidates_df = stage(with_counts_df.where(is_candidate).select("row"))
    release_shuffle_files(sketches_df.sparkSession)
    return candidates_df


def build_ordered_sets(
    texts_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Stage each candidate's ``shared`` shingles, rarest first, dropping those with too few to match.

    ``novelty`` is low for a text that is representative of many near-duplicates.
    """
    n_words = config.shingle_words

    def compute_shingles(batch: pa.Array) -> Fields:
        sets = shingle_sets(Words.split(batch, lower=True).hashes(), n_words)
        return {"size": sets.lengths, "shingles": sets.to_lists()}

    candidate_texts_df = texts_df.join(
        broadcast_if_small(candidates_df), "row", "left_semi"
    )
    schema = "size bigint, shingles array<bigint>"
    sets_df = with_struct_fields(
        candidate_texts_df, map_texts(compute_shingles, schema, sanitized_text())
    )
    sets_df = stage(sets_df.select("row", "size", "shingles"))
    shingles_df = sets_df.select("row", "size", F.explode("shingles").alias("shingle"))
    frequencies_df = stage(
        shingles_df.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    )
    release_shuffle_files(texts_df.sparkSession)

    frequency_level = F.floor(_LEVELS_PER_DOUBLING * F.log2("n"))
    ordered_shingle = F.shiftleft(frequency_level, _LEVEL_SHIFT) + F.shiftrightunsigned(
        "shingle", 64 - _LEVEL_SHIFT
    )
    novelty = 1 - F.sum(1 - 1 / F.col("n")) / F.col("size")
    ordered_sets_df = stage(
        join_lookup(shingles_df, frequencies_df, "shingle")
        .groupBy("row", "size")
        .agg(
            *named(
                shared=F.sort_array(F.collect_list(ordered_shingle)), novelty=novelty
            )
        )
        .where(F.size("shared") >= config.least_overlap(F.col("size")))
    )
    delete_staged(sets_df, frequencies_df)
    release_shuffle_files(texts_df.sparkSession)
    return ordered_sets_df


def shingle_frequency(shingle: Column) -> Column:
    """Decode the approximate document frequency from the top byte of an ordered shingle."""
    return F.pow(2, F.shiftright(shingle, _LEVEL_SHIFT) / _LEVELS_PER_DOUBLING)

"""Quality filtering based on the compression ratios expected of prose.

Text that compresses much better than other text of the same length is repetitive. Text that
compresses much worse is random or encoded. The document-level ratio detects long-range repetition,
while fixed-size chunks detect low-quality sections that the overall ratio would mask.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.rows import sanitized_text
from tablewright.llm.tasks import Fields, map_texts
from tablewright.llm.words import Words, shingle_sets

COMPRESSION_LEVEL = 3
CHUNK_BYTES = 1024

# Approximate compression ratio of Latin-script prose at this level, keyed by length in bytes.
PROSE_RATIOS = {
    64: 1.0,
    256: 0.72,
    1024: 0.56,
    4096: 0.47,
    16384: 0.42,
    65536: 0.39,
    1048576: 0.36,
}

# Weight of the prior (the prose curve and hard limits), in documents, when fitting a band.
_PRIOR_DOCUMENTS = 20

# Histogram bins per unit of ratio. Binning keeps the histogram size independent of corpus size.
_STEPS = 4096

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


def compressed_sizes() -> Column:
    """Return a struct of ``n_bytes``, ``compressed_bytes``, ``chunk_sizes`` and ``family``.

    The last chunk overlaps the previous one as needed to be full size. Text shorter than one chunk
    has no chunks. ``family`` is the MinHash of the word trigrams, which near-duplicates usually
    share.
    """
    schema = (
        "n_bytes bigint, compressed_bytes bigint, chunk_sizes array<int>, family bigint"
    )
    return map_texts(_measure_compressed_sizes, schema, sanitized_text())


@dataclass(frozen=True)
class CompressionBands:
    """Compression ratio thresholds, as multiples of the expected ratio for a given length.

    For each octave (log2 bucket) of length, ``factors`` calibrates the prose curve to a corpus and
    ``widths`` sets the allowed relative deviation from it. ``lowest`` and ``highest`` are hard
    limits on every band. Valid prose may contain keys and numbers, which can only raise its ratio,
    so the upper threshold tolerates a ``most_noise`` fraction of incompressible content.
    """

    lowest: float = 0.65
    highest: float = 1.3
    most_odd_chunks: float = 0.25
    factors: Mapping[int, float] = field(default_factory=dict)
    widths: Mapping[int, float] = field(default_factory=dict)
    most_noise: float = 0.25

    def fitted_to(
        self, metrics_df: DataFrame, z_threshold: float = 3.5
    ) -> CompressionBands:
        """Fit the bands to all documents in a DataFrame with the :func:`compressed_sizes` columns.

        Each band extends ``z_threshold`` standard deviations from the median, estimated from the
        median absolute deviation. The default is the conventional outlier threshold (Iglewicz and
        Hoaglin, 1993).

        Documents outside the hard limits are excluded, and the rest are deduplicated by sizes and
        family, so neither extreme outliers nor heavily duplicated text can skew a band.
        """
        n_bytes = F.col("n_bytes")
        ratio = F.try_divide("compressed_bytes", n_bytes)
        # In a large corpus many unrelated texts have the same sizes and must not be deduplicated.
        family_cols = ["family"] if "family" in metrics_df.columns else []
        sizes_df = metrics_df.select(
            n_bytes, "compressed_bytes", *family_cols
        ).distinct()
        is_within_limits = F.isnull(replace(self, widths={})._fault(ratio, n_bytes))
        inliers_df = sizes_df.where(is_within_limits & (n_bytes >= min(PROSE_RATIOS)))
        ratio_bin = F.round(_STEPS * ratio / _prose_ratio(n_bytes))
        histogram = inliers_df.groupBy(_octave(n_bytes), ratio_bin).count().collect()
        factors, widths = {}, {}
        for octave in {row[0] for row in histogram}:
            bins, counts = np.array(
                [row[1:] for row in histogram if row[0] == octave]
            ).T
            median = _median(bins, counts)
            relative_stddev = (
                _MAD_TO_STDDEV * _median(abs(bins - median), counts) / median
            )
            sample_weight = float(counts.sum() / (counts.sum() + _PRIOR_DOCUMENTS))
            factors[octave] = sample_weight * median / _STEPS + (1 - sample_weight)
            widths[octave] = (
                sample_weight * z_threshold * relative_stddev
                + (1 - sample_weight) * self._widest
            )
        return replace(self, factors=factors, widths=widths)

    def judge(self, metrics_df: DataFrame) -> DataFrame:
        """Add ``ratio``, ``fault`` and ``in_band`` based on the :func:`compressed_sizes` columns.

        ``fault`` is ``repetitive`` or ``incompressible`` if the whole text is out of band,
        ``uneven`` if too many chunks are, ``empty`` for null or empty text, and null otherwise.
        """
        ratio = F.try_divide("compressed_bytes", "n_bytes")
        chunk_sizes = F.col("chunk_sizes")
        chunk_bytes = F.lit(CHUNK_BYTES)
        outlier_chunks = F.filter(
            chunk_sizes,
            lambda size: F.isnotnull(self._fault(size / chunk_bytes, chunk_bytes)),
        )
        fault = F.coalesce(
            F.when(F.col("n_bytes") == 0, "empty"),
            self._fault(ratio, F.col("n_bytes")),
            F.when(
                F.size(outlier_chunks) > self.most_odd_chunks * F.size(chunk_sizes),
                "uneven",
            ),
        )
        classified_df = metrics_df.withColumns({"ratio": ratio, "fault": fault})
        return classified_df.withColumn("in_band", F.isnull("fault"))

    @property
    def _widest(self) -> float:
        return max(1 - self.lowest, self.highest - 1)

    def _fault(self, ratio: Column, n_bytes: Column) -> Column:
        """Return the fault label, or null if the ratio is within the thresholds.

        Also returns null for very short text, whose ratio is dominated by header overhead.
        """
        expected_ratio = _prose_ratio(n_bytes) * _lookup_by_octave(
            self.factors, 1.0, n_bytes
        )
        width = _lookup_by_octave(self.widths, self._widest, n_bytes)
        relative_ratio = ratio / expected_ratio
        denoised_ratio = (
            F.least(ratio, (ratio - self.most_noise) / (1 - self.most_noise))
            / expected_ratio
        )
        return (
            F.when(n_bytes < min(PROSE_RATIOS), None)
            .when(
                relative_ratio < F.greatest(1 - width, F.lit(self.lowest)), "repetitive"
            )
            .when(
                (relative_ratio > self.highest) | (denoised_ratio > 1 + width),
                "incompressible",
            )
        )


def _measure_compressed_sizes(texts: pa.Array) -> Fields:
    compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress

    def measure_chunk_sizes(text: bytes) -> list[int]:
        last_start = len(text) - CHUNK_BYTES
        starts = (
            [*range(0, last_start, CHUNK_BYTES), last_start] if last_start >= 0 else []
        )
        return [len(compress(text[start : start + CHUNK_BYTES])) for start in starts]

    encoded_texts = texts.cast(pa.binary()).to_pylist()
    shingles = shingle_sets(Words.split(texts).hashes(), 3)
    return {
        "n_bytes": [len(text) for text in encoded_texts],
        "compressed_bytes": [len(compress(text)) for text in encoded_texts],
        "chunk_sizes": [measure_chunk_sizes(text) for text in encoded_texts],
        "family": np.where(
            shingles.lengths > 0,
            np.append(shingles.values, 0)[shingles.offsets[:-1]],
            0,
        ),
    }


def _median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))


def _lookup_by_octave(
    values: Mapping[int, float], default: float, n_bytes: Column
) -> Column:
    return F.array(*(F.lit(values.get(octave, default)) for octave in range(32)))[
        _octave(n_bytes)
    ]


def _octave(n_bytes: Column) -> Column:
    return F.length(F.bin(n_bytes)) - 1


def _prose_ratio(n_bytes: Column) -> Column:
    """Interpolate ``PROSE_RATIOS`` linearly over log length, clamping at both ends."""
    ratio = F.when(n_bytes <= min(PROSE_RATIOS), PROSE_RATIOS[min(PROSE_RATIOS)])
    for (start_bytes, start_ratio), (end_bytes, end_ratio) in pairwise(
        PROSE_RATIOS.items()
    ):
        fraction = F.log(n_bytes / start_bytes) / math.log(end_bytes / start_bytes)
        ratio = ratio.when(
            n_bytes <= end_bytes, start_ratio + (end_ratio - start_ratio) * fraction
        )
    return ratio.otherwise(PROSE_RATIOS[max(PROSE_RATIOS)])

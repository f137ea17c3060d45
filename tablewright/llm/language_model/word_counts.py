"""A word-level unigram model with add-one smoothing, used as a baseline for the network.

The counts stay in a table because the vocabulary grows with the corpus. Tasks hold only a bounded
number of the most frequent words in memory. The remaining words are looked up with a join, which
therefore has no hot keys to cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.ragged import RaggedArray
from tablewright.llm.rows import sanitized_text
from tablewright.llm.tasks import Fields, limit_arrow_batch_size, map_texts, iter_chunks
from tablewright.llm.words import Words
from tablewright.workspace import stage

# Maximum number of frequent words sent to each task, at 16 bytes per word.
FREQUENT_WORDS = 500_000

# Number of words a task buffers before emitting partial counts.
_MAX_BUFFERED_WORDS = 2_000_000


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts.

    Words are split on ASCII whitespace, with A-Z lowercased. Each text also contributes one
    end-of-text token.
    """

    table: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int

    @classmethod
    def of(cls, docs: DataFrame) -> WordCounts:
        """Count the words across all texts."""
        limit_arrow_batch_size(docs.sparkSession)
        partial_counts_df = docs.select(sanitized_text()).mapInArrow(
            _count_words, "word bigint, n bigint"
        )
        counts_df = stage(partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")))
        n_words, n_distinct = counts_df.agg(F.sum("n"), F.count("*")).first()
        return cls(counts_df, docs.count(), n_words or 0, n_distinct)

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_texts

    def look_up_frequent(self) -> Column:
        """Return a struct of partial sums over each text's frequent words and end-of-text token.

        The ``rare`` field holds the hashes of the remaining words.
        """
        frequent_words = self._frequent().toArrow()
        index = pd.Index(frequent_words["word"].to_numpy())
        log_counts = np.log10(np.append(frequent_words["n"].to_numpy(), 0) + 1)
        n_end_tokens = self.n_texts

        def look_up(texts: pa.Array) -> Fields:
            words = _hash_words(texts)
            positions = index.get_indexer(words.values)
            rare_words = words.where(positions < 0)
            return {
                "n_tokens": words.lengths + 1,
                "n_known": words.lengths - rare_words.lengths + (n_end_tokens > 0),
                "log_counts": words.sums(log_counts[positions])
                + math.log10(n_end_tokens + 1),
                "rare": rare_words.to_lists(),
            }

        schema = (
            "n_tokens bigint, n_known bigint, log_counts double, rare array<bigint>"
        )
        return map_texts(look_up, schema, sanitized_text())

    def scores(self, staged_df: DataFrame, key: str, sums_col: str) -> DataFrame:
        """Return the baseline score and token counts per key, over both frequent and rare words.

        ``sums_col`` names the column that holds the result of :meth:`look_up_frequent`.
        """
        sums_df = staged_df.select(key, f"{sums_col}.*")
        rare_df = sums_df.select(key, F.explode("rare").alias("word")).join(
            self.table, "word"
        )
        rare_terms_df = rare_df.select(
            key, *named(n_known=F.lit(1), log_counts=F.log10(F.col("n") + 1))
        )
        denominator = self.n_tokens + self.n_distinct_words + (self.n_texts > 0) + 1
        combined_df = sums_df.drop("rare").unionByName(
            rare_terms_df, allowMissingColumns=True
        )
        return combined_df.groupBy(key).agg(
            *named(
                n_tokens=F.sum("n_tokens"),
                n_known=F.sum("n_known"),
                train_tokens=F.lit(self.n_tokens).cast("bigint"),
                base_score=F.sum("log_counts")
                - F.sum("n_tokens") * math.log10(denominator),
            )
        )

    def _frequent(self) -> DataFrame:
        """Return the words in the highest frequency buckets that fit within ``FREQUENT_WORDS``.

        A sort followed by a limit would pull more rows into a single task.
        """
        bucket = F.floor(4 * F.log2("n"))
        histogram = sorted(self.table.groupBy(bucket).count().collect(), reverse=True)
        running_totals = accumulate(size for _, size in histogram)
        excluded_buckets = (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total > FREQUENT_WORDS
        )
        return self.table.where(bucket > next(excluded_buckets, -1))


def _hash_words(texts: pa.Array) -> RaggedArray:
    hashes = Words.split(texts, lower=True).hashes()
    return RaggedArray(hashes.values.view(np.int64), hashes.offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_hashes(hash_arrays: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
        return pa.record_batch([words, counts], ["word", "n"])

    buffer = []
    for batch in batches:
        buffer += [_hash_words(chunk).values for chunk in iter_chunks(batch.column(0))]
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield count_hashes(buffer)
            buffer = []
    if buffer:
        yield count_hashes(buffer)

"""Exact ranks over whole tables or groups of any size, with ties given their average rank.

Values are counted per bucket (see :mod:`tablewright.functions.cells`), and oversized buckets are
split until each is small or has one distinct value. A row's rank is the number of values in lower
buckets plus its rank within its own. In a single-value bucket the rank follows from the count
alone, so a hot key is never sent to a single task and a low-cardinality column needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.cells import (
    cell_aggregates,
    round_to_leading_bits,
    subcell_index,
    count_preceding_values,
)
from tablewright.functions.columns import ColumnNames, as_list, col, quote_identifiers
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.relational.joins import join_lookup
from tablewright.workspace import run_concurrently, materialize, get_shuffle_partitions

# A bucket is oversized if it exceeds both this row count and a quarter of the average partition.
MIN_CROWDED_SIZE = 50_000
_BUCKETS_PER_TASK = 4

_SUB_BUCKETS_PER_BUCKET = 512


def mid_ranks(
    df: DataFrame, columns: Sequence[str], within: ColumnNames = ()
) -> DataFrame:
    """Replace each of ``columns`` with its one-based rank, partitioned by ``within``.

    Rows with a missing value in any ranked or grouping column are dropped.
    """
    within = as_list(within)
    ranked_df = drop_incomplete(df, [*columns, *within])
    builders = [partial(_RankBuckets, ranked_df, column, within) for column in columns]
    for rank_buckets in run_concurrently(df.sparkSession, builders):
        ranked_df = rank_buckets.apply(ranked_df)
    return ranked_df


class _RankBuckets:
    """Bucket statistics for one column, stored as one DataFrame per refinement level."""

    def __init__(self, df: DataFrame, column: str, within: list[str]) -> None:
        self._column = column
        self._within = within
        self._value = col(column).cast("double")
        self._most_tasks = get_shuffle_partitions(df.sparkSession)
        self._levels: list[DataFrame] = []
        self._n_rows, self._largest_mixed = 0, math.inf
        multi_value_size = F.when(F.col("_low") < F.col("_high"), F.col("_size"))
        while self._largest_mixed > self._capacity:
            self._levels.append(materialize(self._count_cells(df)))
            sizes = (
                self._levels[-1].agg(F.sum("_size"), F.max(multi_value_size)).first()
            )
            self._n_rows, self._largest_mixed = (size or 0 for size in sizes)

    @property
    def _capacity(self) -> int:
        return max(
            self._n_rows // (_BUCKETS_PER_TASK * self._most_tasks), MIN_CROWDED_SIZE
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the column's values with their ranks."""
        bucketed_df = self._place(df)
        rank = F.col("_before") + (F.col("_size") + 1) / 2
        if self._largest_mixed:
            is_single_value = F.col("_low") == F.col("_high")
            bucket_keys = ["_before", *quote_identifiers(self._within)]
            # Rows whose rank is already known are routed by their current partition to avoid skew.
            partition_id = F.when(is_single_value, F.spark_partition_id()).otherwise(
                F.hash(*bucket_keys)
            )
            num_partitions = min(
                self._most_tasks, math.ceil(self._n_rows / MIN_CROWDED_SIZE)
            )
            bucketed_df = bucketed_df.withColumns(
                {"_known_rank": F.when(is_single_value, rank), "_task": partition_id}
            )
            bucketed_df = bucketed_df.repartitionById(num_partitions, "_task")
            bucket_window = Window.partitionBy(*bucket_keys, "_task").orderBy(
                self._value
            )
            rank_in_bucket = (
                F.rank().over(bucket_window) + F.count("*").over(bucket_window)
            ) / 2
            rank = F.coalesce("_known_rank", F.col("_before") + rank_in_bucket)
        return bucketed_df.withColumn(self._column, rank).select(
            *quote_identifiers(df.columns)
        )

    def _count_cells(self, df: DataFrame) -> DataFrame:
        """Aggregate the next level of buckets.

        Each bucket is identified by ``_before``, the number of smaller values in its group.
        """
        parent_keys = [*quote_identifiers(self._within), "_parent"]
        return (
            self._place(df)
            .groupBy(*parent_keys, "_part")
            .agg(*cell_aggregates(self._value))
            .withColumn(
                "_before",
                F.col("_parent")
                + count_preceding_values(Window.partitionBy(*parent_keys)),
            )
        )

    def _place(self, df: DataFrame) -> DataFrame:
        """Join each row to the statistics of its finest bucket and assign its next-level key."""
        initial_keys = {
            "_parent": F.lit(0).cast("bigint"),
            "_part": round_to_leading_bits(self._value),
        }
        bucketed_df = df.withColumns(initial_keys)
        for level_df in self._levels:
            needs_split = (F.col("_size") > self._capacity) & (
                F.col("_low") < F.col("_high")
            )
            sub_bucket = F.when(
                needs_split, subcell_index(self._value, _SUB_BUCKETS_PER_BUCKET)
            ).otherwise(0)
            keyed_df = bucketed_df.drop("_size", "_low", "_high", "_before")
            bucketed_df = join_lookup(
                keyed_df, level_df, ["_part", "_parent", *self._within]
            )
            bucketed_df = bucketed_df.withColumns(
                {"_parent": F.col("_before"), "_part": sub_bucket}
            )
        return bucketed_df

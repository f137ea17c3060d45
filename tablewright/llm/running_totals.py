"""Distributed running totals that avoid shuffling an entire group into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.relational.joins import join_lookup
from tablewright.workspace import materialize, stage


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum per group for each named expression in ``totals``.

    The data is range-partitioned and sorted. Each partition is summed independently, then offset by
    the totals of the preceding partitions. ``order_by`` must end with a unique key, which also
    spreads ties across partitions.
    """
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    sorted_df = df.orderBy(*group_by, *order_by)
    # Stage the partitions because Spark resamples the range boundaries for every job.
    partitioned_df = stage(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), **totals})
    )
    partitioned_df = partitioned_df.withColumn("_group", group_key)

    offset_window = Window.partitionBy("_group").orderBy("_slice")
    subtotals_df = partitioned_df.groupBy("_slice", "_group").agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    offset = F.struct(
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(name)
            for name in totals
        )
    )
    offsets_df = materialize(
        subtotals_df.select("_slice", "_group", offset.alias("_shift"))
    )

    running_window = Window.partitionBy("_slice", "_group").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(name).over(running_window) + F.col("_shift")[name]
        for name in totals
    }
    joined_df = join_lookup(partitioned_df, offsets_df, ["_slice", "_group"])
    return joined_df.withColumns(running_totals).drop("_slice", "_group", "_shift")

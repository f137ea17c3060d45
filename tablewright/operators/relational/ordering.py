"""Global sorting and row numbering.

An unpartitioned window would move the whole table into one task. Instead, the table is range
partitioned, and each partition is numbered independently and offset by the row count of the
preceding partitions. The partitions are checkpointed because Spark resamples the range boundaries
for every job.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    named,
    quote_identifier,
    quote_identifiers,
)
from tablewright.functions.schema import require_columns, require_distinct_names
from tablewright.operators.relational.joins import join_lookup
from tablewright.workspace import checkpoint, is_in_memory, materialize

# Top-N queries up to this size use a heap in each task instead of a full sort.
TOP_ROWS = 10_000


def ascending(column: str) -> Column:
    """Return an ascending sort expression with nulls last."""
    return F.asc_nulls_last(quote_identifier(column))


def descending(column: str) -> Column:
    """Return a descending sort expression with nulls last."""
    return F.desc_nulls_last(quote_identifier(column))


def add_row_number(
    df: DataFrame,
    order: Sequence[Column],
    within: ColumnNames = (),
    name: str = "position",
) -> DataFrame:
    """Append a 1-based row number sorted by ``order``, restarting for each ``within`` group.

    End ``order`` with a unique key to make the result deterministic and to let the rows of a
    frequent value spread across several partitions.
    """
    require_distinct_names([*df.columns, name])
    group_columns = quote_identifiers(within)
    if is_in_memory(df):
        if not group_columns:
            return _add_row_number_on_driver(
                df.orderBy(*order), StructField(name, LongType())
            )
        window = Window.partitionBy(*group_columns).orderBy(*order)
        return df.withColumn(name, F.row_number().over(window).cast("bigint"))
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*group_columns, *order).withColumns(id_columns))
    # Struct equality is null-safe for fields, so null group keys match like any other value.
    sorted_df = sorted_df.withColumn(
        "_group", F.struct(*group_columns) if group_columns else F.lit(0)
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    offsets_df = (
        sorted_df.groupBy("_slice", "_group")
        .agg(*named(_rows=F.count("*"), _last=F.max("_serial")))
        .select("_slice", "_group", (cumulative_count - F.col("_last")).alias("_shift"))
    )
    joined_df = join_lookup(sorted_df, materialize(offsets_df), ["_slice", "_group"])
    return joined_df.select(
        *quote_identifiers(df.columns), (F.col("_serial") + F.col("_shift")).alias(name)
    )


def head(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, with a ``position`` column."""
    if n <= TOP_ROWS:
        top_df = df.orderBy(*order).limit(n)
        return _add_row_number_on_driver(top_df, StructField("position", IntegerType()))
    position = F.col("position")
    return (
        add_row_number(df, order)
        .where(position <= n)
        .withColumn("position", position.cast("int"))
    )


def get_row_at(df: DataFrame, position: int, key: ColumnNames) -> DataFrame:
    """Return the row at a zero-based position in key order, or no rows if it is out of range."""
    require_columns(df, key)
    if position < 0:
        raise ValueError(f"position must not be negative, not {position}")
    order = [ascending(name) for name in as_list(key)]
    if position < TOP_ROWS:
        return df.orderBy(*order).offset(position).limit(1)
    numbered_df = add_row_number(df, order, name="_position")
    return numbered_df.where(F.col("_position") == position + 1).drop("_position")


def _add_row_number_on_driver(
    small_sorted_df: DataFrame, position: StructField
) -> DataFrame:
    arrow_table = small_sorted_df.toArrow()
    numbered_table = arrow_table.append_column(
        position.name, pa.array(range(1, len(arrow_table) + 1), pa.int64())
    )
    schema = StructType([*small_sorted_df.schema, position])
    return small_sorted_df.sparkSession.createDataFrame(numbered_table, schema)

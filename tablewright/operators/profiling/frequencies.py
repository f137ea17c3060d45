"""Value frequencies and distinct counts for DataFrame columns."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    known,
    named,
    quote_identifiers,
    explode_rows,
)
from tablewright.functions.schema import category_columns, require_columns
from tablewright.operators.cleaning.missing import drop_incomplete, nan_to_null
from tablewright.operators.relational.joins import join_lookup
from tablewright.operators.relational.ordering import (
    ascending,
    descending,
    add_row_number,
)
from tablewright.operators.relational.projection import select_columns
from tablewright.workspace import materialize, create_small_df

# 2 ** 14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_GROUPS = 1000


def value_counts(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Count each non-missing ``value``, as a string, per column (default: categorical columns)."""
    columns = category_columns(df) if columns is None else as_list(columns)
    require_columns(df, columns)
    string_values = F.array(
        *(cast_to_string(df.schema[name]) for name in columns)
    ).cast("array<string>")
    name = F.lit(columns).cast("array<string>")[F.col("_slot")]
    return (
        df.select(F.posexplode(string_values).alias("_slot", "value"))
        .dropna()
        .groupBy("_slot", "value")
        .agg(*named(n=F.count("*")))
        .select(name.alias("column_name"), "value", "n")
    )


def cast_to_string(field: StructField) -> Column:
    """Cast a column to the string representation used by :func:`value_counts`."""
    return known(field).cast("string")


def ranked_value_counts(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return :func:`value_counts` with a per-column ``position`` rank, most frequent first."""
    order = [descending("n"), ascending("value")]
    return add_row_number(
        materialize(value_counts(df, columns)), order, within="column_name"
    )


def grouped_value_counts(df: DataFrame, column: str, by: ColumnNames) -> DataFrame:
    """Return the count ``n`` and ``share`` of each value of ``column`` within each group."""
    keys = [*as_list(by), column]
    counts = materialize(
        drop_incomplete(df, keys)
        .groupBy(*quote_identifiers(keys))
        .agg(*named(n=F.count("*")))
    )
    totals = counts.groupBy(*quote_identifiers(by)).agg(*named(_total=F.sum("n")))
    share = F.col("n") / F.col("_total")
    return join_lookup(counts, totals, by).select(
        *quote_identifiers(keys), "n", share.alias("share")
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values, including a single null if any value is missing."""
    return nan_to_null(select_columns(df, column)).distinct()


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact number of distinct non-missing values in every column.

    Columns of the same type are unpivoted and deduplicated together. Each column is scanned once,
    values keep their type, and a frequent value is reduced to one row per task before the shuffle.
    """
    fields_by_type: dict[DataType, list[StructField]] = defaultdict(list)
    for field in df.schema:
        fields_by_type[field.dataType].append(field)

    def unpivot_distinct(fields: list[StructField]) -> DataFrame:
        unpivoted_df = df.select(
            F.posexplode(F.array(*map(known, fields))).alias("slot", "value")
        )
        name = F.lit([field.name for field in fields])[F.col("slot")]
        return unpivoted_df.dropna().distinct().select(name.alias("column_name"))

    distinct_df = reduce(
        DataFrame.union, map(unpivot_distinct, fields_by_type.values())
    )
    counts = dict(distinct_df.groupBy("column_name").count().collect())
    rows = [
        {"column_name": name, "n_distinct": counts.get(name, 0)} for name in df.columns
    ]
    return create_small_df(
        df.sparkSession, rows, "column_name string, n_distinct bigint"
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count.

    Runs in one pass, and each task emits only one fixed-size HyperLogLog sketch per column. The
    sketches are merged in two stages, because a single task would be slow to merge the output of
    a million tasks.
    """
    partial_aggs, rows = {}, []
    for index, field in enumerate(df.schema):
        value = known(field)
        count_col = f"count_{index}"
        sketch_col = f"sketch_{index}"
        value_hash = F.when(value.isNotNull(), F.xxhash64(value))
        partial_aggs |= {
            count_col: F.count(value),
            sketch_col: F.hll_sketch_agg(value_hash, _SKETCH_BITS),
        }
        non_null = F.coalesce(F.sum(count_col), F.lit(0))
        estimate = F.least(
            F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True)), non_null
        )
        rows.append(
            {
                "column_name": F.lit(field.name),
                "non_null": non_null,
                "approx_distinct": estimate,
            }
        )
    partial_df = df.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        *named(**partial_aggs)
    )
    return partial_df.select(explode_rows(rows))

"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnNames, as_list, quote_identifiers
from tablewright.functions.schema import require_columns, require_distinct_names
from tablewright.operators.relational.projection import select_columns
from tablewright.operators.relational.skew import (
    SkewAwareTable,
    validate_lookup_join_type,
    try_broadcast,
)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Join a table with potentially skewed keys to a lookup table with few rows per key.

    See :func:`try_broadcast` for when ``lookup`` is broadcast. Otherwise both tables are shuffled
    and hot keys are salted.
    """
    validate_lookup_join_type(how)
    require_columns(df, on)
    require_columns(lookup, on, "the lookup table")
    if (broadcast_df := try_broadcast(lookup)) is not None:
        return df.join(broadcast_df, as_list(on), how)
    return SkewAwareTable.of(df, on).join(lookup, how).rows


def latest_per_key(df: DataFrame, key: ColumnNames, time: str) -> DataFrame:
    """Return all rows with the latest ``time`` for each key, including ties and duplicates."""
    return SkewAwareTable.latest(df, key, time).rows


def add_descriptions(df: DataFrame, code_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each code table on the ID column it is keyed by, appending its other columns.

    All rows are preserved; a null or unmatched ID gets null descriptions.
    """
    output_columns = list(df.columns)
    for id_column, codes_df in code_tables.items():
        output_columns += [name for name in codes_df.columns if name != id_column]
        df = join_lookup(df, codes_df, id_column, "left")
    require_distinct_names(output_columns)
    return select_columns(df, output_columns)


def flag_matching_keys(
    df: DataFrame, other: DataFrame, key: ColumnNames, flag_column: str
) -> DataFrame:
    """Add a flag for whether each key exists in ``other``. ``df`` must have one row per key."""
    require_distinct_names([*df.columns, flag_column])
    other_keys_df = (
        select_columns(other, key).distinct().withColumn("_member", F.lit(True))
    )
    joined_df = df.join(other_keys_df, as_list(key), "left")
    return joined_df.select(
        *quote_identifiers(df.columns), F.isnotnull("_member").alias(flag_column)
    )


def align_by_key(
    left: DataFrame,
    right: DataFrame,
    key: ColumnNames,
    how: str = "outer",
    side_names: tuple[str, str] = ("left_only", "right_only"),
) -> DataFrame:
    """Join two tables that each have one row per key, adding a ``side`` indicator column.

    ``side`` is ``"both"``, or the entry of ``side_names`` for the only table containing the key.
    """
    key = as_list(key)
    require_columns(left, key, "the left table")
    require_columns(right, key, "the right table")
    non_key_columns = [
        name for name in [*left.columns, *right.columns] if name not in key
    ]
    require_distinct_names([*key, "side", *non_key_columns])
    left_only, right_only = side_names
    side = F.when(F.isnull("_right"), left_only).when(F.isnull("_left"), right_only)
    return (
        left.withColumn("_left", F.lit(True))
        .join(right.withColumn("_right", F.lit(True)), key, how)
        .select(
            *quote_identifiers(key),
            side.otherwise("both").alias("side"),
            *quote_identifiers(non_key_columns),
        )
    )

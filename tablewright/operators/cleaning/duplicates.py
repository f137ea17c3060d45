"""Deduplication and deterministic row ID generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    col,
    is_floating,
    named,
    quote_identifier,
    quote_identifiers,
)
from tablewright.functions.schema import fields_except, require_distinct_names
from tablewright.operators.cleaning.missing import nan_to_null
from tablewright.operators.relational.projection import replace_columns
from tablewright.workspace import get_shuffle_partitions, stage

# Rows with more copies than this are expanded across several tasks to avoid skew.
FEW_COPIES = 16


def drop_duplicates(
    df: DataFrame, key: str | None = None, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the row with the smallest key.

    Missing values compare equal. ``count_as`` names an extra column for the size of each group.
    Partial aggregation merges duplicates within each task first, so frequent rows cause no skew.
    """
    if key is None and count_as is None:
        return nan_to_null(df).distinct()
    group_cols = [field.name for field in fields_except(df, key or ())]
    key_agg = {key: F.min(quote_identifier(key))} if key else {}
    count_agg = {count_as: F.count("*")} if count_as else {}
    require_distinct_names([*df.columns, *count_agg])
    deduplicated_df = (
        nan_to_null(df)
        .groupBy(*quote_identifiers(group_cols))
        .agg(*named(**key_agg, **count_agg))
    )
    return deduplicated_df.select(*quote_identifiers([*df.columns, *count_agg]))


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since Spark's hash skips nulls."""
    values = [col(name) for name in columns]
    return F.xxhash64(*values, *map(F.isnull, values))


def add_row_id(
    df: DataFrame, name: str = "row_id", by: ColumnNames | None = None
) -> DataFrame:
    """Add a deterministic surrogate key that depends only on the table's content.

    The ID hashes a row's values, or the ``by`` columns that determine them, together with a copy
    index, so duplicate rows get different IDs. Numbering with a window would shuffle all copies of
    a row to one task. Instead, the distinct rows are staged with their counts and exploded on
    read. NaN is converted to null.
    """
    require_distinct_names([*df.columns, name])
    hash_cols = df.columns if by is None else as_list(by)
    # Grouping normalises negative zero to zero, so track its sign in a separate column.
    sign_cols = {
        f.name: f"_minus_{i}" for i, f in enumerate(df.schema) if is_floating(f)
    }
    flagged_df = df.withColumns(
        {sign_col: _is_negative_zero(col(c)) for c, sign_col in sign_cols.items()}
    )
    row_hash = fingerprint(
        [*hash_cols, *(sign_cols[c] for c in hash_cols if c in sign_cols)]
    )
    counts_df = stage(
        drop_duplicates(flagged_df, count_as="_copies").withColumn(
            "_fingerprint", row_hash
        )
    )
    restored_cols = {
        c: F.when(F.col(sign_col), -col(c)).otherwise(col(c))
        for c, sign_col in sign_cols.items()
    }
    copy_indices = F.sequence("_start", F.col("_end") - 1)
    return (
        _split_duplicates_into_blocks(replace_columns(counts_df, restored_cols))
        .withColumn("_copy", F.explode(copy_indices))
        .select(
            *quote_identifiers(df.columns),
            F.xxhash64("_fingerprint", "_copy").alias(name),
        )
    )


def _is_negative_zero(value: Column) -> Column:
    return value.eqNullSafe(0) & (F.pow(value, -1) < 0)


def _split_duplicates_into_blocks(counts_df: DataFrame) -> DataFrame:
    """Split each row's copies into ``[_start, _end)`` blocks that separate tasks can expand."""
    n_copies = F.col("_copies")
    unskewed_df = counts_df.where(n_copies <= FEW_COPIES).withColumns(
        {"_start": F.lit(0), "_end": n_copies}
    )
    skewed_df = counts_df.where(n_copies > FEW_COPIES)
    if skewed_df.isEmpty():
        return unskewed_df
    # Using the square root keeps both the block size and the number of blocks small.
    block_size = F.ceil(F.sqrt(n_copies))
    return unskewed_df.union(
        skewed_df.withColumn(
            "_start", F.explode(F.sequence(F.lit(0), n_copies - 1, block_size))
        )
        .withColumn("_end", F.least(F.col("_start") + block_size, n_copies))
        .repartition(
            get_shuffle_partitions(counts_df.sparkSession), "_fingerprint", "_start"
        )
    )

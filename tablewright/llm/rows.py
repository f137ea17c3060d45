"""Helpers for assigning row keys and adding result columns without affecting other columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quote_identifiers
from tablewright.functions.schema import require_columns
from tablewright.workspace import estimate_size_bytes, stage

ID = "doc_id"
TEXT = "text"

# Below this many bytes on disk per core, Spark's file splits may leave some cores idle.
_SPLIT_BYTES = 4 * 1024 * 1024


def sanitized_text() -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(TEXT).cast("string"), F.lit("")))


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = make_unique_column_name(df, "results")
    nested_df = df.withColumn(temp_col, struct)
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique integer key that is stable across jobs; return the DataFrame and the key's name.

    Uses the document IDs if they are non-null and unique, then tries a key derived from the Parquet
    file path and row index. If neither works, generates IDs and stages the result.
    """
    require_columns(docs, ID)
    key_col = make_unique_column_name(docs, "row")
    for keyed_df in _iter_natural_key_candidates(docs, key_col):
        if keyed_df.agg(F.count("*") == F.count_distinct(key_col)).first()[0]:
            return keyed_df, key_col
    return stage(docs.withColumn(key_col, F.monotonically_increasing_id())), key_col


def _iter_natural_key_candidates(docs: DataFrame, key_col: str) -> Iterator[DataFrame]:
    yield docs.withColumn(key_col, F.col(ID).cast("bigint"))
    file_position_key = F.shiftright(F.xxhash64("_metadata.file_path"), 1) + F.col(
        "_metadata.row_index"
    )
    # This hidden metadata column exists only on DataFrames read directly from Parquet files.
    with suppress(AnalysisException):
        yield docs.withColumn(key_col, file_position_key)


def join_results(
    docs: DataFrame, results_df: DataFrame, key_col: str, how: str = "inner"
) -> DataFrame:
    """Join results on the row key, replacing columns of the same name, and drop the key."""
    replaced_cols = {name.lower() for name in results_df.columns if name != key_col}
    base_df = docs.select(
        *quote_identifiers(
            name for name in docs.columns if name.lower() not in replaced_cols
        )
    )
    return base_df.join(results_df, key_col, how).drop(key_col)


def spread(docs: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is small and has fewer files than cores."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(docs) < n_cores * _SPLIT_BYTES
        and 0 < len(docs.inputFiles()) < n_cores
    ):
        return docs.repartition(n_cores)
    return docs

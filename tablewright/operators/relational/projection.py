"""Select, rename, tag and derive columns. Unknown column names always raise an error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    col,
    quote_identifier,
    quote_identifiers,
)
from tablewright.functions.schema import (
    CATEGORICAL_METADATA_KEY,
    category_columns,
    fields_except,
    numeric_columns,
    require_columns,
    require_distinct_names,
)


def select_columns(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, columns)
    return (
        df if as_list(columns) == df.columns else df.select(*quote_identifiers(columns))
    )


def remove_columns(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Drop the named columns."""
    return select_columns(df, [field.name for field in fields_except(df, columns)])


def select_by_kind(df: DataFrame, kind: str, key: ColumnNames = ()) -> DataFrame:
    """Select the key and all columns of the given kind, ``"number"`` or ``"category"``."""
    selectors = {"number": numeric_columns, "category": category_columns}
    if kind not in selectors:
        raise ValueError(f"kind must be 'number' or 'category', not {kind!r}")
    return select_columns(df, [*as_list(key), *selectors[kind](df, exclude=key)])


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names."""
    require_columns(df, new_names)
    names = [new_names.get(name, name) for name in df.columns]
    require_distinct_names(names)
    return df if names == df.columns else df.toDF(*names)


def normalize_name(name: str) -> str:
    """Lowercase a name and replace dots with underscores."""
    return name.replace(".", "_").lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Apply :func:`normalize_name` to every column, raising if the resulting names collide."""
    return rename_columns(df, {name: normalize_name(name) for name in df.columns})


def as_categorical(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Tag columns as categorical so that operators that select numeric columns skip them.

    The tag is column metadata: it leaves types and values unchanged and is preserved in Parquet.
    """
    return _rewrite_columns(
        df,
        {name: col(name) for name in as_list(columns)},
        {CATEGORICAL_METADATA_KEY: True},
    )


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append columns. Unlike ``withColumns``, raise instead of overwriting an existing column."""
    require_distinct_names([*df.columns, *columns])
    return df.withColumns(dict(columns))


def replace_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Replace the values of existing columns, preserving column order and metadata."""
    return _rewrite_columns(df, columns, {}) if columns else df


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns with nulls.

    This gives consumers a stable schema after a step that drops columns based on the data.
    """
    return df.to(schema.toNullable())


def _rewrite_columns(
    df: DataFrame, columns: Mapping[str, Column], extra_metadata: dict
) -> DataFrame:
    require_columns(df, columns)
    replacements = {
        name: column.alias(name, metadata=df.schema[name].metadata | extra_metadata)
        for name, column in columns.items()
    }
    return df.select(
        *(replacements.get(name, quote_identifier(name)) for name in df.columns)
    )

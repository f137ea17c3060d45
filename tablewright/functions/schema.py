"""Schema helpers for validating columns and classifying them as numeric or categorical."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructField

from tablewright.errors import ColumnCollisionError, MissingColumnError
from tablewright.functions.columns import ColumnNames, as_list

CATEGORICAL_METADATA_KEY = "categorical"


def require_columns(
    df: DataFrame, names: str | Iterable[str], table: str = "the table"
) -> None:
    """Raise ``MissingColumnError`` listing any of ``names`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in as_list(names) if name not in existing]
    if missing:
        raise MissingColumnError(
            f"{table} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ColumnCollisionError`` on duplicate names, ignoring case as Spark does."""
    duplicates = [name for name, n in Counter(map(str.lower, names)).items() if n > 1]
    if duplicates:
        raise ColumnCollisionError(
            f"several columns would be named {', '.join(duplicates)}"
        )


def is_measure(field: StructField) -> bool:
    """Return whether the field is a measure: numeric and not marked as categorical."""
    return isinstance(field.dataType, NumericType) and not field.metadata.get(
        CATEGORICAL_METADATA_KEY
    )


def fields_except(df: DataFrame, exclude: ColumnNames = ()) -> list[StructField]:
    """Return the schema fields in order, omitting the ``exclude`` columns, which must exist."""
    excluded = as_list(exclude)
    require_columns(df, excluded)
    return [field for field in df.schema if field.name not in excluded]


def numeric_columns(df: DataFrame, exclude: ColumnNames = ()) -> list[str]:
    """Return the names of the measure columns."""
    return [field.name for field in fields_except(df, exclude) if is_measure(field)]


def category_columns(df: DataFrame, exclude: ColumnNames = ()) -> list[str]:
    """Return the names of non-measure columns: strings, dates, booleans and categorical numbers."""
    return [field.name for field in fields_except(df, exclude) if not is_measure(field)]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def resolve_measure_columns(df: DataFrame, columns: ColumnNames | None) -> list[str]:
    """Return ``columns`` as a list, or all measure columns if it is ``None``."""
    return numeric_columns(df) if columns is None else as_list(columns)

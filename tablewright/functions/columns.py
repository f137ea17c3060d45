"""Helpers for referencing columns by exact name and treating NaN as null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnNames = str | Sequence[str]


def as_list(names: str | Iterable[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: str | Iterable[str]) -> list[str]:
    """Quote one or more column names for use in ``select``, ``groupBy`` and similar methods."""
    return [quote_identifier(name) for name in as_list(names)]


def col(name: str) -> Column:
    """Return the column with this exact name, escaping special characters."""
    return F.col(quote_identifier(name))


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def known(field: StructField) -> Column:
    """Return the column with NaN replaced by null, preserving its type."""
    return (
        F.nanvl(quote_identifier(field.name), F.lit(None))
        if is_floating(field)
        else col(field.name)
    )


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return F.nanvl(col(name).cast("double"), F.lit(None))


def double(value: float | None) -> Column:
    """Return a double literal, or a double-typed null for ``None``."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def square(value: Column) -> Column:
    """Square a value by multiplication, which is much cheaper than ``pow``."""
    return value * value


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that expands each row to one row per name-to-column mapping."""
    return F.inline(F.array(*(F.struct(*named(**row)) for row in rows)))

"""One-hot encoding of categorical columns and ordered binning of numeric columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewright.errors import InputError
from tablewright.functions.bins import Bands
from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    col,
    named,
    quote_identifiers,
)
from tablewright.functions.schema import (
    category_columns,
    fields_except,
    require_columns,
)
from tablewright.operators.profiling.frequencies import cast_to_string, value_counts
from tablewright.operators.relational.projection import derive_columns
from tablewright.operators.stages import BaseStage, declare_param

MAX_INDICATORS = 10_000


def cut(df: DataFrame, column: str, bands: Bands, name: str) -> DataFrame:
    """Bin ``column``, appending the bin label as ``name`` and its ordinal as ``<name>_order``."""
    require_columns(df, column)
    return derive_columns(
        df, {name: bands.label(column), f"{name}_order": bands.place(column)}
    )


def indicator(value: Column, level: object) -> Column:
    """Return 1 where ``value`` equals ``level`` and 0 otherwise, using null-safe equality."""
    return value.eqNullSafe(level).cast("int")


def add_indicator(df: DataFrame, column: str, level: object, name: str) -> DataFrame:
    """Append the :func:`indicator` for a single level as column ``name``."""
    require_columns(df, column)
    return derive_columns(df, {name: indicator(col(column), level)})


class IndicatorEncoder(BaseStage, Estimator):
    """Learns the distinct levels of ``inputCols``, which defaults to all categorical columns.

    Numeric levels are sorted by value and string levels by code point.
    """

    dropFirst = declare_param(
        "dropFirst", "give the first level of each column no indicator"
    )
    maxLevels = declare_param(
        "maxLevels", "fail if the columns together have more levels than this"
    )
    defaults = {"dropFirst": False, "maxLevels": MAX_INDICATORS}

    def _fit(self, dataset: DataFrame) -> IndicatorEncoderModel:
        columns = (
            self.getInputCols()
            if self.isSet(self.inputCols)
            else category_columns(dataset)
        )
        limit = self.getOrDefault(self.maxLevels)
        level_rows = value_counts(dataset, columns).take(limit + 1)
        if len(level_rows) > limit:
            raise InputError(
                f"{', '.join(columns)} have over {limit} levels, too many to encode; "
                "raise max_levels or leave out the columns that are identifiers or free text"
            )
        start = 1 if self.getOrDefault(self.dropFirst) else 0
        levels = {}
        for name in columns:
            sort_key = (
                Decimal
                if isinstance(dataset.schema[name].dataType, NumericType)
                else str
            )
            values = [row.value for row in level_rows if row.column_name == name]
            levels[name] = sorted(values, key=sort_key)[start:]
        return IndicatorEncoderModel(inputCols=columns, encodedLevels=levels)


class IndicatorEncoderModel(BaseStage, Model):
    """Replaces each input column with one ``<column>_<level>`` indicator per level, appended last.

    Missing and unseen values are encoded as all zeros. Spark column names are case-insensitive, so
    a name that collides with an earlier one, ignoring case, gets the suffix ``__2``, ``__3``, etc.
    """

    encodedLevels = declare_param(
        "encodedLevels", "per column, the levels with an indicator, as text"
    )

    @property
    def levels(self) -> dict[str, list[str]]:
        """The encoded levels of each column, in output order."""
        return {
            name: self.getOrDefault(self.encodedLevels)[name]
            for name in self.getInputCols()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [
            field.name for field in fields_except(dataset, self.getInputCols())
        ]
        names, indicators = [], []
        for column, levels in self.levels.items():
            string_col = cast_to_string(dataset.schema[column])
            names += [f"{column}_{level}" for level in levels]
            indicators += [indicator(string_col, level) for level in levels]
        encoded = dict(
            zip(_deduplicate_names(names, taken=passthrough_cols), indicators)
        )
        return dataset.select(*quote_identifiers(passthrough_cols), *named(**encoded))

    def as_lists(self, dataset: DataFrame, keep: ColumnNames = ()) -> DataFrame:
        """Return the encoding as array columns, so the schema does not depend on the data.

        ``indicators`` holds a row's 0/1 values and ``hot_names`` the names of those set to 1.
        """
        require_columns(dataset, [*as_list(keep), *self.levels])
        flags = [F.array().cast("array<int>")]
        names = [F.array().cast("array<string>")]
        position_cols = {}
        for i, (column, levels) in enumerate(self.levels.items()):
            string_col = cast_to_string(dataset.schema[column])
            raw_position = F.array_position(
                F.lit(levels).cast("array<string>"), string_col
            )
            position_cols[f"_place_{i}"] = F.coalesce(
                raw_position.cast("int"), F.lit(0)
            )
            position = F.col(f"_place_{i}")
            runs = [
                (0, position - 1),
                (1, F.least(position, F.lit(1))),
                (0, len(levels) - position),
            ]
            flags += [F.array_repeat(F.lit(flag), length) for flag, length in runs]
            names.append(
                F.lit([[], *([f"{column}_{level}"] for level in levels)])[position]
            )
        array_cols = named(indicators=F.concat(*flags), hot_names=F.concat(*names))
        return dataset.withColumns(position_cols).select(
            *quote_identifiers(keep), *array_cols
        )


def _deduplicate_names(names: Iterable[str], taken: Iterable[str]) -> Iterator[str]:
    used = {name.lower() for name in taken}
    for base_name in names:
        name, suffix = base_name, 1
        while name.lower() in used:
            suffix += 1
            name = f"{base_name}__{suffix}"
        used.add(name.lower())
        yield name

"""Table overview: column metadata and summary statistics for numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.functions.columns import ColumnNames, as_list
from tablewright.functions.schema import is_measure, require_columns
from tablewright.operators.cleaning.missing import CompletenessStats
from tablewright.operators.statistics.columnwise import Stats
from tablewright.operators.statistics.quantiles import Distributions
from tablewright.workspace import create_small_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

DESCRIBE_SCHEMA = """mean double, std double,
    min_value double, q1 double, median double, q3 double, max_value double"""

_TABLE_INFO_SCHEMA = """column_name string, position int, data_type string, kind string,
    non_null bigint, n_rows bigint, n_columns int"""


def table_info(
    df: DataFrame, key: ColumnNames = (), completeness: CompletenessStats | None = None
) -> DataFrame:
    """Return each column's position, type, kind and non-null count, plus the table's shape.

    The kind is ``"key"``, ``"number"`` or ``"category"``.
    """
    require_columns(df, key)
    completeness = completeness or CompletenessStats.of(df)
    kinds = {
        field.name: "number" if is_measure(field) else "category" for field in df.schema
    }
    kinds |= dict.fromkeys(as_list(key), "key")
    rows = [
        {
            "column_name": name,
            "position": position,
            "data_type": data_type,
            "kind": kinds[name],
            "non_null": completeness.non_null[name],
            "n_rows": completeness.n_rows,
            "n_columns": len(kinds),
        }
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    return create_small_df(df.sparkSession, rows, _TABLE_INFO_SCHEMA)


def describe(
    df: DataFrame, columns: ColumnNames | None = None, rank_error: float = 0
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per numeric column.

    Quartiles are exact by default. A positive ``rank_error`` allows that relative rank error in
    exchange for fewer passes.
    """
    rows = describe_rows(Distributions(df, columns, rank_error))
    return create_small_df(
        df.sparkSession, rows, f"column_name string, n bigint, {DESCRIBE_SCHEMA}"
    )


def describe_rows(distributions: Distributions) -> list[Stats]:
    """Build the rows of :func:`describe` from precomputed distributions."""
    column_ranges = distributions.extremes
    return [
        {
            "column_name": name,
            **distributions.moments(name)._asdict(),
            **dict(
                zip(("min_value", "max_value"), column_ranges.get(name, (None, None)))
            ),
            **dict(zip(QUARTILES, quartiles)),
        }
        for name, quartiles in distributions.quantiles(list(QUARTILES.values())).items()
    ]

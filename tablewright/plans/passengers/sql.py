"""DuckDB reference queries for the expected output of the deterministic passenger jobs."""

from __future__ import annotations

from itertools import combinations

from tablewright.plans import sql_parts as parts
from tablewright.sources.catalog import PASSENGERS, SCHEMAS

_PASSENGERS_TABLE = parts.table(PASSENGERS)
_NUMERIC_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare", "alone"]
_STRING_COLUMNS = ["sex", "embarked", "class", "deck", "embark_town"]
_RETAINED_COLUMNS = [
    name for name in SCHEMAS[PASSENGERS] if name not in ("class", "embark_town", "deck")
]

CLEAN_PASSENGERS = f"SELECT * FROM {parts.drop_sparse(_PASSENGERS_TABLE, _RETAINED_COLUMNS, row_share=0.75)}"

SUMMARY_REPORT = parts.build_summary_report_sql(
    _PASSENGERS_TABLE, _NUMERIC_COLUMNS, _STRING_COLUMNS
)

CLEAN_HISTOGRAMS = f"""
    WITH clean AS MATERIALIZED ({CLEAN_PASSENGERS})
    {parts.left_closed_histogram(parts.unpivot("clean", _NUMERIC_COLUMNS))}"""

CLEAN_BOX_PLOTS = f"""
    WITH clean AS MATERIALIZED ({CLEAN_PASSENGERS})
    SELECT * FROM ({parts.boxes(parts.unpivot("clean", _NUMERIC_COLUMNS), "column_name")}) WHERE n > 0"""

UPPER_OUTLIERS = f"""
    WITH cells AS {parts.unpivot(_PASSENGERS_TABLE, _NUMERIC_COLUMNS)}, fences AS (
        SELECT column_name, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT column_name, {parts.describe_aggregates()} FROM cells GROUP BY ALL)
    )
    SELECT column_name, upper_fence, count(distance) AS n_outliers, {parts.describe_aggregates("distance")}
    FROM (SELECT *, CASE WHEN v > upper_fence THEN v - upper_fence END AS distance
          FROM cells JOIN fences USING (column_name))
    GROUP BY ALL"""

BOX_PLOTS = parts.boxes(
    parts.unpivot(_PASSENGERS_TABLE, _NUMERIC_COLUMNS), "column_name"
)

MISSING_BY_COLUMN = f"""
    SELECT column_name, count(*) - count(v) AS num_rows_missing,
           100 * num_rows_missing / count(*) AS percent_rows_missing,
           row_number() OVER (ORDER BY num_rows_missing DESC, column_name)::INT AS position
    FROM {parts.unpivot(_PASSENGERS_TABLE, _NUMERIC_COLUMNS + _STRING_COLUMNS, "VARCHAR")} GROUP BY column_name"""

PASSENGER_AT_POSITION = (
    f"SELECT * FROM {_PASSENGERS_TABLE} ORDER BY passenger_id LIMIT 1 OFFSET 502"
)

DISTINCT_PASSENGERS = f"""
    SELECT min(passenger_id) AS passenger_id, * EXCLUDE (passenger_id), count(*) AS n_copies
    FROM {_PASSENGERS_TABLE} GROUP BY ALL"""

INDICATORS = parts.indicator_lists(PASSENGERS, "passenger_id", _STRING_COLUMNS)

SIGNIFICANT_CORRELATIONS = f"""
    SELECT * FROM ({parts.pearson_tests(_PASSENGERS_TABLE, [(b, a) for a, b in combinations(_NUMERIC_COLUMNS, 2)])})
    WHERE p_value < 0.05"""

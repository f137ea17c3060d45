"""DuckDB reference queries for the expected results of the deterministic property jobs."""

from __future__ import annotations

from itertools import product

from tablewright.plans import sql_parts as parts
from tablewright.plans.properties.columns import (
    MEASURES,
    COLUMN_ALIASES,
    SIZE_AND_VALUE_COLUMNS,
)
from tablewright.plans.properties.models import VALUE_CANDIDATE_FEATURES
from tablewright.plans.properties.profiling import COUNTED_CATEGORIES
from tablewright.plans.transactions.sql import LATEST_SALES
from tablewright.sources.catalog import (
    LOOKUP_JOIN_KEYS,
    LOOKUP_TABLES,
    PROPERTIES,
    SCHEMAS,
    TRANSACTIONS,
)

_PARCELS = parts.table(PROPERTIES)
_COLUMNS = list(SCHEMAS[PROPERTIES])
_ALL_SALES = (
    f"(SELECT * FROM {parts.table(TRANSACTIONS)} JOIN {_PARCELS} USING (parcelid))"
)
_DESCRIPTION_COLUMNS = ", ".join(LOOKUP_TABLES.values())
_CODE_JOINS = " ".join(
    f"LEFT JOIN {table} USING ({join_key})"
    for table, join_key in LOOKUP_JOIN_KEYS.items()
)

_PARCELS_WITH_LATEST_SALE = f"""(
    SELECT p.*, logerror, transactiondate
    FROM {_PARCELS} p JOIN ({LATEST_SALES}) USING (parcelid)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND transactiondate <= DATE '2017-12-31')"""

_EXTRACT_TYPES = {
    **{
        COLUMN_ALIASES.get(name, name): dtype
        for name, dtype in SCHEMAS[PROPERTIES].items()
    },
    "logerror": "double",
    "transactiondate": "date",
    **dict.fromkeys(LOOKUP_TABLES.values(), "string"),
}
_EXTRACT_COLUMNS = list(_EXTRACT_TYPES)
_STRING_COLUMNS = [name for name, dtype in _EXTRACT_TYPES.items() if dtype == "string"]
_NUMERIC_COLUMNS = [
    name for name, dtype in _EXTRACT_TYPES.items() if dtype not in ("string", "date")
]

EXTRACT = f"""
    SELECT {", ".join(f"{name} AS {COLUMN_ALIASES.get(name, name)}" for name in _COLUMNS)},
           logerror, transactiondate, {_DESCRIPTION_COLUMNS}
    FROM {_PARCELS_WITH_LATEST_SALE} {_CODE_JOINS}"""

_BLANKS_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)

CACHED_EXTRACT = f"SELECT * REPLACE ({_BLANKS_AS_NULL}) FROM ({EXTRACT})"

PARCEL_DESCRIPTIONS = (
    f"SELECT parcelid, {_DESCRIPTION_COLUMNS} FROM {PROPERTIES} {_CODE_JOINS}"
)

LAND_USES = f"""
    SELECT DISTINCT propertylandusedesc
    FROM {PROPERTIES} LEFT JOIN propertylandusetype USING (propertylandusetypeid)"""

SINGLE_UNIT_HOMES = f"""
    SELECT parcelid, propertylandusedesc,
           {", ".join(f"{name} AS {alias}" for name, alias in COLUMN_ALIASES.items())}
    FROM {_PARCELS} JOIN propertylandusetype USING (propertylandusetypeid)
    WHERE propertylandusedesc
          IN ('Detached house', 'Row house', 'Flat in shared block', 'Movable home')
      AND coalesce(unitcnt, 1) = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL"""

PARCELS_SALES_OUTER_JOIN = f"""
    SELECT parcelid,
           CASE WHEN p.parcelid IS NULL THEN 'transaction_only'
                WHEN s.parcelid IS NULL THEN 'property_only' ELSE 'both' END AS side,
           taxvaluedollarcnt AS tax_value, n_transactions, max_transactiondate
    FROM {_PARCELS} p
    FULL JOIN (SELECT parcelid, count(*) AS n_transactions,
                      max(transactiondate) AS max_transactiondate
               FROM {TRANSACTIONS} GROUP BY ALL) s USING (parcelid)"""

CLEAN_EXTRACT = f"""
    SELECT DISTINCT *
    FROM {parts.drop_sparse(f"({EXTRACT})", _EXTRACT_COLUMNS, row_share=0.5)}"""

SUMMARY_REPORT = parts.build_summary_report_sql(
    f"({CACHED_EXTRACT})", _NUMERIC_COLUMNS, [*_STRING_COLUMNS, "transactiondate"]
)


def _build_missing_counts_query(source: str) -> str:
    return f"""(SELECT column_name, count(*) AS n, count(*) - count(v) AS missing
                FROM {parts.unpivot(source, _EXTRACT_COLUMNS, "VARCHAR")} GROUP BY ALL)"""


MISSING_BEFORE_AND_AFTER = f"""
    WITH saved AS MATERIALIZED ({CACHED_EXTRACT}),
         clean AS MATERIALIZED {parts.drop_sparse("saved", _EXTRACT_COLUMNS, row_share=0.75)}
    SELECT column_name, b.n - b.missing >= {parts.round_half_even("0.5 * b.n")} AS kept,
           b.n AS rows_before, b.missing AS missing_before, 100 * b.missing / b.n AS percent_before,
           a.n AS rows_after, CASE WHEN kept THEN a.missing END AS missing_after,
           100 * missing_after / a.n AS percent_after
    FROM {_build_missing_counts_query("saved")} b JOIN {_build_missing_counts_query("clean")} a USING (column_name)"""

_CHARTED_COLUMNS = [
    name for name in _NUMERIC_COLUMNS if name not in ("fips", "year_built")
]
_BIN_COLUMNS = ", ".join(f"max(n) FILTER (bin = {i}) AS bin_{i}" for i in range(5))

COMPLETE_CASE_PROFILE = f"""
    WITH saved AS ({CACHED_EXTRACT}),
         complete AS MATERIALIZED {parts.drop_sparse("saved", _EXTRACT_COLUMNS, row_share=1)},
         cells AS (SELECT * FROM {parts.unpivot("complete", _CHARTED_COLUMNS)} WHERE v IS NOT NULL)
    SELECT column_name, n, min_value, q1, median, q3, max_value, whisker_low, whisker_high,
           n_outliers, bin_0, bin_1, bin_2, bin_3, bin_4
    FROM ({parts.boxes("cells", "column_name")})
    JOIN (SELECT column_name, min(v) AS min_value, max(v) AS max_value FROM cells GROUP BY ALL)
        USING (column_name)
    JOIN (SELECT column_name, {_BIN_COLUMNS}
          FROM ({parts.left_closed_histogram("cells", 5)}) GROUP BY ALL)
        USING (column_name)"""


def _build_trim_steps_query(fence_kind: str, iqr_multiplier: float) -> str:
    columns = ", ".join(SIZE_AND_VALUE_COLUMNS)
    ctes = [f"left_0 AS (SELECT {columns} FROM {_PARCELS})"]
    report_queries = []
    for step, name in enumerate(SIZE_AND_VALUE_COLUMNS, start=1):
        within_fences = f"{name} > lower_fence AND {name} < upper_fence"
        ctes += [
            f"""fenced_{step} AS (
                SELECT *, quantile_cont({name}, 0.25) OVER () AS q1,
                       quantile_cont({name}, 0.75) OVER () AS q3,
                       q1 - {iqr_multiplier} * (q3 - q1) AS lower_fence, q3 + {iqr_multiplier} * (q3 - q1) AS upper_fence
                FROM left_{step - 1})""",
            f"left_{step} AS (SELECT {columns} FROM fenced_{step} WHERE {within_fences})",
        ]
        report_queries.append(
            f"""SELECT '{fence_kind}' AS fence_kind, {step} AS step, '{name}' AS column_name,
                       count(*) AS rows_in, max(q1) AS q1, max(q3) AS q3,
                       max(lower_fence) AS lower_fence, max(upper_fence) AS upper_fence,
                       count(*) - count({name}) AS n_missing,
                       count(*) FILTER ({name} <= lower_fence) AS n_low,
                       count(*) FILTER ({name} > lower_fence AND {name} >= upper_fence) AS n_high,
                       count(*) FILTER ({within_fences}) AS rows_out
                FROM fenced_{step}"""
        )
    return f"(WITH {', '.join(ctes)} {' UNION ALL '.join(report_queries)})"


TRIM_STEPS = f"{_build_trim_steps_query('inner', 1.5)} UNION ALL {_build_trim_steps_query('outer', 3)}"


def _outlier_distance(name: str) -> str:
    q1, q3 = (f"quantile_cont({name}, {p}) OVER ()" for p in (0.25, 0.75))
    distance_above_fence = f"greatest({name} - ({q3} + 1.5 * ({q3} - {q1})), 0)"
    return f"CASE WHEN {name} IS NOT NULL THEN {distance_above_fence} END AS {name}_outliers"


OUTLIER_DISTANCES = (
    f"SELECT parcelid, {', '.join(map(_outlier_distance, MEASURES))} FROM {_PARCELS}"
)

_PARCELS_WITH_TRAIN_FLAG = f"""(
    SELECT *, parcelid IN (SELECT parcelid FROM {TRANSACTIONS}) AS is_train FROM {_PARCELS})"""


def _aggregate_over_train(agg_func: str, expr: str) -> str:
    return f"{agg_func}({expr}) FILTER (is_train) OVER ()"


def _impute_median(expr: str) -> str:
    return f"coalesce({expr}, {_aggregate_over_train('median', expr)})"


def _scaled(expr: str) -> str:
    train_min = _aggregate_over_train("min", expr)
    train_max = _aggregate_over_train("max", expr)
    return f"({expr} - {train_min}) / coalesce(nullif({train_max} - {train_min}, 0), 1)"


IMPUTED_PARCELS = f"""
    SELECT parcelid, is_train, {_impute_median("yearbuilt")} AS year_built,
           {_impute_median("calculatedfinishedsquarefeet")} AS area,
           {_impute_median("lotsizesquarefeet")} AS lot_size, {_impute_median("taxvaluedollarcnt")} AS tax_value
    FROM {_PARCELS_WITH_TRAIN_FLAG}"""

SCALED_PARCELS = f"""
    SELECT parcelid, is_train, {_scaled("(2017 - yearbuilt)")} AS age,
           {_scaled("bathroomcnt")} AS bathrooms, {_scaled("taxvaluedollarcnt")} AS tax_value
    FROM {_PARCELS_WITH_TRAIN_FLAG}"""

INDICATORS_WITHOUT_FIRST = parts.indicator_lists(
    PROPERTIES, "parcelid", ["fips", "propertycountylandusecode"], skip=1
)

DERIVED_FEATURES = f"""
    SELECT parcelid, 2017 - yearbuilt AS age, taxamount / nullif(taxvaluedollarcnt, 0) AS tax_rate,
           taxvaluedollarcnt / nullif(area, 0) AS value_per_sqft,
           CASE WHEN area >= 0 THEN sqrt(area) END AS side_feet,
           bedroomcnt + bathroomcnt AS rooms, abs(bedroomcnt - bathroomcnt) AS room_gap,
           CASE WHEN lotsizesquarefeet - area IS NOT NULL
                THEN greatest(lotsizesquarefeet - area, 0) END AS open_ground
    FROM (SELECT *, calculatedfinishedsquarefeet AS area FROM {_PARCELS})"""

_UNPIVOTED_PARCELS = parts.unpivot(_PARCELS, _COLUMNS, "VARCHAR")

COLUMN_LIST = f"""
    SELECT column_name, list_position({_COLUMNS}, column_name) - 1 AS position,
           {list(SCHEMAS[PROPERTIES].values())}[position + 1] AS data_type,
           CASE WHEN column_name = 'parcelid' THEN 'key'
                WHEN data_type = 'string' OR column_name LIKE '%typeid'
                     OR column_name IN ('fips', 'yearbuilt', 'regionidzip') THEN 'category'
                ELSE 'number' END AS kind,
           non_null, n_rows, count(*) OVER ()::INT AS n_columns
    FROM (SELECT column_name, count(v) AS non_null, count(*) AS n_rows
          FROM {_UNPIVOTED_PARCELS} GROUP BY ALL)"""

QUANTILES = f"""
    SELECT column_name, unnest([1, 5, 25, 50, 75, 95, 99]) AS percent, count(v) AS n,
           unnest(quantile_cont(v, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])) AS value
    FROM {parts.unpivot(_PARCELS, MEASURES)} GROUP BY column_name"""

VALUE_COUNTS = f"""
    SELECT column_name, v AS value, count(*) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS position
    FROM {parts.unpivot(PROPERTIES, COUNTED_CATEGORIES, "VARCHAR")}
    WHERE v IS NOT NULL GROUP BY column_name, v"""

DISTINCT_COUNTS = f"""
    SELECT unnest({_COLUMNS}) AS column_name,
           unnest([{", ".join(f"count(DISTINCT {name})" for name in _COLUMNS)}]) AS n_distinct
    FROM {_PARCELS}"""

MISSING_BY_ROW = f"""
    SELECT parcelid,
           {" + ".join(f"({name} IS NULL)::INT" for name in _COLUMNS[1:])} AS num_cols_missing,
           100 * num_cols_missing / 25 AS percent_cols_missing
    FROM {_PARCELS}"""

PARCELS_BY_VALUE = f"""
    SELECT parcelid, taxvaluedollarcnt AS tax_value,
           row_number() OVER (ORDER BY tax_value DESC NULLS LAST, parcelid) AS position
    FROM {_PARCELS}"""

CORRELATIONS = parts.pearson_tests(_PARCELS, list(product(MEASURES, repeat=2)))

_ERROR_COLUMN_PAIRS = [(name, "logerror") for name in [*MEASURES, "logerror"]]

ERROR_CORRELATIONS = f"""
    SELECT col_a AS column_name, n, r AS corr_coef, p_value,
           row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, col_a)::INT AS position
    FROM ({parts.pearson_tests(_PARCELS_WITH_LATEST_SALE, _ERROR_COLUMN_PAIRS)})"""

_COUNTY_ERRORS = f"(SELECT fips, logerror AS v FROM {_ALL_SALES})"

COUNTY_TESTS = f"""
    WITH counties AS (SELECT * FROM {parts.sample_stats(_COUNTY_ERRORS, "fips")} WHERE n >= 2),
    statistics AS (
        SELECT a.fips AS fips_a, b.fips AS fips_b, a.n AS n_a, b.n AS n_b,
               a.mean AS mean_a, b.mean AS mean_b, {parts.LEVENE_W} AS levene_w,
               {parts.STUDENT_T} AS student_t,
               {parts.WELCH_T} AS welch_t, {parts.WELCH_DF} AS welch_df
        FROM counties a JOIN counties b ON a.fips < b.fips
    ), chosen AS (
        SELECT * EXCLUDE (student_t, welch_t, welch_df),
               CASE WHEN levene_p < 0.05 THEN 'welch' ELSE 'student' END AS method,
               CASE WHEN method = 'welch' THEN welch_t ELSE student_t END AS t_stat,
               CASE WHEN method = 'welch' THEN welch_df ELSE n_a + n_b - 2 END AS df
        FROM (SELECT *, {parts.two_sided_t_p_value("sqrt(levene_w)", "(n_a + n_b - 2)")} AS levene_p
              FROM statistics)
    )
    SELECT *, {parts.two_sided_t_p_value("t_stat", "df")} AS p_value FROM chosen"""

ERROR_BOX_PLOTS_BY_ZIP = parts.boxes(
    f"(SELECT regionidzip, logerror AS v FROM {_ALL_SALES} WHERE v IS NOT NULL)",
    "regionidzip",
)

ERRORS_BY_SEGMENT = f"""
    SELECT regionidzip, quarter_start, count(*) AS n, avg(y - yhat) AS mean_residual,
           sqrt(avg((y - yhat) ** 2)) AS rmse_model, sqrt(avg((y - m) ** 2)) AS rmse_baseline,
           rmse_model < rmse_baseline AS better
    FROM (SELECT regionidzip, date_trunc('quarter', transactiondate)::DATE AS quarter_start,
                 saleprice AS y, estimate AS yhat,
                 avg(y) OVER (PARTITION BY regionidzip, quarter_start) AS m
          FROM {_ALL_SALES}
          WHERE y + yhat + regionidzip IS NOT NULL AND transactiondate IS NOT NULL)
    GROUP BY regionidzip, quarter_start"""

_COMPLETE_PARCELS = f"""(
    SELECT * FROM {_PARCELS}
    WHERE {" + ".join(VALUE_CANDIDATE_FEATURES)} + taxvaluedollarcnt IS NOT NULL)"""
_VALUE_COLUMN_PAIRS = [(name, "taxvaluedollarcnt") for name in VALUE_CANDIDATE_FEATURES]

BEST_SINGLE_FEATURES = f"""
    SELECT col_a AS feature, list_position({VALUE_CANDIDATE_FEATURES}, col_a) - 1 AS position, n,
           CASE WHEN r IS NULL OR n < 3 THEN 0
                ELSE r * r / nullif(1 - r * r, 0) * (n - 2) END AS f_score,
           row_number() OVER (ORDER BY f_score DESC NULLS FIRST, position DESC) <= 3 AS selected
    FROM ({parts.pearson_tests(_COMPLETE_PARCELS, _VALUE_COLUMN_PAIRS)})"""

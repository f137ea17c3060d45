"""DuckDB reference queries for the expected output of the deterministic customer jobs."""

from __future__ import annotations

from itertools import combinations_with_replacement, pairwise

from tablewright.plans import sql_parts as parts


def _build_band_case(column: str, edges: list[int], labels: list | None = None) -> str:
    labels = labels or [f"({low}, {high}]" for low, high in pairwise(edges)]
    when_clauses = (
        f"WHEN {column} > {low} AND {column} <= {high} THEN {label!r}"
        for (low, high), label in zip(pairwise(edges), labels)
    )
    return f"CASE {' '.join(when_clauses)} END"


_AGE_BIN = _build_band_case("age", [0, 40, 80], ["40_and_under", "over_40"])
_DECADE = _build_band_case("age", [0, 30, 40, 80])
_INCOME_BIN = _build_band_case("annual_income", [0, 50, 60, 90, 150])

CACHED_CUSTOMERS = """
    SELECT nullif(gender, '') AS gender, age, annual_income, spending_score FROM mall_customers"""

BANDS = f"""
    SELECT customer_id,
           {_AGE_BIN} AS age_bins, {_build_band_case("age", [0, 40, 80], [0, 1])} AS age_bins_order,
           {_DECADE} AS age_decades,
           {_build_band_case("age", [0, 30, 40, 80], [0, 1, 2])} AS age_decades_order,
           {_INCOME_BIN} AS income_bins,
           {_build_band_case("annual_income", [0, 50, 60, 90, 150], [0, 1, 2, 3])} AS income_bins_order
    FROM mall_customers"""

_COMPARISON_GROUPS = """(
    SELECT 'gender' AS comparison, gender = 'Male' AS is_a, spending_score AS v
    FROM mall_customers WHERE gender IN ('Male', 'Female')
    UNION ALL
    SELECT 'age', age <= 40, spending_score FROM mall_customers WHERE age IS NOT NULL)"""

_SAMPLE_STATS = parts.sample_stats(_COMPARISON_GROUPS, "comparison, is_a")
_SAMPLE_PAIRS = f"""
    {_SAMPLE_STATS} a JOIN {_SAMPLE_STATS} b ON a.comparison = b.comparison AND a.is_a AND NOT b.is_a"""

VARIANCE_TESTS = f"""
    SELECT *, {parts.two_sided_t_p_value("sqrt(w_stat)", "(n_a + n_b - 2)")} AS p_value,
           p_value < 0.05 AS reject
    FROM (SELECT a.comparison, a.n AS n_a, b.n AS n_b, a.median AS median_a, b.median AS median_b,
                 {parts.LEVENE_W} AS w_stat
          FROM {_SAMPLE_PAIRS})"""

GENDER_MEAN_TEST = f"""
    SELECT *, {parts.two_sided_t_p_value("t_stat", "df")} AS p_value, p_value < 0.05 AS reject
    FROM (SELECT a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
                 {parts.STUDENT_T} AS t_stat, {parts.POOLED_DF} AS df
          FROM {_SAMPLE_PAIRS} WHERE a.comparison = 'gender')"""

AGE_MEAN_TEST = f"""
    SELECT *, {parts.two_sided_t_p_value("t_stat", "df")} AS p_value, p_value < 0.05 AS reject
    FROM (SELECT a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
                 a.var AS var_a, b.var AS var_b, {parts.WELCH_T} AS t_stat, {parts.WELCH_DF} AS df
          FROM {_SAMPLE_PAIRS} WHERE a.comparison = 'age')"""

RANK_TESTS_WITHIN_BANDS = f"""
    WITH banded AS (
        SELECT 'age' AS control, unnest([{_DECADE}, 'all']) AS band,
               annual_income AS x, spending_score AS y FROM mall_customers
        UNION ALL
        SELECT 'annual_income', unnest([{_INCOME_BIN}, 'all']), age, spending_score
        FROM mall_customers
    ), ranked AS (
        SELECT control, band, {parts.mid_rank("x", "control, band")} AS x_rank,
               {parts.mid_rank("y", "control, band")} AS y_rank
        FROM banded WHERE band IS NOT NULL AND x + y IS NOT NULL
    )
    SELECT *, {parts.correlation_p_value("rho")} AS p_value
    FROM (SELECT control, band, count(*) AS n,
                 CASE WHEN n >= 3 THEN {parts.pearson("x_rank", "y_rank")} END AS rho
          FROM ranked GROUP BY control, band)"""

BASELINE_ERRORS = """
    SELECT count(y) AS n, avg(y) AS baseline, sum((y - m) ** 2) AS sse,
           sse / n AS mse, sqrt(mse) AS rmse
    FROM (SELECT spending_score AS y, avg(spending_score) OVER () AS m FROM mall_customers)"""

BINNED_COUNTS = parts.right_closed_histogram(
    parts.unpivot("mall_customers", ["age", "annual_income", "spending_score"])
)

_GROUPED_SCORES = f"""(
    SELECT * FROM (SELECT unnest(['gender', 'age_bins']) AS grouped_by,
                          unnest([gender, {_AGE_BIN}]) AS group_name, spending_score::DOUBLE AS v
                   FROM mall_customers)
    WHERE group_name IS NOT NULL AND v IS NOT NULL)"""

SPENDING_BOX_PLOTS = parts.boxes(_GROUPED_SCORES, "grouped_by, group_name")

SPENDING_DENSITY = """
    WITH curves AS (
        SELECT gender, count(spending_score) AS n,
               stddev_samp(spending_score) * pow(n, -0.2) AS bandwidth,
               min(spending_score) - 2 * bandwidth AS lo, max(spending_score) + 2 * bandwidth AS hi,
               unnest(range(100))::INT AS point
        FROM mall_customers GROUP BY gender HAVING count(DISTINCT spending_score) >= 2
    ), heights AS (
        SELECT gender, point, n, bandwidth, x,
               avg(exp(-0.5 * ((x - spending_score) / bandwidth) ** 2))
                   / (bandwidth * sqrt(2 * pi())) AS height
        FROM (SELECT *, lo + point * ((hi - lo) / 99) AS x FROM curves)
        JOIN mall_customers USING (gender) GROUP BY gender, point, n, bandwidth, x
    )
    SELECT * EXCLUDE (height), CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
    FROM heights"""

SPENDING_FREQUENCIES = """
    SELECT gender, spending_score, count(*) AS n, n / sum(n) OVER (PARTITION BY gender) AS share
    FROM mall_customers WHERE gender IS NOT NULL AND spending_score IS NOT NULL
    GROUP BY gender, spending_score"""

_GRID_BINNED_CUSTOMERS = f"""
    SELECT *, {parts.grid_axis("annual_income", "x")}, {parts.grid_axis("spending_score", "y")}
    FROM mall_customers WHERE annual_income IS NOT NULL AND spending_score IS NOT NULL"""

INCOME_SPENDING_GRID = f"""
    SELECT x_bin, y_bin, x_lower, y_lower, count(*) AS n, avg(age) AS mean_age
    FROM ({_GRID_BINNED_CUSTOMERS}) GROUP BY ALL"""

FACETED_GRID = f"""
    SELECT {_DECADE} AS age_band, gender, x_bin, y_bin, x_lower, y_lower, count(*) AS n
    FROM ({_GRID_BINNED_CUSTOMERS} AND gender IS NOT NULL AND age > 0 AND age <= 80) GROUP BY ALL"""

_VARIABLES = ["age", "is_male", "annual_income", "spending_score"]
_PANELS = " UNION ALL ".join(
    f"SELECT '{x}' AS col_x, '{y}' AS col_y, {x}_bin AS x_bin, {y}_bin AS y_bin FROM binned"
    for x, y in combinations_with_replacement(_VARIABLES, 2)
)

PAIR_GRID = f"""
    WITH binned AS (
        SELECT {", ".join(parts.grid_axis(name, name, 10) for name in _VARIABLES)}
        FROM (SELECT *, coalesce(gender = 'Male', false)::INT AS is_male FROM mall_customers)
    )
    SELECT *, count(*) AS n FROM ({_PANELS}) WHERE x_bin + y_bin IS NOT NULL GROUP BY ALL"""

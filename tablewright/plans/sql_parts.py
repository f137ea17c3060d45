"""DuckDB SQL fragments used to build the reference queries in the ``sql`` modules.

They use sorting, windows and numerical integration where the jobs use counting, joins and the beta
function, so the two implementations are unlikely to share the same bug.
"""

from __future__ import annotations

from collections.abc import Sequence

from tablewright.sources.catalog import SCHEMAS


def table(name: str) -> str:
    """Build a subquery that reads a source table and converts NaN to null."""
    select_exprs = (
        (
            f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}"
            if dtype == "double"
            else f'"{c}"'
        )
        for c, dtype in SCHEMAS[name].items()
    )
    return f"(SELECT {', '.join(select_exprs)} FROM {name})"


def unpivot(source: str, columns: Sequence[str], as_type: str = "DOUBLE") -> str:
    """Unpivot ``columns`` into ``(column_name, v)`` rows, keeping nulls."""
    cast_exprs = ", ".join(f'"{name}"::{as_type}' for name in columns)
    return f"(SELECT unnest({list(columns)}) AS column_name, unnest([{cast_exprs}]) AS v FROM {source})"


def round_half_even(expr: str) -> str:
    """Round ``expr`` to the nearest integer, with ties to even (banker's rounding)."""
    return f"round_even(({expr})::DOUBLE, 0)"


def describe_aggregates(expr: str = "v") -> str:
    """Build aggregate expressions for mean, sample standard deviation, min, quartiles and max."""
    return f"""avg({expr}) AS mean, stddev_samp({expr}) AS std, min({expr}) AS min_value,
        quantile_cont({expr}, 0.25) AS q1, quantile_cont({expr}, 0.5) AS median,
        quantile_cont({expr}, 0.75) AS q3, max({expr}) AS max_value"""


def boxes(source: str, group_keys: str) -> str:
    """Build a query for the box plot statistics of ``v``, grouped by ``group_keys``."""
    within_fences = "v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return f"""
        SELECT {group_keys}, count(v) AS n, q1, median, q3,
               min(v) FILTER ({within_fences}) AS whisker_low, max(v) FILTER ({within_fences}) AS whisker_high,
               count(*) FILTER (NOT ({within_fences})) AS n_outliers
        FROM {source} JOIN (SELECT {group_keys}, {describe_aggregates()} FROM {source} GROUP BY ALL) USING ({group_keys})
        GROUP BY ALL"""


def bin_edges(source: str, bins: int, margin: str = "0.5") -> str:
    """Build a subquery of equal-width bin edges for each ``column_name`` with a non-null value."""
    padding = f"CASE WHEN min(v) = max(v) THEN {margin} ELSE 0 END"
    return f"""(
        SELECT column_name, bin::INT AS bin, span, lo + bin * ((hi - lo) / {bins}) AS lower_edge,
               CASE WHEN bin = {bins - 1} THEN hi
                    ELSE lo + (bin + 1) * ((hi - lo) / {bins}) END AS upper_edge
        FROM (SELECT column_name, min(v) - {padding} AS lo, max(v) + {padding} AS hi,
                     max(v) - min(v) AS span, unnest(range({bins})) AS bin
              FROM {source} WHERE v IS NOT NULL GROUP BY column_name))"""


def left_closed_histogram(source: str, bins: int = 10) -> str:
    """Build a histogram query per ``column_name`` whose bins include their lower edge."""
    return f"""
        SELECT column_name, bin, lower_edge, upper_edge,
               count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin = {bins - 1})) AS n
        FROM {bin_edges(source, bins)} JOIN {source} USING (column_name) GROUP BY ALL"""


def right_closed_histogram(source: str, margin_share: float = 0.001) -> str:
    """Build a 10-bin histogram query per ``column_name`` whose bins include their upper edge."""
    edges = bin_edges(
        source, 10, margin=f"{margin_share} * coalesce(nullif(abs(min(v)), 0), 1)"
    )
    return f"""
        SELECT column_name, bin, low AS lower_edge, upper_edge,
               count(*) FILTER (v > low AND v <= upper_edge) AS n
        FROM (SELECT *, lower_edge - CASE WHEN bin = 0 THEN 0.001 * span ELSE 0 END AS low
              FROM {edges})
        JOIN {source} USING (column_name) GROUP BY ALL"""


def grid_axis(expr: str, axis: str, bins: int = 20) -> str:
    """Build select expressions for ``<axis>_bin`` and ``<axis>_lower``, binning over all rows."""
    min_expr = f"min({expr}::DOUBLE) OVER ()"
    max_expr = f"max({expr}::DOUBLE) OVER ()"
    padding = f"CASE WHEN {min_expr} = {max_expr} THEN 0.5 ELSE 0 END"
    bin_index = " + ".join(
        f"({expr} >= {axis}_lo + {i} * {axis}_step)::INT" for i in range(1, bins)
    )
    return f"""{min_expr} - {padding} AS {axis}_lo, ({max_expr} + {padding} - {axis}_lo) / {bins} AS {axis}_step,
        {bin_index} AS {axis}_bin, {axis}_lo + {axis}_bin * {axis}_step AS {axis}_lower"""


def two_sided_t_p_value(t: str, dof: str) -> str:
    """Build the two-sided Student's t p-value, using Simpson's rule over ``atan(t / sqrt(dof))``."""
    num_steps = 4000
    lower_limit = f"atan(abs({t}) / sqrt({dof}))"
    step_size = f"((least(pi() / 2, {lower_limit} + 12 / sqrt({dof})) - {lower_limit}) / {num_steps})"
    weight = f"CASE WHEN i IN (0, {num_steps}) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    integrand = f"pow(abs(cos({lower_limit} + i * {step_size})), {dof} - 1)"
    integral = f"list_sum([{weight} * {integrand} FOR i IN range({num_steps + 1})]) * {step_size} / 3"
    p_value = f"2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi()) * {integral}"
    thresholded_p_value = (
        f"[CASE WHEN p < 1e-12 THEN 0 ELSE p END FOR p IN [{p_value}]][1]"
    )
    return f"CASE WHEN {t} IS NOT NULL AND {dof} > 0 THEN {thresholded_p_value} END"


def pearson(x: str, y: str) -> str:
    """Build the Pearson's r aggregate; null if either input is constant over the non-null pairs."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter}"
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def correlation_p_value(r: str) -> str:
    """Build the p-value expression for correlation ``r``, with the sample size in column ``n``."""
    p_value = two_sided_t_p_value(f"({r} * sqrt((n - 2) / (1 - {r} * {r})))", "(n - 2)")
    return (
        f"CASE WHEN n < 3 THEN NULL WHEN abs({r}) > 1 - 1e-14 THEN 0 ELSE {p_value} END"
    )


def pearson_tests(source: str, column_pairs: Sequence[tuple[str, str]]) -> str:
    """Build a query that returns ``n``, ``r`` and ``p_value`` for each column pair."""
    stats_structs = ", ".join(
        f"{{col_a: '{a}', col_b: '{b}', n: count({a} + {b}), r: {pearson(a, b)}}}"
        for a, b in column_pairs
    )
    return f"""
        SELECT *, {correlation_p_value("r")} AS p_value
        FROM (SELECT unnest([{stats_structs}], recursive := true) FROM {source})"""


def mid_rank(expr: str, partition_keys: str = "NULL") -> str:
    """Build a window expression that ranks ``expr`` per partition, averaging the ranks of ties."""
    tie_count = f"count(*) OVER (PARTITION BY {partition_keys}, {expr})"
    return f"rank() OVER (PARTITION BY {partition_keys} ORDER BY {expr}) + ({tie_count} - 1) / 2"


def sample_stats(source: str, group_keys: str) -> str:
    """Build a subquery for the count, mean, variance and median of ``v`` per group.

    ``z_mean`` and ``z_squares`` are the mean and centered sum of squares of the absolute
    deviations from the median, as used by Levene's test.
    """
    return f"""(
        SELECT {group_keys}, count(*) AS n, avg(v) AS mean, var_samp(v) AS var, centre AS median,
               avg(abs(v - centre)) AS z_mean, var_pop(abs(v - centre)) * count(*) AS z_squares
        FROM (SELECT *, median(v::DOUBLE) OVER (PARTITION BY {group_keys}) AS centre
              FROM {source} WHERE v IS NOT NULL)
        GROUP BY ALL)"""


# Two-sample test statistics. They expect two sample_stats rows aliased as a and b.
_Z_MEAN = "(a.n * a.z_mean + b.n * b.z_mean) / (a.n + b.n)"
POOLED_DF = "(a.n + b.n - 2)"
LEVENE_W = f"""({POOLED_DF}
    * (a.n * (a.z_mean - {_Z_MEAN}) ** 2 + b.n * (b.z_mean - {_Z_MEAN}) ** 2)
    / nullif(a.z_squares + b.z_squares, 0))"""
STUDENT_T = f"""((a.mean - b.mean) / nullif(sqrt(
    ((a.n - 1) * a.var + (b.n - 1) * b.var) / {POOLED_DF} * (1 / a.n + 1 / b.n)), 0))"""
WELCH_T = "((a.mean - b.mean) / nullif(sqrt(a.var / a.n + b.var / b.n), 0))"
WELCH_DF = """((a.var / a.n + b.var / b.n) ** 2
    / nullif((a.var / a.n) ** 2 / (a.n - 1) + (b.var / b.n) ** 2 / (b.n - 1), 0))"""


def indicator_lists(
    source: str, key: str, columns: Sequence[str], skip: int = 0
) -> str:
    """Build a query for each row's one-hot vector and the names of its active indicators.

    The first ``skip`` levels of each column are dropped.
    """
    level_exprs = ", ".join(
        f'(SELECT list_sort(list_distinct(list("{c}")))[{skip + 1}:] FROM {source}) AS {c}_levels'
        for c in columns
    )
    indicator_exprs = ", ".join(
        f'[(l IS NOT DISTINCT FROM "{c}")::INT FOR l IN {c}_levels]' for c in columns
    )
    name_exprs = ", ".join(
        f"""['{c}_' || l FOR l IN {c}_levels IF l = "{c}"]""" for c in columns
    )
    return f"""
        SELECT {key}, flatten([{indicator_exprs}]) AS indicators, flatten([{name_exprs}]) AS hot_names
        FROM (SELECT *, {level_exprs} FROM {source})"""


def drop_sparse(source: str, columns: Sequence[str], row_share: float) -> str:
    """Build a subquery that nulls out sparse columns and drops sparse rows.

    A column is sparse if fewer than half of its values are non-null. A row is sparse if fewer than
    ``row_share`` of the remaining columns are non-null. Both thresholds are rounded half to even.
    """
    keep_conditions = {
        c: f'count("{c}") OVER () >= {round_half_even("0.5 * count(*) OVER ()")}'
        for c in columns
    }
    masked_columns = ", ".join(
        f'CASE WHEN {keep_conditions[c]} THEN "{c}" END AS "{c}"' for c in columns
    )
    kept_column_count = " + ".join(
        f"({condition})::INT" for condition in keep_conditions.values()
    )
    non_null_count = " + ".join(f'("{c}" IS NOT NULL)::INT' for c in columns)
    return f"""(
        SELECT * EXCLUDE (width) FROM (SELECT {masked_columns}, {kept_column_count} AS width FROM {source})
        WHERE {non_null_count} >= {round_half_even(f"{row_share} * width")})"""


def build_summary_report_sql(
    source: str, numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> str:
    """Build a long-format profiling query: ``section``, ``column_name``, ``item`` and ``value``."""
    null_count = " + ".join(
        f'("{c}" IS NULL)::INT' for c in [*numeric_columns, *categorical_columns]
    )
    return f"""
        WITH profiled AS MATERIALIZED {source}, numbers AS {unpivot("profiled", numeric_columns)}
        SELECT 'info' AS section, column_name,
               unnest(['non_null', 'missing', 'percent_missing']) AS item,
               unnest([count(v), count(*) - count(v), 100 * avg((v IS NULL)::INT)]) AS value
        FROM {unpivot("profiled", [*numeric_columns, *categorical_columns], "VARCHAR")} GROUP BY column_name
        UNION ALL
        SELECT 'describe', column_name, unnest(['mean', 'std', 'min', 'q1', 'median', 'q3', 'max']),
               unnest([mean, std, min_value, q1, median, q3, max_value])
        FROM (SELECT column_name, {describe_aggregates()} FROM numbers GROUP BY ALL)
        UNION ALL
        SELECT 'values', column_name, v, count(*)
        FROM {unpivot("profiled", categorical_columns, "VARCHAR")} WHERE v IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT 'bins', column_name, bin::VARCHAR, n
        FROM ({right_closed_histogram("numbers", margin_share=5)})
        UNION ALL
        SELECT 'row_nulls', '*', ({null_count})::VARCHAR, count(*) FROM profiled GROUP BY ALL"""

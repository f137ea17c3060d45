"""Two-sample hypothesis tests for differences in mean or variance.

The tests take the summary statistics from :mod:`tablewright.operators.statistics.samples`, so they
need no additional pass over the data. Each appends its test statistic, ``p_value`` and ``reject``.
Division by zero yields null, which propagates to all derived columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import square
from tablewright.functions.significance import ALPHA, f_test_p_value, t_tails


def levene(samples: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run the median-centred Levene's test for equal variances (Brown and Forsythe, 1974)."""
    stats_df = samples.withColumn("w_stat", _levene_statistic())
    return _with_test_result(
        stats_df, f_test_p_value(F.col("w_stat"), _pooled_dof()), alpha
    )


def student(samples: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run Student's two-sided t-test on ``a`` minus ``b``, assuming equal variances."""
    return _t_test(
        samples, _pooled_t_statistic("mean", "squares"), _pooled_dof(), alpha
    )


def welch(samples: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run Welch's two-sided t-test for unequal variances, also appending the sample variances."""
    return _t_test(_with_variances(samples), *_welch_t_and_dof(), alpha)


def mean_test(samples: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run Welch's t-test if Levene's test rejects equal variances, and Student's otherwise.

    The ``method`` column records which t-test was used.
    """
    has_unequal_variances = F.col("levene_p") < alpha
    welch_t, welch_dof = _welch_t_and_dof()
    stats_df = (
        _with_variances(samples)
        .withColumn("levene_w", _levene_statistic())
        .withColumn("levene_p", f_test_p_value(F.col("levene_w"), _pooled_dof()))
        .withColumn(
            "method", F.when(has_unequal_variances, "welch").otherwise("student")
        )
    )
    t_stat = F.when(has_unequal_variances, welch_t).otherwise(
        _pooled_t_statistic("mean", "squares")
    )
    dof = F.when(has_unequal_variances, welch_dof).otherwise(_pooled_dof())
    return _t_test(stats_df, t_stat, dof, alpha)


def _get_column_pair(figure: str) -> tuple[Column, Column]:
    return F.col(f"{figure}_a"), F.col(f"{figure}_b")


def _pooled_dof() -> Column:
    n_a, n_b = _get_column_pair("n")
    return n_a + n_b - 2


def _pooled_t_statistic(mean_prefix: str, squares_prefix: str) -> Column:
    (n_a, n_b), (mean_a, mean_b), (squares_a, squares_b) = map(
        _get_column_pair, ["n", mean_prefix, squares_prefix]
    )
    pooled_variance = F.try_divide(squares_a + squares_b, _pooled_dof())
    standard_error = F.sqrt(
        F.try_divide(pooled_variance, n_a) + F.try_divide(pooled_variance, n_b)
    )
    return F.try_divide(mean_a - mean_b, standard_error)


def _levene_statistic() -> Column:
    """Compute Levene's W: for two groups, ANOVA on the absolute deviations reduces to t squared."""
    return square(_pooled_t_statistic("spread", "spread_squares"))


def _with_variances(samples: DataFrame) -> DataFrame:
    return samples.withColumns(
        {
            f"var_{side}": F.try_divide(f"squares_{side}", _sample_dof(side))
            for side in "ab"
        }
    )


def _sample_dof(side: str) -> Column:
    return F.col(f"n_{side}") - 1


def _welch_t_and_dof() -> tuple[Column, Column]:
    mean_a, mean_b = _get_column_pair("mean")
    squared_se_a, squared_se_b = (
        F.try_divide(f"var_{side}", f"n_{side}") for side in "ab"
    )
    squared_se = squared_se_a + squared_se_b
    dof_term_a = F.try_divide(square(squared_se_a), _sample_dof("a"))
    dof_term_b = F.try_divide(square(squared_se_b), _sample_dof("b"))
    dof = F.try_divide(square(squared_se), dof_term_a + dof_term_b)
    return F.try_divide(mean_a - mean_b, F.sqrt(squared_se)), dof


def _t_test(samples: DataFrame, t_stat: Column, dof: Column, alpha: float) -> DataFrame:
    stats_df = samples.withColumns({"t_stat": t_stat, "df": dof})
    return _with_test_result(stats_df, t_tails(F.col("t_stat"), F.col("df")), alpha)


def _with_test_result(stats_df: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    return stats_df.withColumn("p_value", p_value).withColumn(
        "reject", F.col("p_value") < alpha
    )

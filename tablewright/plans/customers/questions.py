"""Hypothesis tests of customer spending against gender, age and income."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import explode_rows
from tablewright.functions.significance import ALPHA
from tablewright.operators.models import evaluation
from tablewright.operators.statistics.correlation import spearman_test
from tablewright.operators.statistics.hypothesis import (
    levene,
    mean_test,
    student,
    welch,
)
from tablewright.operators.statistics.samples import two_samples
from tablewright.plans.customers.columns import (
    AGE_DECADES,
    INCOME,
    INCOME_BINS,
    SPENDING,
)
from tablewright.plans.customers.preparation import split_for_exploration
from tablewright.registry import job
from tablewright.sources.catalog import CUSTOMERS, read_table
from tablewright.workspace import run_concurrently, create_small_df

# Each entry is (control variable, its bins, variable to correlate with spending within each bin).
CONTROL_VARIABLES = [("age", AGE_DECADES, INCOME), (INCOME, INCOME_BINS, "age")]
ALL_BANDS = "all"

_SIZE_AND_MEAN_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b"]
_T_TEST_COLUMNS = ["t_stat", "df", "p_value", "reject"]


def get_gender_comparison() -> dict[str, tuple[Column, Column]]:
    """Return filters for ``Male`` and ``Female``. Other spellings and genders match neither."""
    return {"gender": (F.col("gender") == "Male", F.col("gender") == "Female")}


def get_age_comparison() -> dict[str, tuple[Column, Column]]:
    """Return filters for customers aged 40 or under and customers over 40."""
    return {"age": (F.col("age") <= 40, F.col("age") > 40)}


@job
def levene_test(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Run Levene's test for equal spending variance between genders and between age groups."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    samples = two_samples(
        customers,
        SPENDING,
        get_gender_comparison() | get_age_comparison(),
        with_medians=True,
    )
    return levene(samples, alpha).select(
        "comparison",
        "n_a",
        "n_b",
        "median_a",
        "median_b",
        "w_stat",
        "p_value",
        "reject",
    )


@job
def student_ttest(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Test whether mean spending differs between men and women, assuming equal variances."""
    samples = two_samples(
        read_table(spark, data_dir, CUSTOMERS), SPENDING, get_gender_comparison()
    )
    return student(samples, alpha).select(*_SIZE_AND_MEAN_COLUMNS, *_T_TEST_COLUMNS)


@job
def welch_ttest(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Test whether mean spending differs between ages <= 40 and > 40, allowing unequal variances."""
    samples = two_samples(
        read_table(spark, data_dir, CUSTOMERS), SPENDING, get_age_comparison()
    )
    return welch(samples, alpha).select(
        *_SIZE_AND_MEAN_COLUMNS, "var_a", "var_b", *_T_TEST_COLUMNS
    )


@job
def mall_explore_tests(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Test whether spending differs by gender or age, and whether it correlates with income.

    Uses the training set only. For each comparison, Levene's test determines which t-test is used.
    """
    train = split_for_exploration(read_table(spark, data_dir, CUSTOMERS)).train
    tasks = [
        partial(
            two_samples,
            train,
            SPENDING,
            get_gender_comparison() | get_age_comparison(),
            with_medians=True,
        ),
        partial(spearman_test, train, INCOME, SPENDING),
    ]
    samples, correlation = run_concurrently(spark, tasks)

    def build_result_row(
        suffix: str, method: Column, statistic_col: str, p_value_col: str
    ) -> dict[str, Column]:
        return {
            "test_name": F.concat("comparison", F.lit(suffix)),
            "method": method,
            "n": F.col("n_a") + F.col("n_b"),
            "statistic": F.col(statistic_col),
            "p_value": F.col(p_value_col),
        }

    variance_test_row = build_result_row(
        "_variance", F.lit("levene"), "levene_w", "levene_p"
    )
    mean_test_row = build_result_row("_mean", F.col("method"), "t_stat", "p_value")
    return (
        mean_test(samples, alpha)
        .select(explode_rows([variance_test_row, mean_test_row]))
        .union(
            correlation.select(
                F.lit("income_rank"), F.lit("spearman"), "n", "rho", "p_value"
            )
        )
        .withColumn("reject", F.col("p_value") < alpha)
    )


@job
def spearman_within_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test Spearman correlation with spending per bin and overall, controlling for age or income.

    Every bin gets a row. The correlation is null for bins with fewer than three customers.
    """
    test_rows, test_assignments = [], []
    for control, bins, variable in CONTROL_VARIABLES:
        overall_test_id = len(test_rows)
        for test_id, bin_label in enumerate(
            [ALL_BANDS, *bins.names], start=overall_test_id
        ):
            test_rows.append({"test": test_id, "control": control, "band": bin_label})
        for test_id in (
            F.lit(overall_test_id),
            overall_test_id + 1 + bins.place(control),
        ):
            test_assignments.append({"test": test_id, "variable": F.col(variable)})
    observations = read_table(spark, data_dir, CUSTOMERS).select(
        explode_rows(test_assignments), SPENDING
    )
    return (
        create_small_df(spark, test_rows, "test int, control string, band string")
        .join(
            F.broadcast(spearman_test(observations, "variable", SPENDING, by="test")),
            "test",
            "left",
        )
        .drop("test")
        .fillna({"n": 0})
        .withColumn("rho", F.when(F.col("n") >= 3, F.col("rho")))
    )


@job
def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for a baseline model that always predicts mean spending."""
    return evaluation.baseline_errors(read_table(spark, data_dir, CUSTOMERS), SPENDING)

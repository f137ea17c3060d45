"""Exploratory data analysis report for the mall customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.charts.book import ChartSpec, ChartCollection, ChartFactory
from tablewright.plans.customers.columns import (
    CUSTOMER_ID,
    INCOME,
    MEASURES,
    SPENDING,
    VARIABLES,
)
from tablewright.plans.customers.preparation import (
    split_for_exploration,
    with_bands,
    with_is_male,
)
from tablewright.registry import job
from tablewright.sources.catalog import CUSTOMERS, read_table
from tablewright.sources.outputs import deliver
from tablewright.workspace import cached


def explore_customers(customers: DataFrame) -> ChartCollection:
    """Build univariate charts on all customers and multivariate charts on the training set only."""
    with cached(split_for_exploration(customers).train.drop(CUSTOMER_ID)) as train:
        encoded = with_bands(with_is_male(train))
        chart_specs = _charts(
            ChartFactory(customers, MEASURES), ChartFactory(encoded, VARIABLES)
        )
        return ChartCollection(customers.sparkSession, chart_specs)


def _charts(
    full_factory: ChartFactory, train_factory: ChartFactory
) -> dict[str, ChartSpec]:
    return {
        "all_genders": full_factory.bars(["gender"]),
        "all_distributions": full_factory.histograms(MEASURES),
        "train_distributions": train_factory.histograms(MEASURES),
        "train_statistics": train_factory.statistics(MEASURES),
        "spending_by_gender_box": train_factory.boxes(SPENDING, by="gender"),
        "spending_by_gender_violin": train_factory.violins(SPENDING, by="gender"),
        "spending_by_gender_swarm": train_factory.swarms(SPENDING, by="gender"),
        "spending_by_age_bins_box": train_factory.boxes(SPENDING, by="age_bins"),
        "income_vs_age": train_factory.scatter(INCOME, "age", shade=SPENDING),
        "income_vs_spending": train_factory.scatter(INCOME, SPENDING, shade="age"),
        "age_vs_spending": train_factory.scatter("age", SPENDING),
        "income_vs_spending_by_age_bins": train_factory.scatter(
            INCOME, SPENDING, facet="age_bins"
        ),
        "income_vs_spending_by_decade": train_factory.scatter(
            INCOME, SPENDING, "age_decades", "gender"
        ),
        "age_vs_spending_by_income_bins": train_factory.scatter(
            "age", SPENDING, facet="income_bins"
        ),
        "all_pairs": train_factory.pairs(VARIABLES),
    }


@job
def mall_explore_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the data for every histogram, box, violin, swarm, scatter, facet and pair plot.

    The result has one row per computed value. Each chart is also written as a separate table.
    """
    charts = explore_customers(read_table(spark, data_dir, CUSTOMERS))
    deliver(output_dir, charts=charts)
    return charts.report()

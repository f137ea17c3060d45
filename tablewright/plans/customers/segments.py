"""Customer segmentation for marketing, using k-means clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.moments import sample_stddev
from tablewright.operators.clustering.diagnostics import cluster_profile, elbow_curve
from tablewright.operators.clustering.segments import CLUSTER_COL, KMeansClusterer
from tablewright.plans.customers.columns import INCOME, MEASURES, SPENDING, VARIABLES
from tablewright.plans.customers.preparation import with_is_male
from tablewright.registry import job
from tablewright.sources.catalog import CUSTOMERS, read_table
from tablewright.sources.outputs import deliver


@job
def mall_segments(
    spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Cluster on income and spending, and return each segment's centroid, size and demographics.

    Also writes each customer's cluster assignment and the fitted model for scoring new customers.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    model = KMeansClusterer(inputCols=[INCOME, SPENDING], k=k).fit(customers)
    deliver(output_dir, customers=model.transform(customers), model=model)
    demographic_aggs = {"mean_age": F.avg("age"), "share_male": F.avg("is_male")}
    profile = cluster_profile(model, with_is_male(customers), **demographic_aggs)
    centre_cols = ["centre_income", "centre_spending"]
    return model.with_centres(profile, centre_cols).select(
        CLUSTER_COL, *centre_cols, "n_rows", "inertia", *demographic_aggs, "n_total"
    )


@job
def mall_age_segments(
    spark: SparkSession, data_dir: str, k: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Cluster on age only and summarise spending for each cluster."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    model = KMeansClusterer(inputCols=["age"], k=k, scale=False).fit(customers)
    deliver(output_dir, model=model)
    age_aggs = {"min_age": F.min("age"), "max_age": F.max("age")}
    spending_aggs = {
        "mean_spending": F.avg(SPENDING),
        "std_spending": sample_stddev(F.col(SPENDING)),
    }
    profile = cluster_profile(model, customers, **age_aggs, **spending_aggs)
    return model.with_centres(profile, ["centre_age"]).select(
        CLUSTER_COL,
        "centre_age",
        *age_aggs,
        "n_rows",
        "inertia",
        *spending_aggs,
        "n_total",
    )


@job
def mall_elbow_curve(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Compute k-means inertia on income and spending for each k, to validate the choice of k=5."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    return elbow_curve(customers, [INCOME, SPENDING], range(1, max_k + 1)).drop(
        "centres"
    )


@job
def mall_all_variable_segments(
    spark: SparkSession, data_dir: str, k: int = 6, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers on age, gender, income and spending, and profile each cluster."""
    customers = with_is_male(read_table(spark, data_dir, CUSTOMERS))
    model = KMeansClusterer(inputCols=VARIABLES, k=k).fit(customers)
    deliver(output_dir, customers=model.transform(customers), model=model)
    mean_aggs = {f"mean_{name}": F.avg(name) for name in MEASURES}
    return cluster_profile(model, customers, **mean_aggs, share_male=F.avg("is_male"))

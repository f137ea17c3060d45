"""Cluster properties by location and age, and evaluate the clusters as predictors of logerror."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.clustering.diagnostics import cluster_lift, cluster_profile
from tablewright.operators.clustering.segments import (
    CLUSTER_COL,
    KMeansClusterer,
    SegmentModel,
)
from tablewright.operators.features.splits import Splits, train_validate_test_split
from tablewright.operators.statistics.hypothesis import welch
from tablewright.operators.statistics.samples import two_samples
from tablewright.plans.properties.columns import (
    COORDINATES,
    LOG_ERROR,
    PARCEL_ID,
    SALE_DATE,
)
from tablewright.plans.properties.extract import read_latest_sales
from tablewright.registry import job
from tablewright.sources.catalog import PROPERTIES, read_table
from tablewright.sources.outputs import deliver

CLUSTER_FEATURES = [*COORDINATES, "year_built"]
NUM_CLUSTERS = 3

# Default centroids (scaled latitude and longitude) of the five regions: four corners and the centre.
REGION_CENTRES = [[0.2, 0.2], [0.2, 0.8], [0.5, 0.5], [0.8, 0.2], [0.8, 0.8]]
REGION_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ClusteredSales:
    """Train/validate/test splits of the latest sales, with a k-means model fitted on train only."""

    splits: Splits
    model: SegmentModel

    def label(self, df: DataFrame) -> DataFrame:
        """Append the scaled features, cluster ID and cluster centroid to each row."""
        centre_cols = [f"centre_{name}" for name in CLUSTER_FEATURES]
        return self.model.with_centres(self.model.transform(df), centre_cols).drop(
            "sq_distance"
        )


def split_latest_sales(spark: SparkSession, data_dir: str) -> Splits:
    """Split the extract rows that have a year built into train, validate and test sets."""
    sales = read_latest_sales(spark, data_dir, ["yearbuilt"])
    complete_df = drop_incomplete(sales, "yearbuilt").withColumnRenamed(
        "yearbuilt", "year_built"
    )
    return train_validate_test_split(
        complete_df.select(PARCEL_ID, SALE_DATE, LOG_ERROR, *CLUSTER_FEATURES)
    )


def cluster_latest_sales(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> ClusteredSales:
    """Split the latest sales, then scale and cluster the training set without using the target."""
    splits = split_latest_sales(spark, data_dir)
    return ClusteredSales(
        splits, KMeansClusterer(inputCols=CLUSTER_FEATURES, k=k).fit(splits.train)
    )


@job
def property_cluster_features(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_CLUSTERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the training set by location and age, then add cluster features to every split."""
    clustered = cluster_latest_sales(spark, data_dir, k)
    labelled_splits = clustered.splits.transform(clustered.label)
    deliver(output_dir, splits=labelled_splits, model=clustered.model)
    return labelled_splits.rows


@job
def property_cluster_error_tests(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Run Welch's t-test on mean logerror for each pair of clusters in the training set."""
    clustered = cluster_latest_sales(spark, data_dir, k)
    cluster_id = F.col(CLUSTER_COL)
    comparisons = {
        f"{a}-{b}": (cluster_id == a, cluster_id == b)
        for a, b in combinations(range(k), 2)
    }
    results = welch(
        two_samples(
            clustered.model.transform(clustered.splits.train), LOG_ERROR, comparisons
        )
    )
    cluster_pair = F.split("comparison", "-").cast("array<int>")
    return results.select(
        *named(cluster_a=cluster_pair[0], cluster_b=cluster_pair[1]),
        *(f"{stat}_{suffix}" for stat in ("n", "mean", "var") for suffix in "ab"),
        *("t_stat", "df", "p_value", "reject"),
    )


@job
def property_cluster_lift(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Check on held-out rows whether the clusters predict logerror better than the overall mean."""
    clustered = cluster_latest_sales(spark, data_dir, k)
    return cluster_lift(clustered.model, clustered.splits, LOG_ERROR)


@job
def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refit the location clusters from default or saved centroids to keep cluster IDs stable."""
    coordinates_df = drop_incomplete(
        read_table(spark, data_dir, PROPERTIES, COORDINATES)
    )
    initial_centres = (
        SegmentModel.load(model_dir).centres if model_dir else REGION_CENTRES
    )
    clusterer = KMeansClusterer(
        inputCols=COORDINATES, startCentres=initial_centres, tolerance=REGION_TOLERANCE
    )
    model = clusterer.fit(coordinates_df)
    deliver(output_dir, model=model)
    centre_cols = [f"centre_{name}" for name in COORDINATES]
    return model.with_centres(
        cluster_profile(model, coordinates_df), centre_cols
    ).select(
        CLUSTER_COL,
        *centre_cols,
        "n_rows",
        "inertia",
        F.lit(model.iterations).alias("rounds"),
    )

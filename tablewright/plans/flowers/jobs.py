"""Cluster specimens by petal measurements and compare the clusters with the species labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.charts.grids import scatter_grid
from tablewright.operators.clustering.diagnostics import (
    cluster_profile,
    cluster_label_crosstab,
    elbow_curve,
)
from tablewright.operators.clustering.segments import (
    CLUSTER_COL,
    KMeansClusterer,
    SegmentModel,
)
from tablewright.operators.features.scaling import SCALED_SUFFIX
from tablewright.operators.relational.subsets import Subsets
from tablewright.registry import job
from tablewright.sources.catalog import FLOWERS, read_table
from tablewright.sources.outputs import deliver

SPECIMEN_ID = "specimen_id"
PETAL_COLUMNS = ["petal_length", "petal_width"]
CENTRE_COLUMNS = ["centre_length", "centre_width"]
NUM_CLUSTERS = 3


def fit_petal_clusters(flowers: DataFrame, k: int = NUM_CLUSTERS) -> SegmentModel:
    """Fit ``k`` clusters on the scaled petal measurements. The species label is not used."""
    return KMeansClusterer(inputCols=PETAL_COLUMNS, k=k).fit(
        flowers.select(*PETAL_COLUMNS)
    )


@job
def flower_clustering(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_CLUSTERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the flowers without using their labels and assign each specimen to a cluster.

    Also writes each cluster's size and inertia, and the fitted model for scoring new rows.
    """
    flowers = read_table(spark, data_dir, FLOWERS)
    model = fit_petal_clusters(flowers, k)
    deliver(output_dir, model=model, clusters=cluster_profile(model, flowers))
    return model.with_centres(model.transform(flowers), CENTRE_COLUMNS).select(
        SPECIMEN_ID,
        "species",
        *(name + SCALED_SUFFIX for name in PETAL_COLUMNS),
        CLUSTER_COL,
        *CENTRE_COLUMNS,
        "sq_distance",
    )


@job
def flower_cluster_sizes(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each cluster's scaled centroid, size, inertia and mean petal measurements in cm."""
    flowers = read_table(spark, data_dir, FLOWERS)
    model = fit_petal_clusters(flowers, k)
    mean_aggs = {f"mean_{name}": F.avg(name) for name in PETAL_COLUMNS}
    return model.with_centres(
        cluster_profile(model, flowers, **mean_aggs), CENTRE_COLUMNS
    )


@job
def flower_cluster_vs_species(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Cross-tabulate clusters against species to show how well they agree."""
    flowers = read_table(spark, data_dir, FLOWERS)
    counts = cluster_label_crosstab(fit_petal_clusters(flowers, k), flowers, "species")
    return counts.withColumnRenamed("label_rows", "species_rows")


@job
def flower_cluster_scatter(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS, bins: int = 20
) -> DataFrame:
    """Compute two binned petal scatter plots on shared axes, coloured by species and by cluster."""
    flowers = read_table(spark, data_dir, FLOWERS)
    unpivoted = (
        fit_petal_clusters(flowers, k)
        .transform(flowers)
        .withColumn("cluster", F.col(CLUSTER_COL).cast("string"))
        .unpivot(PETAL_COLUMNS, ["species", "cluster"], "coloured_by", "colour")
    )
    return scatter_grid(
        unpivoted, *PETAL_COLUMNS, by=["coloured_by", "colour"], bins=bins
    )


@job
def flower_elbow_curve(
    spark: SparkSession, data_dir: str, max_k: int = 14
) -> DataFrame:
    """Compute k-means inertia for each k up to ``max_k``, for choosing k by the elbow method."""
    return (
        elbow_curve(
            read_table(spark, data_dir, FLOWERS), PETAL_COLUMNS, range(1, max_k + 1)
        )
        .withColumn("centre_lengths", F.transform("centres", lambda centre: centre[0]))
        .withColumn("centre_widths", F.transform("centres", lambda centre: centre[1]))
        .drop("centres")
    )


@job
def group_subsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the specimens into one subset per species and summarise each subset."""
    subsets = Subsets(read_table(spark, data_dir, FLOWERS), "species")
    deliver(output_dir, subsets=subsets)
    return subsets.summarise(**{f"mean_{name}": F.avg(name) for name in PETAL_COLUMNS})

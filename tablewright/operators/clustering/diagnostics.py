"""Diagnostics for profiling clusters, choosing ``k`` and evaluating cluster quality."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import named, number, quote_identifier
from tablewright.functions.moments import sum_squared_deviations
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.clustering.lloyd import LloydKMeans
from tablewright.operators.clustering.seeding import RESTARTS
from tablewright.operators.clustering.segments import CLUSTER_COL, SegmentModel
from tablewright.operators.clustering.space import FeatureSpace
from tablewright.operators.features.splits import SPLIT_COL, Splits
from tablewright.operators.models.evaluation import beats_baseline
from tablewright.operators.statistics.columnwise import Stats, collect_slot_stats
from tablewright.workspace import create_small_df

log = logging.getLogger(__name__)


def cluster_profile(
    model: SegmentModel, df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return ``n_rows``, ``inertia`` and the ``aggregates`` per cluster, including empty clusters.

    ``n_total`` and ``total_inertia`` are the sums over all clusters. Sizes and inertia are logged.
    """
    clustered_df = model.transform(drop_incomplete(df, model.getInputCols()))
    agg_exprs = named(n_rows=F.count("*"), inertia=F.sum("sq_distance"), **aggregates)
    cluster_stats_df = clustered_df.groupBy(CLUSTER_COL).agg(*agg_exprs)
    rows = collect_slot_stats(cluster_stats_df, len(model.centres), slot=CLUSTER_COL)
    sizes = [row["n_rows"] for row in rows]
    inertias = [row["inertia"] or 0.0 for row in rows]
    log.info("rows per cluster: %s; total inertia: %s", sizes, sum(inertias))
    for row, inertia in zip(rows, inertias):
        row.update(inertia=inertia, n_total=sum(sizes), total_inertia=sum(inertias))
    totals_schema = StructType.fromDDL("n_total bigint, total_inertia double")
    return create_small_df(
        df.sparkSession, rows, StructType([*cluster_stats_df.schema, *totals_schema])
    )


def cluster_label_crosstab(model: SegmentModel, df: DataFrame, label: str) -> DataFrame:
    """Return ``n_rows``, ``label_rows`` and their ratio ``share`` per non-missing label and cluster."""
    clustered_df = model.transform(drop_incomplete(df, [label, *model.getInputCols()]))
    counts = F.array(
        *(F.count_if(F.col(CLUSTER_COL) == i) for i in range(len(model.centres)))
    )
    return (
        clustered_df.groupBy(quote_identifier(label))
        .agg(*named(_counts=counts.cast("array<bigint>"), label_rows=F.count("*")))
        .select(
            quote_identifier(label),
            F.posexplode("_counts").alias(CLUSTER_COL, "n_rows"),
            "label_rows",
        )
        .withColumn("share", F.col("n_rows") / F.col("label_rows"))
    )


def cluster_lift(model: SegmentModel, splits: Splits, target: str) -> DataFrame:
    """Compare, per split, the RMSE of predicting ``target`` by cluster mean and by overall mean.

    All means come from the training split. A cluster with no target values in that split falls back
    to the overall mean. Both errors are derived from the count, mean and sum of squared deviations
    of each cluster in each split, so one pass is enough.
    """
    y = number(target)
    cluster_stats = (
        model.transform(drop_incomplete(splits.rows, target))
        .groupBy(SPLIT_COL, F.col(CLUSTER_COL).alias("cluster"))
        .agg(*named(n=F.count("*"), mean=F.avg(y), squares=sum_squared_deviations(y)))
        .collect()
    )
    stats_by_split = {
        name: [row for row in cluster_stats if row[SPLIT_COL] == name]
        for name in splits.sizes
    }
    rows = [
        {SPLIT_COL: name, **_compute_prediction_errors(stats, stats_by_split["train"])}
        for name, stats in stats_by_split.items()
    ]
    schema = f"{SPLIT_COL} string, n bigint, rmse_cluster double, rmse_baseline double"
    errors_df = create_small_df(splits.rows.sparkSession, rows, schema)
    return errors_df.withColumn(
        "better", beats_baseline(F.col("rmse_cluster"), F.col("rmse_baseline"))
    )


def _compute_prediction_errors(
    split_stats: Sequence[Row], train_stats: Sequence[Row]
) -> Stats:
    n = sum(row.n for row in split_stats)
    if not (split_stats and train_stats):
        return {"n": n}
    overall_mean = fmean(
        [row.mean for row in train_stats], weights=[row.n for row in train_stats]
    )

    def rmse(predictions: Mapping[int, float]) -> float:
        bias_terms = (
            row.n * (row.mean - predictions.get(row.cluster, overall_mean)) ** 2
            for row in split_stats
        )
        return math.sqrt(
            (sum(row.squares for row in split_stats) + sum(bias_terms)) / n
        )

    cluster_means = {
        row.cluster: row.mean for row in train_stats if row.cluster is not None
    }
    return {"n": n, "rmse_cluster": rmse(cluster_means), "rmse_baseline": rmse({})}


def elbow_curve(
    df: DataFrame,
    columns: Sequence[str],
    ks: Sequence[int],
    scale: bool = True,
    seed: int = 0,
    restarts: int = RESTARTS,
) -> DataFrame:
    """Return the row count, k-means ``inertia`` and sorted ``centres`` for each ``k``.

    The table is scanned twice. All values of ``k`` then share each pass over the distinct points.
    """
    space = FeatureSpace.of(df, columns, scale).merged()
    centre_sets = [
        result.centres for result in space.refine(space.seeds(ks, seed, restarts))
    ]
    stats_per_k = LloydKMeans(space.points, max(ks)).totals(centre_sets)
    rows = [
        {
            "k": k,
            "n_rows": int(stats.sizes.sum()),
            "inertia": stats.inertias.sum(),
            "centres": sorted(centres.tolist()),
        }
        for k, centres, stats in zip(ks, centre_sets, stats_per_k)
    ]
    schema = "k int, n_rows bigint, inertia double, centres array<array<double>>"
    return create_small_df(df.sparkSession, rows, schema)

"""Regression models of customer spending, with and without age bin or age cluster features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.clustering.segments import CLUSTER_COL, KMeansClusterer
from tablewright.operators.features.encoding import indicator
from tablewright.operators.features.scaling import SCALED_SUFFIX
from tablewright.operators.features.splits import SPLIT_COL
from tablewright.operators.models.holdout import HoldoutModels
from tablewright.operators.models.linear import LeastSquares
from tablewright.plans.customers.columns import INCOME, SPENDING
from tablewright.plans.customers.preparation import EXPLORATION_SEED, encode_split_scale
from tablewright.registry import job
from tablewright.sources.catalog import CUSTOMERS, read_table
from tablewright.sources.outputs import deliver

BASE_FEATURES = ["is_male", "age" + SCALED_SUFFIX, INCOME + SCALED_SUFFIX]


@job
def mall_spending_model(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    seed: int = EXPLORATION_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Regress spending on gender, age and income, and check if age bins or clusters improve the fit.

    The scaler, clusters and coefficients are fitted on the training set. All splits are scored.
    """
    _, splits, scaler = encode_split_scale(read_table(spark, data_dir, CUSTOMERS), seed)
    model_df = drop_incomplete(splits.rows, [*BASE_FEATURES, SPENDING])
    is_train = F.col(SPLIT_COL) == "train"
    age_model = KMeansClusterer(inputCols=["age"], k=k, scale=False).fit(
        model_df.where(is_train)
    )

    cluster_features = {
        f"age_cluster_{i}": indicator(F.col(CLUSTER_COL), i)
        for i in range(len(age_model.centres))
    }
    age_features = {"over_40": (F.col("age") > 40).cast("int"), **cluster_features}
    model_df = (
        age_model.transform(model_df).withColumns(age_features).drop("sq_distance")
    )
    solver = LeastSquares(
        model_df.where(is_train), [*BASE_FEATURES, *age_features], SPENDING
    )
    extra_cols_by_model = {
        "plain": [],
        "age_band": ["over_40"],
        "age_clusters": list(cluster_features),
    }
    models = {
        name: solver.fit([*BASE_FEATURES, *extra_cols])
        for name, extra_cols in extra_cols_by_model.items()
    }

    holdout = HoldoutModels(models, SPENDING, model_df, splits.sizes)
    deliver(output_dir, holdout=holdout, scaler=scaler, age_clusters=age_model)
    centres = F.lit([age for (age,) in age_model.centres] or None).cast("array<double>")
    scores = holdout.scores()
    centre_ages = F.when(F.col("model") == "age_clusters", centres).alias("centre_ages")
    return scores.select("model", SPLIT_COL, centre_ages, *scores.columns[2:])

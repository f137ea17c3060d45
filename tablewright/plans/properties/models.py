"""Feature selection and regression models for property tax value and sale price."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.features.splits import SPLIT_COL
from tablewright.operators.models import leaderboard
from tablewright.operators.models.evaluation import compare_with_baseline
from tablewright.operators.models.selection import eliminate_features, select_k_best
from tablewright.operators.relational.projection import as_categorical
from tablewright.plans.properties.columns import (
    AREA,
    COORDINATES,
    CUTOFF_DATE,
    PARCEL_ID,
    PRICE,
    SALE_DATE,
    TAX_VALUE,
)
from tablewright.plans.properties.extract import read_complete_sales
from tablewright.registry import job
from tablewright.sources.catalog import PROPERTIES, read_table
from tablewright.sources.outputs import deliver
from tablewright.workspace import stage

BUILDING_FEATURES = [
    "bedroomcnt",
    "bathroomcnt",
    AREA,
    "lotsizesquarefeet",
    "yearbuilt",
]
VALUE_CANDIDATE_FEATURES = [*BUILDING_FEATURES, *COORDINATES, "assessmentyear"]
PRICE_CANDIDATE_FEATURES = [*BUILDING_FEATURES, TAX_VALUE]


@job
def select_kbest(
    spark: SparkSession, data_dir: str, k: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Select the ``k`` best predictors of tax value by univariate score."""
    properties = read_table(
        spark, data_dir, PROPERTIES, [*VALUE_CANDIDATE_FEATURES, TAX_VALUE]
    )
    selection = select_k_best(properties, VALUE_CANDIDATE_FEATURES, TAX_VALUE, k)
    deliver(output_dir, model=selection.model)
    return selection.report


@job
def recursive_feature_elimination(
    spark: SparkSession, data_dir: str, k: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Select predictors of tax value by repeatedly dropping a linear model's weakest feature."""
    properties = read_table(
        spark, data_dir, PROPERTIES, [*VALUE_CANDIDATE_FEATURES, TAX_VALUE]
    )
    selection = eliminate_features(properties, VALUE_CANDIDATE_FEATURES, TAX_VALUE, k)
    deliver(output_dir, model=selection.model)
    return selection.report


@job
def select_fit_evaluate(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    cutoff: datetime.date = CUTOFF_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Select features and fit a price model on sales up to the cutoff; evaluate it on later sales.

    The train and test splits each use their own mean price as the baseline.
    """
    sales = read_complete_sales(
        spark, data_dir, [SALE_DATE, PRICE], PRICE_CANDIDATE_FEATURES
    )
    split_label = F.when(F.col(SALE_DATE) <= cutoff, "train").otherwise("test")
    sales = stage(sales).withColumn(SPLIT_COL, split_label)
    selection = select_k_best(
        sales.where(F.col(SPLIT_COL) == "train"), PRICE_CANDIDATE_FEATURES, PRICE, k
    )
    deliver(output_dir, model=selection.model)
    return (
        compare_with_baseline(
            selection.model.transform(sales), PRICE, "prediction", by=SPLIT_COL
        )
        .withColumn("features", F.lit(",".join(selection.features)))
        .withColumn("r2", F.when(F.col("rmse_baseline") > 0, F.col("r2_model")))
        .select(
            SPLIT_COL, "features", "n", "rmse_model", "rmse_baseline", "r2", "better"
        )
    )


@job
def compare_regressors(
    spark: SparkSession, data_dir: str, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """Fit several regression models to the tax value and rank them on held-out properties."""
    columns = [PARCEL_ID, *BUILDING_FEATURES, *COORDINATES, "fips", TAX_VALUE]
    properties = as_categorical(
        read_table(spark, data_dir, PROPERTIES, columns), "fips"
    )
    results = leaderboard.compare_regressors(
        properties, TAX_VALUE, key=PARCEL_ID, seed=seed
    )
    deliver(output_dir, models=results)
    return results.scores

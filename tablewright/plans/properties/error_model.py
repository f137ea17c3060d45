"""Linear regression on logerror: model selection, evaluation and batch scoring of parcels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import double, named, number
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.features.scaling import RangeScaler, RangeScalerModel
from tablewright.operators.features.splits import SPLIT_COL
from tablewright.operators.models.holdout import HoldoutModels
from tablewright.operators.models.linear import LinearModel
from tablewright.operators.models.selection import eliminate_features, select_k_best
from tablewright.operators.relational.projection import rename_columns
from tablewright.operators.stages import BaseStage, declare_param
from tablewright.plans.properties.columns import (
    COORDINATES,
    CUTOFF_DATE,
    LOG_ERROR,
    PARCEL_ID,
    COLUMN_ALIASES,
)
from tablewright.plans.properties.preparation import PreparedProperties, prepare_sources
from tablewright.registry import job
from tablewright.sources.catalog import PROPERTIES, read_table
from tablewright.sources.files import join_path
from tablewright.sources.outputs import deliver
from tablewright.workspace import run_concurrently, new_scratch_path, create_small_df

CANDIDATE_FEATURES = ["age", "bathrooms", "tax_value", "bedrooms", "area", *COORDINATES]
SELECTORS = {"kbest": select_k_best, "rfe": eliminate_features}


class ErrorModels(NamedTuple):
    """The prepared splits, the scaler fitted on train, and one fitted model per feature selector."""

    prepared: PreparedProperties
    scaler: RangeScalerModel
    holdout: HoldoutModels

    @classmethod
    def fit(cls, prepared: PreparedProperties, k: int) -> ErrorModels:
        splits = prepared.measures.transform(_with_age)
        scaler = RangeScaler(inputCols=CANDIDATE_FEATURES).fit(splits.train)
        complete_df = drop_incomplete(
            scaler.transform(splits.rows), [*CANDIDATE_FEATURES, LOG_ERROR]
        )
        train_df = complete_df.where(F.col(SPLIT_COL) == "train")
        tasks = [
            lambda select=select: select(train_df, CANDIDATE_FEATURES, LOG_ERROR, k)
            for select in SELECTORS.values()
        ]
        selections = run_concurrently(complete_df.sparkSession, tasks)
        models = {
            name: selection.model for name, selection in zip(SELECTORS, selections)
        }
        return cls(
            prepared,
            scaler,
            HoldoutModels(models, LOG_ERROR, complete_df, splits.sizes),
        )

    def best(self) -> ParcelScorer:
        """Return a scorer for the model with the lower validation RMSE, defaulting to the first."""
        (first_name, first_model), (second_name, second_model) = (
            self.holdout.models.items()
        )
        scores = (
            self.holdout.scores()
            .where(F.col(SPLIT_COL) == "validate")
            .dropna(subset="rmse_model")
        )
        rmse = dict(scores.select("model", "rmse_model").collect())
        features_differ = first_model.getInputCols() != second_model.getInputCols()
        best_name = (
            second_name
            if features_differ and rmse and rmse[second_name] < rmse[first_name]
            else first_name
        )
        model = self.holdout.models[best_name]
        return ParcelScorer(
            selector=best_name,
            fences={
                bounds.column: [bounds.lower, bounds.upper]
                for bounds in self.prepared.fences
            },
            medianYear=self.prepared.imputer.medians["year_built"],
            ranges=self.scaler.bounds,
            inputCols=model.getInputCols(),
            offset=model.intercept,
            slopes=list(model.coefficients.values()),
        )


class ParcelScorer(BaseStage, Model):
    """Model that applies the fitted preprocessing and regression to a raw properties table.

    A parcel missing a room count, area, tax value or coordinate is ``incomplete`` and is not scored.
    A parcel not strictly within all outlier bounds is flagged as an ``outlier`` but is still scored.
    """

    selector = declare_param("selector", "how the features were chosen")
    fences = declare_param("fences", "the lower and upper fence of each trimmed column")
    medianYear = declare_param("medianYear", "what replaces a missing building year")
    ranges = declare_param(
        "ranges", "the minimum and maximum of each candidate on train"
    )
    offset = declare_param(
        "offset", "the intercept, or None if there was no row to fit"
    )
    slopes = declare_param("slopes", "the coefficients of the scaled inputCols")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get_param = self.getOrDefault
        year_built = number("year_built")
        is_complete = F.lit(True)
        is_within_bounds = F.lit(True)
        for name in [*get_param(self.fences), *COORDINATES]:
            is_complete &= number(name).isNotNull()
        for name, (lower, upper) in get_param(self.fences).items():
            is_within_bounds &= (number(name) > double(lower)) & (
                number(name) < double(upper)
            )
        status = F.when(~is_complete, "incomplete").when(is_within_bounds, "ok")
        flagged_df = rename_columns(dataset, COLUMN_ALIASES).withColumns(
            {
                "status": status.otherwise("outlier"),
                "year_missing": year_built.isNull(),
                "year_built": F.coalesce(
                    year_built, double(get_param(self.medianYear))
                ),
            }
        )
        features = self.getInputCols()
        scaler = RangeScalerModel(inputCols=features, ranges=get_param(self.ranges))
        linear_model = LinearModel(
            inputCols=features,
            offset=get_param(self.offset),
            slopes=get_param(self.slopes),
        )
        prediction = F.when(F.col("status") != "incomplete", linear_model.prediction)
        output_cols = named(
            selector=F.lit(get_param(self.selector)), predicted_logerror=prediction
        )
        scaled_df = scaler.transform(_with_age(flagged_df))
        return scaled_df.select(PARCEL_ID, "status", "year_missing", *output_cols)


@job
def property_scale_select_evaluate(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    seed: int = 123,
    output_dir: str | None = None,
) -> DataFrame:
    """Scale the prepared splits, select logerror features with k-best and RFE, and evaluate both.

    Scaling bounds, selected features and coefficients come from the training set only. Each split
    uses its own mean as the baseline. If there are no usable training rows, only counts are reported.
    """
    prepared, scaler, holdout = ErrorModels.fit(
        prepare_sources(spark, data_dir, seed), k
    )
    if output_dir:
        scaled_splits = (
            prepared.splits().transform(_with_age).transform(scaler.transform)
        )
        deliver(output_dir, splits=scaled_splits, scaler=scaler, holdout=holdout)
    rows = [
        {
            "model": name,
            "features": list(model.coefficients),
            "coefficients": list(model.coefficients.values()),
            "intercept": model.intercept,
        }
        for name, model in holdout.models.items()
        if model.intercept is not None
    ]
    schema = "model string, features array<string>, coefficients array<double>, intercept double"
    models_df = create_small_df(spark, rows, schema)
    scores = holdout.scores().join(models_df, "model", "left")
    baseline_rmse = F.when(F.isnotnull("intercept"), F.col("rmse_baseline")).alias(
        "rmse_baseline"
    )
    metric_cols = ["split_rows", "n", "rmse_model", baseline_rmse, "r2", "better"]
    return scores.select(
        F.col("model").alias("selector"),
        SPLIT_COL,
        *models_df.columns[1:],
        *metric_cols,
    )


@job
def property_score_parcels(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = 3,
    seed: int = 123,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict logerror for every parcel from a saved model, flagging missing values and outliers.

    If ``model_dir`` is given, only the properties table is needed. Otherwise both error models are
    trained first and the better one is saved.
    """
    if model_dir is None:
        model_dir = (
            join_path(output_dir, "model")
            if output_dir
            else new_scratch_path(spark, "model")
        )
        ErrorModels.fit(prepare_sources(spark, data_dir, seed), k).best().save(
            model_dir
        )
    properties = read_table(
        spark, data_dir, PROPERTIES, [PARCEL_ID, *COLUMN_ALIASES, *COORDINATES]
    )
    scored_df = ParcelScorer.load(model_dir).transform(properties)
    deliver(output_dir, parcels=scored_df)
    return scored_df


def _with_age(rows: DataFrame) -> DataFrame:
    return rows.withColumn("age", CUTOFF_DATE.year - F.col("year_built"))

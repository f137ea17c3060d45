"""Evaluate multiple linear models on the train, validation and test splits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named, number, explode_rows, square
from tablewright.functions.moments import variance
from tablewright.operators.features.splits import SPLIT_COL
from tablewright.operators.models.evaluation import (
    beats_baseline,
    regression_errors,
    with_residuals,
)
from tablewright.operators.models.linear import LinearModel
from tablewright.sources.files import join_path
from tablewright.sources.outputs import deliver
from tablewright.workspace import create_small_df


@dataclass(frozen=True)
class HoldoutModels:
    """Named ``models`` of ``target``, the rows ``used`` from all splits, and the split ``sizes``."""

    models: Mapping[str, LinearModel]
    target: str
    used: DataFrame
    sizes: Mapping[str, int]

    @property
    def predictions(self) -> DataFrame:
        """One row per input row and ``model``, with its ``prediction`` and ``residual``."""
        model_outputs = (
            {"model": F.lit(k), "prediction": v.prediction}
            for k, v in self.models.items()
        )
        return with_residuals(
            self.used.select("*", explode_rows(model_outputs)),
            self.target,
            "prediction",
        )

    def scores(self) -> DataFrame:
        """Compute RMSE per model and split in one pass, using each split's mean as the baseline.

        Splits with no rows in ``used`` are included. Undefined metrics are null.
        """
        aggregates = named(
            n=F.count("*"),
            rmse_model=F.sqrt(F.avg(square(F.col("residual")))),
            rmse_baseline=F.sqrt(variance(number(self.target))),
        )
        metric_rows = (
            self.predictions.groupBy("model", SPLIT_COL).agg(*aggregates).collect()
        )
        metrics_by_key = {
            (row.model, row[SPLIT_COL]): row.asDict() for row in metric_rows
        }
        rows = [
            {"model": model, SPLIT_COL: split, "split_rows": size, "n": 0}
            | metrics_by_key.get((model, split), {})
            for model in self.models
            for split, size in self.sizes.items()
        ]
        schema = f"""model string, {SPLIT_COL} string, split_rows bigint, n bigint,
            rmse_model double, rmse_baseline double"""
        rmse = F.col("rmse_model")
        baseline = F.col("rmse_baseline")
        comparison_cols = {
            "r2": 1 - square(F.try_divide(rmse, baseline)),
            "better": beats_baseline(rmse, baseline),
        }
        return create_small_df(self.used.sparkSession, rows, schema).withColumns(
            comparison_cols
        )

    def save(self, path: str) -> None:
        """Write the predictions, the error metrics per model and split, and the models."""
        errors_df = regression_errors(
            self.predictions, self.target, "prediction", ["model", SPLIT_COL]
        )
        deliver(path, predictions=self.predictions, errors=errors_df)
        deliver(join_path(path, "models"), **self.models)

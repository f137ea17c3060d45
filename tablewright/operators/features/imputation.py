"""Exact median imputation. MLlib's imputer uses an approximate median without interpolation."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import double, number
from tablewright.operators.relational.projection import replace_columns
from tablewright.operators.stages import BaseStage, declare_param
from tablewright.operators.statistics.quantiles import Distributions


class MedianImputer(BaseStage, Estimator):
    """Computes the median of each column in ``inputCols``."""

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        quantiles = Distributions(dataset, self.getInputCols()).quantiles([0.5])
        medians = {name: median for name, (median,) in quantiles.items()}
        return MedianImputerModel(inputCols=self.getInputCols(), fillValues=medians)


class MedianImputerModel(BaseStage, Model):
    """Fills missing values with the fitted medians and casts the columns to double."""

    fillValues = declare_param(
        "fillValues", "the median of each column, or None if it had no value"
    )

    @property
    def medians(self) -> dict[str, float | None]:
        return self.getOrDefault(self.fillValues)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_cols = {
            name: F.coalesce(number(name), double(median))
            for name, median in self.medians.items()
        }
        return replace_columns(dataset, imputed_cols)

"""Build MLlib feature vectors from tables with missing values and categorical columns."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import double, number
from tablewright.functions.moments import variance
from tablewright.functions.schema import numeric_columns, require_columns
from tablewright.operators.features.encoding import IndicatorEncoder
from tablewright.operators.profiling.frequencies import cast_to_string
from tablewright.operators.relational.projection import select_columns
from tablewright.operators.stages import BaseStage, declare_param
from tablewright.operators.statistics.columnwise import VALUE_COL, compute_column_stats
from tablewright.workspace import run_concurrently

MAX_LEVELS = 100_000

# Prepended to every level because MLlib rejects empty labels.
_LEVEL_SEPARATOR = "="


class Vectorizer(BaseStage, Estimator):
    """Learns the mean and standard deviation of numeric columns and the levels of categoricals."""

    maxLevels = declare_param(
        "maxLevels", "fail if the categories together have more levels than this"
    )
    defaults = {"maxLevels": MAX_LEVELS}

    def _fit(self, dataset: DataFrame) -> VectorizerModel:
        input_df = select_columns(dataset, self.getInputCols())
        encoder = IndicatorEncoder(maxLevels=self.getOrDefault(self.maxLevels))
        jobs = [partial(self._moments, input_df), partial(encoder.fit, input_df)]
        moments, encoder_model = run_concurrently(dataset.sparkSession, jobs)
        levels = [
            [name, values] for name, values in encoder_model.levels.items() if values
        ]
        return VectorizerModel(
            inputCols=input_df.columns, moments=moments, levels=levels
        )

    def _moments(self, df: DataFrame) -> list[list]:
        aggregates = {
            "mean": F.avg(VALUE_COL),
            "std": F.sqrt(variance(F.col(VALUE_COL))),
        }
        column_stats = compute_column_stats(df, numeric_columns(df), **aggregates)
        return [
            [name, stats["mean"], stats["std"] or 1.0]
            for name, stats in column_stats.items()
        ]


class VectorizerModel(BaseStage, Model):
    """Appends ``features``: standardised numeric columns followed by one-hot encoded categoricals.

    Vectors are sparse when that is more compact. No rows are dropped: missing numeric values are
    imputed with the fitted mean, and missing or unseen levels are encoded as all zeros.
    """

    moments = declare_param(
        "moments", "name, mean and standard deviation of each measure"
    )
    levels = declare_param("levels", "name and levels of each category")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCols())
        scaled_cols = {
            f"_measure_{i}": F.coalesce((number(name) - double(mean)) / std, F.lit(0.0))
            for i, (name, mean, std) in enumerate(self.getOrDefault(self.moments))
        }
        df = dataset.withColumns(scaled_cols)
        feature_cols = list(scaled_cols)
        for i, (name, levels) in enumerate(self.getOrDefault(self.levels)):
            feature_cols.append(f"_indicators_{i}")
            df = _add_level_index(df, name, levels, feature_cols[-1])
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        return assembler.transform(df.drop("features")).drop(*feature_cols)


def _add_level_index(
    df: DataFrame, column: str, levels: list[str], output_col: str
) -> DataFrame:
    """Append ``column`` as a one-hot vector named ``output_col``.

    Values not in ``levels`` get the last index, which the encoder drops.
    """
    prefixed_df = df.withColumn(
        "_level", F.concat(F.lit(_LEVEL_SEPARATOR), cast_to_string(df.schema[column]))
    )
    labels = [_LEVEL_SEPARATOR + level for level in levels]
    indexed_df = StringIndexerModel.from_labels(
        labels, "_level", "_index", "keep"
    ).transform(prefixed_df)
    encoder = OneHotEncoder(inputCol="_index", outputCol=output_col, dropLast=True).fit(
        indexed_df
    )
    return encoder.transform(indexed_df).drop("_level", "_index")

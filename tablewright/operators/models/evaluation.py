"""Regression error metrics, overall or per group.

Each metric is computed in a single aggregation, so it takes one pass and also works on streaming
DataFrames. Rows with a missing actual or predicted value are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    named,
    number,
    quote_identifiers,
    square,
)
from tablewright.functions.moments import sum_squared_deviations
from tablewright.functions.schema import require_columns
from tablewright.operators.charts.grids import scatter_grid
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.relational.projection import derive_columns

# Relative tolerance below which a difference between two errors is treated as rounding noise.
_TIE_TOLERANCE = 1e-12


def beats_baseline(model_error: Column, baseline_error: Column) -> Column:
    """Return a condition that is true when the model error is strictly below the baseline error."""
    return model_error < baseline_error * (1 - _TIE_TOLERANCE)


def with_residuals(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Append ``residual``, computed as actual minus predicted."""
    require_columns(df, [actual, predicted])
    return derive_columns(df, {"residual": number(actual) - number(predicted)})


def residual_grid(
    df: DataFrame, actual: str, predicted: str, bins: int = 20
) -> DataFrame:
    """Bin residuals against predictions on a 2D grid to reveal bias and heteroscedasticity."""
    return scatter_grid(
        with_residuals(df, actual, predicted),
        predicted,
        "residual",
        bins=bins,
        n_positive=F.count_if(F.col("residual") > 0),
        mean_residual=F.avg("residual"),
    )


def regression_errors(
    df: DataFrame, actual: str, predicted: str, by: ColumnNames = ()
) -> DataFrame:
    """Compute ``n``, ``sse``, ``ess`` (explained sum of squares), ``tss``, ``mse`` and ``rmse``.

    ``tss`` is defined as ``sse + ess``. It equals the total sum of squares of the actual values
    only for a least-squares fit on the same rows.
    """
    # Derive ESS from the predictions' spread and bias to avoid an extra pass for the actual mean.
    ess = sum_squared_deviations(F.col("_yhat")) + F.count("*") * square(
        F.avg("_residual")
    )
    errors_df = _aggregate_errors(df, actual, predicted, by, ess=ess)
    return _with_mse_and_rmse(errors_df.withColumn("tss", F.col("sse") + F.col("ess")))


def baseline_errors(df: DataFrame, actual: str, by: ColumnNames = ()) -> DataFrame:
    """Compute the errors of always predicting the mean, which is returned as ``baseline``."""
    require_columns(df, [actual, *as_list(by)])
    y = number(actual)
    aggregates = named(n=F.count(y), baseline=F.avg(y), sse=sum_squared_deviations(y))
    return _with_mse_and_rmse(df.groupBy(*quote_identifiers(by)).agg(*aggregates))


def compare_with_baseline(
    df: DataFrame, actual: str, predicted: str, by: ColumnNames = ()
) -> DataFrame:
    """Compute SSE, R-squared and RMSE for both the predictions and a mean baseline.

    ``better`` flags whether the predictions outperform the baseline. If the actual values are
    constant, R-squared is 1 for perfect predictions and 0 otherwise.
    """
    extra_aggs = {
        "sse_baseline": sum_squared_deviations(F.col("_y")),
        "mean_residual": F.avg("_residual"),
    }
    n = F.col("n")
    model_sse = F.col("sse")
    baseline_sse = F.col("sse_baseline")
    metrics = named(
        n=n,
        better=beats_baseline(model_sse, baseline_sse),
        sse_model=model_sse,
        sse_baseline=baseline_sse,
        r2_model=F.coalesce(
            1 - F.try_divide(model_sse, baseline_sse), (model_sse == 0).cast("double")
        ),
        r2_baseline=F.when(n > 0, 0.0),
        rmse_model=F.sqrt(F.try_divide(model_sse, n)),
        rmse_baseline=F.sqrt(F.try_divide(baseline_sse, n)),
    )
    errors_df = _aggregate_errors(df, actual, predicted, by, **extra_aggs)
    return errors_df.select(*quote_identifiers(by), *metrics, "mean_residual")


def _aggregate_errors(
    df: DataFrame, actual: str, predicted: str, by: ColumnNames, **extra_aggs: Column
) -> DataFrame:
    require_columns(df, by)
    y, yhat = number(actual), number(predicted)
    return (
        drop_incomplete(df, [actual, predicted])
        .select(*quote_identifiers(by), *named(_y=y, _yhat=yhat, _residual=y - yhat))
        .groupBy(*quote_identifiers(by))
        .agg(
            *named(n=F.count("*"), sse=F.sum(square(F.col("_residual"))), **extra_aggs)
        )
    )


def _with_mse_and_rmse(errors_df: DataFrame) -> DataFrame:
    return errors_df.withColumn("mse", F.try_divide("sse", "n")).withColumn(
        "rmse", F.sqrt("mse")
    )

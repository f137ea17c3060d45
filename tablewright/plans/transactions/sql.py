"""DuckDB reference queries for the expected results of the transaction jobs."""

from __future__ import annotations

from tablewright.plans import sql_parts as parts
from tablewright.sources.catalog import TRANSACTIONS

_TRANSACTIONS_TABLE = parts.table(TRANSACTIONS)

_PRICED_SALES = f"""(
    SELECT saleprice AS y, estimate AS yhat, avg(saleprice) OVER () AS m
    FROM {_TRANSACTIONS_TABLE} WHERE saleprice IS NOT NULL AND estimate IS NOT NULL)"""

SUMMARY_STATISTICS = f"""
    SELECT column_name, count(v) AS n, {parts.describe_aggregates()}
    FROM {parts.unpivot(_TRANSACTIONS_TABLE, ["logerror", "saleprice", "estimate"])} GROUP BY ALL"""

ERROR_HISTOGRAM = f"""
    SELECT * EXCLUDE (column_name)
    FROM ({parts.left_closed_histogram(parts.unpivot(_TRANSACTIONS_TABLE, ["logerror"]))})"""

LARGEST_ERRORS = f"""
    SELECT row_number() OVER (ORDER BY abs(logerror) DESC NULLS LAST, parcelid,
                              transactiondate NULLS LAST, logerror NULLS LAST)::INT AS position,
           parcelid, transactiondate, logerror, abs(logerror) AS abs_logerror
    FROM {_TRANSACTIONS_TABLE} QUALIFY position <= 5"""

LATEST_SALES = f"""
    SELECT * FROM {_TRANSACTIONS_TABLE}
    QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)"""

PRICE_ERROR_RANK_CORRELATION = f"""
    SELECT *, {parts.correlation_p_value("rho")} AS p_value
    FROM (SELECT count(*) AS n, {parts.pearson("x", "y")} AS rho
          FROM (SELECT {parts.mid_rank("saleprice")} AS x, {parts.mid_rank("logerror")} AS y
                FROM {_TRANSACTIONS_TABLE} WHERE saleprice IS NOT NULL AND logerror IS NOT NULL))"""

REGRESSION_ERRORS = f"""
    SELECT count(*) AS n, sum((y - yhat) ** 2) AS sse, sum((yhat - m) ** 2) AS ess,
           sse + ess AS tss, sse / n AS mse, sqrt(mse) AS rmse
    FROM {_PRICED_SALES}"""

BASELINE_COMPARISON = f"""
    SELECT n, sse_model < sse_baseline AS better, sse_model, sse_baseline,
           CASE WHEN sse_baseline = 0 THEN (sse_model = 0)::DOUBLE
                ELSE 1 - sse_model / sse_baseline END AS r2_model,
           CASE WHEN n > 0 THEN 0::DOUBLE END AS r2_baseline,
           sqrt(sse_model / n) AS rmse_model, sqrt(sse_baseline / n) AS rmse_baseline
    FROM (SELECT count(*) AS n, sum((y - yhat) ** 2) AS sse_model, sum((y - m) ** 2) AS sse_baseline
          FROM {_PRICED_SALES})"""

RESIDUALS = f"""
    SELECT parcelid, transactiondate, saleprice AS y, estimate AS yhat, y - yhat AS residual
    FROM {_TRANSACTIONS_TABLE}"""

RESIDUAL_GRID = f"""
    SELECT x_bin, y_bin, x_lower, y_lower, count(*) AS n,
           count(*) FILTER (residual > 0) AS n_positive, avg(residual) AS mean_residual
    FROM (SELECT y - yhat AS residual,
                 {parts.grid_axis("yhat", "x")}, {parts.grid_axis("(y - yhat)", "y")}
          FROM {_PRICED_SALES})
    GROUP BY ALL"""

"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from __future__ import annotations

from tablewright.plans import sql_parts as parts
from tablewright.plans.transactions.sql import LATEST_SALES
from tablewright.sources.catalog import PROPERTIES, SCHEMAS, TRANSACTIONS

LATEST_TRANSACTIONS = f"""
    SELECT parcelid, transactiondate, logerror, saleprice, estimate FROM ({LATEST_SALES})"""

DISTINCT_TRANSACTIONS = (
    f"SELECT DISTINCT * EXCLUDE (loaded_at) FROM {parts.table(TRANSACTIONS)}"
)

MONTHLY_ERRORS = f"""
    SELECT month_start, count(*) AS n, sum((y - yhat) ** 2) AS sse, sqrt(sse / n) AS rmse_model,
           sqrt(avg((y - m) ** 2)) AS rmse_baseline, rmse_model < rmse_baseline AS better
    FROM (SELECT date_trunc('month', transactiondate)::DATE AS month_start,
                 saleprice AS y, estimate AS yhat, avg(y) OVER (PARTITION BY month_start) AS m
          FROM {parts.table(TRANSACTIONS)}
          WHERE y + yhat IS NOT NULL AND transactiondate IS NOT NULL)
    GROUP BY month_start"""

PROPERTY_MISSING_VALUES = f"""
    SELECT column_name, count(*) AS n_rows, count(*) - count(v) AS num_rows_missing,
           100 * num_rows_missing / n_rows AS percent_rows_missing,
           count(v) >= {parts.round_half_even("0.5 * n_rows")} AS keep
    FROM {parts.unpivot(parts.table(PROPERTIES), list(SCHEMAS[PROPERTIES])[1:], "VARCHAR")}
    GROUP BY column_name"""

"""Column names and bin definitions shared by the customer jobs."""

from __future__ import annotations

from tablewright.functions.bins import Bands

CUSTOMER_ID = "customer_id"
INCOME = "annual_income"
SPENDING = "spending_score"
MEASURES = ["age", INCOME, SPENDING]

# The measure columns and the encoded gender, in chart display order.
VARIABLES = ["age", "is_male", INCOME, SPENDING]

AGE_BINS = Bands((0, 40, 80), labels=("40_and_under", "over_40"))
AGE_DECADES = Bands((0, 30, 40, 80))
INCOME_BINS = Bands((0, 50, 60, 90, 150))

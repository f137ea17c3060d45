"""Column names and date constants shared by the property jobs."""

from __future__ import annotations

import datetime

from tablewright.sources.catalog import PROPERTIES, SCHEMAS

PARCEL_ID = "parcelid"
AREA = "calculatedfinishedsquarefeet"
TAX_VALUE = "taxvaluedollarcnt"
COORDINATES = ["latitude", "longitude"]

SALE_DATE = "transactiondate"
PRICE = "saleprice"
ESTIMATE = "estimate"
LOG_ERROR = "logerror"

# Last day of the analysis year.
CUTOFF_DATE = datetime.date(2017, 12, 31)

MEASURES = [name for name, dtype in SCHEMAS[PROPERTIES].items() if dtype == "double"]

# Columns used for outlier removal, in the order they are filtered.
SIZE_AND_VALUE_COLUMNS = ["bedroomcnt", "bathroomcnt", AREA, TAX_VALUE]

# Maps source column names to their aliases in the extract.
COLUMN_ALIASES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    AREA: "area",
    TAX_VALUE: "tax_value",
    "yearbuilt": "year_built",
}

"""Jobs that join parcels to their lookup tables and sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.profiling import frequencies
from tablewright.operators.relational import joins
from tablewright.operators.relational.projection import rename_columns
from tablewright.plans.properties.columns import (
    COORDINATES,
    PARCEL_ID,
    SALE_DATE,
    COLUMN_ALIASES,
    TAX_VALUE,
)
from tablewright.plans.properties.extract import Parcels
from tablewright.registry import job
from tablewright.sources.catalog import (
    LOOKUP_JOIN_KEYS,
    LOOKUP_TABLES,
    PROPERTIES,
    TRANSACTIONS,
    read_table,
)

# Land use types that count as single-unit dwellings.
SINGLE_UNIT_LAND_USES = (
    "Detached house",
    "Row house",
    "Flat in shared block",
    "Movable home",
)

_LAND_USE_TABLE = "propertylandusetype"
_USE_ID = LOOKUP_JOIN_KEYS[_LAND_USE_TABLE]
_USE = LOOKUP_TABLES[_LAND_USE_TABLE]


@job
def lookup_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the seven codes of every parcel, sold or not, to descriptions (null if unmatched)."""
    parcels = Parcels.read(spark, data_dir, [PARCEL_ID, *LOOKUP_JOIN_KEYS.values()])
    return joins.add_descriptions(parcels.properties, parcels.codes).drop(
        *parcels.codes
    )


@job
def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct land uses in the properties table, to help choose which to filter on."""
    parcels = Parcels.read(spark, data_dir, [_USE_ID], codes=[_LAND_USE_TABLE])
    land_use_ids = frequencies.distinct_values(parcels.properties, _USE_ID)
    return frequencies.distinct_values(
        joins.add_descriptions(land_use_ids, parcels.codes), _USE
    )


@job
def single_unit_properties(
    spark: SparkSession, data_dir: str, land_uses: Sequence[str] = SINGLE_UNIT_LAND_USES
) -> DataFrame:
    """Filter to geocoded single-unit properties, based on land use and unit count.

    Rows with a null unit count are kept; rows with a null or unmatched land use are dropped.
    """
    columns = [PARCEL_ID, _USE_ID, "unitcnt", *COORDINATES, *COLUMN_ALIASES]
    parcels = Parcels.read(spark, data_dir, columns, codes=[_LAND_USE_TABLE])
    return (
        drop_incomplete(parcels.properties, COORDINATES)
        .where(F.isnull("unitcnt") | (F.col("unitcnt") == 1))
        .transform(joins.add_descriptions, parcels.codes)
        .where(F.col(_USE).isin(list(land_uses)))
        .select(PARCEL_ID, _USE, *COLUMN_ALIASES)
        .transform(rename_columns, COLUMN_ALIASES)
    )


@job
def align_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each parcel's tax value with its sale count and latest sale date."""
    tax_values = read_table(spark, data_dir, PROPERTIES, [PARCEL_ID, TAX_VALUE]).toDF(
        PARCEL_ID, "tax_value"
    )
    agg_exprs = named(n_transactions=F.count("*"), max_transactiondate=F.max(SALE_DATE))
    sales = read_table(spark, data_dir, TRANSACTIONS, [PARCEL_ID, SALE_DATE])
    side_names = ("property_only", "transaction_only")
    return joins.align_by_key(
        tax_values,
        sales.groupBy(PARCEL_ID).agg(*agg_exprs),
        PARCEL_ID,
        side_names=side_names,
    )

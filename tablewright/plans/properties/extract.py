"""The analysis extract: geocoded properties joined to their latest sales and lookup descriptions."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.relational.joins import add_descriptions, join_lookup
from tablewright.operators.relational.projection import rename_columns, select_columns
from tablewright.operators.relational.skew import SkewAwareTable
from tablewright.plans.properties.columns import (
    COORDINATES,
    CUTOFF_DATE,
    LOG_ERROR,
    PARCEL_ID,
    SALE_DATE,
    COLUMN_ALIASES,
)
from tablewright.registry import job
from tablewright.sources import saved_copy
from tablewright.sources.catalog import (
    LOOKUP_JOIN_KEYS,
    LOOKUP_TABLES,
    PROPERTIES,
    TRANSACTIONS,
    read_table,
)
from tablewright.workspace import run_concurrently, new_scratch_path

SALE_COLUMNS = [PARCEL_ID, LOG_ERROR, SALE_DATE]


@dataclass(frozen=True)
class Parcels:
    """The properties table and its lookup tables, indexed by join key."""

    properties: DataFrame
    codes: Mapping[str, DataFrame]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        columns: Sequence[str] | None = None,
        codes: Sequence[str] = tuple(LOOKUP_TABLES),
    ) -> Parcels:
        """Read the given property columns and lookup tables (all by default) concurrently."""
        read = partial(read_table, spark, data_dir)
        tasks = [
            partial(read, PROPERTIES, columns),
            *(partial(read, name) for name in codes),
        ]
        properties, *lookup_dfs = run_concurrently(spark, tasks)
        return cls(
            properties,
            {LOOKUP_JOIN_KEYS[name]: df for name, df in zip(codes, lookup_dfs)},
        )

    def attach_to(self, sales: SkewAwareTable) -> DataFrame:
        """Join sales to their parcels, returning parcel, sale and description columns in that order.

        Sales with no matching parcel, or whose parcel has no coordinates, are dropped.
        """
        geocoded_df = drop_incomplete(self.properties, COORDINATES)
        column_order = dict.fromkeys([*geocoded_df.columns, *sales.rows.columns])
        return add_descriptions(
            select_columns(sales.join(geocoded_df).rows, list(column_order)), self.codes
        )

    def with_latest_sales(
        self, sales: DataFrame, cutoff: datetime.date = CUTOFF_DATE
    ) -> DataFrame:
        """Apply :meth:`attach_to` to all sales on each parcel's latest sale date.

        A parcel last sold after ``cutoff`` is excluded; it does not fall back to an earlier sale.
        """
        latest_sales = SkewAwareTable.latest(sales, PARCEL_ID, SALE_DATE)
        return self.attach_to(
            latest_sales.transform(lambda df: df.where(F.col(SALE_DATE) <= cutoff))
        )


def read_latest_sales(
    spark: SparkSession, data_dir: str, parcel_cols: Sequence[str]
) -> DataFrame:
    """Read the extract rows with a subset of property columns, keeping the source column names."""
    columns = list(dict.fromkeys([PARCEL_ID, *parcel_cols, *COORDINATES]))
    parcels = Parcels.read(spark, data_dir, columns, codes=())
    return parcels.with_latest_sales(
        read_table(spark, data_dir, TRANSACTIONS, SALE_COLUMNS)
    )


def read_complete_sales(
    spark: SparkSession,
    data_dir: str,
    sale_cols: Sequence[str],
    parcel_cols: Sequence[str],
) -> DataFrame:
    """Join sales to parcels and return the given columns, dropping rows with missing values."""
    sales = read_table(spark, data_dir, TRANSACTIONS, [PARCEL_ID, *sale_cols])
    parcels = read_table(spark, data_dir, PROPERTIES, [PARCEL_ID, *parcel_cols])
    return join_lookup(
        drop_incomplete(sales), drop_incomplete(parcels), PARCEL_ID
    ).drop(PARCEL_ID)


@job
def property_acquire(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF_DATE
) -> DataFrame:
    """Build the extract by joining geocoded properties to their latest sales and seven lookup tables.

    All sales on a parcel's latest sale date are kept, including duplicates. A parcel whose latest
    sale is after the cutoff is excluded. A null or unmatched code gives a null description.
    """
    sales = read_table(spark, data_dir, TRANSACTIONS, SALE_COLUMNS)
    extract = Parcels.read(spark, data_dir).with_latest_sales(sales, cutoff)
    return rename_columns(extract, COLUMN_ALIASES)


def load_cached_extract(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> saved_copy.CachedTable:
    """Load the extract from the CSV cache at ``cache_dir``, building it first on a cache miss."""
    cache_path = cache_dir or new_scratch_path(spark, "extract")
    return saved_copy.load_or_create_cache(
        spark, cache_path, partial(property_acquire, spark, data_dir)
    )


@job
def property_acquire_cached(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Ensure the extract is cached as CSV, then read it from the cache as later runs will."""
    cache_dir = cache_dir or new_scratch_path(spark, "extract")
    load_cached_extract(spark, data_dir, cache_dir)
    return load_cached_extract(spark, data_dir, cache_dir).rows

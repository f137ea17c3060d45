"""Preprocess properties for modelling: splitting, imputation, scaling and feature engineering."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.operators.cleaning.duplicates import add_row_id
from tablewright.operators.cleaning.outliers import Fences, trim_outliers
from tablewright.operators.features.encoding import MAX_INDICATORS, IndicatorEncoder
from tablewright.operators.features.imputation import MedianImputer, MedianImputerModel
from tablewright.operators.features.scaling import RangeScaler
from tablewright.operators.features.splits import (
    SPLIT_COL,
    Splits,
    train_validate_test_split,
)
from tablewright.operators.relational.joins import flag_matching_keys
from tablewright.operators.relational.projection import as_categorical, rename_columns
from tablewright.operators.relational.skew import SkewAwareTable
from tablewright.plans.properties.columns import (
    AREA,
    CUTOFF_DATE,
    MEASURES,
    PARCEL_ID,
    COLUMN_ALIASES,
    SIZE_AND_VALUE_COLUMNS,
    TAX_VALUE,
)
from tablewright.plans.properties.extract import (
    SALE_COLUMNS,
    Parcels,
    read_latest_sales,
    load_cached_extract,
)
from tablewright.registry import job
from tablewright.sources.catalog import PROPERTIES, TRANSACTIONS, read_table
from tablewright.sources.outputs import deliver
from tablewright.workspace import stage

_ROW_ID_COL = "_row_id"


class PreparedProperties(NamedTuple):
    """The ``measures`` splits, outlier bounds and imputer; ``widen`` adds the remaining columns."""

    measures: Splits
    fences: Sequence[Fences]
    imputer: MedianImputerModel
    widen: Callable[[DataFrame], DataFrame]

    def splits(self) -> Splits:
        """Return the splits with all extract columns and ``fips`` marked as categorical."""
        full_splits = self.measures.transform(self.widen).transform(
            self.imputer.transform
        )
        return full_splits.transform(lambda df: as_categorical(df, "fips"))


def prepare_extract(extract: DataFrame, seed: int = 123) -> PreparedProperties:
    """Remove outliers, split into train/validate/test and impute ``year_built`` from train."""
    # The extract has no unique key. Adding a row ID also stages it, so later passes reuse that copy.
    keyed_df = add_row_id(extract, _ROW_ID_COL, by=SALE_COLUMNS)
    trim_result = trim_outliers(
        keyed_df, [COLUMN_ALIASES[name] for name in SIZE_AND_VALUE_COLUMNS]
    )
    splits = train_validate_test_split(trim_result.rows, key=_ROW_ID_COL, seed=seed)
    imputer = MedianImputer(inputCols=["year_built"]).fit(splits.train)
    imputed_splits = splits.transform(
        lambda df: imputer.transform(df.drop(_ROW_ID_COL))
    )
    return PreparedProperties(
        imputed_splits, trim_result.fences, imputer, widen=lambda df: df
    )


def prepare_sources(
    spark: SparkSession, data_dir: str, seed: int = 123
) -> PreparedProperties:
    """Run :func:`prepare_extract` on just the required columns, read from the source tables.

    The remaining property columns and descriptions are joined last, only to the retained rows.
    """
    narrow_df = rename_columns(
        read_latest_sales(spark, data_dir, list(COLUMN_ALIASES)), COLUMN_ALIASES
    )

    def join_remaining_columns(df: DataFrame) -> DataFrame:
        sales = SkewAwareTable.of(df.select(*SALE_COLUMNS, SPLIT_COL), PARCEL_ID)
        wide_df = rename_columns(
            Parcels.read(spark, data_dir).attach_to(sales), COLUMN_ALIASES
        )
        return wide_df.select(*wide_df.drop(SPLIT_COL).columns, SPLIT_COL)

    return prepare_extract(narrow_df, seed)._replace(widen=join_remaining_columns)


@job
def property_prepare_splits(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    output_dir: str | None = None,
    seed: int = 123,
) -> DataFrame:
    """Build train, validate and test splits from the source tables or a cached extract.

    Outliers in room counts, area and tax value are removed first. A missing ``year_built`` is then
    imputed with the training set median.
    """
    if cache_dir:
        prepared = prepare_extract(
            load_cached_extract(spark, data_dir, cache_dir).rows, seed
        )
    else:
        prepared = prepare_sources(spark, data_dir, seed)
    splits = prepared.splits()
    if output_dir:
        # Each split is written in a separate pass, so stage the data to avoid recomputing the joins.
        splits = splits.transform(stage)
    deliver(output_dir, splits=splits, imputer=prepared.imputer)
    return splits.rows


@job
def impute_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact medians on sold parcels and use them to impute missing values in all parcels."""
    features = {
        "year_built": F.col("yearbuilt"),
        "area": F.col(AREA),
        "lot_size": F.col("lotsizesquarefeet"),
        "tax_value": F.col(TAX_VALUE),
    }
    parcels = _read_parcels_with_train_flag(spark, data_dir, features)
    imputer = MedianImputer(inputCols=list(features)).fit(parcels.where("is_train"))
    deliver(output_dir, imputer=imputer)
    return imputer.transform(parcels)


@job
def scale_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a min-max scaler on sold parcels and apply it to all parcels."""
    features = {
        "age": _building_age(),
        "bathrooms": F.col("bathroomcnt"),
        "tax_value": F.col(TAX_VALUE),
    }
    parcels = _read_parcels_with_train_flag(spark, data_dir, features)
    scaler = RangeScaler(inputCols=list(features)).fit(parcels.where("is_train"))
    deliver(output_dir, scaler=scaler)
    return scaler.transform(parcels)


@job
def dummy_drop_first(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_levels: int = MAX_INDICATORS,
) -> DataFrame:
    """One-hot encode county and land use code for a linear model, dropping the first level of each.

    The result lists each parcel's indicators; the table in ``output_dir`` has a column per indicator.
    """
    properties = read_table(spark, data_dir, PROPERTIES)
    columns = ["fips", "propertycountylandusecode"]
    encoder = IndicatorEncoder(inputCols=columns, dropFirst=True, maxLevels=max_levels)
    encoder_model = encoder.fit(properties)
    deliver(
        output_dir, encoded=encoder_model.transform(properties), encoder=encoder_model
    )
    return encoder_model.as_lists(properties, keep=PARCEL_ID)


@job
def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each property's age, tax rate, value per square foot, side length and room features.

    A feature is null if any of its inputs is missing or if it would divide by zero.
    """
    area = F.col(AREA)
    bedrooms = F.col("bedroomcnt")
    bathrooms = F.col("bathroomcnt")
    unbuilt_area = F.col("lotsizesquarefeet") - area
    features = named(
        age=_building_age(),
        tax_rate=F.try_divide("taxamount", TAX_VALUE),
        value_per_sqft=F.try_divide(TAX_VALUE, area),
        side_feet=F.when(area >= 0, F.sqrt(area)),
        rooms=bedrooms + bathrooms,
        room_gap=F.abs(bedrooms - bathrooms),
        open_ground=F.when(unbuilt_area < 0, 0.0).otherwise(unbuilt_area),
    )
    return read_table(spark, data_dir, PROPERTIES, [PARCEL_ID, *MEASURES]).select(
        PARCEL_ID, *features
    )


def _building_age() -> Column:
    return CUTOFF_DATE.year - F.col("yearbuilt")


def _read_parcels_with_train_flag(
    spark: SparkSession, data_dir: str, features: dict[str, Column]
) -> DataFrame:
    """Return each parcel's ID, an ``is_train`` flag (true if ever sold) and the given features."""
    properties = read_table(spark, data_dir, PROPERTIES, [PARCEL_ID, *MEASURES])
    sold_ids = read_table(spark, data_dir, TRANSACTIONS, [PARCEL_ID])
    flagged_df = flag_matching_keys(properties, sold_ids, PARCEL_ID, "is_train")
    return stage(flagged_df.select(PARCEL_ID, "is_train", *named(**features)))

"""Check that the tables and models each job writes are consistent with its returned result."""

import pytest

from tablewright.functions.schema import numeric_columns
from tablewright.operators.clustering.segments import CLUSTER_COL, SegmentModel
from tablewright.operators.features.imputation import MedianImputerModel
from tablewright.operators.features.scaling import RangeScalerModel
from tablewright.operators.models.linear import LinearModel
from tablewright.plans.customers import segments
from tablewright.plans.flowers.jobs import flower_clustering
from tablewright.plans.passengers.jobs import passenger_summary_report
from tablewright.plans.properties import (
    cleaning,
    clusters,
    models,
    preparation,
    profiling,
)
from tablewright.sources.catalog import FLOWERS, PROPERTIES, SCHEMAS, read_table
from tests.support import assert_rows_equal, to_pandas


def test_saved_imputer_stores_medians_of_sold_parcels(spark, odd_dir, outputs):
    imputed = to_pandas(preparation.impute_median(spark, odd_dir, outputs.folder))
    medians = imputed[imputed.is_train].iloc[:, 2:].median().to_dict()
    assert MedianImputerModel.load(outputs.path("imputer")).medians == medians


def test_saved_scaler_reproduces_scaled_values(spark, odd_dir, outputs):
    scaled = preparation.scale_data(spark, odd_dir, outputs.folder)
    unscaled = read_table(spark, odd_dir, PROPERTIES).selectExpr(
        "2017 - yearbuilt AS age",
        "bathroomcnt AS bathrooms",
        "taxvaluedollarcnt AS tax_value",
    )
    scaler = RangeScalerModel.load(outputs.path("scaler"))
    assert_rows_equal(scaler.transform(unscaled), scaled.select(unscaled.columns))


def test_encoded_table_has_dummy_column_for_each_level_except_first(
    spark, odd_dir, outputs
):
    preparation.dummy_drop_first(spark, odd_dir, outputs.folder)
    land_use_columns = [
        f"propertycountylandusecode_{level}" for level in ("07E2", "07e2__2", "700")
    ]
    added_columns = [
        name for name in outputs.table("encoded") if name not in SCHEMAS[PROPERTIES]
    ]
    assert added_columns == ["fips_10", "fips_100", *land_use_columns]


def test_output_appends_outlier_distances_to_original_columns(spark, odd_dir, outputs):
    distances = cleaning.add_outlier_columns(spark, odd_dir, output_dir=outputs.folder)
    assert list(outputs.table("properties")) == [
        *SCHEMAS[PROPERTIES],
        *distances.columns[1:],
    ]


def test_output_table_preserves_categorical_metadata(spark, odd_dir, outputs):
    info = profiling.table_info(spark, odd_dir, outputs.folder).collect()
    measures = numeric_columns(
        spark.read.parquet(outputs.path("properties")), exclude="parcelid"
    )
    assert measures == [row.column_name for row in info if row.kind == "number"]


def test_profiling_jobs_share_cached_extract(spark, odd_dir, outputs, tmp_path):
    dir_kwargs = {"cache_dir": str(tmp_path / "extract"), "output_dir": outputs.folder}
    report = cleaning.property_summary_report(spark, odd_dir, **dir_kwargs)
    null_counts = to_pandas(
        cleaning.property_missing_before_after(spark, "nowhere", **dir_kwargs)
    )
    box_stats = cleaning.property_complete_case_profile(spark, "nowhere", **dir_kwargs)

    clean = outputs.table("clean")
    assert_rows_equal(outputs.table("summary/report"), report)
    assert_rows_equal(
        outputs.table("shapes"), [("after_null_thresholds", *clean.shape)]
    )
    assert (
        clean.isna().sum().tolist()
        == null_counts.missing_after[null_counts.kept].tolist()
    )
    assert (
        len(outputs.table("complete_cases"))
        == len(clean.dropna())
        == box_stats.first().n
    )


def test_passenger_preview_shows_lowest_ids(spark, odd_dir, outputs):
    passenger_summary_report(spark, odd_dir, outputs.folder)
    ids = outputs.table("summary/nulls_by_row").passenger_id
    assert (
        outputs.table("summary/preview").passenger_id.tolist()
        == ids.nsmallest(3).tolist()
    )


@pytest.mark.parametrize(
    "job", [models.select_kbest, models.recursive_feature_elimination]
)
def test_saved_model_lists_selected_features_in_input_order(
    spark, odd_dir, outputs, job
):
    report = job(spark, odd_dir, output_dir=outputs.folder).collect()
    selected = [row.feature for row in report if row.selected]
    assert list(LinearModel.load(outputs.path("model")).coefficients) == selected


def test_writes_labelled_splits_and_cluster_model(spark, odd_dir, outputs):
    rows = to_pandas(
        clusters.property_cluster_features(spark, odd_dir, output_dir=outputs.folder)
    )
    centres = rows.groupby(CLUSTER_COL).first().filter(like="centre_")
    assert_rows_equal(outputs.splits()[rows.columns], rows)
    assert (
        SegmentModel.load(outputs.path("model")).centres == centres.to_numpy().tolist()
    )


def test_saved_cluster_model_reproduces_flower_labels(spark, odd_dir, outputs):
    labelled = flower_clustering(spark, odd_dir, output_dir=outputs.folder)
    relabelled = SegmentModel.load(outputs.path("model")).transform(
        read_table(spark, odd_dir, FLOWERS)
    )
    assert_rows_equal(
        relabelled.select("specimen_id", CLUSTER_COL),
        labelled.select("specimen_id", CLUSTER_COL),
    )
    sizes = labelled.groupBy(CLUSTER_COL).count().dropna()
    assert_rows_equal(outputs.table("clusters")[[CLUSTER_COL, "n_rows"]], sizes)


@pytest.mark.parametrize(
    "job", [segments.mall_age_segments, segments.mall_all_variable_segments]
)
def test_segment_count_is_configurable(spark, odd_dir, outputs, job):
    assert job(spark, odd_dir, k=2, output_dir=outputs.folder).count() == 2
    assert len(SegmentModel.load(outputs.path("model")).centres) == 2

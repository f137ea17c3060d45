"""Check every job that can be expressed in SQL against its reference query."""

import pytest

from tablewright.plans.customers import charts as customer_charts
from tablewright.plans.customers import preparation as customer_preparation
from tablewright.plans.customers import questions as customer_questions
from tablewright.plans.customers import sql as customer_sql
from tablewright.plans.flowers import jobs as flowers
from tablewright.plans.flowers import sql as flower_sql
from tablewright.plans.passengers import jobs as passengers
from tablewright.plans.passengers import sql as passenger_sql
from tablewright.plans.properties import cleaning as property_cleaning
from tablewright.plans.properties import estimates as property_estimates
from tablewright.plans.properties import extract as property_extract
from tablewright.plans.properties import models as property_models
from tablewright.plans.properties import parcels as property_parcels
from tablewright.plans.properties import preparation as property_preparation
from tablewright.plans.properties import profiling as property_profiling
from tablewright.plans.properties import refresh as property_refresh
from tablewright.plans.properties import sql as property_sql
from tablewright.plans.transactions import jobs as transactions
from tablewright.plans.transactions import sql as transaction_sql
from tablewright.streaming import jobs as streams
from tablewright.streaming import sql as stream_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    property_extract.property_acquire: property_sql.EXTRACT,
    property_extract.property_acquire_cached: property_sql.CACHED_EXTRACT,
    property_parcels.lookup_joins: property_sql.PARCEL_DESCRIPTIONS,
    property_parcels.distinct_values: property_sql.LAND_USES,
    property_parcels.single_unit_properties: property_sql.SINGLE_UNIT_HOMES,
    property_parcels.align_by_key: property_sql.PARCELS_SALES_OUTER_JOIN,
    property_cleaning.property_wrangle_clean: property_sql.CLEAN_EXTRACT,
    property_cleaning.property_summary_report: property_sql.SUMMARY_REPORT,
    property_cleaning.property_missing_before_after: property_sql.MISSING_BEFORE_AND_AFTER,
    property_cleaning.property_complete_case_profile: property_sql.COMPLETE_CASE_PROFILE,
    property_cleaning.outlier_fences: property_sql.TRIM_STEPS,
    property_cleaning.add_outlier_columns: property_sql.OUTLIER_DISTANCES,
    property_preparation.impute_median: property_sql.IMPUTED_PARCELS,
    property_preparation.scale_data: property_sql.SCALED_PARCELS,
    property_preparation.dummy_drop_first: property_sql.INDICATORS_WITHOUT_FIRST,
    property_preparation.derive_columns: property_sql.DERIVED_FEATURES,
    property_profiling.table_info: property_sql.COLUMN_LIST,
    property_profiling.exact_quantiles: property_sql.QUANTILES,
    property_profiling.value_counts: property_sql.VALUE_COUNTS,
    property_profiling.distinct_counts: property_sql.DISTINCT_COUNTS,
    property_profiling.nulls_by_row: property_sql.MISSING_BY_ROW,
    property_profiling.sort_rows: property_sql.PARCELS_BY_VALUE,
    property_profiling.corr_matrix: property_sql.CORRELATIONS,
    property_estimates.target_corr_table: property_sql.ERROR_CORRELATIONS,
    property_estimates.county_error_tests: property_sql.COUNTY_TESTS,
    property_estimates.error_box_stats_by_zip: property_sql.ERROR_BOX_PLOTS_BY_ZIP,
    property_estimates.errors_by_segment: property_sql.ERRORS_BY_SEGMENT,
    property_models.select_kbest: property_sql.BEST_SINGLE_FEATURES,
    transactions.describe_numeric: transaction_sql.SUMMARY_STATISTICS,
    transactions.histogram: transaction_sql.ERROR_HISTOGRAM,
    transactions.head_largest_errors: transaction_sql.LARGEST_ERRORS,
    transactions.latest_per_key: transaction_sql.LATEST_SALES,
    transactions.spearman_test: transaction_sql.PRICE_ERROR_RANK_CORRELATION,
    transactions.regression_errors: transaction_sql.REGRESSION_ERRORS,
    transactions.better_than_baseline: transaction_sql.BASELINE_COMPARISON,
    transactions.residuals: transaction_sql.RESIDUALS,
    transactions.residual_grid: transaction_sql.RESIDUAL_GRID,
    customer_preparation.mall_acquire_cached: customer_sql.CACHED_CUSTOMERS,
    customer_preparation.cut_bins: customer_sql.BANDS,
    customer_questions.levene_test: customer_sql.VARIANCE_TESTS,
    customer_questions.student_ttest: customer_sql.GENDER_MEAN_TEST,
    customer_questions.welch_ttest: customer_sql.AGE_MEAN_TEST,
    customer_questions.spearman_within_bands: customer_sql.RANK_TESTS_WITHIN_BANDS,
    customer_questions.baseline_errors: customer_sql.BASELINE_ERRORS,
    customer_charts.binned_counts: customer_sql.BINNED_COUNTS,
    customer_charts.grouped_box_stats: customer_sql.SPENDING_BOX_PLOTS,
    customer_charts.grouped_density: customer_sql.SPENDING_DENSITY,
    customer_charts.grouped_value_counts: customer_sql.SPENDING_FREQUENCIES,
    customer_charts.scatter_grid: customer_sql.INCOME_SPENDING_GRID,
    customer_charts.faceted_grid: customer_sql.FACETED_GRID,
    customer_charts.pair_grid: customer_sql.PAIR_GRID,
    passengers.passenger_data_prep: passenger_sql.CLEAN_PASSENGERS,
    passengers.passenger_summary_report: passenger_sql.SUMMARY_REPORT,
    passengers.passenger_clean_histograms: passenger_sql.CLEAN_HISTOGRAMS,
    passengers.passenger_clean_boxes: passenger_sql.CLEAN_BOX_PLOTS,
    passengers.passenger_outlier_report: passenger_sql.UPPER_OUTLIERS,
    passengers.box_stats: passenger_sql.BOX_PLOTS,
    passengers.nulls_by_col: passenger_sql.MISSING_BY_COLUMN,
    passengers.row_at_position: passenger_sql.PASSENGER_AT_POSITION,
    passengers.drop_duplicates: passenger_sql.DISTINCT_PASSENGERS,
    passengers.one_hot: passenger_sql.INDICATORS,
    passengers.significant_corr: passenger_sql.SIGNIFICANT_CORRELATIONS,
    flowers.group_subsets: flower_sql.SPECIES_SUBSETS,
    streams.stream_latest_transactions: stream_sql.LATEST_TRANSACTIONS,
    streams.stream_drop_duplicates: stream_sql.DISTINCT_TRANSACTIONS,
    streams.stream_error_monitor: stream_sql.MONTHLY_ERRORS,
    streams.stream_null_profile: stream_sql.PROPERTY_MISSING_VALUES,
    property_refresh.stream_property_extract: property_sql.EXTRACT,
}

# Jobs whose query plans change the most on large inputs.
SHUFFLING_JOBS = [
    property_extract.property_acquire,
    property_cleaning.property_wrangle_clean,
    property_refresh.stream_property_extract,
    property_estimates.target_corr_table,
    property_estimates.error_box_stats_by_zip,
    property_estimates.errors_by_segment,
    property_profiling.value_counts,
    transactions.spearman_test,
]


def named(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@named(REFERENCE_SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, tables, job):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])


@named(SHUFFLING_JOBS)
def test_large_table_plan_matches_reference_sql(as_if_large, spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_JOB[job])

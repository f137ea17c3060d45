"""Jobs that read a source table as a file stream.

Each job processes the files that have arrived since its last run on ``store_dir`` and returns the
stored table. Without ``store_dir``, it starts over in a new scratch directory. A positive
``files_per_batch`` splits a backlog into micro-batches of that many files, each committed before
the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning.missing import DEFAULT_THRESHOLDS, drop_incomplete
from tablewright.operators.clustering.segments import SegmentModel
from tablewright.operators.models.evaluation import compare_with_baseline
from tablewright.operators.profiling.gaps import missing_counts
from tablewright.plans.customers.columns import CUSTOMER_ID
from tablewright.plans.properties.columns import (
    LOG_ERROR,
    ESTIMATE,
    PARCEL_ID,
    PRICE,
    SALE_DATE,
)
from tablewright.registry import job
from tablewright.sources.catalog import (
    CUSTOMERS,
    PROPERTIES,
    TRANSACTIONS,
    read_table_stream,
)
from tablewright.streaming.distinct import DeduplicatedTable
from tablewright.streaming.latest import LatestRecordsTable
from tablewright.streaming.sinks import (
    append_stream,
    merge_stream,
    publish_streaming_aggregate,
    create_streaming_session,
)
from tablewright.workspace import new_scratch_path


@job
def stream_latest_transactions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Upsert each parcel's latest sales into a stored table, handling late-arriving data."""
    columns = [PARCEL_ID, SALE_DATE, LOG_ERROR, PRICE, ESTIMATE]
    sales_df = read_table_stream(
        spark, data_dir, TRANSACTIONS, columns, files_per_batch
    )
    table = LatestRecordsTable(
        spark, store_dir or new_scratch_path(spark, "latest"), PARCEL_ID, SALE_DATE
    )
    return merge_stream(sales_df, table)


@job
def stream_drop_duplicates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Write each sale exactly once, even if the source duplicates or redelivers rows."""
    columns = [PARCEL_ID, LOG_ERROR, SALE_DATE, PRICE, ESTIMATE]
    sales_df = read_table_stream(
        spark, data_dir, TRANSACTIONS, columns, files_per_batch
    )
    table = DeduplicatedTable(
        spark, store_dir or new_scratch_path(spark, "distinct"), SALE_DATE
    )
    return merge_stream(sales_df, table)


@job
def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Track running error metrics of the estimates by sale month, compared with a mean baseline.

    The state is only a few values per month, so no watermark is needed and late rows are never
    dropped.
    """
    columns = [SALE_DATE, PRICE, ESTIMATE]
    session = create_streaming_session(spark)
    sales_df = drop_incomplete(
        read_table_stream(session, data_dir, TRANSACTIONS, columns, files_per_batch)
    )
    monthly_df = sales_df.withColumn("month_start", F.trunc(SALE_DATE, "month"))
    metrics_df = compare_with_baseline(
        monthly_df, PRICE, ESTIMATE, by="month_start"
    ).select(
        "month_start",
        "n",
        F.col("sse_model").alias("sse"),
        "rmse_model",
        "rmse_baseline",
        "better",
    )
    return publish_streaming_aggregate(
        spark, metrics_df, store_dir or new_scratch_path(spark, "errors")
    )


@job
def stream_null_profile(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Track missing-value counts per property column and flag columns too sparse to keep."""
    session = create_streaming_session(spark)
    properties_df = read_table_stream(
        session, data_dir, PROPERTIES, files_per_batch=files_per_batch
    )
    min_non_null = F.bround(DEFAULT_THRESHOLDS.column_share * F.col("n_rows"))
    meets_threshold = F.col("n_rows") - F.col("num_rows_missing") >= min_non_null
    profile_df = missing_counts(properties_df, key=PARCEL_ID).withColumn(
        "keep", meets_threshold
    )
    return publish_streaming_aggregate(
        spark, profile_df, store_dir or new_scratch_path(spark, "gaps")
    )


@job
def stream_assign_segments(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Assign incoming customers to marketing segments using a saved model, without refitting."""
    model = SegmentModel.load(model_dir)
    feature_cols = model.getInputCols()
    customers_df = read_table_stream(
        spark, data_dir, CUSTOMERS, [CUSTOMER_ID, *feature_cols], files_per_batch
    )
    labelled_df = model.transform(customers_df).drop(*feature_cols)
    return append_stream(labelled_df, store_dir or new_scratch_path(spark, "segments"))

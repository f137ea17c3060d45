"""Incrementally update a stored extract as new sales arrive, without a full rebuild."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning.missing import nan_to_null
from tablewright.operators.relational.projection import rename_columns, select_columns
from tablewright.plans.properties.columns import (
    CUTOFF_DATE,
    PARCEL_ID,
    SALE_DATE,
    COLUMN_ALIASES,
)
from tablewright.plans.properties.extract import SALE_COLUMNS, Parcels
from tablewright.registry import job
from tablewright.sources.catalog import TRANSACTIONS, read_table_stream
from tablewright.streaming.latest import LatestRecordsTable
from tablewright.streaming.sinks import merge_stream
from tablewright.workspace import new_scratch_path


class IncrementalExtract:
    """An extract stored at ``path`` that always matches a full rebuild from all merged batches.

    A sale after the cutoff is stored normally but filtered out on read. It acts as a permanent
    tombstone for its parcel: late-arriving older sales cannot replace it.
    """

    def __init__(
        self, path: str, parcels: Parcels, cutoff: datetime.date = CUTOFF_DATE
    ) -> None:
        self._parcels = parcels
        self._cutoff = cutoff
        self._latest = LatestRecordsTable(
            parcels.properties.sparkSession, path, PARCEL_ID, SALE_DATE
        )
        self.store = self._latest.store

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert or delete the parcels affected by a batch of transactions.

        Batch IDs start at 0, and ``store.next_batch`` is the ID to resume from after a restart.
        Replaying an already merged batch is a no-op.
        """
        sales = nan_to_null(select_columns(batch_df, SALE_COLUMNS))
        self._latest.merge(sales, batch_id, enrich=self._parcels.attach_to)

    def read(self) -> DataFrame:
        """Return the extract as of the last committed batch."""
        filtered_df = self._latest.read().where(F.col(SALE_DATE) <= self._cutoff)
        return rename_columns(filtered_df, COLUMN_ALIASES)


@job
def stream_property_extract(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime.date = CUTOFF_DATE,
    files_per_batch: int = 0,
) -> DataFrame:
    """Merge the transaction files that have arrived since the last run into the stored extract."""
    path = store_dir or new_scratch_path(spark, "extract")
    sales_stream = read_table_stream(
        spark, data_dir, TRANSACTIONS, SALE_COLUMNS, files_per_batch
    )
    return merge_stream(
        sales_stream, IncrementalExtract(path, Parcels.read(spark, data_dir), cutoff)
    )

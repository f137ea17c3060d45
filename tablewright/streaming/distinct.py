"""An append-only table that deduplicates rows across batches."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col, quote_identifier, quote_identifiers
from tablewright.operators.cleaning.duplicates import drop_duplicates
from tablewright.operators.profiling.frequencies import distinct_values
from tablewright.streaming.store import BatchStore
from tablewright.workspace import can_auto_broadcast

# A batch with more distinct dates than this skips the date filter and scans the full table.
MAX_LISTED_DAYS = 1000


class DeduplicatedTable:
    """Appends only unseen rows, regardless of how late a duplicate arrives.

    Unbounded lateness rules out a watermark. A state store would grow into a second copy of the
    table and shuffle all duplicates of a row to one task, so batches are deduplicated against the
    table itself. Files are sorted by ``date``, which duplicates share, so the scan can skip dates
    that are not in the batch.
    """

    def __init__(self, spark: SparkSession, path: str, date: str) -> None:
        self.store = BatchStore(spark, path)
        self._date = date

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's rows that are not already stored, using null-safe equality."""
        if not self.store.is_due(batch_id):
            return
        new_df = drop_duplicates(batch_df)
        if batch_id > 0:
            existing_df = self._stored_on_days_of(batch_df)
            if can_auto_broadcast(batch_df):
                existing_df = _join_null_safe(existing_df, new_df, "left_semi")
            new_df = _join_null_safe(new_df, existing_df, "left_anti")
        self.store.append(self._by_date(new_df), batch_id, compact=self._by_date)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.store.read()

    def _by_date(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(quote_identifier(self._date))

    def _stored_on_days_of(self, batch_df: DataFrame) -> DataFrame:
        batch_dates = [
            day
            for (day,) in distinct_values(batch_df, self._date).take(
                MAX_LISTED_DAYS + 1
            )
        ]
        if len(batch_dates) > MAX_LISTED_DAYS:
            return self.read()
        date_col = col(self._date)
        return self.read().where(
            date_col.isNull() | date_col.isin([day for day in batch_dates if day])
        )


def _join_null_safe(rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    conditions = (
        F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
        for name in quote_identifiers(rows.columns)
    )
    return rows.alias("a").join(other_df.alias("b"), reduce(and_, conditions), how)

"""A stored table of the latest records for each key."""

from __future__ import annotations

from collections.abc import Callable
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    col,
    quote_identifier,
    quote_identifiers,
)
from tablewright.operators.relational.joins import join_lookup
from tablewright.operators.relational.skew import SkewAwareTable
from tablewright.operators.relational.thinning import KeyFilter
from tablewright.streaming.store import BatchStore
from tablewright.workspace import materialize

_REPLACES = "_replaces"


class LatestRecordsTable:
    """Stores the rows with the latest ``time`` per key across all merged batches, including ties.

    Shuffle and write volume scale with the batch size, not the table size. The stored keys and any
    joined table are pre-filtered by the batch's keys. Files are sorted by key, so data outside the
    batch's key range is skipped. Updates are merge-on-read: a row that supersedes older rows is
    flagged, and readers filter out the older rows until compaction removes them.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: ColumnNames, time: str
    ) -> None:
        self.store = BatchStore(spark, path)
        self._key = as_list(key)
        self._time = time

    def merge(
        self,
        batch_df: DataFrame,
        batch_id: int,
        enrich: Callable[[SkewAwareTable], DataFrame] = attrgetter("rows"),
    ) -> None:
        """Upsert a batch: insert new keys, replace rows on a later timestamp, and append on a tie.

        Rows with an earlier or null timestamp are ignored, as are batches that were already merged.
        ``enrich`` can join additional columns to the upserted rows before they are written.
        """
        if not self.store.is_due(batch_id):
            return
        incoming = SkewAwareTable.latest(batch_df, self._key, self._time)
        key_filter = KeyFilter(batch_df, self._key)
        if batch_id == 0:
            changes = incoming.transform(
                lambda df: df.withColumn(_REPLACES, F.lit(False))
            )
        else:
            stored_times_df = self._latest_times(key_filter.thin(self.store.read()))
            changes = incoming.join(stored_times_df, "left").transform(self._winners)
        enriched_df = enrich(changes.thinning(key_filter))
        self.store.append(self._by_key(enriched_df), batch_id, compact=self._compact)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        df, recent_df = self.store.snapshot()
        return (
            df if recent_df is None else self._without_replaced(df, recent_df)
        ).drop(_REPLACES)

    def _latest_times(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*quote_identifiers(self._key)).agg(
            F.max(quote_identifier(self._time)).alias("_latest")
        )

    def _not_outdated(self, df: DataFrame) -> DataFrame:
        is_current = F.isnull("_latest") | (col(self._time) >= F.col("_latest"))
        return df.where(is_current).drop("_latest")

    def _winners(self, df: DataFrame) -> DataFrame:
        is_newer = (col(self._time) > F.col("_latest")).eqNullSafe(True)
        return self._not_outdated(df.withColumn(_REPLACES, is_newer))

    def _compact(self, df: DataFrame) -> DataFrame:
        return self._by_key(self._without_replaced(df, newer=df))

    def _by_key(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*quote_identifiers(self._key))

    def _without_replaced(self, df: DataFrame, newer: DataFrame) -> DataFrame:
        # Once materialized, the replacements are often small enough to broadcast, avoiding a shuffle.
        replacements_df = materialize(self._latest_times(newer.where(_REPLACES)))
        current_df = self._not_outdated(
            join_lookup(df, replacements_df, self._key, "left")
        )
        return current_df.select(*quote_identifiers(df.columns))

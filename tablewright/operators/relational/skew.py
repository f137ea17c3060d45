"""Skew handling for shuffles in which a few key values hold a large share of the rows.

These *hot* keys are detected by sampling. Their rows are salted to spread them across many tasks,
and the matching lookup rows are replicated for every salt value. The sample only affects
partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    col,
    named,
    quote_identifier,
    quote_identifiers,
)
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.relational.thinning import KeyFilter
from tablewright.workspace import (
    is_in_memory,
    get_shuffle_partitions,
    create_small_df,
    can_auto_broadcast,
)

SAMPLE_SHARE = 0.01

# A key is hot if its row count exceeds both this minimum and a quarter of the average per task.
MIN_HOT_ROWS = 20_000
_HOT_KEYS_PER_TASK = 4

_SALT_COL = "_salt"


@dataclass(frozen=True)
class _HotKeys:
    """Keys with over ``limit`` rows and their ``_n_rows``; at most four per shuffle partition."""

    counts: DataFrame
    key: list[str]
    limit: float

    @classmethod
    def find(cls, df: DataFrame, key: list[str]) -> _HotKeys | None:
        max_hot_keys = _HOT_KEYS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        key_columns = quote_identifiers(key)
        counts = (
            df.select(*key_columns)
            .sample(SAMPLE_SHARE, seed=0)
            .groupingSets([key_columns, []], *key_columns)
            .agg(*named(_n_rows=F.count("*") / SAMPLE_SHARE, _is_total=F.grouping_id()))
            .where(F.col("_n_rows") > MIN_HOT_ROWS)
        )
        top_counts = counts.orderBy(F.desc("_is_total"), F.desc("_n_rows")).take(
            1 + max_hot_keys
        )
        limit = max(
            top_counts[0]["_n_rows"] / max_hot_keys if top_counts else 0, MIN_HOT_ROWS
        )
        return cls._among(top_counts[1:], counts.drop("_is_total"), key, limit)

    @classmethod
    def _among(
        cls, rows: Sequence[Row], template_df: DataFrame, key: list[str], limit: float
    ) -> _HotKeys | None:
        hot_key_counts = [row.asDict() for row in rows if row["_n_rows"] > limit]
        if not hot_key_counts:
            return None
        return cls(
            create_small_df(
                template_df.sparkSession, hot_key_counts, template_df.schema
            ),
            key,
            limit,
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt hot-key rows by source partition ID, which is stable across task retries."""
        salt = F.spark_partition_id() % F.col("_salts")
        return self._with_salt_count(df).withColumn(_SALT_COL, salt).drop("_salts")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows across all of its salt values."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        joinable_df = drop_incomplete(lookup, self.key)
        return (
            self._with_salt_count(joinable_df)
            .withColumn(_SALT_COL, salts)
            .drop("_salts")
        )

    def drop_outdated(
        self, df: DataFrame, time: str
    ) -> tuple[DataFrame, _HotKeys | None]:
        """Drop the older rows of hot keys; return the result and the keys that remain hot."""
        latest_df = (
            df.join(F.broadcast(self.counts), self.key, "left_semi")
            .groupBy(*quote_identifiers([*self.key, time]))
            .agg(*named(_n_rows=F.count("*")))
            .groupBy(*quote_identifiers(self.key))
            .agg(
                *named(
                    _latest=F.max(quote_identifier(time)),
                    _n_rows=F.max_by("_n_rows", quote_identifier(time)),
                )
            )
        )
        latest_rows = latest_df.collect()
        latest_times_df = create_small_df(
            df.sparkSession, map(Row.asDict, latest_rows), latest_df.schema
        )
        filtered_df = (
            df.join(F.broadcast(latest_times_df), self.key, "left")
            .where(F.isnull("_latest") | (col(time) == F.col("_latest")))
            .select(*quote_identifiers(df.columns))
        )
        return filtered_df, self._among(
            latest_rows, latest_df.drop("_latest"), self.key, self.limit
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        # Rows with a null join key never match, so they can go to any partition.
        has_null_key = F.array_contains(
            F.array(*map(F.isnull, quote_identifiers(self.key))), True
        )
        salt_count = F.when(
            has_null_key, get_shuffle_partitions(df.sparkSession)
        ).otherwise(
            F.coalesce(F.ceil(F.col("_n_rows") / self.limit).cast("int"), F.lit(1))
        )
        joined_df = df.join(F.broadcast(self.counts), self.key, "left")
        return joined_df.select(
            *quote_identifiers(df.columns), salt_count.alias("_salts")
        )


@dataclass(frozen=True)
class SkewAwareTable:
    """A DataFrame wrapper that lets several operations on the same key share one salted shuffle.

    A table within the session's broadcast threshold needs no salting. Instead, its keys prefilter
    large lookup tables with a semi join, so only the matching rows are shuffled.
    """

    _salted: DataFrame
    _key: list[str]
    _hot: _HotKeys | None = None
    _few_keys: DataFrame | None = None
    _filter: KeyFilter | None = None

    @classmethod
    def of(cls, df: DataFrame, key: ColumnNames) -> SkewAwareTable:
        """Create an instance from all rows of ``df``."""
        return cls._prepare(df, as_list(key))

    @classmethod
    def latest(cls, df: DataFrame, key: ColumnNames, time: str) -> SkewAwareTable:
        """Create an instance from the rows at each key's latest ``time``, with ties and duplicates.

        Rows with a missing key or time are dropped. The latest time of each hot key is aggregated
        up front, so its older rows are filtered out before the shuffle.
        """
        key = as_list(key)
        table = cls._prepare(drop_incomplete(df, [*key, time]), key, time)
        latest_time = F.max(quote_identifier(time)).over(
            Window.partitionBy(*quote_identifiers(table._shuffle_key))
        )
        flagged_df = table._salted.withColumn("_is_latest", col(time) == latest_time)
        return replace(table, _salted=flagged_df.where("_is_latest").drop("_is_latest"))

    @classmethod
    def _prepare(
        cls, df: DataFrame, key: list[str], time: str | None = None
    ) -> SkewAwareTable:
        if can_auto_broadcast(df):
            return cls(df, key, _few_keys=df.select(*quote_identifiers(key)).distinct())
        hot_keys = _HotKeys.find(df, key)
        if hot_keys and time:
            df, hot_keys = hot_keys.drop_outdated(df, time)
        return cls(hot_keys.scatter(df) if hot_keys else df, key, hot_keys)

    @property
    def rows(self) -> DataFrame:
        """The current result, without the salt column."""
        return self._salted.drop(_SALT_COL)

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> SkewAwareTable:
        """Apply a transformation that filters rows or adds columns."""
        return replace(self, _salted=step(self._salted))

    def thinning(self, key_filter: KeyFilter) -> SkewAwareTable:
        """Attach a filter of this table's keys to prune large lookup tables before the shuffle."""
        return replace(self, _filter=key_filter)

    def join(self, lookup: DataFrame, how: str = "inner") -> SkewAwareTable:
        """Join a lookup table with few rows per key, broadcasting it only if it is small."""
        validate_lookup_join_type(how)
        if (broadcast_df := try_broadcast(lookup)) is not None:
            return self.transform(lambda rows: rows.join(broadcast_df, self._key, how))
        if self._few_keys is not None:
            lookup = lookup.join(self._few_keys, self._key, "left_semi")
        elif self._filter:
            lookup = self._filter.thin(lookup)
        if self._hot:
            lookup = self._hot.replicate(lookup)
        return self.transform(lambda rows: rows.join(lookup, self._shuffle_key, how))

    @property
    def _shuffle_key(self) -> list[str]:
        return [*self._key, _SALT_COL] if self._hot else self._key


def try_broadcast(lookup: DataFrame) -> DataFrame | None:
    """Return the lookup table ready for a broadcast join, or ``None`` if it needs a shuffle.

    Only small in-memory tables get a broadcast hint. File size is a poor estimate of the data's
    actual size, so file-backed tables are left to the session's auto-broadcast threshold.
    """
    if is_in_memory(lookup):
        return F.broadcast(lookup)
    return lookup if can_auto_broadcast(lookup) else None


def validate_lookup_join_type(how: str) -> None:
    """Reject join types that keep unmatched lookup rows, since those may have been replicated."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")

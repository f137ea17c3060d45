"""Partition a table into one subset per distinct value of a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col, named
from tablewright.operators.cleaning.missing import drop_incomplete

_PARTITION_COL = "subset_digest"


class Subsets:
    """Subsets of ``df`` grouped by ``column``. Rows where ``column`` is missing are excluded."""

    def __init__(self, df: DataFrame, column: str) -> None:
        self._members = drop_incomplete(df, column)
        self._key = col(column)

    def __getitem__(self, value: object) -> DataFrame:
        return self._members.where(self._key == value)

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Return one row per subset with its value, ``n_rows`` and the given aggregates."""
        return self._members.groupBy(self._key).agg(
            *named(n_rows=F.count("*"), **aggregates)
        )

    def save(self, path: str) -> None:
        """Write one Parquet partition per subset, to be read with :func:`read_subset`.

        Partition directories are named by hash, because raw values may be empty, very long or
        differ only in case. The rebalance hint splits large subsets and coalesces small ones.
        """
        hashed_df = self._members.withColumn(
            _PARTITION_COL, _hash_partition_value(self._key)
        )
        hashed_df.hint("rebalance", _PARTITION_COL).write.partitionBy(
            _PARTITION_COL
        ).parquet(path)


def read_subset(spark: SparkSession, path: str, value: object) -> DataFrame:
    """Read one saved subset, using partition pruning to skip the others."""
    return (
        spark.read.parquet(path)
        .where(F.col(_PARTITION_COL) == _hash_partition_value(F.lit(value)))
        .drop(_PARTITION_COL)
    )


def _hash_partition_value(value: Column) -> Column:
    return F.concat(F.lit("sha256-"), F.sha2(value.cast("string"), 256))

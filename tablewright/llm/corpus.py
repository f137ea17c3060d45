"""Readers for the corpus tables, stored as Parquet under one directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.schema import require_columns
from tablewright.llm.rows import ID, TEXT
from tablewright.sources.files import join_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, including any metadata columns such as ``lang`` and ``source``."""
    return _read_table(spark, data_dir, "documents", [ID, TEXT])


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``toxic`` labels (0 or 1), which cover a subset of the documents."""
    return _read_table(spark, data_dir, "labels", [ID, "toxic"])


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return _read_table(spark, data_dir, "benchmark", ["item_id", TEXT])


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col(ID).cast("string")) % n_folds).eqNullSafe(fold)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, required_columns: list[str]
) -> DataFrame:
    df = spark.read.parquet(join_path(data_dir, f"{table}.parquet"))
    require_columns(df, required_columns, f"the table {table}")
    return df

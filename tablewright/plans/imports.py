"""Ingest tables from CSV files and SQL databases for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.registry import job
from tablewright.sources.database import Database
from tablewright.sources.delimited import read_csv_with_inferred_schema


@job
def import_csv(spark: SparkSession, csv_path: str, missing: str = "NA") -> DataFrame:
    """Read CSV files, inferring the schema and normalising the column names.

    An unnamed first column becomes the row key. Empty and ``missing`` values are read as null.
    """
    return read_csv_with_inferred_schema(spark, csv_path, missing)


@job
def import_query(
    spark: SparkSession,
    connection_file: str,
    sql: str,
    split_on: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Load the result of a SQL query from a database, optionally reading partitions in parallel."""
    return Database.from_file(connection_file).query(spark, sql, split_on, partitions)

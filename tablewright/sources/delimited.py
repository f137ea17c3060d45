"""CSV readers and writers that round-trip strings and numbers losslessly."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import InputError
from tablewright.functions.columns import col
from tablewright.functions.schema import require_columns, require_distinct_names
from tablewright.operators.cleaning.missing import blank_to_null, nan_to_null
from tablewright.operators.relational.projection import normalize_name

ROW_KEY = "row_key"

# Values may contain newlines, so files are not splittable. Cap their size to keep reads parallel.
ROWS_PER_FILE = 500_000

# Quotes are escaped by doubling (RFC 4180), so backslashes are literal. Whitespace is not trimmed.
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Validate each file's header against the schema, and fail on malformed records instead of nulling them.
_STRICT_READ_OPTIONS = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}

_INTEGER_PATTERN = r"^[+-]?(?:0|[1-9]\d*)\z"
_NUMBER_PATTERN = r"^[+-]?(?:(?:0|[1-9]\d*)(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"

# Candidate types for schema inference, narrowest first.
_CANDIDATE_TYPES = ("int", "bigint", "decimal(38, 0)", "double", "date", "string")
_TYPE_BITS = {dtype: 1 << index for index, dtype in enumerate(_CANDIDATE_TYPES)}


def write_csv(df: DataFrame, path: str, missing: str = "") -> None:
    """Write CSV files with headers to a new directory. Null and NaN are written as ``missing``."""
    options = {
        "nullValue": missing,
        "emptyValue": "",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    nan_to_null(df).write.options(**_CSV_DIALECT_OPTIONS, **options, lineSep="\n").csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` with an explicit schema. Empty fields become null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS, lineSep="\n")
        .csv(path)
    )


def read_csv_with_inferred_schema(
    spark: SparkSession,
    path: str,
    missing: str = "NA",
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with an unknown schema, inferring each column's type from all rows.

    Empty fields and fields equal to ``missing`` become null. Column names are lowercased, with dots
    replaced by underscores, and must remain unique. An unnamed first column becomes ``row_key``.

    A column is inferred as numeric or as an ISO date only if all its values match, and as double if
    it is all null. Codes with leading zeros remain strings. ``types`` overrides the inferred type
    per column.

    Strings are preserved, except that a quoted CRLF becomes LF in files with CRLF line endings.
    """
    # Spark silently renames duplicate headers, so read the header as a data row to get the names.
    header = (
        spark.read.options(**{**_CSV_DIALECT_OPTIONS, "header": False}, multiLine=True)
        .csv(path)
        .first()
    )
    if header is None:
        raise InputError(f"the files at {path} have no header")
    column_names = [
        normalize_name(raw_name or f"unnamed_{index}")
        for index, raw_name in enumerate(header)
    ]
    if not header[0]:
        column_names[0] = ROW_KEY
    require_distinct_names(column_names)
    reader = spark.read.options(
        **_CSV_DIALECT_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=missing
    )
    raw_df = blank_to_null(reader.csv(path).toDF(*column_names))
    require_columns(raw_df, types or ())
    dtypes = _infer_types(raw_df)
    if not header[0] and dtypes[ROW_KEY] in ("int", None):
        dtypes[ROW_KEY] = "bigint"
    dtypes |= types or {}
    return raw_df.select(
        *(col(name).cast(dtypes[name] or "double").alias(name) for name in column_names)
    )


def _infer_types(raw_df: DataFrame) -> dict[str, str | None]:
    """Infer the narrowest type for each column in one pass; ``None`` for all-null columns."""
    type_masks = raw_df.agg(
        *(F.bit_or(_infer_type_bit(col(name))) for name in raw_df.columns)
    ).first()
    return {
        name: _resolve_common_type(type_mask or 0)
        for name, type_mask in zip(raw_df.columns, type_masks)
    }


def _infer_type_bit(column: Column) -> Column:
    def can_cast(dtype: str) -> Column:
        return column.try_cast(dtype).isNotNull()

    integer_type_bits = [
        F.when(can_cast(dtype), _TYPE_BITS[dtype])
        for dtype in ("int", "bigint", "decimal(38, 0)")
    ]
    return (
        F.when(
            column.rlike(_INTEGER_PATTERN),
            F.coalesce(*integer_type_bits, F.lit(_TYPE_BITS["double"])),
        )
        .when(
            column.rlike(_NUMBER_PATTERN)
            & (F.abs(column.try_cast("double")) < math.inf),
            _TYPE_BITS["double"],
        )
        .when(column.rlike(_DATE_PATTERN) & can_cast("date"), _TYPE_BITS["date"])
        .when(column.isNotNull(), _TYPE_BITS["string"])
    )


def _resolve_common_type(type_mask: int) -> str | None:
    observed_types = [dtype for dtype, bit in _TYPE_BITS.items() if type_mask & bit]
    if not observed_types:
        return None
    return (
        "string"
        if "date" in observed_types and len(observed_types) > 1
        else observed_types[-1]
    )

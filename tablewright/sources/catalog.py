"""Source table schemas, and batch and streaming readers for a directory of Parquet tables.

A table named ``flowers`` is stored at ``<data_dir>/flowers.parquet``, as a file or a directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import MissingTableError
from tablewright.functions.columns import quote_identifier
from tablewright.functions.schema import require_columns
from tablewright.operators.relational.projection import normalize_names
from tablewright.sources.files import Folder, join_path

PROPERTIES = "properties_2017"
TRANSACTIONS = "predictions_2017"
CUSTOMERS = "mall_customers"
PASSENGERS = "passengers"
FLOWERS = "flowers"

# Maps each lookup table to its description column. The join key is the table name plus "id".
LOOKUP_TABLES = {
    "airconditioningtype": "airconditioningdesc",
    "architecturalstyletype": "architecturalstyledesc",
    "buildingclasstype": "buildingclassdesc",
    "heatingorsystemtype": "heatingorsystemdesc",
    "propertylandusetype": "propertylandusedesc",
    "storytype": "storydesc",
    "typeconstructiontype": "typeconstructiondesc",
}

LOOKUP_JOIN_KEYS = {table: f"{table}id" for table in LOOKUP_TABLES}

SCHEMAS = {
    PROPERTIES: {
        "parcelid": "bigint",
        **dict.fromkeys(LOOKUP_JOIN_KEYS.values(), "bigint"),
        "bedroomcnt": "double",
        "bathroomcnt": "double",
        "calculatedfinishedsquarefeet": "double",
        "lotsizesquarefeet": "double",
        "garagecarcnt": "double",
        "poolcnt": "double",
        "unitcnt": "double",
        "yearbuilt": "double",
        "latitude": "double",
        "longitude": "double",
        "taxvaluedollarcnt": "double",
        "taxamount": "double",
        "assessmentyear": "int",
        "fips": "int",
        "regionidzip": "bigint",
        "propertycountylandusecode": "string",
        "propertyzoningdesc": "string",
        "taxdelinquencyflag": "string",
    },
    TRANSACTIONS: {
        "parcelid": "bigint",
        "logerror": "double",
        "transactiondate": "date",
        "saleprice": "double",
        "estimate": "double",
        "loaded_at": "timestamp_ntz",
    },
    **{
        table: {LOOKUP_JOIN_KEYS[table]: "bigint", desc_column: "string"}
        for table, desc_column in LOOKUP_TABLES.items()
    },
    CUSTOMERS: {
        "customer_id": "bigint",
        "gender": "string",
        "age": "int",
        "annual_income": "int",
        "spending_score": "int",
    },
    PASSENGERS: {
        "passenger_id": "bigint",
        "survived": "int",
        "pclass": "int",
        "sex": "string",
        "age": "double",
        "sibsp": "int",
        "parch": "int",
        "fare": "double",
        "embarked": "string",
        "class": "string",
        "deck": "string",
        "embark_town": "string",
        "alone": "int",
    },
    FLOWERS: {
        "specimen_id": "bigint",
        "sepal_length": "double",
        "sepal_width": "double",
        "petal_length": "double",
        "petal_width": "double",
        "species": "string",
    },
}


def read_table(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the given columns of a source table, or all of its declared columns by default.

    Column names are normalized, values are cast to their declared types, and NaN becomes null.
    """
    return _conform_to_schema(
        _read_with_stored_schema(spark, data_dir, table), table, columns
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Streaming version of :func:`read_table` that ingests each of the table's files once.

    Each micro-batch processes all pending files, unless ``files_per_batch`` sets a limit.
    """
    reader = spark.readStream.schema(
        _read_with_stored_schema(spark, data_dir, table).schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    basename = f"{table}.parquet"
    # The file stream source requires a directory or a glob, so match a single file with a glob.
    path_pattern = (
        f"{{{basename}}}" if Folder(spark, data_dir).has_file(basename) else basename
    )
    return _conform_to_schema(
        reader.parquet(join_path(data_dir, path_pattern)), table, columns
    )


def _read_with_stored_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with its stored schema; an explicit one would read missing columns as null."""
    path = join_path(data_dir, f"{table}.parquet")
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingTableError(f"the table {table} is not at {path}") from error
        raise


def _conform_to_schema(
    raw_df: DataFrame, table: str, columns: Sequence[str] | None
) -> DataFrame:
    df = normalize_names(raw_df)
    dtypes = SCHEMAS[table]
    column_names = list(dtypes if columns is None else columns)
    require_columns(df, column_names, f"the table {table}")
    return df.selectExpr(
        *(
            f"{_build_cast_expr(name, dtypes.get(name))} AS {quote_identifier(name)}"
            for name in column_names
        )
    )


def _build_cast_expr(name: str, dtype: str | None) -> str:
    expr = (
        f"CAST({quote_identifier(name)} AS {dtype})"
        if dtype
        else quote_identifier(name)
    )
    # Unlike nanvl, multiplication is null-intolerant, so Spark can push null filters down to the scan.
    return f"{expr} * IF(isnan({expr}), NULL, 1D)" if dtype == "double" else expr

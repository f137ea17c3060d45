import pytest
from pyspark.sql import functions as F

from tablewright.errors import ColumnCollisionError, MissingColumnError
from tablewright.functions.schema import numeric_columns
from tablewright.operators.cleaning.missing import nan_to_null
from tablewright.operators.relational import projection
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def table(spark):
    return create_df(
        spark,
        "id int, `Petal.Length` double, code double, name string",
        [(1, 2, 3, "x")],
    )


def test_dotted_column_names_are_treated_literally(table):
    assert_rows_equal(
        projection.select_columns(table, ["name", "Petal.Length"]), [("x", 2.0)]
    )
    assert projection.remove_columns(table, "Petal.Length").columns == [
        "id",
        "code",
        "name",
    ]


@pytest.mark.parametrize(
    "step",
    [projection.select_columns, projection.remove_columns, projection.as_categorical],
)
def test_unknown_column_raises_missing_column_error(table, step):
    with pytest.raises(MissingColumnError, match="colour"):
        step(table, ["id", "colour"])


def test_rename_columns_can_swap_names(table):
    swapped_df = projection.rename_columns(table, {"id": "name", "name": "id"})
    assert swapped_df.first().id == "x"


def test_normalize_names_rejects_collisions(table):
    assert projection.normalize_names(table).columns == [
        "id",
        "petal_length",
        "code",
        "name",
    ]
    with pytest.raises(ColumnCollisionError, match="petal_length"):
        projection.normalize_names(table.withColumn("petal_length", F.lit(0)))


def test_derive_columns_rejects_existing_column_name(table):
    with pytest.raises(ColumnCollisionError):
        projection.derive_columns(table, {"CODE": F.lit(0)})


def test_as_categorical_reclassifies_numeric_column_without_casting(table):
    tagged_df = projection.as_categorical(table, "code")
    assert tagged_df.dtypes == table.dtypes
    assert projection.select_by_kind(tagged_df, "number", key="id").columns == [
        "id",
        "Petal.Length",
    ]
    assert projection.select_by_kind(tagged_df, "category").columns == ["code", "name"]


def test_categorical_metadata_survives_cleaning_and_parquet_round_trip(
    spark, table, tmp_path
):
    nan_to_null(projection.as_categorical(table, "code")).write.parquet(
        str(tmp_path / "marked")
    )
    assert numeric_columns(spark.read.parquet(str(tmp_path / "marked"))) == [
        "id",
        "Petal.Length",
    ]


def test_align_to_schema_reorders_columns_and_fills_missing_with_nulls(table):
    aligned_df = projection.align_to_schema(table.select("name", "id"), table.schema)
    assert aligned_df.dtypes == table.dtypes
    assert_rows_equal(aligned_df, [(1, None, None, "x")])

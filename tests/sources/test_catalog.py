import pytest

from tablewright.errors import MissingColumnError, MissingTableError
from tablewright.sources.catalog import FLOWERS, SCHEMAS, read_table
from tests.support import NAN, assert_rows_equal, create_df


def test_sample_tables_match_declared_schemas(spark, sample_dir):
    for table, columns in SCHEMAS.items():
        assert read_table(spark, sample_dir, table).dtypes == list(columns.items())


@pytest.fixture
def foreign_dir(spark, tmp_path):
    schema = "`Petal.Length` float, Specimen_Id int, note string"
    df = create_df(spark, schema, [(1.5, 1, "x"), (NAN, 2, "y")])
    df.write.parquet(f"{tmp_path}/flowers.parquet")
    return str(tmp_path)


def test_normalizes_column_names_types_and_nans(spark, foreign_dir):
    flowers = read_table(spark, foreign_dir, FLOWERS, ["specimen_id", "petal_length"])
    assert flowers.dtypes == [("specimen_id", "bigint"), ("petal_length", "double")]
    assert_rows_equal(flowers, [(1, 1.5), (2, None)])


def test_missing_column_error_includes_column_name(spark, foreign_dir):
    with pytest.raises(
        MissingColumnError, match=r"flowers lacks the column\(s\) sepal_length"
    ):
        read_table(spark, foreign_dir, FLOWERS)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="flowers"):
        read_table(spark, str(tmp_path), FLOWERS)

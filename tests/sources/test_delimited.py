import datetime
from decimal import Decimal

import pytest

from tablewright.errors import ColumnCollisionError
from tablewright.sources.delimited import read_csv_with_inferred_schema, write_csv
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import NAN, assert_rows_equal, create_df


def write_csv_files(tmp_path, *contents):
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    return str(tmp_path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_infers_schema_from_all_files(spark, tmp_path, line_end):
    header = ",Petal.Length,Count,Species"
    files = [[header, "1,4,NA,NA", "2,NA,7, a "], [header, '3,0.1,,""']]
    df = read_csv_with_inferred_schema(
        spark, write_csv_files(tmp_path, *(line_end.join([*f, ""]) for f in files))
    )
    assert df.dtypes == [
        ("row_key", "bigint"),
        ("petal_length", "double"),
        ("count", "int"),
        ("species", "string"),
    ]
    assert_rows_equal(
        df, [(1, 4.0, None, None), (2, None, 7, " a "), (3, 0.1, None, None)]
    )


def test_type_inference_edge_cases(spark, tmp_path):
    columns = {
        "empty": (["NA", ""], "double", [None, None]),
        "padded": (["01", "1"], "string", ["01", "1"]),
        "told": (["1.0", "1"], "string", ["1.0", "1"]),
        "mixed": (["0", "-.5e1"], "double", [0.0, -5.0]),
        "wide": (["1", str(2**40)], "bigint", [1, 2**40]),
        "wider": (
            ["1", str(2**70 + 1)],
            "decimal(38,0)",
            [Decimal(1), Decimal(2**70 + 1)],
        ),
        "spaced": (["1", " 2"], "string", ["1", " 2"]),
        "broken": (["1", '"2\n"'], "string", ["1", "2\n"]),
        "named": (["1", "NaN"], "string", ["1", "NaN"]),
        "day": (["2017-02-28", ""], "date", [datetime.date(2017, 2, 28), None]),
        "no_day": (["2017-02-28", "7"], "string", ["2017-02-28", "7"]),
    }
    raw_values, expected_types, expected_values = zip(*columns.values())
    content = "".join(",".join(line) + "\n" for line in [columns, *zip(*raw_values)])
    df = read_csv_with_inferred_schema(
        spark, write_csv_files(tmp_path, content), types={"told": "string"}
    )
    assert df.dtypes == list(zip(columns, expected_types))
    assert_rows_equal(df, zip(*expected_values))


@pytest.mark.parametrize("header", ["Petal.Length,petal_length", "a,a", ",Row.Key"])
def test_column_name_collision_raises(spark, tmp_path, header):
    with pytest.raises(ColumnCollisionError):
        read_csv_with_inferred_schema(
            spark, write_csv_files(tmp_path, f"{header}\n1,2\n")
        )


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    rows = [(2**62 + i, 0.1 * 7.3**i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    df = create_df(spark, "id bigint, x double, text string", [*rows, (0, NAN, None)])
    write_csv(df, str(tmp_path / "files"), missing="NA")
    expected = [(i, x, None if text in ("", "NA") else text) for i, x, text in rows]
    assert_rows_equal(
        read_csv_with_inferred_schema(spark, str(tmp_path / "files")),
        [*expected, (0, None, None)],
        tolerance=0,
    )

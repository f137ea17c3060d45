import csv
import datetime

import pytest

from tablewright.sources import saved_copy
from tablewright.sources.files import Folder
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import NAN, assert_rows_equal, create_df


def untouchable():
    raise AssertionError("the source was read although a copy exists")


def test_cache_round_trips_source_types_and_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "nul\0inside",
        "\ufeffmarked",
        "tab\t",
        '""',
        "long " * 5000,
    ]
    day = datetime.date(2017, 2, 28)
    rows = [(text, 2**62 + i, 1e-9 * 7.3**i, day, text) for i, text in enumerate(texts)]
    schema = "first string, id bigint, x double, day date, last string"
    source_df = create_df(spark, schema, [*rows, *[(None, None, NAN, None, None)] * 2])

    created = saved_copy.load_or_create_cache(spark, str(tmp_path), lambda: source_df)
    reused = saved_copy.load_or_create_cache(spark, str(tmp_path), untouchable)

    assert (created.reused, reused.reused) == (False, True)
    assert created.rows.dtypes == reused.rows.dtypes == source_df.dtypes
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert_rows_equal(reused.rows, [*expected, *[(None,) * 5] * 2], tolerance=0)


def test_cache_files_are_plain_csv_with_unique_row_index(spark, tmp_path):
    saved_copy.load_or_create_cache(
        spark, str(tmp_path), lambda: create_df(spark, "t string", [('a,"b"\n',)] * 9)
    )
    records = []
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="") as csv_file:
            records += csv.DictReader(csv_file)
    assert list(records[0]) == [saved_copy.ROW_INDEX, "t"]
    assert len({record[saved_copy.ROW_INDEX] for record in records}) == 9
    assert {record["t"] for record in records} == {'a,"b"\n'}


def test_partially_written_cache_is_rebuilt(spark, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", raise_interrupted)
        saved_copy.load_or_create_cache(spark, str(tmp_path), lambda: spark.range(2))
    assert list(tmp_path.rglob("*.csv"))

    rebuilt = saved_copy.load_or_create_cache(
        spark, str(tmp_path), lambda: spark.range(5)
    )
    assert not rebuilt.reused
    assert_rows_equal(rebuilt.rows, spark.range(5))

"""Test streaming jobs, including recovery from a mid-batch failure and late-arriving files."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tablewright.errors import InputError
from tablewright.operators.clustering.segments import SegmentModel
from tablewright.plans.customers.segments import mall_segments
from tablewright.plans.properties.refresh import stream_property_extract
from tablewright.plans.properties.sql import EXTRACT
from tablewright.sources.catalog import CUSTOMERS, PROPERTIES, TRANSACTIONS
from tablewright.sources.files import Folder
from tablewright.streaming import jobs, sql
from tablewright.streaming.store import BatchStore
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows_equal

N_FILES = 3


class IncrementalFileSource:
    """Writes the edge-case tables, delivering one of them incrementally, file by file."""

    def __init__(self, directory, table_name):
        tables = odd_tables.build_tables()
        self._folder = directory
        self._table = table_name
        self._rows = tables.pop(table_name)
        self.data_dir = odd_tables.write(directory, tables)

    def deliver(self, *file_indices):
        for index in file_indices:
            path = self._folder / f"{self._table}.parquet" / f"{index}.parquet"
            odd_tables.write_parquet_file(path, self._table, self._rows[index::N_FILES])


@pytest.mark.parametrize(
    ("stream", "table", "expected"),
    [
        pytest.param(*case, id=case[0].__name__)
        for case in [
            (jobs.stream_latest_transactions, TRANSACTIONS, sql.LATEST_TRANSACTIONS),
            (jobs.stream_drop_duplicates, TRANSACTIONS, sql.DISTINCT_TRANSACTIONS),
            (jobs.stream_error_monitor, TRANSACTIONS, sql.MONTHLY_ERRORS),
            (jobs.stream_null_profile, PROPERTIES, sql.PROPERTY_MISSING_VALUES),
            (stream_property_extract, TRANSACTIONS, EXTRACT),
        ]
    ],
)
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch, stream, table, expected
):
    source = IncrementalFileSource(tmp_path / "in", table)
    original_publish = Folder.publish_text
    run_stream = partial(
        stream, spark, source.data_dir, str(tmp_path / "store"), files_per_batch=1
    )

    def publish_then_fail(directory, name, text):
        original_publish(directory, name, text)
        raise InterruptedError

    source.deliver(0, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", publish_then_fail)
        run_stream()
    run_stream()
    source.deliver(2)
    assert_matches_sql(run_stream(), source.data_dir, expected)


def test_streamed_customers_are_labelled_by_saved_segment_model(
    spark, odd_dir, tmp_path
):
    mall_segments(spark, odd_dir, output_dir=str(tmp_path))
    source = IncrementalFileSource(tmp_path / "in", CUSTOMERS)
    model_dir = str(tmp_path / "model")
    run_stream = partial(
        jobs.stream_assign_segments,
        spark,
        source.data_dir,
        model_dir,
        f"{tmp_path}/store",
    )

    source.deliver(0)
    run_stream()
    source.deliver(1, 2)
    run_stream(files_per_batch=1)
    labelled_df = run_stream()

    assert len(SegmentModel.load(model_dir).centres) == 5
    assert_rows_equal(
        labelled_df,
        spark.read.parquet(str(tmp_path / "customers")).select(labelled_df.columns),
    )


def test_new_stream_rejects_store_not_written_by_a_stream(spark, odd_dir, tmp_path):
    BatchStore(spark, str(tmp_path)).append(spark.range(1), 0)
    with pytest.raises(InputError, match="not filled by a stream"):
        jobs.stream_drop_duplicates(spark, odd_dir, store_dir=str(tmp_path))


def test_small_aggregate_uses_few_state_partitions_without_changing_session_conf(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_start = DataStreamWriter.start
    partitions_at_start = []

    def spy_start(writer):
        partitions_at_start.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return original_start(writer)

    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    assert (
        jobs.stream_error_monitor(spark, odd_dir, store_dir=str(tmp_path)).sparkSession
        is spark
    )
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 2
    assert (
        partitions_at_start == ["8"] == [spark.conf.get("spark.sql.shuffle.partitions")]
    )

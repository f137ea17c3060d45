from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from tablewright import workspace
from tests.support import assert_rows_equal


def list_shared_part_files(spark):
    return set(
        Path(workspace.get_shared_root(spark).removeprefix("file:")).rglob("part-*")
    )


@pytest.mark.parametrize("cut_lineage", [workspace.stage, workspace.checkpoint])
def test_lineage_truncation_writes_to_shared_directory(spark, cut_lineage):
    files_before = list_shared_part_files(spark)
    assert_rows_equal(cut_lineage(spark.range(5)), spark.range(5))
    assert list_shared_part_files(spark) - files_before


def test_delete_staged_accepts_only_staged_dataframes(spark):
    files_before = list_shared_part_files(spark)
    staged_df = workspace.stage(spark.range(5))
    with pytest.raises(KeyError):
        workspace.delete_staged(spark.read.parquet(*staged_df.inputFiles()))
    workspace.delete_staged(staged_df)
    assert not list_shared_part_files(spark) - files_before


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialize_keeps_only_small_dataframes_in_driver_memory(spark):
    assert workspace.materialize(spark.range(workspace.MAX_IN_MEMORY_ROWS)).isLocal()
    large_df = workspace.materialize(spark.range(workspace.MAX_IN_MEMORY_ROWS + 7))
    assert not large_df.isLocal()
    assert large_df.count() == workspace.MAX_IN_MEMORY_ROWS + 7


def test_materialize_does_not_collect_large_strings(spark, monkeypatch):
    notes_df = spark.range(300).selectExpr("id", "array(repeat('x', 90000)) AS notes")
    collected_tables = []
    original_to_arrow = type(notes_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(notes_df), "toArrow", spy_to_arrow)
    materialized_df = workspace.materialize(notes_df)
    assert not materialized_df.isLocal() and materialized_df.count() == 300
    assert sum(table.nbytes for table in collected_tables) < 90_000


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    with workspace.cached(spark.range(3)) as df:
        assert df.storageLevel != StorageLevel.NONE
        with workspace.cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, [spark.range(9).count, lambda: "quick"]
    ) == [9, "quick"]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [lambda: 1 / 0])

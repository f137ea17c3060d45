import datetime
import random

import pytest

from tablewright.errors import MissingTableError
from tablewright.sources.files import Folder
from tablewright.streaming import distinct, store
from tablewright.streaming.distinct import DeduplicatedTable
from tablewright.streaming.latest import LatestRecordsTable
from tablewright.streaming.store import BatchStore
from tests.support import NAN, assert_rows_equal, create_df, count_shuffled_rows


def test_append_is_idempotent_and_rejects_batch_id_gaps(spark, tmp_path):
    table = BatchStore(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        table.read()
    for _ in range(2):
        table.append(spark.range(3), 0)
    with pytest.raises(ValueError, match="expects batch 1"):
        table.append(spark.range(3), 2)
    assert_rows_equal(table.read(), spark.range(3))
    table.replace(spark.range(1), 1)
    assert_rows_equal(table.read(), [(0,)])


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    table = BatchStore(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", raise_interrupted)
        table.append(spark.range(2, 4), 1)
    assert_rows_equal(table.read(), spark.range(2))

    resumed_table = BatchStore(spark, str(tmp_path))
    resumed_table.append(spark.range(2, 4), resumed_table.next_batch)
    assert_rows_equal(resumed_table.read(), spark.range(4))


def test_compaction_limits_number_of_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLDERS_PER_GENERATION", 3)
    table = BatchStore(spark, str(tmp_path))
    for batch_id in range(13):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_rows_equal(table.read(), spark.range(13))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_superseded_directories_expire_after_retention_period(spark, tmp_path):
    def list_stored_batch_ids():
        return sorted(
            int(path.name.partition("-")[0]) for path in (tmp_path / "rows").iterdir()
        )

    BatchStore(spark, str(tmp_path)).replace(spark.range(1), 0)
    table = BatchStore(spark, str(tmp_path))
    for batch_id in (1, 2, 3):
        table.replace(spark.range(batch_id), batch_id)
        assert table.next_batch == batch_id + 1
    assert (list_stored_batch_ids(), table.expired_folders()) == ([0, 1, 2, 3], [])

    table.retention = datetime.timedelta(0)
    table.clean_up()
    assert list_stored_batch_ids() == [0, 3]
    assert table.expired_folders() == [str(path) for path in tmp_path.glob("rows/0-*")]
    assert_rows_equal(table.read(), spark.range(3))


def test_merge_shuffles_only_keys_in_batch(as_if_large, spark, tmp_path, monkeypatch):
    initial_df = spark.range(20_000).selectExpr("id AS key", "1 AS day")
    facts_df = initial_df.toDF("key", "fact")
    appended_dfs = []
    table = LatestRecordsTable(spark, str(tmp_path), "key", "day")
    table.merge(initial_df, 0, enrich=lambda records: records.join(facts_df).rows)

    monkeypatch.setattr(
        table.store, "append", lambda df, *_, **__: appended_dfs.append(df)
    )
    batch_df = spark.range(0, 20_000, 200).selectExpr("id AS key", "2 AS day")
    table.merge(batch_df, 1, enrich=lambda records: records.join(facts_df).rows)
    assert appended_dfs[0].count() == 100
    assert 300 <= count_shuffled_rows(appended_dfs[0]) < 1000


def test_latest_records_are_correct_after_each_batch(
    at_any_size, spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FOLDERS_PER_GENERATION", 2)
    rng, seen_rows = random.Random(8), []
    table = LatestRecordsTable(spark, str(tmp_path), "key", "day")
    for batch_id, batch_size in enumerate([15, 15, 0, 15, 15, 15]):
        days = [None, *range(batch_id + 2)]
        batch = [
            (rng.randrange(8), rng.choice(days), rng.randrange(2))
            for _ in range(batch_size)
        ]
        table.merge(create_df(spark, "key int, day int, note int", batch), batch_id)
        seen_rows += [row for row in batch if row[1] is not None]
        latest_day_by_key = dict(sorted(row[:2] for row in seen_rows))
        assert_rows_equal(
            table.read(),
            [row for row in seen_rows if row[1] == latest_day_by_key[row[0]]],
        )


@pytest.mark.parametrize("listed_days", [0, 1000])
def test_merge_drops_late_arriving_duplicates(
    at_any_size, spark, tmp_path, monkeypatch, listed_days
):
    monkeypatch.setattr(distinct, "MAX_LISTED_DAYS", listed_days)
    early = datetime.date(2017, 1, 1)
    late = datetime.date(2018, 1, 1)
    batches = [
        [(early, 0.0), (early, 0.0), (None, NAN)],
        [(late, 0.0)],
        [(early, -0.0), (None, None), (early, 1.0), (early, 1.0)],
    ]
    table = DeduplicatedTable(spark, str(tmp_path), "day")
    for batch_id, batch in enumerate(batches):
        table.merge(create_df(spark, "day date, x double", batch), batch_id)
    assert_rows_equal(
        table.read(), [(early, 0.0), (None, None), (late, 0.0), (early, 1.0)]
    )

"""A Parquet table that is updated through atomic, sequentially numbered batches.

Each batch writes its rows to a new directory and then publishes a commit file listing the table's
live directories. Readers use the latest commit, so a partially written batch is never visible, and
a batch replayed after a restart is detected by its ID. Assumes a single writer at a time.

Superseded directories are kept for a retention period because readers may still be using them.
After that, a writer deletes the ones it created and can list those left by earlier runs.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.errors import MissingTableError
from tablewright.sources.files import Folder, OwnedDirectory, join_path

# Tiered compaction: this many directories of one generation are merged into one of the next. After
# n batches there are O(log n) directories, and each row has been rewritten O(log n) times.
FOLDERS_PER_GENERATION = 8

RETENTION = timedelta(hours=6)


class Snapshot(NamedTuple):
    """All ``rows``, plus the ``recent`` ones appended after the base directory (None if no appends)."""

    rows: DataFrame
    recent: DataFrame | None


class BatchStore:
    """Manages the data files and commit log of the table at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ) -> None:
        self.path = path
        self.retention = retention
        self._spark = spark
        self._root = Folder(spark, path)
        self._commits = Folder(spark, join_path(path, "commits"))
        self._own_folders: dict[str, OwnedDirectory] = {}
        self._superseded_at: dict[str, float] = {}

    @property
    def next_batch(self) -> int:
        """The number of committed batches, found by binary search to avoid listing the commit log."""
        upper_bound = 1
        while self._has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, key=lambda n: not self._has(n)
        )

    def is_due(self, batch_id: int) -> bool:
        """Return whether the batch is not yet committed. Batch IDs must be consecutive from 0."""
        if batch_id < 0 or (batch_id > 0 and not self._has(batch_id - 1)):
            raise ValueError(
                f"the table at {self.path} expects batch {self.next_batch} next"
            )
        return not self._has(batch_id)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the table as of the last committed batch."""
        n_committed = self.next_batch
        if not n_committed:
            raise MissingTableError(f"nothing has been stored at {self.path} yet")
        commit = self._commit(n_committed - 1)
        folders = commit["folders"]
        schema = StructType.fromJson(commit["schema"])
        recent_df = self._scan(folders[1:], schema) if folders[1:] else None
        return Snapshot(self._scan(folders, schema), recent_df)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.snapshot().rows

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``rows``."""
        if self.is_due(batch_id):
            self._publish(rows, batch_id, kept=[])

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append ``rows``. When recent directories are compacted, ``compact`` may filter their rows."""
        if not self.is_due(batch_id):
            return
        kept = self._commit(batch_id - 1)["folders"] if batch_id else []
        if n_to_compact := _count_dirs_to_compact(batch_id + 1):
            rows = compact(
                self._scan(kept[-n_to_compact:], rows.schema).unionByName(rows)
            )
            kept = kept[:-n_to_compact]
        self._publish(rows, batch_id, kept)

    def clean_up(self) -> None:
        """Delete this writer's superseded directories once their retention period has expired."""
        for name, superseded_at in list(self._superseded_at.items()):
            if superseded_at <= self._horizon:
                self._own_folders.pop(name).remove()
                del self._superseded_at[name]

    def expired_folders(self) -> list[str]:
        """Return the paths not referenced by any table version within the retention period.

        They were superseded or orphaned by a failed batch, so the table's owner can delete them.
        """
        n_committed = self.next_batch
        referenced_dirs = set()
        for commit in map(self._commit, reversed(range(n_committed))):
            referenced_dirs.update(commit["folders"])
            if commit.get("time", 0) <= self._horizon:
                break
        dir_names = Folder(self._spark, join_path(self.path, "rows")).names()
        candidate_dirs = (
            f"rows/{name}"
            for name in dir_names
            if int(name.partition("-")[0]) < n_committed
        )
        return [
            join_path(self.path, folder)
            for folder in candidate_dirs
            if folder not in referenced_dirs
        ]

    @property
    def _horizon(self) -> float:
        return time.time() - self.retention.total_seconds()

    def _has(self, batch_id: int) -> bool:
        return self._commits.has(f"{batch_id}.json")

    def _commit(self, batch_id: int) -> dict:
        return json.loads(self._commits.read_text(f"{batch_id}.json"))

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(join_path(self.path, f) for f in folders)
        )

    def _publish(self, rows: DataFrame, batch_id: int, kept: list[str]) -> None:
        batch_dir = self._root.make_new(f"rows/{batch_id}")
        rows.write.mode("append").parquet(batch_dir.path)
        live_dirs = [*kept, batch_dir.name]
        commit = {
            "folders": live_dirs,
            "schema": rows.schema.jsonValue(),
            "time": time.time(),
        }
        if not self._commits.publish_text(f"{batch_id}.json", json.dumps(commit)):
            raise RuntimeError(
                f"another writer has applied batch {batch_id} at {self.path}"
            )
        self._own_folders[batch_dir.name] = batch_dir
        for name in self._own_folders.keys() - live_dirs:
            self._superseded_at.setdefault(name, commit["time"])
        self.clean_up()


def _count_dirs_to_compact(n_batches: int) -> int:
    """Return how many of the newest directories to compact, like carries when incrementing a counter."""
    n_dirs = 0
    while n_batches % FOLDERS_PER_GENERATION == 0:
        n_dirs += FOLDERS_PER_GENERATION - 1
        n_batches //= FOLDERS_PER_GENERATION
    return n_dirs

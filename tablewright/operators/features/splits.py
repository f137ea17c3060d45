"""Random splits with exact sizes, deterministic across runs and independent of partitioning.

Each row's key is hashed with the seed. The rows with the smallest hashes form the test set and the
next ones the validation set. The hash thresholds are computed like any other quantile, in a few
passes over the key columns only. Split assignment is then a plain column expression, so it needs
no sort or shuffle and gives the same result when a task is retried.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import InputError
from tablewright.functions.columns import ColumnNames, as_list
from tablewright.functions.schema import require_columns, require_distinct_names
from tablewright.operators.cleaning.duplicates import fingerprint, add_row_id
from tablewright.operators.statistics.quantiles import Distributions
from tablewright.sources.outputs import deliver

SPLIT_COL = "split"


@dataclass(frozen=True)
class Splits:
    """A DataFrame labelled by its ``split`` column, along with the row count of each split."""

    rows: DataFrame
    sizes: Mapping[str, int]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.sizes:
            raise KeyError(f"there is no {name} set, only {', '.join(self.sizes)}")
        return self.rows.where(F.col(SPLIT_COL) == name).drop(SPLIT_COL)

    @property
    def train(self) -> DataFrame:
        return self["train"]

    @property
    def validate(self) -> DataFrame:
        return self["validate"]

    @property
    def test(self) -> DataFrame:
        return self["test"]

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        """The row and column counts of each split."""
        return {
            name: (size, len(self.rows.columns) - 1)
            for name, size in self.sizes.items()
        }

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Splits:
        """Apply a row-preserving transformation, such as a model fitted on train, to all splits."""
        return Splits(func(self.rows), self.sizes)

    def save(self, path: str) -> None:
        """Write each split as a separate table under ``path``."""
        deliver(path, **{name: self[name] for name in self.sizes})


def train_test_split(
    df: DataFrame, key: ColumnNames = (), test_size: float = 0.3, seed: int = 42
) -> Splits:
    """Hold out ``test_size`` of the rows, rounded up.

    Without a ``key``, the table is shuffled once and staged with a row ID, so that duplicate rows
    can be assigned independently.
    """
    return _assign_splits(df, as_list(key), {"test": test_size}, seed)


def train_validate_test_split(
    df: DataFrame,
    key: ColumnNames = (),
    test_size: float = 0.2,
    validate_size: float = 0.3,
    seed: int = 123,
) -> Splits:
    """Hold out ``test_size`` of the rows, then ``validate_size`` of the rest, both rounded up."""
    return _assign_splits(
        df, as_list(key), {"test": test_size, "validate": validate_size}, seed
    )


def _assign_splits(
    df: DataFrame, key: list[str], fractions: Mapping[str, float], seed: int
) -> Splits:
    if not all(0 < fraction < 1 for fraction in fractions.values()):
        raise ValueError(
            f"sizes must lie strictly between 0 and 1, not {dict(fractions)}"
        )
    require_columns(df, key)
    require_distinct_names([*df.columns, SPLIT_COL])
    if not key:
        splits = _assign_splits(add_row_id(df, "_row_id"), ["_row_id"], fractions, seed)
        return splits.transform(lambda split_df: split_df.drop("_row_id"))

    key_hash = F.xxhash64(fingerprint(key), F.lit(seed).cast("bigint")).cast("double")
    hashed_df = df.withColumn("_draw", key_hash)
    hash_dist = Distributions(hashed_df, "_draw")
    sizes = _compute_split_sizes(hash_dist.counts["_draw"], fractions)
    offsets = list(accumulate(sizes[name] for name in fractions))
    label = F.lit("train")
    for name, threshold in reversed(
        list(zip(fractions, _find_split_thresholds(hash_dist, offsets)))
    ):
        label = F.when(F.col("_draw") < threshold, name).otherwise(label)
    return Splits(hashed_df.withColumn(SPLIT_COL, label).drop("_draw"), sizes)


def _compute_split_sizes(n_rows: int, fractions: Mapping[str, float]) -> dict[str, int]:
    """Size each holdout split as a fraction of the remaining rows and assign the rest to train."""
    sizes, remaining = {}, n_rows
    for name, fraction in fractions.items():
        sizes[name] = math.ceil(Fraction(str(fraction)) * remaining)
        remaining -= sizes[name]
    return {"train": remaining, **dict(reversed(sizes.items()))}


def _find_split_thresholds(hash_dist: Distributions, offsets: list[int]) -> list[float]:
    """For each offset, return the threshold with exactly that many hashes below it."""
    ((column, n_rows),) = hash_dist.counts.items()
    inner_offsets = [offset for offset in offsets if offset < n_rows]
    hashes = hash_dist.values_at(
        (column, rank) for offset in inner_offsets for rank in (offset - 1, offset)
    )
    if any(
        hashes[column, offset - 1] == hashes[column, offset] for offset in inner_offsets
    ):
        raise InputError(
            "rows share a key, so the sizes cannot be exact; split without a key"
        )
    return [hashes.get((column, offset), math.inf) for offset in offsets]

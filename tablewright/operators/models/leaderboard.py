"""Fit multiple candidate models on one train/test split and rank them on the test set.

The vectorizer is fitted once, on the training set only, and the models are then fitted concurrently
on the same cached vectors. A model that fails is logged and reported without stopping the others.

Every categorical level becomes a feature, and exceeding ``max_levels`` in total raises an error.
Scores depend on the data, the seed and ``rows_per_task``, not on input partitioning or hardware.
By default, ``rows_per_task`` is derived from the training row count.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import InputError
from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    col,
    number,
    quote_identifiers,
)
from tablewright.functions.schema import fields_except
from tablewright.operators.cleaning.duplicates import fingerprint, add_row_id
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.features.splits import Splits, train_test_split
from tablewright.operators.features.vectors import (
    MAX_LEVELS,
    Vectorizer,
    VectorizerModel,
)
from tablewright.operators.models import candidates, scoring
from tablewright.operators.models.evaluation import baseline_errors
from tablewright.operators.profiling.frequencies import distinct_values
from tablewright.sources.outputs import deliver
from tablewright.workspace import cached, run_concurrently, create_small_df

log = logging.getLogger(__name__)

# Maximum number of classes supported by MLlib's classifiers.
MAX_CLASSES = 100

# The training set is hash-partitioned by row ID, and tree models depend on that partitioning.
# Every task in roughly 200 stages reports to the driver, so once the target task count is
# reached, partitions grow in size before they grow in number.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 250_000
TARGET_TRAINING_TASKS = 24

_ROW_ID_COL = "_row_id"


class _PredictionTask(NamedTuple):
    """Defines how to encode the target as a label and how to score and decode predictions."""

    label: Column
    score: Callable[[DataFrame], dict]
    score_schema: str
    ranked_by: str
    prediction: Column


class _CandidateResult(NamedTuple):
    """A candidate's fitted model and scores. On failure, the model is None and scores are empty."""

    name: str
    model: Transformer | None
    scores: dict


@dataclass(frozen=True)
class Leaderboard:
    """The ranked ``scores``, the fitted ``models`` (best first) and their shared ``vectorizer``."""

    scores: DataFrame
    models: dict[str, Transformer]
    vectorizer: VectorizerModel
    _test: DataFrame
    _prediction: Column

    @property
    def predictions(self) -> DataFrame:
        """Each model's ``prediction`` for each test row, along with the row's key and target."""
        if not self.models:
            raise ValueError("every model failed, so there are no predictions")
        prediction = self._prediction.alias("prediction")
        prediction_dfs = (
            model.transform(self._test).select(
                F.lit(name).alias("model"), "_row.*", prediction
            )
            for name, model in self.models.items()
        )
        return reduce(DataFrame.union, prediction_dfs)

    def save(self, path: str) -> None:
        """Write the test predictions, the vectorizer and the best model under ``path``."""
        predictions = self.predictions
        best_model = next(iter(self.models.values()))
        deliver(
            path, predictions=predictions, vectorizer=self.vectorizer, best=best_model
        )


def compare_classifiers(
    df: DataFrame,
    target: str,
    key: ColumnNames = (),
    test_size: float = 0.3,
    seed: int = 42,
    estimators: Mapping[str, Estimator] | None = None,
    classes: Sequence = (),
    max_levels: int = MAX_LEVELS,
    rows_per_task: int | None = None,
) -> Leaderboard:
    """Fit and rank classifiers that predict ``target`` from all other non-key columns.

    Only rows whose target is in ``classes`` are used. By default, these are the target's distinct
    non-missing values in ascending order. Models are ranked by balanced accuracy (mean per-class
    recall). For binary targets the second class is the positive one; for multiclass targets the
    confusion counts and ``roc_auc`` are null.
    """
    classes = list(classes) or _get_distinct_classes(df, target)
    if not 2 <= len(classes) <= MAX_CLASSES:
        raise InputError(f"{target} must have between 2 and {MAX_CLASSES} classes")
    goal = _PredictionTask(
        label=(F.array_position(F.lit(classes), col(target)) - 1).cast("double"),
        score=partial(scoring.score_classifier, n_classes=len(classes)),
        score_schema=scoring.CLASSIFIER_SCORES_SCHEMA,
        ranked_by="balanced_accuracy",
        prediction=F.lit(classes)[F.col("prediction").cast("int")],
    )
    splits = _split_with_row_id(
        df.where(col(target).isin(classes)), key, test_size, seed
    )
    estimators = estimators or candidates.build_classifiers(len(classes), seed)
    return _compare(
        splits, target, as_list(key), goal, estimators, max_levels, rows_per_task
    )


def compare_regressors(
    df: DataFrame,
    target: str,
    key: ColumnNames = (),
    test_size: float = 0.3,
    seed: int = 42,
    estimators: Mapping[str, Estimator] | None = None,
    max_levels: int = MAX_LEVELS,
    rows_per_task: int | None = None,
) -> Leaderboard:
    """Fit and rank regressors that predict ``target`` from all other non-key columns.

    Rows with a missing target are dropped. Models are ranked by R-squared. Adjusted R-squared is
    also reported, based on the number of feature columns before encoding.
    """
    n_features = len(fields_except(df, [*as_list(key), target]))
    goal = _PredictionTask(
        label=number(target),
        score=partial(scoring.score_regressor, n_features=n_features),
        score_schema=scoring.REGRESSOR_SCORES_SCHEMA,
        ranked_by="r2",
        prediction=F.col("prediction"),
    )
    splits = _split_with_row_id(drop_incomplete(df, target), key, test_size, seed)
    if estimators is None:
        target_std = baseline_errors(splits.train, target).first().rmse
        estimators = candidates.build_regressors(target_std or 0.0, seed)
    return _compare(
        splits, target, as_list(key), goal, estimators, max_levels, rows_per_task
    )


def _get_distinct_classes(df: DataFrame, target: str) -> list:
    class_rows = distinct_values(drop_incomplete(df, target), target).take(
        MAX_CLASSES + 1
    )
    return sorted(value for (value,) in class_rows)


def _split_with_row_id(
    df: DataFrame, key: ColumnNames, test_size: float, seed: int
) -> Splits:
    """Split into train and test, adding a row ID derived from the key or else the row content."""
    if key:
        return train_test_split(df, key, test_size, seed).transform(
            lambda split_df: split_df.withColumn(_ROW_ID_COL, fingerprint(as_list(key)))
        )
    return train_test_split(add_row_id(df, _ROW_ID_COL), _ROW_ID_COL, test_size, seed)


def _count_training_tasks(n_rows: int, rows_per_task: int | None) -> int:
    if rows_per_task is None:
        target_rows_per_task = math.ceil(n_rows / TARGET_TRAINING_TASKS)
        rows_per_task = min(
            max(target_rows_per_task, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK
        )
    return max(1, math.ceil(n_rows / rows_per_task))


def _compare(
    splits: Splits,
    target: str,
    key: list[str],
    goal: _PredictionTask,
    estimators: Mapping[str, Estimator],
    max_levels: int,
    rows_per_task: int | None,
) -> Leaderboard:
    spark = splits.rows.sparkSession
    features = [
        field.name for field in fields_except(splits.train, [*key, target, _ROW_ID_COL])
    ]
    vectorizer = Vectorizer(inputCols=features, maxLevels=max_levels).fit(splits.train)
    n_partitions = _count_training_tasks(splits.sizes["train"], rows_per_task)
    partitioned_train = splits.train.repartition(
        n_partitions, _ROW_ID_COL
    ).sortWithinPartitions(_ROW_ID_COL)
    extra_cols = {
        "_row": F.struct(*quote_identifiers([*(key or features), target])),
        "_label": goal.label,
    }
    train, test = (
        vectorizer.transform(split_df.withColumns(extra_cols)).select(
            "_row", F.col("_label").alias("label"), "features"
        )
        for split_df in (partitioned_train, splits.test)
    )
    with cached(train.drop("_row")) as train, cached(test.drop("_row")) as cached_test:
        run_concurrently(spark, [train.count, cached_test.count])
        jobs = [
            partial(_evaluate_candidate, *item, train, cached_test, goal)
            for item in estimators.items()
        ]
        results = run_concurrently(spark, jobs)

    ranked = sorted(
        (result for result in results if result.model is not None),
        key=lambda result: (-result.scores[goal.ranked_by], result.name),
    )
    rows = {name: {"status": "failed"} for name in estimators}
    for position, result in enumerate(ranked, start=1):
        rows[result.name] = {"status": "ok", "position": position, **result.scores}
    sizes = {f"n_{name}": size for name, size in splits.sizes.items()}
    scores = create_small_df(
        spark,
        [{"model": name, **sizes, **row} for name, row in rows.items()],
        f"""model string, status string, position int, n_train bigint, n_test bigint,
            {goal.score_schema}, fit_seconds double""",
    ).orderBy(F.asc_nulls_last("position"))
    models = {result.name: result.model for result in ranked}
    return Leaderboard(scores, models, vectorizer, test, goal.prediction)


def _evaluate_candidate(
    name: str,
    estimator: Estimator,
    train: DataFrame,
    test: DataFrame,
    goal: _PredictionTask,
) -> _CandidateResult:
    try:
        start_time = time.monotonic()
        model = estimator.fit(train)
        fit_seconds = time.monotonic() - start_time
        return _CandidateResult(
            name,
            model,
            {**goal.score(model.transform(test)), "fit_seconds": fit_seconds},
        )
    except Exception:
        log.exception("model %s failed; going on with the others", name)
        return _CandidateResult(name, None, {})

"""Evaluation metrics for a model's ``prediction`` column against the true ``label``."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from tablewright.operators.models.evaluation import compare_with_baseline

CLASSIFIER_SCORES_SCHEMA = """tp bigint, fp bigint, tn bigint, fn bigint,
    accuracy double, balanced_accuracy double, roc_auc double, f1 double"""

REGRESSOR_SCORES_SCHEMA = "adjusted_r2 double, r2 double, rmse double"

# Columns that may hold a classifier's confidence score, in order of preference.
_CONFIDENCE_COLUMNS = ("probability", "rawPrediction", "prediction")


def score_classifier(predicted: DataFrame, n_classes: int) -> dict:
    """Compute accuracy, balanced accuracy and support-weighted F1.

    For binary classification, also return the exact ROC AUC and the confusion counts, with label 1
    as the positive class.
    """
    confusion = np.zeros((n_classes, n_classes), dtype=np.int64)
    for label, prediction, count in (
        predicted.groupBy("label", "prediction").count().collect()
    ):
        confusion[int(label), int(prediction)] = count
    correct = confusion.diagonal()
    support = confusion.sum(axis=1)
    pred_counts = confusion.sum(axis=0)
    present = support > 0
    scores = {
        "accuracy": correct.sum() / support.sum(),
        "balanced_accuracy": np.mean(correct[present] / support[present]),
        "f1": np.average(
            2 * correct[present] / (support + pred_counts)[present],
            weights=support[present],
        ),
    }
    if n_classes == 2:
        scores.update(zip(("tn", "fp", "fn", "tp"), confusion.ravel().tolist()))
        confidence_col = next(
            name for name in _CONFIDENCE_COLUMNS if name in predicted.columns
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=confidence_col, numBins=0
        )
        scores["roc_auc"] = evaluator.evaluate(predicted)
    return scores


def score_regressor(predicted: DataFrame, n_features: int) -> dict:
    """Compute RMSE, R-squared and adjusted R-squared, which is None if there are too few rows."""
    metrics = compare_with_baseline(predicted, "label", "prediction").first()
    dof = metrics.n - n_features - 1
    adjusted_r2 = (
        1 - (1 - metrics.r2_model) * (metrics.n - 1) / dof if dof > 0 else None
    )
    return {
        "adjusted_r2": adjusted_r2,
        "r2": metrics.r2_model,
        "rmse": metrics.rmse_model,
    }

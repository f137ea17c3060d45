"""Default candidate estimators for model comparison.

Hyperparameters are chosen for a quick first run on a large table, since every optimiser iteration
and every tree level costs a pass over the training set. Tune the best model afterwards.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.stages import BaseStage, declare_param


class ConstantModel(BaseStage, Model):
    """Appends the same ``prediction`` to every row."""

    constant = declare_param("constant", "the prediction")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction", F.lit(float(self.getOrDefault(self.constant)))
        )


class MajorityClassifier(Estimator):
    """Always predicts the most frequent label, breaking ties by the lowest label."""

    def _fit(self, dataset: DataFrame) -> ConstantModel:
        return ConstantModel(
            constant=dataset.agg(F.mode("label", deterministic=True)).first()[0]
        )


class MeanRegressor(Estimator):
    """Always predicts the mean label."""

    def _fit(self, dataset: DataFrame) -> ConstantModel:
        return ConstantModel(constant=dataset.agg(F.avg("label")).first()[0])


def build_classifiers(n_classes: int, seed: int) -> dict[str, Estimator]:
    """Return the default classifiers by name. Binary-only ones use one-vs-rest for multiclass."""

    def wrap_if_multiclass(classifier: Estimator) -> Estimator:
        return classifier if n_classes <= 2 else OneVsRest(classifier=classifier)

    return {
        "baseline": MajorityClassifier(),
        "logistic": LogisticRegression(maxIter=50, tol=1e-5),
        "linear_svm": wrap_if_multiclass(
            LinearSVC(maxIter=20, regParam=1e-3, tol=1e-4)
        ),
        "naive_bayes": NaiveBayes(modelType="gaussian"),
        "decision_tree": DecisionTreeClassifier(maxDepth=6, seed=seed),
        "random_forest": RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed),
        "boosted_trees": wrap_if_multiclass(
            GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=seed)
        ),
    }


def build_regressors(target_std: float, seed: int) -> dict[str, Estimator]:
    """Return the default regressors by name.

    MLlib's regularisation parameter is in the target's units, so it is scaled by ``target_std``.
    """
    reg_param = 0.01 * target_std
    return {
        "baseline": MeanRegressor(),
        "least_squares": LinearRegression(),
        "ridge": LinearRegression(regParam=reg_param, elasticNetParam=0.0),
        "lasso": LinearRegression(regParam=reg_param, elasticNetParam=1.0),
        "elastic_net": LinearRegression(regParam=reg_param, elasticNetParam=0.5),
        "decision_tree": DecisionTreeRegressor(maxDepth=6, seed=seed),
        "random_forest": RandomForestRegressor(numTrees=20, maxDepth=6, seed=seed),
        "boosted_trees": GBTRegressor(maxIter=12, maxDepth=4, stepSize=0.3, seed=seed),
    }

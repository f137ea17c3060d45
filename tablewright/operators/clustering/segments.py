"""Learning k-means clusters from a table, and labelling rows with them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.functions.distance import nearest_index, squared_distances
from tablewright.functions.schema import require_columns
from tablewright.operators.clustering.lloyd import MAX_ITERATIONS
from tablewright.operators.clustering.seeding import RESTARTS
from tablewright.operators.clustering.space import TOLERANCE, FeatureSpace, coordinates
from tablewright.operators.features.scaling import SCALED_SUFFIX
from tablewright.operators.relational.projection import derive_columns
from tablewright.operators.stages import BaseStage, declare_param

CLUSTER_COL = "cluster_assigned"


class KMeansClusterer(BaseStage, Estimator):
    """Learns k-means centres from the rows that have all of ``inputCols``.

    Clusters are numbered by their centres' ascending coordinates, and there are fewer than ``k``
    only if there are fewer distinct points. With ``startCentres`` they keep those centres' numbers
    instead, so that a cluster means the same after a refit on fresh data.
    """

    k = declare_param("k", "the number of clusters")
    startCentres = declare_param("startCentres", "centres to start from, in place of k")
    scale = declare_param(
        "scale", "min-max scale each column over its known values first"
    )
    seed = declare_param("seed", "the seed for choosing starts")
    restarts = declare_param("restarts", "how many starts are tried")
    tolerance = declare_param(
        "tolerance", "stop when no centre moves this share of the widest range"
    )
    maxIter = declare_param("maxIter", "stop after this many iterations at the latest")
    defaults = {
        "scale": True,
        "seed": 0,
        "restarts": RESTARTS,
        "tolerance": TOLERANCE,
        "maxIter": MAX_ITERATIONS,
    }

    def _fit(self, dataset: DataFrame) -> SegmentModel:
        value = self.getOrDefault
        columns = self.getInputCols()
        is_warm = self.isSet(self.startCentres)
        if is_warm == self.isSet(self.k):
            raise ValueError("give either k or startCentres")
        if is_warm and any(
            len(centre) != len(columns) for centre in value(self.startCentres)
        ):
            raise ValueError(f"every starting centre needs {len(columns)} coordinates")
        space = FeatureSpace.of(dataset, columns, value(self.scale))
        if is_warm:
            starts = [np.array(value(self.startCentres), dtype=float)]
        else:
            starts = space.seeds(
                [value(self.k)], value(self.seed), value(self.restarts)
            )
        (fit,) = space.refine(starts, value(self.tolerance), value(self.maxIter))
        centres = fit.centres.tolist()
        return SegmentModel(
            inputCols=columns,
            ranges=space.ranges,
            clusterCentres=centres if is_warm else sorted(centres),
            iterationsRun=fit.iterations,
        )


class SegmentModel(BaseStage, Model):
    """Labels rows with their nearest centre, the lower number on ties, without any shuffle.

    It appends ``<column>_scaled`` if it scales, then ``cluster_assigned`` and ``sq_distance``.
    Those two are null for a row that lacks a feature. It works on streams too.
    """

    ranges = declare_param(
        "ranges", "each column's minimum and maximum, or None to leave them unscaled"
    )
    clusterCentres = declare_param(
        "clusterCentres", "the centres in cluster order, after any scaling"
    )
    iterationsRun = declare_param("iterationsRun", "how many iterations the fit took")
    defaults = {"ranges": None, "iterationsRun": 0}

    @property
    def centres(self) -> list[list[float]]:
        return self.getOrDefault(self.clusterCentres)

    @property
    def iterations(self) -> int:
        return self.getOrDefault(self.iterationsRun)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        ranges = self.getOrDefault(self.ranges)
        require_columns(dataset, columns)
        point = coordinates(columns, ranges)
        if ranges is not None:
            names = [name + SCALED_SUFFIX for name in columns]
            dataset = derive_columns(dataset, dict(zip(names, point)))
            point = [col(name) for name in names]
        measured = dataset.withColumn(
            "_distances", squared_distances(point, self.centres)
        )
        labels = {
            CLUSTER_COL: nearest_index(F.col("_distances")),
            "sq_distance": F.array_min("_distances"),
        }
        return derive_columns(measured, labels).drop("_distances")

    def with_centres(self, labelled: DataFrame, names: Sequence[str]) -> DataFrame:
        """Append the coordinates of each row's centre under the given names."""
        centre = F.get(F.lit(self.centres).cast("array<array<double>>"), CLUSTER_COL)
        return derive_columns(
            labelled, {name: centre[axis] for axis, name in enumerate(names)}
        )

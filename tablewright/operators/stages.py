"""Shared base class for estimators and fitted models.

Estimators and models follow the ``pyspark.ml`` API: they can be used in a ``Pipeline``, and
``model.save(path)`` and ``type(model).load(path)`` persist fitted state for reuse on new data and
in later runs.
"""

from __future__ import annotations

from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def declare_param(name: str, doc: str) -> Param:
    """Declare a ``Param`` whose value is JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class BaseStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that operates on ``inputCols`` and takes its params as keyword arguments."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

"""Binning with equal-width or explicit bin edges.

Values are binned by comparing them with the exact edges that are reported, never by dividing by
the bin width, so a value on an edge always falls on the documented side of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import number


def bin_index(
    value: Column, inner_edges: Sequence[Column | float], right_closed: bool = False
) -> Column:
    """Return the zero-based bin index, or null for null input. The outermost bins are unbounded."""
    index = F.when(value.isNull(), None)
    for i, edge in enumerate(inner_edges):
        index = index.when(value <= edge if right_closed else value < edge, i)
    return index.otherwise(len(inner_edges))


@dataclass(frozen=True)
class Axis:
    """A range from ``low`` to ``high`` split into ``bins`` equal-width intervals."""

    low: float
    high: float
    bins: int

    def __post_init__(self) -> None:
        if self.bins < 1:
            raise ValueError(f"an axis needs at least one bin, not {self.bins}")

    @classmethod
    def spanning(cls, low: float, high: float, bins: int, margin: float = 0.5) -> Axis:
        """Create an axis from ``low`` to ``high``, padding both by ``margin`` if they are equal."""
        return (
            cls(low - margin, high + margin, bins)
            if low == high
            else cls(low, high, bins)
        )

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.bins

    @property
    def edges(self) -> list[float]:
        return [self.low + i * self.width for i in range(self.bins)] + [self.high]

    def index(self, value: Column) -> Column:
        """Return the bin index. Bins are left-closed, and the last also includes its upper edge."""
        return bin_index(value, self.edges[1:-1])

    def lower_edge(self, index: Column) -> Column:
        """Return the lower edge of the bin at ``index``."""
        return self.low + index * self.width


@dataclass(frozen=True)
class Bands:
    """Ordered right-closed intervals defined by explicit edges, with optional labels."""

    edges: Sequence[float]
    labels: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or any(a >= b for a, b in pairwise(self.edges)):
            raise ValueError(
                f"bands need two or more rising edges, not {list(self.edges)}"
            )
        if len(self.names) != len(self.edges) - 1:
            raise ValueError(
                f"{len(self.edges)} edges need {len(self.edges) - 1} labels"
            )

    @property
    def names(self) -> list[str]:
        """The band labels, defaulting to interval notation such as ``(0, 30]``."""
        if self.labels is not None:
            return list(self.labels)
        return [f"({low}, {high}]" for low, high in pairwise(self.edges)]

    def place(self, column: str) -> Column:
        """Return the zero-based band index, or null if the value is missing or out of range."""
        value = number(column)
        lower_bound, *inner_edges, upper_bound = map(float, self.edges)
        in_range = (value > lower_bound) & (value <= upper_bound)
        return F.when(in_range, bin_index(value, inner_edges, right_closed=True))

    def label(self, column: str) -> Column:
        """Return the band label, or null if the value is missing or out of range."""
        return F.get(F.lit(self.names), self.place(column))

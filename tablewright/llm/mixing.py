"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated once per allowed epoch. A document's virtual
finish time is the cumulative size of its queue divided by the source's target size. All documents
are range-sorted by finish time and truncated at the total budget, so every sufficiently long
window of the mix contains the sources in their target proportions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, named
from tablewright.llm.rows import ID, join_results, sanitized_text, with_row_key
from tablewright.llm.running_totals import with_running_totals
from tablewright.llm.tasks import Fields, map_texts
from tablewright.llm.words import Words
from tablewright.operators.relational.joins import join_lookup
from tablewright.operators.relational.ordering import add_row_number
from tablewright.workspace import materialize, stage

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Return the number of words delimited by ASCII whitespace, or 0 for null text."""

    def count_words(texts: pa.Array) -> Fields:
        return {"n_words": np.diff(Words.split(texts).offsets)}

    return map_texts(count_words, "n_words bigint", sanitized_text())["n_words"]


@dataclass(frozen=True)
class DataMix:
    """A sampling plan that defines which rows are selected, how often, and in what order."""

    _docs: DataFrame
    _key: str
    _queued: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: int = 1,
        size: Column | None = None,
        source: str = "source",
        seed: int = 0,
    ) -> DataMix:
        """Allocate ``budget`` times the total ``size`` (word count by default) across sources.

        ``weights`` is either a mapping from source to weight, with missing sources weighted 0, or a
        sequence that is cycled over the sorted sources. Null is a separate source and sorts last.
        Each target is capped at ``max_epochs`` times the source size, and the excess is
        redistributed to the other sources by weight.

        Duplicate rows are queued separately. A null size counts as 0, and such a row is selected if
        its position falls within the budget. The mix is deterministic for the same rows and seed,
        regardless of partitioning.
        """
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(weight_values) < 0 or budget < 0 or max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a budget of 0 or more, and an epoch"
            )
        keyed_df, key_col = with_row_key(docs)
        size = F.coalesce(
            (word_count() if size is None else size).cast("bigint"), F.lit(0)
        )
        # Wrap the source in a struct to make the join key null-safe.
        queue = F.struct(col(source).cast("string").alias("name"))
        items_df = keyed_df.select(
            F.col(key_col).alias("row"), ID, *named(queue=queue, size=size)
        )
        items_df = stage(
            items_df.withColumn("draw", F.xxhash64(F.lit(seed), ID, "size")).drop(ID)
        )

        sources_df = materialize(
            items_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
        )
        sources_df, total_budget = _with_targets(
            _with_weights(sources_df, weights), budget, max_epochs
        )
        cumulative_df = with_running_totals(
            items_df, ["draw", "row"], {"sent": F.col("size")}, ["queue"]
        )
        epochs_df = join_lookup(cumulative_df, sources_df, "queue").withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        finish_time = F.try_divide(
            F.col("epoch") * F.col("source_size") + F.col("sent"), "target"
        )
        queued_df = with_running_totals(
            epochs_df.withColumn("finish", F.coalesce(finish_time, F.lit(math.inf))),
            ["finish", "queue", "epoch", "draw", "row"],
            {"spent": F.col("size"), "rank": F.lit(1)},
        )
        # The row that crosses the budget is selected if at least half of it fits.
        is_selected = (F.col("spent") - F.col("size") / 2 <= total_budget) & (
            F.col("target") > 0
        )
        flagged_df = queued_df.withColumn("is_taken", is_selected)
        return cls(keyed_df, key_col, flagged_df.withColumnRenamed("row", key_col))

    def rows(self) -> DataFrame:
        """Return the selected rows unchanged, with one copy per selection."""
        return join_results(
            self._docs, self._queued.where("is_taken").select(self._key), self._key
        )

    def schedule(self) -> DataFrame:
        """Return :meth:`rows` with each row's zero-based ``epoch`` and ``position`` in the mix."""
        position = (F.col("rank") - 1).alias("position")
        selected_df = self._queued.where("is_taken").select(
            self._key, "epoch", position
        )
        return join_results(self._docs, selected_df, self._key)

    def report(self) -> DataFrame:
        """Return each input row once, with its sampling statistics.

        Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.
        """
        by_row = self._queued.groupBy(self._key, "size", "source_size", "target")
        copies_df = by_row.agg(F.count_if("is_taken").alias("copies"))
        stats_df = copies_df.withColumn("taken", F.col("copies") * F.col("size"))
        return join_results(self._docs, stats_df, self._key)


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source_name = F.col("queue.name")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source_name.eqNullSafe(source), float(w))
            for source, w in weights.items()
        )
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    numbered_df = add_row_number(sources_df, [source_name.asc_nulls_last()])
    return numbered_df.withColumn(
        "weight", weight_cycle[(F.col("position") - 1) % len(weights)]
    )


def _with_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Compute capped per-source targets by water-filling, and return them with the total budget."""
    weight = F.col("weight")
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        # Sum as decimals so that the result does not depend on row order.
        uncapped_weight = F.sum(F.when(~is_capped, weight.cast("decimal(28, 15)")))
        capped_sum = F.sum(F.when(is_capped, cap))
        sums_df = sources_df.agg(
            F.sum("source_size"), F.sum(cap), capped_sum, uncapped_weight
        )
        total_size, capacity, capped_size, uncapped_weight = (
            float(value or 0) for value in sums_df.first()
        )
        total_budget = min(budget * total_size, capacity)
        if (
            not uncapped_weight
            or (total_budget - capped_size) / uncapped_weight <= size_per_weight
        ):
            target = F.least(cap, weight * size_per_weight).alias("target")
            return sources_df.select("queue", "source_size", target), total_budget
        size_per_weight = (total_budget - capped_size) / uncapped_weight

"""Train the network on a table of subword ids using local updates and parameter averaging.

Texts are split by hash across a few rounds. In each round, every task starts from the same
parameters and trains on its own partition, then Spark averages the results, weighted by the number
of targets seen (McDonald, Hall and Mann, 2010). Every subword of every text is a target exactly
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.language_model.network import (
    Network,
    NetworkConfig,
    SymbolTable,
    Windows,
)
from tablewright.llm.ragged import RaggedArray
from tablewright.llm.tasks import iter_chunks
from tablewright.llm.tokens.vocabulary import Vocabulary

_VECTOR_SCHEMA = "place bigint, value double"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``rates`` has one learning rate per round; ``batch_size`` is in windows."""

    shape: NetworkConfig = NetworkConfig()
    rates: tuple[float, ...] = (0.02, 0.01, 0.004)
    batch_size: int = 128
    seed: int = 0


def train(
    encoded_df: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> Network:
    """Fit a network to a materialized table whose only column holds each text's ids as bytes."""
    ids_df = encoded_df.toDF("ids")
    id_type = vocabulary.id_type
    vocab_size = vocabulary.size

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1)
        for texts in _unpack_batches(batches, id_type):
            counts += np.append(
                np.bincount(texts.values, minlength=vocab_size), len(texts.lengths)
            )
        yield _to_record_batch(counts)

    symbols = SymbolTable.from_counts(
        _sum_vectors(ids_df.mapInArrow(count_subwords, _VECTOR_SCHEMA), vocab_size + 1),
        config.shape,
    )
    network = Network.initial(config.shape, symbols, config.seed)
    assigned_round = F.pmod(
        F.xxhash64("ids", F.lit(config.seed)), F.lit(len(config.rates))
    )
    for round_index, rate in enumerate(config.rates):
        network = _train_round(
            ids_df.where(assigned_round == round_index), id_type, network, rate, config
        )
    return network


def _train_round(
    ids_df: DataFrame,
    id_type: np.dtype,
    network: Network,
    rate: float,
    config: TrainingConfig,
) -> Network:
    def iter_shuffled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Windows]:
        rng = np.random.default_rng(config.seed)
        for texts in _unpack_batches(batches, id_type):
            windows, _ = Windows.cut(texts, network.boundary, network.shape)
            yield from windows.batches(
                config.batch_size, rng.permutation(len(windows.inputs))
            )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network, n_targets = network.trained(iter_shuffled_windows(batches), rate)
        yield _to_record_batch(np.append(local_network.parameters, 1.0) * n_targets)

    weighted_sums = _sum_vectors(
        ids_df.mapInArrow(train_partition, _VECTOR_SCHEMA), len(network.parameters) + 1
    )
    if not weighted_sums[-1]:
        return network
    return network.with_parameters(
        (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[RaggedArray]:
    for batch in batches:
        for chunk in iter_chunks(batch.column(0)):
            yield RaggedArray.of_bytes(chunk, id_type)


def _to_record_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch([indices, vector[indices]], ["place", "value"])


def _sum_vectors(vectors_df: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task vectors on the executors, so the driver collects only a single vector."""
    sums = vectors_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total

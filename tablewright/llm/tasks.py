"""Apply vectorized functions to a text column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright import llm

# Pickle the package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(llm)

CHUNK_BYTES = 1 << 20

# Spark allows Arrow batches of up to 64 MB by default, and a task holds several copies in memory.
BATCH_BYTES = 6 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Fields = Mapping[str, np.ndarray | pa.Array | list]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Wrapper that unpickles as ``value``, even where the library's classes cannot be imported."""

    value: object

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(value: object) -> Broadcast:
    """Broadcast a library object with its code. Workers deserialize it once for consecutive tasks."""
    return SparkSession.active().sparkContext.broadcast(_SelfContainedPickle(value))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield contiguous chunks of whole texts, each at most ``chunk_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, chunk_starts = np.unique(
        (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
    )
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], Fields],
    schema: str,
    text_col: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return its fields as a struct. Texts must not be null."""
    limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def to_struct_array(result: Fields) -> pa.StructArray:
        arrays = [pa.array(result[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(func(chunk)) for chunk in iter_chunks(batch, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(text_col)

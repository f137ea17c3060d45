"""Scratch storage and helpers for materializing intermediate results to avoid recomputation.

Operations that truncate lineage write to the shared directory set by ``spark.checkpoint.dir``, so
losing an executor never loses data that cannot be reread or recomputed.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext, suppress
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.schema import get_string_columns
from tablewright.functions.sizes import decoded_bytes
from tablewright.sources.files import Folder, OwnedDirectory, join_path

# Maximum size of a DataFrame that may be broadcast or held in driver memory.
SMALL_BYTES = 10 * 1024 * 1024
MAX_IN_MEMORY_ROWS = 10_000

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_MAX_CONCURRENT_JOBS = 12
_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"
_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
_TRIM_COMMAND = "systemTrimNativeHeap"

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_staged_dirs: WeakKeyDictionary[DataFrame, OwnedDirectory] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = Folder(spark, Path(tempfile.gettempdir()).as_uri()).make_temporary(
            "tablewright"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, valid until the application ends."""
    return join_path(_get_app_scratch_dir(spark), f"{label}-{uuid.uuid4().hex}")


def _get_app_scratch_dir(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _app_scratch_dirs:
        _app_scratch_dirs[cache_key] = Folder(spark, root).make_temporary("tablewright")
    return _app_scratch_dirs[cache_key]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on compressed file sizes, so is not a bound."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure(df: DataFrame) -> tuple[int, int]:
    """Return the row count and decoded size in bytes, computed on the executors."""
    row_bytes = decoded_bytes(F.struct("*"), df.schema)
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows, n_bytes or 0


def is_in_memory(df: DataFrame) -> bool:
    """Return whether ``df`` is on the driver, as after :func:`materialize` or :func:`create_small_df`."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.nodeName() == "LocalRelation" and estimate_size_bytes(df) <= SMALL_BYTES


def can_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's auto-broadcast threshold."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its decoded size is at most ``SMALL_BYTES``.

    No hint is added if the session has auto-broadcast disabled.
    """
    should_measure = _get_broadcast_threshold(
        df.sparkSession
    ) >= 0 and _is_estimated_small(df)
    return F.broadcast(df) if should_measure and measure(df)[1] <= SMALL_BYTES else df


def _is_estimated_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= SMALL_BYTES


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet. Best when many downstream passes each read a few columns."""
    spark = df.sparkSession
    staging_dir = Folder(spark, _get_app_scratch_dir(spark)).make_new("stage")
    # Dictionary encoding helps with repeated strings but slows down writes of numeric columns.
    dictionary_options = {
        f"{_PARQUET_DICTIONARY_KEY}#{name}": True for name in get_string_columns(df)
    }
    df.write.options(**{_PARQUET_DICTIONARY_KEY: False}, **dictionary_options).mode(
        "append"
    ).parquet(staging_dir.path)
    staged_df = spark.read.schema(df.schema).parquet(staging_dir.path)
    _staged_dirs[staged_df] = staging_dir
    return staged_df


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stage`. They must not be read again."""
    for df in staged_dfs:
        _staged_dirs.pop(df).remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint. Best when a few passes read all columns."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a typically small aggregate in driver memory if it fits, otherwise to Parquet.

    At most ``SMALL_BYTES`` are collected: executors null out any row over the per-row size limit.
    """
    row_struct = F.struct("*").cast(df.schema.toNullable())
    within_size_limit = decoded_bytes(row_struct, df.schema) <= SMALL_BYTES // (
        MAX_IN_MEMORY_ROWS + 1
    )
    with nullcontext(df) if _is_estimated_small(df) else cached(df) as source_df:
        head = (
            source_df.select(F.when(within_size_limit, row_struct))
            .limit(MAX_IN_MEMORY_ROWS + 1)
            .toArrow()
            .column(0)
        )
        if len(head) > MAX_IN_MEMORY_ROWS or head.null_count:
            return stage(source_df)
    arrow_table = pa.Table.from_struct_array(head.combine_chunks())
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes finished jobs' shuffle files before its periodic cleanup."""
    spark._jvm.System.gc()


def release_memory(spark: SparkSession) -> None:
    """Release unused memory in the driver's Python process and JVM back to the operating system.

    Planning many jobs grows the JVM heap, and the native allocator retains memory freed by the JIT
    compiler. Both accumulate in a long session. This pauses the JVM, so call it between phases of work.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    release_shuffle_files(spark)
    # This command is not available on every JVM and operating system.
    with suppress(Py4JJavaError):
        _run_jvm_command(spark, _TRIM_COMMAND)


def _run_jvm_command(spark: SparkSession, command: str) -> None:
    jvm = spark._jvm
    args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    args[0], args[1] = (
        jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN),
        command,
    )
    # Py4J can resolve this method only on the public interface, not on the object itself.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. If it is already cached, leave it unchanged."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from aggregated results, such as one row per column, bin or cluster."""
    struct_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]

"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes the Spark session, the output of the previous stage, and the source data
directory. All stages except the last preserve the input schema and do not modify row values.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.corpus import read_benchmark, read_documents, read_labels
from tablewright.llm.decontamination import remove_contaminated
from tablewright.llm.jobs import MIX_CONFIG, SHARD_CONFIG
from tablewright.llm.mixing import DataMix
from tablewright.llm.sharding import assign_shards, write_shards
from tablewright.llm.similarity.join import JaccardJoin
from tablewright.llm.toxicity.classifier import ToxicityModel
from tablewright.session import build_session
from tablewright.workspace import (
    delete_staged,
    release_memory,
    release_shuffle_files,
    stage,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(apply: Stage) -> Stage:
    """Release memory before and after a stage so usage does not accumulate across Spark jobs."""

    @wraps(apply)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_memory(spark)
        result = apply(spark, docs, sf_dir)
        release_memory(spark)
        return result

    return wrapper


@_with_memory_cleanup
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Keep null and empty texts."""
    return ToxicityModel.fit(docs, read_labels(spark, sf_dir)).remove_toxic(docs)


@_with_memory_cleanup
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Texts with no words are always kept.
    """
    return JaccardJoin(docs).representatives()


@_with_memory_cleanup
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a whole shorter item."""
    return remove_contaminated(docs, read_benchmark(spark, sf_dir))


@_with_memory_cleanup
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target size. Each row appears 0 to 2 times."""
    return DataMix.plan(docs, **MIX_CONFIG).rows()


@_with_memory_cleanup
def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Duplicate rows get distinct slots."""
    return assign_shards(docs, **SHARD_CONFIG)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
        delete_staged(*previous_outputs)
        release_shuffle_files(spark)
        previous_outputs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()

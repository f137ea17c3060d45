from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.corpus import read_documents
from tablewright.workspace import stage
from tests.llm import corpora


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as if their executor had been lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_each_stage_processes_previous_output_and_survives_executor_loss(
    spark, corpus_dir, monkeypatch
):
    docs = read_documents(spark, corpus_dir)
    null_id_df = docs.where("doc_id IN (60, 115)").withColumn(
        "doc_id", F.lit(None).cast("bigint")
    )
    docs = docs.union(null_id_df).union(docs.where("doc_id = 61"))
    docs = docs.withColumns(
        dict.fromkeys(corpora.CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    snapshots = [docs]

    def verify_and_stage(df):
        row_counts = Counter(df.collect())
        simulate_executor_loss(spark)
        assert Counter(df.collect()) == row_counts
        snapshots.append(stage(df))
        return stage(snapshots[-1])

    monkeypatch.setattr(corpus_pipeline, "read_documents", lambda *args: docs)
    monkeypatch.setattr(corpus_pipeline, "stage", verify_and_stage)
    sharded_df = corpus_pipeline.run(spark, corpus_dir)

    id_counts = [Counter(row.doc_id for row in df.collect()) for df in snapshots]
    (
        input_ids,
        non_toxic_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        sharded_ids,
    ) = id_counts
    assert input_ids - non_toxic_ids == Counter(range(40))
    assert non_toxic_ids - deduplicated_ids == Counter([None, 61, *range(100, 110)])
    assert deduplicated_ids - decontaminated_ids == Counter(range(110, 115))
    assert set(mixed_ids) <= set(decontaminated_ids) and mixed_ids != decontaminated_ids
    assert all(
        copies <= 2 * decontaminated_ids[doc_id] for doc_id, copies in mixed_ids.items()
    )
    assert sharded_ids == mixed_ids
    assert all(df.dtypes == docs.dtypes for df in snapshots[:-1])
    assert snapshots[-2].subtract(docs).isEmpty()
    assert sharded_df.select("shard", "slot").distinct().count() == mixed_ids.total()


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, apply):
    empty_df = stage(read_documents(spark, corpus_dir).limit(0))
    assert apply(spark, empty_df, corpus_dir).collect() == [], name

import re
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, sql
from tablewright.llm.sharding import assign_shards, write_shards
from tablewright.workspace import stage
from tests.llm import corpora
from tests.support import (
    NAN,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    to_pandas,
)


def assert_balanced(pdf, n_shards):
    sizes = pdf.groupby("shard")["size"].sum().reindex(range(n_shards), fill_value=0)
    assert sizes.sum() == pdf["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= pdf[
        "size"
    ].max() + 0.002 * sizes.mean()
    assert (
        pdf.groupby("shard").slot.agg(lambda s: sorted(s) == list(range(len(s)))).all()
    )


def test_shards_are_split_along_alternating_dimensions(spark, tmp_path):
    cells = [(x, y) for x in "abcdefgh" for y in "stuvwxyz"]
    rows = [(doc_id, "text", *cell) for doc_id, cell in enumerate(cells * 2)]
    docs = create_df(spark, "doc_id bigint, text string, x string, y string", rows)
    sharded = assign_shards(docs, ["x", "y"], target_bytes=8 * 20)
    shard_stats = (
        to_pandas(sharded)
        .groupby("shard")
        .agg({"x": "nunique", "y": "nunique", "size": "sum"})
    )
    assert shard_stats.to_numpy().tolist() == [[2, 2, 160]] * 16
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded))

    write_shards(sharded, str(tmp_path / "shards"))
    assert pd.read_parquet(tmp_path / "shards" / "shard=15").slot.tolist() == list(
        range(8)
    )


def test_skewed_input_is_balanced_regardless_of_partitioning(full_shuffles, spark):
    rng = Random(17)
    other_rows = [("x" * rng.randrange(90), rng.choice("bc")) for _ in range(1500)]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([("the same", "a")] * 4000 + other_rows)
    ]
    docs = create_df(spark, "doc_id bigint, text string, source string", rows)
    sharded = to_pandas(assign_shards(docs, ["source", "size"], n_shards=7))
    assert_balanced(sharded, 7)
    assert_rows_equal(
        assign_shards(docs.repartition(5), ["source", "size"], n_shards=7), sharded
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    docs = corpora.create_edge_case_df(
        spark, [*corpora.EDGE_CASE_TEXTS, "long " * 200_000]
    )
    edge_case_col = F.get(F.lit([NAN, -1e300, 0.0]), (F.col("doc_id") % 3).cast("int"))
    docs = docs.withColumns({"odd": edge_case_col, "blank": F.lit(None).cast("int")})
    sharded = assign_shards(docs, ["odd", "blank", "a.b", "doc_id"], n_shards=5)
    assert_balanced(to_pandas(sharded), 5)
    assert_rows_equal(sharded.select("doc_id", "text"), docs.select("doc_id", "text"))
    assert corpora.get_preserved_columns(sharded) == set(
        corpora.CONFLICTING_COLUMN_NAMES
    ) - {"size"}


@pytest.mark.parametrize("values", [[], [None]])
def test_handles_fewer_rows_than_shards(spark, values):
    sharded = assign_shards(
        corpora.create_documents_df(spark, values), ["size"], n_shards=3
    )
    assert_rows_equal(
        sharded.select("size", "shard", "slot"), [(16, 0, 0)] * len(values)
    )


@pytest.mark.parametrize(
    "settings", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 9}]
)
def test_rejects_invalid_shard_settings(spark, settings):
    with pytest.raises(ValueError, match="either"):
        assign_shards(corpora.create_documents_df(spark, []), ["size"], **settings)


def test_job_produces_forty_balanced_shards(spark, sample_dir):
    layout = jobs.shard_layout(spark, sample_dir)
    corpora.assert_matches_corpus_sql(layout, sample_dir, sql.TEXT_SIZES)
    assert_balanced(to_pandas(layout), 40)


def test_staged_duplicates_are_sharded_independently_regardless_of_file_layout(spark):
    docs = corpora.create_documents_df(spark, ["text"] * 100)
    single_file_df, multi_file_df = (
        stage(docs.union(docs).repartition(n_files)) for n_files in (1, 4)
    )
    sharded = to_pandas(assign_shards(single_file_df, ["size"], n_shards=2))
    assert 30 < (sharded.groupby("doc_id").shard.nunique() == 2).sum() < 70
    assert_rows_equal(assign_shards(multi_file_df, ["size"], n_shards=2), sharded)

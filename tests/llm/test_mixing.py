from random import Random

import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, sql
from tablewright.llm.mixing import DataMix
from tablewright.llm.running_totals import with_running_totals
from tests.llm import corpora
from tests.support import (
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    read_pandas,
    to_pandas,
)


@pytest.fixture
def docs(spark):
    rng = Random(16)
    sources = ["web"] * 900 + ["books"] * 500 + [None] * 50 + ["spam"] * 50
    rows = [
        (doc_id, source, rng.randint(0, 20)) for doc_id, source in enumerate(sources)
    ]
    return create_df(spark, "doc_id bigint, source string, n int", rows)


def plan(docs, **kwargs):
    weights = {"web": 1, "books": 2, None: 5}
    return DataMix.plan(
        docs, weights, budget=0.9, max_epochs=2, size=F.col("n"), **kwargs
    )


def test_running_totals_spread_skewed_group_across_partitions(full_shuffles, docs):
    totals_df = with_running_totals(
        docs, ["n", "doc_id"], {"total": F.col("n")}, ["source"]
    )
    expected = to_pandas(docs).sort_values(["n", "doc_id"])
    assert_rows_equal(
        totals_df,
        expected.assign(total=expected.groupby("source", dropna=False).n.cumsum()),
    )
    assert get_max_partition_fraction(totals_df) < 0.3


def test_source_proportions_hold_overall_and_in_schedule_prefix(full_shuffles, docs):
    mix = plan(docs)
    source_sizes = dict(docs.groupBy("source").sum("n").collect())
    remaining_budget = 0.9 * sum(source_sizes.values()) - 2 * source_sizes[None]
    targets = {
        "web": remaining_budget / 3,
        "books": remaining_budget * 2 / 3,
        "none": 2 * source_sizes[None],
        "spam": 0,
    }
    report = to_pandas(mix.report()).fillna("none").set_index("doc_id")
    assert report.groupby("source").target.first().to_dict() == pytest.approx(targets)
    assert report.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=20
    )

    schedule = to_pandas(mix.schedule()).fillna("none").sort_values("position")
    assert schedule.position.tolist() == list(range(len(schedule)))
    assert (
        schedule.doc_id.value_counts().to_dict()
        == report.copies[report.copies > 0].to_dict()
    )
    first_quarter_sizes = (
        schedule[schedule.n.cumsum() <= schedule.n.sum() / 4].groupby("source").n.sum()
    )
    quarter_targets = {
        source: target / 4 for source, target in targets.items() if target
    }
    assert first_quarter_sizes.to_dict() == pytest.approx(quarter_targets, abs=40)
    assert set(report.copies[report.source == "books"]) == {1, 2}


def test_mix_depends_on_seed_but_not_partitioning(docs):
    schedule = set(plan(docs).schedule().collect())
    assert set(plan(docs.repartition(7)).schedule().collect()) == schedule
    assert set(plan(docs, seed=1).schedule().collect()) != schedule


def test_duplicate_rows_are_sampled_individually(spark):
    docs = create_df(
        spark, "doc_id bigint, text string, source string", [(None, "a b", None)] * 100
    )
    assert DataMix.plan(docs, [1], budget=0.3).rows().count() == 30


def test_handles_edge_case_rows(spark):
    texts = [*corpora.EDGE_CASE_TEXTS, "word " * 200_000]
    docs = corpora.create_edge_case_df(spark, texts).withColumn(
        "source", F.lit(None).cast("string")
    )
    mix = DataMix.plan(docs, [1], budget=5, max_epochs=2)
    assert_rows_equal(mix.rows(), docs.union(docs))
    assert_rows_equal(
        mix.report().select("size"), 3 * [(len(corpora.words_of(t)),) for t in texts]
    )


@pytest.mark.parametrize("values", [[], [None, ""]])
def test_input_without_words_produces_empty_mix(spark, values):
    docs = corpora.create_documents_df(spark, values).withColumn("source", F.lit("web"))
    assert_rows_equal(
        DataMix.plan(docs, [1]).report().select("target", "copies"),
        [(0.0, 0)] * len(values),
    )


@pytest.mark.parametrize("tables", ["corpus_dir", "sample_dir"])
def test_job_meets_reference_sql_targets(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    mixed_df = jobs.source_mix(spark, data_dir)
    corpora.assert_matches_corpus_sql(mixed_df, data_dir, sql.MIX_TARGETS)
    joined_pdf = to_pandas(mixed_df).merge(read_pandas(data_dir, "documents"))
    by_source = joined_pdf.groupby("source", dropna=False)
    deviations = by_source.taken.sum() - by_source.target.first()
    assert (deviations.abs() <= by_source["size"].max()).all()
    assert (joined_pdf.taken <= 2 * joined_pdf["size"]).all()

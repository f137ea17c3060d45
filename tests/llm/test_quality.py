import base64
from random import Random

import pytest

from tablewright.llm import jobs, sql
from tablewright.llm.quality.compression import CompressionBands, compressed_sizes
from tablewright.llm.quality.repetition import repetition_counts
from tablewright.llm.rows import with_struct_fields
from tests.llm import corpora
from tests.support import read_pandas, to_pandas


def run_quality_checks(docs):
    sizes_df = with_struct_fields(docs, compressed_sizes())
    return CompressionBands().fitted_to(sizes_df).judge(sizes_df)


def test_repetition_counts_match_hand_computed_values(spark):
    lines = "é #a\nx\né #a\né #a \n<x>"
    texts = [None, " \n \n", lines, "a a a a", "a b c d a b c", "a b", "c a b"]
    counts = (
        corpora.create_documents_df(spark, texts)
        .select(repetition_counts().alias("n"))
        .select("n.*")
    )
    assert [tuple(row) for row in counts.collect()] == [
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (8, 13, 5, 1, 0),
        (4, 4, 0, 0, 4),
        (7, 7, 0, 0, 6),
        (2, 2, 0, 0, 0),
        (3, 3, 0, 0, 0),
    ]


def test_accepts_prose_of_any_length_and_rejects_junk(spark):
    rng = Random(6)
    # Synthetic junk: base64 noise, a repeated phrase, a tripled passage, and prose followed by junk.
    noise = base64.b64encode(rng.randbytes(6000)).decode()
    passage = corpora.generate_text(rng, 900)
    cases = {
        **{
            corpora.generate_text(rng, n_words): None
            for n_words in (3, 50, 200, 2000, 200_000)
        },
        noise: "incompressible",
        "buy now " * 500: "repetitive",
        passage * 3: "repetitive",
        passage + noise[:2500] + "buy now " * 200: "uneven",
        "": "empty",
        None: "empty",
    }
    assert (
        dict(
            run_quality_checks(corpora.create_documents_df(spark, cases))
            .select("text", "fault")
            .collect()
        )
        == cases
    )


def test_bands_fit_corpus_ignoring_junk_and_duplicates(spark):
    def fit_factor(rows):
        sizes_df = spark.createDataFrame(
            rows, "n_bytes bigint, compressed_bytes bigint"
        )
        return CompressionBands().fitted_to(sizes_df).factors[12]

    base_rows = [(4096 + n, 1540) for n in range(500)]
    assert fit_factor(base_rows) == pytest.approx(
        (500 * 1540 / 4346 / 0.468 + 20) / 520, abs=0.005
    )
    duplicate_rows = [base_rows[0]] * 900
    junk_rows = [(4096 + n, 90) for n in range(900)]
    assert fit_factor(base_rows + duplicate_rows + junk_rows) == fit_factor(base_rows)


def test_quality_checks_handle_edge_case_rows(spark):
    docs = corpora.create_edge_case_df(spark, corpora.EDGE_CASE_TEXTS)
    result_df = run_quality_checks(docs)
    assert result_df.where("in_band").count() == docs.count() - 6
    assert corpora.get_preserved_columns(result_df) == set(
        corpora.CONFLICTING_COLUMN_NAMES
    )
    assert run_quality_checks(docs.limit(0)).collect() == []


def test_job_matches_sql_on_edge_case_texts(spark, corpus_dir):
    verdicts = jobs.quality_verdicts(spark, corpus_dir)
    corpora.assert_matches_corpus_sql(verdicts, corpus_dir, sql.REPETITION_COUNTS)


def test_job_keeps_documents_labelled_high_quality(spark, sample_dir):
    verdicts = jobs.quality_verdicts(spark, sample_dir)
    corpora.assert_matches_corpus_sql(verdicts, sample_dir, sql.REPETITION_COUNTS)
    labelled = to_pandas(verdicts).merge(read_pandas(sample_dir, "labels"))
    assert not labelled.kept[labelled.base_failed].any()
    assert labelled.kept[~labelled.base_failed & (labelled.quality == 1)].all()


def test_bands_reject_junk_that_passes_base_rule(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    verdicts = to_pandas(
        jobs.quality_verdicts(spark, data_dir).where("NOT base_failed")
    )
    labelled = verdicts.merge(read_pandas(data_dir, "labels"))
    assert labelled.query("quality == 1").kept.all()
    # The compression ratios of junk and prose overlap more for shorter texts.
    assert labelled.query("quality == 0").kept.mean() < 0.5
    assert labelled.query("quality == 0 and word_chars >= 2048").kept.mean() < 0.1


def test_band_width_scales_with_spread_of_all_documents(spark):
    def get_fault(sizes):
        schema = "n_bytes bigint, compressed_bytes bigint, chunk_sizes array<int>, family bigint"
        rows = [(1000, size, [], family) for family, size in enumerate([500, *sizes])]
        sizes_df = spark.createDataFrame(rows, schema)
        result_df = CompressionBands().fitted_to(sizes_df).judge(sizes_df)
        return result_df.where("family = 0").first().fault

    assert get_fault([*range(520, 600)] * 10) is None
    assert get_fault([*range(520, 600)] + [*range(555, 565)] * 72) == "repetitive"

import os
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from tablewright.llm import jobs
from tablewright.llm.corpus import read_documents, read_labels
from tablewright.llm.toxicity import classifier
from tablewright.llm.toxicity.classifier import (
    ToxicityModel,
    _compute_totals_and_cutoff,
)
from tablewright.llm.toxicity.dictionaries import (
    Dictionaries,
    Thresholds,
    WindowCounter,
)
from tests.llm import corpora
from tests.support import create_df, read_pandas, to_pandas


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return ToxicityModel.fit(
        read_documents(spark, corpus_dir), read_labels(spark, corpus_dir)
    )


def test_bigram_window_distinguishes_phrase_from_individual_words():
    toxic = pa.array([b"soggy turnip"])
    non_toxic = pa.array([b"soggy weather", b"fresh turnip"])
    dictionaries = Dictionaries.train(toxic, non_toxic, window_words=2, n_bytes=1024)
    texts = pa.array(["You SOGGY turnip!", "soggy weather, fresh turnip", ""])
    n_windows, n_toxic = dictionaries.count_toxic(texts, [Thresholds(saving=2, rest=0)])
    assert (n_windows.tolist(), n_toxic.ravel().tolist()) == ([3, 4, 0], [1, 0, 0])


@pytest.fixture
def phrases():
    """Return dictionaries trained on synthetic bigrams, and texts built from the same words."""
    rng = Random(3)
    words = [*corpora.generate_words(rng, 30), "soggy", "turnip", "größe"]
    pairs = pa.array([" ".join(rng.sample(words, 2)).encode() for _ in range(60)])
    texts = [" ".join(rng.choices(words, k=n_words)) for n_words in range(60)]
    return (
        Dictionaries.train(pairs[:20], pairs[20:], window_words=2, n_bytes=1024),
        texts,
    )


def count_toxic_pairs_brute_force(dictionaries, text, thresholds):
    def compression_cost(dictionary, window):
        compress = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                dictionary, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                6, min_match=3, write_content_size=False
            ),
        ).compress
        return len(compress(b" %b " % window + bytes(24))) - len(
            compress(b"  " + bytes(24))
        )

    words = text.lower().encode().split()
    pairs = [b" ".join(words[start : start + 2]) for start in range(len(words))]
    costs = [
        (
            compression_cost(dictionaries.toxic, pair),
            compression_cost(dictionaries.ordinary, pair),
        )
        for pair in pairs
    ]
    return [
        sum(toxic <= min(t.rest, non_toxic - t.saving) for toxic, non_toxic in costs)
        for t in thresholds
    ]


@pytest.mark.parametrize("n_slots", [1, 97, 1 << 20])
def test_cached_window_counts_match_brute_force(phrases, n_slots):
    dictionaries, texts = phrases
    thresholds = [
        Thresholds(saving, max_cost)
        for saving in (2, 3, 5)
        for max_cost in (0, 2, 8, 64)
    ]
    expected = [
        count_toxic_pairs_brute_force(dictionaries, text, thresholds) for text in texts
    ]
    assert any(map(any, expected))
    counter = WindowCounter(dictionaries, thresholds, n_slots)
    for start, end in [(0, 1), (0, 40), (20, 60), (0, 60)]:
        n_windows, n_toxic = counter.count(pa.array(texts[start:end]))
        assert n_windows.tolist() == list(range(start, end))
        assert n_toxic.tolist() == expected[start:end]


def test_cached_windows_are_not_recompressed(phrases, monkeypatch):
    original_judge = Dictionaries.judge
    compressed_windows = []

    def judge_spy(dictionaries, windows, thresholds):
        compressed_windows.extend(windows.to_pylist())
        return original_judge(dictionaries, windows, thresholds)

    monkeypatch.setattr(Dictionaries, "judge", judge_spy)
    counter = WindowCounter(phrases[0], [Thresholds(saving=2, rest=8)])
    for text in ["soggy turnip", "a soggy turnip", "A SOGGY TURNIP"]:
        counter.count(pa.array([text, text]))
    assert compressed_windows == [b"soggy turnip", b"turnip", b"a soggy"]


def test_worker_reuses_window_cache_across_tasks(spark, phrases, tmp_path):
    class SpyDictionaries(Dictionaries):
        def judge(self, windows, thresholds):
            with (tmp_path / str(os.getpid())).open("a") as log_file:
                log_file.writelines(
                    f"{window.decode()}\n" for window in windows.to_pylist()
                )
            return super().judge(windows, thresholds)

    dictionaries = SpyDictionaries(
        phrases[0].toxic, phrases[0].ordinary, window_words=2
    )
    model = ToxicityModel(
        (dictionaries,), ((Thresholds(2, 8), Thresholds(3, 4)),), (0.0,) * 5
    )
    n_tasks = 8 * spark.sparkContext.defaultParallelism
    docs = spark.range(n_tasks, numPartitions=n_tasks).withColumn(
        "text", F.lit("soggy turnip")
    )
    assert [row.n_windows for row in model.score(docs).collect()] == [2] * n_tasks
    worker_logs = [path.read_text() for path in tmp_path.iterdir()]
    assert set(worker_logs) == {"soggy turnip\nturnip\n"}
    assert len(worker_logs) < n_tasks


@pytest.mark.parametrize("has_batches", [True, False])
def test_uses_batch_compression_when_supported(phrases, monkeypatch, has_batches):
    dictionaries, texts = phrases
    thresholds = [Thresholds(saving=2, rest=64), Thresholds(saving=3, rest=2)]
    expected = [
        count_toxic_pairs_brute_force(dictionaries, text, thresholds) for text in texts
    ]
    compressor_cls = zstandard.ZstdCompressor
    compressors = []

    def create_compressor_spy(**kwargs):
        compressors.append(Mock(wraps=compressor_cls(**kwargs)))
        return compressors[-1]

    monkeypatch.setattr(zstandard, "ZstdCompressor", create_compressor_spy)
    if not has_batches:
        monkeypatch.setattr(zstandard, "backend_features", set())
    assert dictionaries.count_toxic(pa.array(texts), thresholds)[1].tolist() == expected
    assert [len(compressor.method_calls) <= 2 for compressor in compressors] == [
        has_batches
    ] * 2


def test_only_bigrams_from_toxic_examples_are_tested_for_enrichment(spark, monkeypatch):
    enrichment_spy = Mock(wraps=classifier._telling_windows)
    monkeypatch.setattr(classifier, "_telling_windows", enrichment_spy)
    # The toxic phrase is synthetic.
    rows = [("soggy turnip", True, 0), ("fresh turnip", False, 1)]
    classifier._train_dictionaries(
        create_df(spark, "text string, toxic boolean, fold int", rows), 2, 1024
    )
    tested_windows = [
        {row.window for row in call.args[1].collect()}
        for call in enrichment_spy.call_args_list
    ]
    assert tested_windows == [{b"soggy turnip", b"turnip"}] * 4


@pytest.mark.parametrize(("most", "least"), [(1, 9), (2, 4), (3, 4), (4, 1), (5, 0)])
def test_cutoff_keeps_most_frequent_windows_including_ties(spark, most, least):
    counts = create_df(
        spark, "bad bigint, good bigint", [(0, 4), (2, 9), (1, 4), (3, 1)]
    )
    assert _compute_totals_and_cutoff(counts, F.col("bad"), F.col("good"), most) == (
        [6, 18],
        least,
    )


def test_default_model_learns_toxic_phrase_made_of_non_toxic_words(spark):
    rng = Random(9)

    def generate_example(is_toxic):
        # The toxic phrase is synthetic. Its individual words are equally frequent in both classes.
        pairs = (
            ["soggy turnip", "fresh weather"]
            if is_toxic
            else ["soggy weather", "fresh turnip"]
        )
        parts = corpora.generate_words(rng, 80) + pairs * 3
        return " ".join(rng.sample(parts, len(parts)))

    docs = corpora.create_documents_df(
        spark, [generate_example(doc_id % 2) for doc_id in range(160)]
    )
    labels = create_df(
        spark, "doc_id bigint, toxic int", [(n, n % 2) for n in range(120)]
    )
    held_out = (
        ToxicityModel.fit(docs, labels)
        .score(docs.where("doc_id >= 120"))
        .orderBy("doc_id")
    )
    assert to_pandas(held_out).predicted.tolist() == [0, 1] * 20


def test_classifies_unseen_texts_of_any_length(spark, model):
    rng = Random(7)
    clean = [
        corpora.generate_text(rng, n_words)
        for n_words in [*range(20, 400, 20), 100_000]
    ]
    toxic = [corpora.insert_toxic_words(rng, text) for text in clean]
    scored_df = model.score(corpora.create_documents_df(spark, clean + toxic)).orderBy(
        "doc_id"
    )
    assert to_pandas(scored_df).predicted.tolist() == [0] * len(clean) + [1] * len(
        toxic
    )


def test_fit_is_invariant_to_partitioning_and_duplicate_rows(spark, corpus_dir, model):
    docs = read_documents(spark, corpus_dir)
    labels = read_labels(spark, corpus_dir)
    assert (
        ToxicityModel.fit(docs.union(docs).repartition(5), labels.union(labels))
        == model
    )


def test_scores_edge_case_rows_and_removes_only_toxic_ones(spark, model):
    toxic_text = corpora.insert_toxic_words(Random(8), "so very")
    docs = corpora.create_edge_case_df(spark, [*corpora.EDGE_CASE_TEXTS, toxic_text])
    scored_df = model.score(docs)
    filtered_df = model.remove_toxic(docs)
    assert scored_df.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert corpora.get_preserved_columns(scored_df) == set(
        corpora.CONFLICTING_COLUMN_NAMES
    ) - {"score"}
    assert [row.text for row in docs.exceptAll(filtered_df).collect()] == [
        toxic_text
    ] * 3


@pytest.mark.parametrize("values", [[], corpora.EDGE_CASE_TEXTS])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, values):
    docs = corpora.create_edge_case_df(spark, values)
    rows = [(0, 0), (3, 0), (4, None), (None, 1), (99, 1)]
    labels = create_df(spark, "doc_id bigint, toxic int", rows)
    assert ToxicityModel.fit(docs, labels).remove_toxic(docs).count() == docs.count()


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores = to_pandas(jobs.toxicity_scores(spark, data_dir))
    assert (scores.predicted == (scores.score >= 0.5)).all()
    held_out = scores[scores.held_out].merge(read_pandas(data_dir, "labels"))
    assert held_out.query("predicted == 1").toxic.mean() >= 0.9
    # Exclude low-quality texts from recall: some are labelled toxic but have no toxic words left.
    assert held_out.query("toxic == 1 and quality == 1").predicted.mean() >= 0.9

import math
import os
import tracemalloc
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, sql
from tablewright.llm.language_model import network as network_module
from tablewright.llm.language_model import word_counts
from tablewright.llm.language_model.network import (
    Network,
    NetworkConfig,
    SymbolTable,
    Windows,
)
from tablewright.llm.language_model.scoring import score_documents, subword_ids
from tablewright.llm.language_model.training import TrainingConfig
from tablewright.llm.ragged import RaggedArray
from tablewright.llm.tokens.vocabulary import Vocabulary
from tests.llm import corpora
from tests.support import assert_rows_equal, to_pandas

MODEL_SHAPE = NetworkConfig(
    stride=4, overlap=3, width=8, hidden=16, classes=5, embeddings=6
)
N_SYMBOLS = 9


def to_ragged(sequences):
    return RaggedArray.of_lists(pa.array(sequences, pa.list_(pa.int32())))


@pytest.fixture
def network():
    """Return a network with random float64 parameters."""
    symbols = SymbolTable.from_counts(
        np.array([50, 0, 9, 7, 7, 3, 1, 20, 5]), MODEL_SHAPE
    )
    initial_network = Network.initial(MODEL_SHAPE, symbols, seed=0)
    return initial_network.with_parameters(
        np.random.default_rng(1).normal(0, 0.5, len(initial_network.parameters))
    )


def test_gradient_matches_finite_differences(network):
    sequences = to_ragged([[0, 3, 2, 7, 7, 1, 6, 4, 5], [], [2]])
    windows, _ = Windows.cut(sequences, network.boundary, MODEL_SHAPE)

    def compute_loss(parameters):
        log_probs = network.with_parameters(parameters).log_probabilities(windows)
        return -log_probs.sum() / (windows.targets >= 0).sum()

    steps = 1e-6 * np.eye(len(network.parameters))
    numerical_gradient = [
        (compute_loss(network.parameters + h) - compute_loss(network.parameters - h))
        / 2e-6
        for h in steps
    ]
    assert network.gradient(windows) == pytest.approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize("scale", [1, 30])
def test_next_token_probabilities_sum_to_one(network, scale):
    network = network.with_parameters(scale * network.parameters.astype(np.float32))
    inputs = np.tile([8, 0, 3, 2, 7, 1, 4], (N_SYMBOLS, 1))
    targets = np.repeat(np.arange(N_SYMBOLS)[:, None], MODEL_SHAPE.stride, axis=1)
    probabilities = np.exp(network.log_probabilities(Windows(inputs, targets)))
    assert probabilities.sum(axis=0) == pytest.approx(1, abs=1e-6)


def test_windows_score_each_token_once_using_only_left_context(network):
    rng = Random(3)
    sequences = [
        rng.choices(range(8), k=length) for length in (0, 1, 3, 4, 5, 8, 0, 23)
    ]

    def score_token(tokens, position):
        """Score a single token in a window whose later positions hold filler tokens."""
        offset = position % MODEL_SHAPE.stride
        context = ([network.boundary] * 8 + tokens[:position])[
            -(MODEL_SHAPE.overlap + offset + 1) :
        ]
        targets = np.full((1, MODEL_SHAPE.stride), -1)
        targets[0, offset] = [*tokens, network.boundary][position]
        inputs = np.array([context + [6] * (MODEL_SHAPE.stride - offset - 1)])
        return network.log_probabilities(Windows(inputs, targets)).sum()

    expected = [
        sum(score_token(tokens, position) for position in range(len(tokens) + 1))
        for tokens in sequences
    ]
    assert network.score(to_ragged(sequences), batch_size=3) == pytest.approx(expected)


@pytest.fixture
def full_size():
    """Return a network with the default config and 128 unpadded windows."""
    config = NetworkConfig()
    rng = np.random.default_rng(2)
    network = Network.initial(
        config, SymbolTable.from_counts(np.ones(2000), config), seed=0
    )
    tokens = rng.integers(network.boundary, size=128 * config.stride - 1).tolist()
    return network, Windows.cut(to_ragged([tokens]), network.boundary, config)[0]


def test_only_context_dependent_matmuls_run_per_target(full_size):
    network, windows = full_size
    with patch.object(
        network_module, "_times", wraps=network_module._times
    ) as matmul_spy:
        network.log_probabilities(windows)
    n_multiplications = sum(
        len(call.args[0]) * call.args[1].size for call in matmul_spy.call_args_list
    )
    config = network.shape
    assert n_multiplications == windows.targets.size * config.hidden * (
        config.width + config.classes
    )


def test_scoring_peak_memory_is_under_1kb_per_target(full_size):
    network, windows = full_size
    tracemalloc.start()
    try:
        network.log_probabilities(windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1000 * windows.targets.size


@pytest.mark.parametrize("scale", [0.5, 3])
@pytest.mark.parametrize(
    "sizes", [(24, 8, 16), (6, 4, 5), (5, 2, 3), (2, 2, 4), (1, 1, 2)]
)
def test_forward_pass_and_gradient_match_reference_implementation(sizes, scale):
    config = NetworkConfig(*sizes, hidden=6, classes=5, embeddings=6)
    rng = np.random.default_rng(6)
    symbols = SymbolTable.from_counts(np.arange(N_SYMBOLS), config)
    initial_network = Network.initial(config, symbols, seed=0)
    parameters, direction = rng.normal(0, scale, (2, len(initial_network.parameters)))
    windows, _ = Windows.cut(
        to_ragged([rng.integers(8, size=50).tolist()]), initial_network.boundary, config
    )

    def log_softmax(scores):
        return scores - np.logaddexp.reduce(scores)

    def reference_forward(parameters):
        weights = initial_network._named(parameters)
        log_probs = np.zeros(windows.targets.shape)
        for row, position in np.argwhere(windows.targets >= 0):
            reversed_tokens = windows.inputs[row, config.overlap + position :: -1]
            embeddings = weights["embedding"][symbols.embedding[reversed_tokens]]
            scores = (
                embeddings @ (embeddings[0] @ weights["query"])
                + weights["by_distance"][: len(embeddings)]
            )
            context = np.exp(log_softmax(scores)) @ embeddings
            hidden = (
                embeddings[0] @ weights["from_current"]
                + context @ weights["from_context"]
            )
            hidden = np.append(np.maximum(hidden + weights["hidden_bias"], 0)[:-1], 1)
            class_log_probs = log_softmax(hidden @ weights["output"])
            target = windows.targets[row, position]
            log_probs[row, position] = (
                class_log_probs[symbols.word_class[target]] + symbols.log_share[target]
            )
        return log_probs

    network = initial_network.with_parameters(parameters)
    step = 1e-7 * direction
    directional_derivative = (
        (
            reference_forward(parameters - step) - reference_forward(parameters + step)
        ).sum()
        / 2e-7
        / 51
    )
    assert network.log_probabilities(windows) == pytest.approx(
        reference_forward(parameters)
    )
    assert network.gradient(windows) @ direction == pytest.approx(
        directional_derivative
    )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = Random(4)
    config = NetworkConfig(stride=8, overlap=4, classes=N_SYMBOLS, embeddings=N_SYMBOLS)
    sequences = [rng.choices(range(8), k=3) * 10 for _ in range(3000)]
    initial_network = Network.initial(
        config, SymbolTable.from_counts(np.ones(N_SYMBOLS), config), seed=0
    )
    windows, _ = Windows.cut(
        to_ragged(sequences[100:]), initial_network.boundary, config
    )
    trained_network, n_targets = initial_network.trained(windows.batches(32), rate=0.02)
    assert n_targets == 2900 * 31
    assert trained_network.score(
        to_ragged(sequences[:100])
    ).mean() > 0.4 * 30 * math.log(1 / 8)


def test_held_out_text_scores_higher_than_shuffled_text(spark, vocabulary):
    rng = Random(5)
    phrases = [
        "the red fox ran",
        "a blue bird sang",
        "one old dog slept",
        "my new cat ate",
    ]
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(300)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 240))
    docs = corpora.create_documents_df(spark, [shuffled_text, *texts])
    scored_df = score_documents(
        docs, F.col("doc_id") > 1, vocabulary, TrainingConfig(batch_size=8)
    )
    shuffled_row, original_row = scored_df.orderBy("doc_id").take(2)
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < original_row.base_score < original_row.score * 2 < 0


def test_worker_caches_word_encodings_across_tasks(spark, vocabulary, tmp_path):
    class RecordingVocabulary(Vocabulary):
        def _pre_tokenize(self, words):
            with (tmp_path / str(os.getpid())).open("a") as log_file:
                log_file.writelines(f"{word}\n" for word in words.to_pylist())
            return super()._pre_tokenize(words)

    n_tasks = 8 * spark.sparkContext.defaultParallelism
    docs = spark.range(n_tasks, numPartitions=n_tasks).withColumn(
        "text", F.lit("red fox")
    )
    actual = [
        ids for (ids,) in docs.select(subword_ids(RecordingVocabulary())).collect()
    ]
    assert (
        actual
        == vocabulary.encode(pa.array(["red fox"] * n_tasks)).to_bytes().to_pylist()
    )
    worker_logs = [path.read_text() for path in tmp_path.iterdir()]
    assert set(worker_logs) == {"red\nfox\n"}
    assert len(worker_logs) < n_tasks


def test_rare_word_join_path_matches_reference_sql(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(word_counts, "FREQUENT_WORDS", 20)
    scored_df = jobs.language_model_scores(spark, corpus_dir)
    corpora.assert_matches_corpus_sql(scored_df, corpus_dir, sql.UNIGRAM_SCORES)


def test_job_matches_reference_sql_and_generalizes_to_held_out_data(spark, sample_dir):
    scored_df = jobs.language_model_scores(spark, sample_dir)
    corpora.assert_matches_corpus_sql(scored_df, sample_dir, sql.UNIGRAM_SCORES)
    split_totals = to_pandas(scored_df).groupby("held_out").sum()
    train_score, held_out_score = split_totals.score / split_totals.n_tokens
    assert held_out_score == pytest.approx(train_score, rel=0.05)


def test_scores_every_edge_case_row(spark, vocabulary):
    docs = corpora.create_edge_case_df(spark, [None, "", "b B a"])
    scored_df = score_documents(docs, F.col("doc_id") > 0, vocabulary)
    eos_log_prob = math.log10(5 / 14)
    words_log_prob = math.log10(5 / 14 * 5 / 14 * 3 / 14)
    expected = 3 * [
        (1, 1, 10, eos_log_prob),
        (1, 1, 10, eos_log_prob),
        (4, 4, 10, words_log_prob + eos_log_prob),
    ]
    assert_rows_equal(
        scored_df.select("n_tokens", "n_known", "train_tokens", "base_score"), expected
    )
    assert to_pandas(scored_df).score.round(4).nunique() == 2
    assert corpora.get_preserved_columns(scored_df) == set(
        corpora.CONFLICTING_COLUMN_NAMES
    ) - {"score"}


@pytest.mark.parametrize("values", [[], ["the"]])
def test_empty_training_set_gives_uniform_subword_distribution(
    spark, vocabulary, values
):
    scored_df = score_documents(
        corpora.create_documents_df(spark, values), F.lit(False), vocabulary
    )
    expected = [(0, 0.0, -2 * math.log10(vocabulary.size + 1))] * len(values)
    assert_rows_equal(
        scored_df.select("n_known", "base_score", "score"), expected, tolerance=1e-5
    )

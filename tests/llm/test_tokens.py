import os
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import jobs
from tablewright.llm.ragged import RaggedArray
from tablewright.llm.tokens.counts import count_tokens
from tablewright.llm.tokens.merging import MergeRules
from tablewright.llm.tokens.vocabulary import (
    DEFAULT_VOCABULARY_FILE,
    WORD_CACHE_BYTES,
    Encoder,
    Vocabulary,
)
from tests.llm import corpora
from tests.support import assert_rows_equal, read_pandas

FRAGMENTS = [" ", *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> 's ' aa ! 7 Σ".split()]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_merges_apply_per_sequence_by_rank_left_to_right():
    merges = MergeRules([(1, 2, 5), (0, 0, 3), (0, 1, 4), (3, 3, 6)])
    sequences = RaggedArray.of_lists(
        pa.array([[0, 0, 0], [], [0, 1, 2], [0], [0, 0, 0, 0, 0, 1], [2]])
    )
    assert merges.apply(sequences).to_lists().to_pylist() == [
        [3, 0],
        [],
        [0, 5],
        [0],
        [6, 4],
        [2],
    ]


def test_rejects_merge_that_depends_on_later_merge():
    with pytest.raises(ValueError, match="later merge"):
        MergeRules([(3, 0, 4), (0, 0, 3)])


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_token_ids_match_reference_tokenizer_for_arbitrary_text(
    vocabulary, library_ids, texts
):
    actual = vocabulary.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert actual == [library_ids(text) for text in texts]


def test_token_ids_match_reference_tokenizer_for_low_code_points(
    vocabulary, library_ids
):
    texts = [f"a{c}b {c}{c} 1{c}!" for c in map(chr, range(0x500))]
    actual = vocabulary.encode(pa.array(texts)).to_lists().to_pylist()
    assert actual == [library_ids(text) for text in texts]


@pytest.mark.parametrize("max_bytes", [0, 100, WORD_CACHE_BYTES])
@settings(deadline=None, max_examples=50)
@given(st.lists(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join))))
def test_cache_state_does_not_affect_token_ids(
    vocabulary, library_ids, max_bytes, batches
):
    encoder = Encoder(vocabulary, max_bytes)
    for texts in batches * 2:
        actual = encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
        assert actual == [library_ids(text) for text in texts]


@pytest.mark.parametrize(
    ("max_bytes", "n_merged"), [(WORD_CACHE_BYTES, [2, 1]), (50, [2, 1, 3])]
)
def test_word_is_merged_again_only_after_cache_eviction(
    vocabulary, max_bytes, n_merged
):
    encoder = Encoder(vocabulary, max_bytes)
    with patch.object(
        MergeRules, "apply", autospec=True, side_effect=MergeRules.apply
    ) as apply_spy:
        for text in ["red fox red", "old red fox", "fox old red"]:
            encoder.encode(pa.array([text]))
    assert [len(call.args[1].lengths) for call in apply_spy.call_args_list] == n_merged


def test_counts_very_long_words_and_texts_without_truncation(vocabulary, library_ids):
    rng = Random(2)
    long_word = "".join(corpora.generate_words(rng, 3000))
    texts = ["a" * 100_001, long_word, corpora.generate_text(rng, 30_000)]
    assert np.array_equal(
        vocabulary.count(pa.array(texts)), [len(library_ids(t)) for t in texts]
    )


def test_counts_tokens_for_every_edge_case_row(spark, vocabulary, library_ids):
    docs = corpora.create_edge_case_df(spark, corpora.EDGE_CASE_TEXTS)
    counts_df = count_tokens(docs, vocabulary, limit=2)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(library_ids(text)),
            len(library_ids(text)) > 2,
        )
        for doc_id, text in docs.select("doc_id", "text").collect()
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )
    assert corpora.get_preserved_columns(counts_df) == set(
        corpora.CONFLICTING_COLUMN_NAMES
    )
    assert count_tokens(docs.limit(0), vocabulary).collect() == []


def test_job_matches_reference_tokenizer(spark, sample_dir, library_ids):
    docs = read_pandas(sample_dir, "documents")
    expected = zip(docs.doc_id, (len(library_ids(text)) for text in docs.text))
    assert_rows_equal(
        jobs.token_counts(spark, sample_dir).select("doc_id", "n_tokens"), expected
    )

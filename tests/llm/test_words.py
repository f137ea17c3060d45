import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.tasks import iter_chunks
from tablewright.llm.words import Words, shingle_sets
from tests.llm.corpora import lower, words_of

TEXTS_STRATEGY = st.lists(st.text("aAb \n\té\x00", max_size=40), max_size=6)


def create_sliced_array(texts):
    """Return an Arrow string array with a non-zero offset into its buffers."""
    return pa.array(["before", *texts], pa.string())[1:]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_if_and_only_if_words_are_equal(texts):
    hashes = Words.split(create_sliced_array(texts), lower=True).hashes()
    word_lists = [words_of(lower(text)) for text in texts]
    all_words = [word for words in word_lists for word in words]
    assert hashes.lengths.tolist() == [len(words) for words in word_lists]
    assert (
        len(set(all_words))
        == len(set(hashes.values))
        == len(set(zip(all_words, hashes.values)))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_dictionary_encoded_words_round_trip(texts):
    distinct_words, word_ids = Words.split(create_sliced_array(texts)).distinct()
    words = distinct_words.to_bytes(pa.string()).to_pylist()
    assert len(words) == len(set(words))
    decoded = [
        [words[word_id] for word_id in ids] for ids in word_ids.to_lists().to_pylist()
    ]
    assert decoded == [words_of(text) for text in texts]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_set_intersection_sizes_match_python_sets(texts, n):
    actual = (
        shingle_sets(Words.split(create_sliced_array(texts)).hashes(), n)
        .to_lists()
        .to_pylist()
    )
    expected = [
        (
            {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
            if words
            else set()
        )
        for words in map(words_of, texts)
    ]
    assert all(shingles == sorted(set(shingles)) for shingles in actual)
    sizes = [len(set(left) & set(right)) for left in actual for right in actual]
    assert sizes == [len(left & right) for left in expected for right in expected]


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    prefix = "x" * 100_000
    words = [
        prefix,
        prefix + "y",
        prefix[1:] + "y",
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert len(np.unique(Words.split(pa.array(words)).hashes().values)) == len(words)


def test_chunks_are_size_bounded_and_preserve_all_texts():
    texts = ["a" * size for size in (3, 0, 50, 4, 4, 4, 0)]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 10)]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) <= 10 for chunk in chunks)

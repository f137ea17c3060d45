"""Count words, symbols, duplicate lines and repeated n-grams per document."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from tablewright.llm.ragged import RaggedArray
from tablewright.llm.rows import sanitized_text
from tablewright.llm.tasks import Fields, map_texts
from tablewright.llm.words import Words, chain, ngram_hashes, has_full_ngram

SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 3

_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def repetition_counts() -> Column:
    """Return a struct of counts, splitting words on ASCII whitespace. All are 0 for null text.

    * ``n_words`` and ``word_chars``: the number of words and of code points in them.
    * ``n_symbols``: the number of characters that are in ``SYMBOLS``.
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    """
    return map_texts(_compute_repetition_counts, _SCHEMA, sanitized_text())


def _compute_repetition_counts(texts: pa.Array) -> Fields:
    text_bytes = RaggedArray.of_bytes(texts)
    words = Words.split(texts)
    word_hashes = words.hashes()
    return {
        "n_words": word_hashes.lengths,
        "word_chars": word_hashes.sums(words.sizes)
        - _count_bytes(text_bytes, _CONTINUATION_BYTES),
        "n_symbols": _count_bytes(text_bytes, SYMBOLS),
        "n_dup_lines": _count_repeated_lines(Words.split(texts, b"\n"), words),
        "n_repeat_words": _count_repeated_words(word_hashes),
    }


def _count_bytes(text_bytes: RaggedArray, target_bytes: bytes) -> np.ndarray:
    mask = text_bytes.values.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return text_bytes.where(np.frombuffer(mask, bool)).lengths


def _count_repeated_lines(lines: Words, words: Words) -> np.ndarray:
    start_word, end_word = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.sizes]
    )
    non_blank_hashes = lines.hashes().where(end_word > start_word)
    return non_blank_hashes.sums(_build_per_text_keys(non_blank_hashes).duplicated())


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    start_mask = has_full_ngram(word_hashes, PHRASE_WORDS)
    ngrams = RaggedArray(
        ngram_hashes(word_hashes, PHRASE_WORDS), word_hashes.offsets
    ).where(start_mask)
    start_mask[np.flatnonzero(start_mask)] = _build_per_text_keys(ngrams).duplicated(
        keep=False
    )
    in_repeated_ngram = start_mask.copy()
    for offset in range(1, PHRASE_WORDS):
        in_repeated_ngram[offset:] |= start_mask[:-offset]
    return word_hashes.sums(in_repeated_ngram)


def _build_per_text_keys(hashes: RaggedArray) -> pd.Index:
    """Combine each hash with its text index so that duplicates only match within the same text."""
    return pd.Index(chain(hashes.owners().view(np.uint64), hashes.values))

"""Encode texts as token ids using a lowercase BPE vocabulary with an end-of-word suffix."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tablewright.llm.ragged import RaggedArray, run_start_mask
from tablewright.llm.tokens.merging import MergeRules
from tablewright.llm.words import Words, factorize

DEFAULT_VOCABULARY_FILE = "word_bpe_49k.json"

# BPE merges run once per distinct word in a chunk, so larger chunks save work.
CHUNK_BYTES = 8 << 20

# An encoder clears its cache once the cached word hashes and token ids exceed this size.
WORD_CACHE_BYTES = 16 << 20

# The normalizers and pre-tokenizer pattern that a vocabulary file must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Printable Latin-1, excluding "'" (contractions) and "<" (special tokens). These characters are
# unchanged by normalisation and have the same category and lowercase form in every Unicode version.
_PLAIN_WORD_PATTERN = r"^[!-&(-;=-~\x{A1}-\x{FF}]*$"
_CATEGORIES = np.array(
    [ord(unicodedata.category(chr(code))[0]) for code in range(256)], np.uint8
)


class Vocabulary:
    """A BPE vocabulary that produces the same ids as ``tokenizers``, without adding special tokens.

    ``path`` is read in this process only. It defaults to ``DEFAULT_VOCABULARY_FILE`` in
    ``$TOKENIZER_DIR``. A special token within a text, such as ``<|endoftext|>``, maps to one id.
    """

    def __init__(self, path: str | None = None) -> None:
        vocab_path = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        content = vocab_path.read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _require_supported(spec, vocab_path.name)
        ids = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        self.size = tokenizer.get_vocab_size()
        self.id_type = np.min_scalar_type(self.size)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer[0]
        self._merges = MergeRules(
            [(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]]
        )
        self._inner_bytes = np.array(
            [ids[symbol] for symbol in _bytes_to_unicode()], np.int32
        )
        self._final_bytes = np.array(
            [ids[symbol + suffix] for symbol in _bytes_to_unicode()], np.int32
        )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special = regex.compile(r"(\L<special>)", special=list(self._special_ids))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return Encoder(self).encode(texts)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        word_bytes, word_indices = Words.split(texts).distinct()
        return word_indices.sums(
            self.encode_words(word_bytes).lengths[word_indices.values]
        )

    def encode_words(self, word_bytes: RaggedArray) -> RaggedArray:
        """Return the token ids of each word, given its UTF-8 bytes."""
        pre_tokens, pre_token_indices = self._pre_tokenize(
            word_bytes.to_bytes(pa.string())
        )
        content = RaggedArray.of_bytes(pre_tokens)
        symbols = self._inner_bytes[content.values]
        last = content.offsets[1:] - 1
        symbols[last] = self._final_bytes[content.values[last]]
        for special_token, special_id in self._special_ids.items():
            if (index := pc.index(pre_tokens, special_token).as_py()) >= 0:
                symbols[content.offsets[index] : last[index]] = -1
                symbols[last[index]] = special_id
        merged = self._merges.apply(
            RaggedArray(symbols, content.offsets).where(symbols >= 0)
        )
        return _concat_parts(
            RaggedArray(merged.values.astype(self.id_type), merged.offsets),
            pre_token_indices,
        )

    def _pre_tokenize(self, words: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return the distinct pre-tokens and each word's indices into them."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        plain_parts, plain_lengths = _split_plain_words(words.filter(is_plain))
        other_parts = [
            list(self._split_any(w))
            for w in words.filter(pc.invert(is_plain)).to_pylist()
        ]
        other_parts = pa.array(other_parts, pa.list_(pa.string()))
        encoded = pa.concat_arrays(
            [plain_parts, other_parts.flatten()]
        ).dictionary_encode()
        lengths = np.concatenate(
            [plain_lengths, other_parts.value_lengths().to_numpy()]
        )
        plain_first_order = np.argsort(
            ~is_plain.to_numpy(zero_copy_only=False), kind="stable"
        )
        indices = RaggedArray.of_lengths(encoded.indices.to_numpy(), lengths)
        return encoded.dictionary, indices.take(
            np.argsort(plain_first_order, kind="stable")
        )

    def _split_any(self, word: str) -> Iterable[str]:
        """Yield the pre-tokens of a word in any script, using the ``tokenizers`` Unicode tables."""
        for part in self._special.split(word):
            if part in self._special_ids:
                yield part
            else:
                normalized = self._normalizer.normalize_str(part)
                yield from (
                    text for text, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )


class Encoder:
    """Encodes successive chunks of texts, running BPE merges only on words that are not cached."""

    def __init__(
        self, vocabulary: Vocabulary, max_bytes: int = WORD_CACHE_BYTES
    ) -> None:
        self._vocabulary = vocabulary
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        word_indices, new_hashes, new_word_bytes = self._numbered(Words.split(texts))
        if len(new_hashes):
            self._remember(new_hashes, self._vocabulary.encode_words(new_word_bytes))
        encoded = _concat_parts(self._ids, word_indices)
        if sum(array.nbytes for array in (self._hashes, *self._ids)) > self._max_bytes:
            self._forget()
        return encoded

    def _numbered(self, words: Words) -> tuple[RaggedArray, np.ndarray, RaggedArray]:
        """Return the cache indices of each text's words, and the hashes and bytes of new words."""
        hashes = words.hashes().values
        indices = self._hashes.get_indexer(hashes).astype(np.int32)
        misses = np.flatnonzero(indices < 0)
        unique_positions, codes = factorize(hashes[misses])
        indices[misses], new_positions = (
            len(self._hashes) + codes,
            misses[unique_positions],
        )
        return (
            RaggedArray(indices, words.offsets),
            hashes[new_positions],
            words.spelled(new_positions),
        )

    def _remember(self, hashes: np.ndarray, ids: RaggedArray) -> None:
        self._hashes = pd.Index(np.append(self._hashes, hashes))
        lengths = np.append(self._ids.lengths, ids.lengths)
        self._ids = RaggedArray.of_lengths(
            np.append(self._ids.values, ids.values), lengths
        )

    def _forget(self) -> None:
        self._hashes = pd.Index(np.empty(0, np.uint64))
        self._ids = RaggedArray(
            np.empty(0, self._vocabulary.id_type), np.zeros(1, np.int64)
        )


def _split_plain_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens (letter runs, single numerals, other runs) and their count per word."""
    content, offsets = RaggedArray.of_bytes(pc.utf8_lower(words))
    categories = _CATEGORIES[
        np.frombuffer(content.tobytes().decode().encode("latin-1"), np.uint8)
    ]
    is_start = np.zeros(len(content) + 1, bool)
    is_letter = categories == ord("L")
    is_number = categories == ord("N")
    is_char_start = content >> 6 != 2
    is_start[:-1][is_char_start] = (
        run_start_mask(is_letter) | run_start_mask(is_number) | is_number
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return RaggedArray(content, starts).to_bytes(pa.string()), np.diff(
        np.searchsorted(starts, offsets)
    )


def _concat_parts(parts: RaggedArray, part_indices: RaggedArray) -> RaggedArray:
    """Concatenate the parts referenced by each row of ``part_indices``."""
    gathered = parts.take(part_indices.values)
    return RaggedArray(gathered.values, gathered.offsets[part_indices.offsets])


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a substitute from U+0100 up."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _require_supported(spec: dict, name: str) -> None:
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        spec["model"].get("end_of_word_suffix")
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _PRE_TOKENIZER_PATTERN}
        and spec["added_tokens"]
        and all("<" in token["content"] for token in spec["added_tokens"])
    ):
        raise ValueError(
            f"{name} is not a lower-case BPE vocabulary that marks word ends"
        )

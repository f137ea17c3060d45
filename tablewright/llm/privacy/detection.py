"""Detect PII mentions and resolve each one to a canonical entity value."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, compress, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from tablewright.llm.privacy.names import (
    PARTICLES,
    STREET_TYPES,
    TITLES,
    build_given_name_lists,
)
from tablewright.llm.ragged import lengths_to_offsets

GIVEN_NAME, SURNAME = "given_name", "surname"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = "(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)"
_SECRET_PREFIX = "(?:AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-)"
# Replaced with the given-name pattern once the name lists are known.
_GIVEN_NAMES_PLACEHOLDER = "<given names>"
_TITLE = "|".join(TITLES.split())
_NAME = r"(?:\p{Lu}['’])?\p{Lu}[\p{Ll}\p{M}]++(?:['’-]?\p{Lu}[\p{Ll}\p{M}]++)*+"
_STREET_TYPE = "|".join(STREET_TYPES.split())
_PARTICLE = f"(?:(?:{'|'.join(PARTICLES)}) )?"
_SURNAME = rf"(?:\p{{Lu}}\. ?){{0,2}}{_PARTICLE}(?P<surname>{_NAME})\b"
# The first of two surnames may actually be an unlisted given name. It is treated as a surname.
_SURNAMES = rf"{_SURNAME}(?: (?!(?:{_TITLE})\b|(?:{_GIVEN_NAMES_PLACEHOLDER}) \p{{Lu}}){_SURNAME})?"

# Each named group captures the span to replace for that PII kind. Earlier patterns take precedence.
_PATTERNS = [
    r"(?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,})",
    rf"{_SECRET_LABEL}[\"']? ?[:=] ?[\"']?(?P<secret>[A-Za-z0-9_+/-]{{8,}})",
    rf"\b{_SECRET_PREFIX}(?P<secret>[A-Za-z0-9_-]{{16,}})",
    r"\b(?P<secret>(?=[A-Fa-f]*+[0-9])(?=[0-9]*+[A-Fa-f])[0-9A-Fa-f]{32,}+)\b",
    r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    rf"(?<![\w.])(?P<ipv4>(?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)",
    rf"(?<![\w:])(?P<ipv6>(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}})(?![\w:])",
    r"(?<![\w+]|\d\.)(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
    r"\b(?P<national_id>\d{3}-\d{2}-\d{4})\b",
    r"(?:\+\d{1,3}[ .-]?|(?<!\w))(?P<phone>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})\b",
    r"\+\d{1,3}[ .-](?P<phone>\(?\d(?:\)?[ .-]?\d){6,11})\b",
    r"\+\d{1,3}?(?P<phone>\d{7,10})\b",
    rf"(?<![\w.,-])(?P<street>[0-9]{{1,5}}(?: {_NAME}){{1,3}}?) (?:{_STREET_TYPE})\b",
    rf"\b(?P<given_name>{_GIVEN_NAMES_PLACEHOLDER})(?: (?P<given_name>{_GIVEN_NAMES_PLACEHOLDER}))? {_SURNAMES}",
    rf"\b(?:(?:{_TITLE})\.? ){{1,3}}+(?!(?:{_GIVEN_NAMES_PLACEHOLDER}) {_PARTICLE}\p{{Lu}}){_SURNAMES}",
]
_STANDALONE_NAME = regex.compile(rf"\b{_NAME}\b")

# Mentions never span lines, and every line with a mention matches this much faster RE2 prefilter.
_PREFILTER_TEMPLATE = (
    rf"[\p{{Nd}}@]|{_HEX}:{_HEX}:|{_SECRET_LABEL}|{_SECRET_PREFIX}"
    rf"|(?:{_GIVEN_NAMES_PLACEHOLDER}|(?:{_TITLE})\.?) {_PARTICLE}\p{{Lu}}"
)

# RE2 cannot handle long name lists. Above this limit, the prefilter accepts any name-like word.
_MAX_PREFILTER_NAMES = 500
_ANY_NAME = r"[\p{Lu}\p{Lt}\p{Lo}]\S*"

_NUMERIC_KINDS = ("card", "iban", "national_id", "phone")


class Mention(NamedTuple):
    """A character span of PII. Mentions of the same entity share a canonical ``value``."""

    start: int
    end: int
    kind: str
    value: str


class PiiPatterns(NamedTuple):
    """The full ``mention`` regex and its line-level prefilter pattern, ``clue``."""

    mention: regex.Pattern
    clue: str

    @classmethod
    def knowing(cls, name_lists: Iterable[list[str]]) -> PiiPatterns:
        names = sorted(set(chain.from_iterable(name_lists)))
        names_pattern = _build_trie_pattern(names)
        prefilter = _PREFILTER_TEMPLATE.replace(
            _GIVEN_NAMES_PLACEHOLDER,
            names_pattern if len(names) <= _MAX_PREFILTER_NAMES else _ANY_NAME,
        )
        return cls(
            regex.compile(
                "|".join(_PATTERNS).replace(_GIVEN_NAMES_PLACEHOLDER, names_pattern)
            ),
            prefilter,
        )


def _build_trie_pattern(words: list[str]) -> str:
    """Build a trie-shaped regex from sorted words, so that matching stays fast for long lists."""
    branches = [
        regex.escape(first_char, literal_spaces=True)
        + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), lambda word: word[0])
    ]
    branches += [""] * ("" in words)
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


_DEFAULT_PATTERNS = PiiPatterns.knowing(build_given_name_lists())
PREFILTER_PATTERN = _DEFAULT_PATTERNS.clue


def find_mentions_batch(
    texts: pa.Array, patterns: PiiPatterns = _DEFAULT_PATTERNS
) -> list[list[Mention]]:
    """Run :func:`find_mentions` on a batch, searching only the lines that match the prefilter."""
    mentions = [[] for _ in range(len(texts))]
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, patterns.clue)
    )
    lines_by_text = pc.split_pattern(texts.take(candidate_indices), "\n")
    lines = lines_by_text.flatten()
    line_offsets = lines_by_text.offsets.to_numpy()
    is_candidate = pc.match_substring_regex(lines, patterns.clue).to_numpy(
        zero_copy_only=False
    )
    char_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    for index, start_line, end_line in zip(
        candidate_indices.to_pylist(), line_offsets, line_offsets[1:]
    ):
        line_bounds = pairwise(
            (
                char_offsets[start_line : end_line + 1] - char_offsets[start_line]
            ).tolist()
        )
        search_ranges = compress(line_bounds, is_candidate[start_line:end_line])
        mentions[index] = find_mentions(texts[index].as_py(), search_ranges, patterns)
    return mentions


def find_mentions(
    text: str,
    search_ranges: Iterable[tuple[int, int]] | None = None,
    patterns: PiiPatterns = _DEFAULT_PATTERNS,
) -> list[Mention]:
    """Return the PII mentions in a text, sorted by position.

    A name detected within ``search_ranges`` is also matched wherever it appears on its own.
    """
    search_ranges = search_ranges or [(0, len(text))]
    spans = [
        span
        for bounds in search_ranges
        for span in _iter_matches(patterns.mention, text, *bounds)
    ]
    name_kinds = {
        text[start:end]: kind
        for start, end, kind in spans
        if kind in (GIVEN_NAME, SURNAME)
    }
    if name_kinds:
        gaps = zip(
            [0, *(span[1] for span in spans)], [*(span[0] for span in spans), len(text)]
        )
        matches = [
            match
            for start, end in gaps
            for match in _STANDALONE_NAME.finditer(text, start, end)
        ]
        spans += [
            (*match.span(), name_kinds[match[0]])
            for match in matches
            if match[0] in name_kinds
        ]
    return sorted(
        Mention(start, end, kind, _canonicalize(kind, text[start:end]))
        for start, end, kind in spans
    )


def apply_original_format(original: str, kind: str, value: str) -> str:
    """Format a canonical value with the punctuation, case and digit script of the original."""
    if kind == "secret" or kind == "ipv4":
        return value
    if kind == GIVEN_NAME:
        return value.title()
    value_chars, result = iter(value), []
    for original_char in original:
        new_char = (
            original_char
            if kind in _NUMERIC_KINDS and not original_char.isalnum()
            else next(value_chars, "")
        )
        if original_char.isdecimal() and new_char.isdecimal():
            new_char = chr(ord(original_char) - int(original_char) + int(new_char))
        result.append(new_char.upper() if original_char.isupper() else new_char)
    return "".join([*result, *value_chars])


def _iter_matches(
    pattern: regex.Pattern, text: str, start: int, end: int
) -> Iterator[tuple[int, int, str]]:
    for match in pattern.finditer(text, start, end):
        spans = (
            (*span, kind) for kind in pattern.groupindex for span in match.spans(kind)
        )
        yield from sorted(spans)


def _canonicalize(kind: str, raw_value: str) -> str:
    if kind in _NUMERIC_KINDS:
        return "".join(
            str(unicodedata.decimal(c, c)) for c in raw_value if c.isalnum()
        ).lower()
    return raw_value if kind == "secret" else raw_value.lower()

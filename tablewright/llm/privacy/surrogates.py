"""Generate deterministic, format-preserving surrogates from a secret key."""

from __future__ import annotations

import hmac
import string
import unicodedata
from collections.abc import Iterable, Mapping
from random import Random

from tablewright.llm.privacy.detection import GIVEN_NAME, SURNAME
from tablewright.llm.privacy.names import (
    GENDERED_SUFFIXES,
    LETTER_GROUPS,
    build_given_name_lists,
)

# After this many collisions, the surrogate is extended by one character to widen the value space.
_ATTEMPTS_PER_LENGTH = 4


def generate_surrogate(
    key: bytes,
    kind: str,
    value: str,
    attempt: int,
    successors: Mapping[str, str] | None = None,
) -> str:
    """Return a deterministic canonical surrogate of the same kind and format as ``value``.

    Given names are looked up in ``successors`` (see :func:`build_name_successors`), which defaults
    to the mapping for the built-in names.
    """
    rng = _make_keyed_rng(key, kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind == GIVEN_NAME:
        return (successors or build_name_successors(key, build_given_name_lists()))[
            value
        ]
    if kind == SURNAME:
        suffixes = (
            candidate
            for candidate in GENDERED_SUFFIXES.split()
            if value[1:].endswith(candidate)
        )
        suffix = max(suffixes, key=len, default="")
        return (
            _randomize_characters(value.removesuffix(suffix), rng, extra_length)
            + suffix
        )
    if kind == "email":
        local_part, domain = value.split("@")
        host, tld = domain.rsplit(".", 1)
        # Seed by domain so that addresses sharing a domain also share a surrogate domain.
        new_host = _randomize_characters(
            host, _make_keyed_rng(key, "domain", domain, extra_length)
        )
        return (
            f"{_randomize_characters(local_part, rng, extra_length)}@{new_host}.{tld}"
        )
    if kind == "ipv4":
        ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
        octet_ranges = (
            range(224) if extra_length else ranges_by_length[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.choice(octet_range)) for octet_range in octet_ranges)
    if kind == "card":
        digits = value[0] + _randomize_characters(value[1:-1], rng, extra_length)
        return digits + str(-_luhn_sum(digits + "0") % 10)
    if kind == "iban":
        country = value[:2]
        account = _randomize_characters(value[4:], rng, extra_length)
        checksum_input = int(
            "".join(str(int(char, 36)) for char in f"{account}{country}00")
        )
        return f"{country}{98 - checksum_input % 97:02}{account}"
    if kind in ("ipv6", "secret") and set(value) <= set(string.hexdigits + ":"):
        digits = "0123456789" + ("ABCDEF" if value.isupper() else "abcdef")
        return "".join(
            c if c == ":" else rng.choice(digits) for c in value + "0" * extra_length
        )
    if kind in ("phone", "national_id", "street"):
        first_digit = value[0] if value[0] in "01" else rng.choice("2345678")
        return first_digit + _randomize_characters(value[1:], rng, extra_length)
    return _randomize_characters(value, rng, extra_length)


def build_name_successors(
    key: bytes, name_lists: Iterable[list[str]]
) -> dict[str, str]:
    """Map each name to a unique successor using a keyed cyclic permutation of its list.

    A name that is alone in its list maps to a synthetic name in the same script.
    """
    successors = {}
    for spellings in name_lists:
        names = list(dict.fromkeys(name.lower() for name in spellings))
        _make_keyed_rng(key, GIVEN_NAME, names[0]).shuffle(names)
        successors.update(zip(names, names[1:] + names[:1]))
    for name in [name for name, successor in successors.items() if name == successor]:
        candidate = name
        rng = _make_keyed_rng(key, GIVEN_NAME, name)
        attempt = 0
        while candidate in successors or candidate in successors.values():
            candidate = _randomize_characters(
                name, rng, attempt // _ATTEMPTS_PER_LENGTH
            )
            attempt += 1
        successors[name] = candidate
    return successors


def _make_keyed_rng(key: bytes, *parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))


def _randomize_characters(template: str, rng: Random, extra_length: int = 0) -> str:
    """Randomize digits and letters, preserving each letter's script, case and letter group."""
    pad_char = next((char for char in reversed(template) if char.isalnum()), "0")
    return "".join(
        rng.choice(_get_similar_characters(char))
        for char in template + pad_char * extra_length
    )


def _get_similar_characters(char: str) -> str:
    if char.isdecimal():
        return string.digits
    if not char.isalpha():
        return char
    for letter in (char.lower(), unicodedata.normalize("NFD", char.lower())[0]):
        for group in LETTER_GROUPS:
            if letter in group:
                return group.upper() if char.isupper() else group
    block_start = ord(char) & ~0x7F
    return "".join(
        c
        for c in map(chr, range(block_start, block_start + 0x80))
        if _get_category_and_script(c) == _get_category_and_script(char)
    )


def _get_category_and_script(char: str) -> tuple[str, str]:
    """Return a character's Unicode category and script (the first word of its Unicode name)."""
    return unicodedata.category(char), unicodedata.name(char, "").partition(" ")[0]


def _luhn_sum(digits: str) -> int:
    values = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in values)

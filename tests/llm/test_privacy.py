"""Tests for PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re
import time
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex

from tablewright.llm import jobs
from tablewright.llm.privacy.detection import (
    PREFILTER_PATTERN,
    find_mentions,
    find_mentions_batch,
)
from tablewright.llm.privacy.names import GIVEN_NAMES
from tablewright.llm.privacy.replacement import assign_surrogates, replace_personal_data
from tablewright.llm.privacy.surrogates import generate_surrogate
from tests.llm import corpora
from tests.support import assert_rows_equal, create_df, read_pandas, to_pandas

SECRET_KEY = b"a key for the test"

PII_CASES = {
    "write to Jo.Doe+x@mail.example.com.": [("email", "Jo.Doe+x@mail.example.com")],
    "call +1 (555) 555-0142 now": [("phone", "(555) 555-0142")],
    "or 555.555.0199": [("phone", "555.555.0199")],
    "+44 20 7946 0958, +15555550142": [
        ("phone", "20 7946 0958"),
        ("phone", "5555550142"),
    ],
    "4111 1111 1111 1111;": [("card", "4111 1111 1111 1111")],
    "mistyped 4111111111111112": [("card", "4111111111111112")],
    "from 192.0.2.17.": [("ipv4", "192.0.2.17")],
    "or 2001:db8::8a2e:7334": [("ipv6", "2001:db8::8a2e:7334")],
    "no. 900-12-3456": [("national_id", "900-12-3456")],
    "DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
    'PASSWORD = "notarealone"': [("secret", "notarealone")],
    "ask Ms. O'Quill": [("surname", "O'Quill")],
    "Mr. Peter Vornak": [("given_name", "Peter"), ("surname", "Vornak")],
    "Dr. Zelda Q. Vornak came": [("surname", "Zelda"), ("surname", "Vornak")],
    "Prof. Z. Q. Vornak": [("surname", "Vornak")],
    "Ms. Emma van der Quill": [("given_name", "Emma"), ("surname", "Quill")],
    "Luis Vornak Quill": [
        ("given_name", "Luis"),
        ("surname", "Vornak"),
        ("surname", "Quill"),
    ],
    "Mr Vornak Mrs Quill": [("surname", "Vornak"), ("surname", "Quill")],
    "at 42 Old Blorg Road, on the Main Road": [("street", "42 Old Blorg")],
    "version 1.2.3.4.5 of 2020-01-02 cost 3.14159265358979 at 10:30:15, Anna said": [],
}


def shape(text):
    """Return the text's format as character-class placeholders.

    Each given name or hexadecimal group collapses to a single placeholder.
    """
    given_name_pattern = "|".join(" ".join(GIVEN_NAMES.values()).split())
    placeholders = {
        rf"\b(?:{given_name_pattern})\b": "#",
        r"[0-9a-f]*:[0-9a-f]*": ":",
        r"\p{Ll}": "a",
        r"\p{Lu}": "A",
    }
    for pattern, placeholder in placeholders.items():
        text = regex.sub(pattern, placeholder, text)
    return regex.sub(r"\d", "9", text)


def mask_pii_in_texts(spark, texts, key=SECRET_KEY):
    rows = (
        replace_personal_data(corpora.create_documents_df(spark, texts), key)
        .orderBy("doc_id")
        .collect()
    )
    return [row.text for row in rows], [
        [row.text[a:b] for a, b, _ in row.spans] for row in rows
    ]


@pytest.mark.parametrize("text", PII_CASES)
def test_mentions_are_detected_and_pass_prefilter(text):
    assert [(m.kind, text[m.start : m.end]) for m in find_mentions(text)] == PII_CASES[
        text
    ]
    assert pc.match_substring_regex(pa.array([text]), PREFILTER_PATTERN)[0].as_py()


def test_line_prefilter_does_not_drop_mentions():
    lines = [*PII_CASES, *corpora.EDGE_CASE_TEXTS[1:], "Vornak alone"]
    texts = [
        "\n".join(Random(n_lines).sample(lines, n_lines))
        for n_lines in range(len(lines) + 1)
    ]
    assert find_mentions_batch(pa.array(texts)) == [
        find_mentions(text) for text in texts
    ]
    assert find_mentions_batch(pa.array(["nothing"])) == [[]]


@pytest.mark.parametrize("unit", ["Abcdef", "a.", "a-", "1", "1 ", "a:", "Dr ", "@a"])
def test_long_near_matches_do_not_cause_catastrophic_backtracking(unit):
    start_time = time.process_time()
    find_mentions(f"Mr. {unit * 30_000}_")
    assert time.process_time() - start_time < 5


def test_surrogates_pass_checksum_and_format_validation():
    for attempt in range(12):
        digits = [
            int(d)
            for d in reversed(
                generate_surrogate(SECRET_KEY, "card", "4111111111111111", attempt)
            )
        ]
        assert (
            sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        ) % 10 == 0
        iban = generate_surrogate(SECRET_KEY, "iban", "de89370400440532013000", attempt)
        assert int(iban[4:] + "1314" + iban[2:4]) % 97 == 1
        assert ipaddress.ip_address(
            generate_surrogate(SECRET_KEY, "ipv4", "192.0.2.17", attempt)
        )
    assert ipaddress.ip_address(
        generate_surrogate(SECRET_KEY, "ipv6", "2001:db8::8a2e:7334", 0)
    )


@pytest.mark.parametrize("kind", GIVEN_NAMES)
def test_given_names_are_permuted_within_gender_and_script(kind):
    names = GIVEN_NAMES[kind].lower().split()
    surrogates = [
        generate_surrogate(SECRET_KEY, "given_name", name, 0) for name in names
    ]
    assert sorted(surrogates) == sorted(names)
    assert all(name != surrogate for name, surrogate in zip(names, surrogates))


def test_masking_replaces_values_and_preserves_format_and_script(spark):
    texts = [*PII_CASES, "Ольга Ворнакова, иван@пример.рф", "٥٥٥-٥٥٥-٠١٤٣"]
    masked_texts, surrogates = mask_pii_in_texts(spark, texts)
    for original, masked in zip(texts, masked_texts):
        assert shape(masked) == shape(original)
        assert not any(mention in masked for _, mention in PII_CASES.get(original, []))
    assert regex.fullmatch(
        r"\p{Cyrillic}+ \p{Cyrillic}+ова, [\p{Cyrillic}@]+\.рф", masked_texts[-2]
    )
    assert surrogates[-2][0] in GIVEN_NAMES["cyrillic", "female"].split()
    assert re.fullmatch("[٠-٩-]+", masked_texts[-1]) and masked_texts[-1] != texts[-1]


def test_entity_has_one_surrogate_per_key_regardless_of_formatting(spark):
    texts = [
        "Laura Vornak left. Later Vornak rang, and Laura wrote from lv@example.com",
        "Dr. Vornak, LV@EXAMPLE.COM, other@example.com, +1 (555) 555-0142, 555-555-0142",
    ]
    _, (first, second) = mask_pii_in_texts(spark, texts)
    assert (first[0], first[1], first[1], first[4].upper()) == (
        first[3],
        first[2],
        *second[:2],
    )
    assert first[4].split("@")[1] == second[2].split("@")[1] != "example.com"
    assert re.sub(r"\D", "", second[3]) == re.sub(r"\D", "", second[4])
    assert mask_pii_in_texts(spark, texts[:1])[1] == [first]
    assert mask_pii_in_texts(spark, texts[:1], b"another key")[1] != [first]


def test_surrogates_are_unique_and_avoid_real_values_in_dense_value_space(spark):
    real_ips = [f"1.1.{a}.{b}" for a in range(1, 10) for b in range(1, 10)]
    real_ips += [f"{a}.{ip[2:]}" for a in range(2, 6) for ip in real_ips]
    assert len(
        {generate_surrogate(SECRET_KEY, "ipv4", ip, 0) for ip in real_ips}
        - set(real_ips)
    ) < len(real_ips)
    mentions_df = create_df(
        spark, "kind string, value string", [("ipv4", ip) for ip in real_ips * 2]
    )
    mapping_pdf = to_pandas(assign_surrogates(mentions_df, SECRET_KEY))
    assert sorted(mapping_pdf.value) == sorted(real_ips)
    assert len(set(mapping_pdf.surrogate) - set(real_ips)) == len(real_ips)


def test_edge_case_rows_are_unchanged_unless_they_contain_pii(as_if_large, spark):
    long_text = corpora.generate_text(Random(20), 50_000) + " 😀 "
    docs = corpora.create_edge_case_df(
        spark, [*corpora.EDGE_CASE_TEXTS, long_text + "jo@example.com"]
    )
    result_df = replace_personal_data(docs)
    clean_df = docs.where("text IS NULL OR text NOT LIKE '%@%'").select(
        "doc_id", "text"
    )
    assert_rows_equal(
        result_df.where("n_replaced = 0").select("doc_id", "text"), clean_df
    )
    (text, n_rows), *other_groups = (
        result_df.where("n_replaced = 1").groupBy("text").count().collect()
    )
    assert (n_rows, other_groups) == (3, [])
    assert re.fullmatch(r"(?!jo@example)\w\w@\w{7}\.com", text.removeprefix(long_text))
    assert corpora.get_preserved_columns(result_df) == set(
        corpora.CONFLICTING_COLUMN_NAMES
    ) - {"spans"}


def test_handles_empty_input(spark):
    assert replace_personal_data(corpora.create_documents_df(spark, [])).collect() == []


def test_job_masks_pii_and_leaves_other_documents_unchanged(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|555-\d{4}|(?:\d+\.){3}\d+|(?i:[0-9a-f]{40})"
    )
    result_pdf = to_pandas(jobs.surrogate_texts(spark, sample_dir))
    joined_pdf = read_pandas(sample_dir, "documents").merge(result_pdf, on="doc_id")
    assert len(joined_pdf) == len(result_pdf) and joined_pdf.n_replaced.any()
    for original, masked in zip(joined_pdf.text_x, joined_pdf.text_y):
        pii_values = pii_pattern.findall(original)
        assert (
            not any(value in masked for value in pii_values)
            if pii_values
            else masked == original
        )


def test_job_accepts_large_custom_given_names_table(spark, tmp_path):
    rows = [
        (f"Q{word}", "unknown", "latin")
        for word in corpora.generate_words(Random(25), 10_000)
    ]
    names_by_gender = {
        "m": "KEVIN Jean-Luc Robin Sasha",
        "f": "zelda Yvette Robin Sasha",
        "x": "Solo",
    }
    rows += [
        (name, gender, "latin")
        for gender in names_by_gender
        for name in names_by_gender[gender].split()
    ]
    texts = [
        "Kevin Smith",
        "Dr. Zelda Quill",
        "Robin Quill",
        "Solo Quill",
        "Laura Quill",
    ]
    path = str(tmp_path / "names.parquet")
    create_df(spark, "name string, gender string, script string", rows).write.parquet(
        path
    )
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    create_df(spark, corpora.DOCUMENT_SCHEMA, documents).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.conf.set(jobs.GIVEN_NAMES_SETTING, path)
    try:
        result_pdf = to_pandas(
            jobs.surrogate_texts(spark, str(tmp_path)).orderBy("doc_id")
        )
    finally:
        spark.conf.unset(jobs.GIVEN_NAMES_SETTING)
    given_names, surnames = zip(*(text.split()[-2:] for text in result_pdf.text))
    assert (
        given_names[:3] == ("Jean-Luc", "Yvette", "Sasha") and given_names[3] != "Solo"
    )
    assert given_names[4] in set(GIVEN_NAMES["latin", "female"].split()) - {"Laura"}
    assert not {"Smith", "Quill"} & set(surnames)

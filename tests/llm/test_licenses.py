import re
import textwrap
from itertools import combinations, pairwise
from random import Random

from tablewright.llm import jobs
from tablewright.llm.licenses import templates
from tablewright.llm.licenses.scan import scan_licenses
from tablewright.llm.licenses.templates import LicenseTemplate
from tests.llm import corpora
from tests.support import assert_rows_equal, get_physical_plan, read_pandas, to_pandas


def dice(left, right):
    a, b = (set(pairwise(text.split())) for text in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def test_size_pruning_does_not_drop_matches(spark):
    rng = Random(18)

    def generate_text():
        return " ".join(rng.choices("abcd", k=rng.randint(2, 25)))

    license_templates = [LicenseTemplate(f"L{i}", generate_text()) for i in range(8)]
    texts = [generate_text() for _ in range(300)]
    expected = []
    for doc_id, text in enumerate(texts):
        neg_score, name = min(
            (-dice(text, template_text), name)
            for name, template_text in license_templates
        )
        expected.append(
            (doc_id, name, -neg_score) if -neg_score >= 0.75 else (doc_id, None, None)
        )
    result_df = scan_licenses(
        corpora.create_documents_df(spark, texts), license_templates, threshold=0.75
    )
    assert_rows_equal(result_df.select("doc_id", "license", "dice"), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_detects_embedded_licenses(spark):
    filler = corpora.generate_text(Random(19), 400)
    header = textwrap.indent(
        templates.MIT.replace("Software", "Work", 2), " * ", lambda line: True
    )
    cases = {
        f"/*\n * Copyright 2020 Nobody\n *\n{header}\n */\n{filler}": ["MIT"],
        f"{filler}\n\n{templates.BSD_3_CLAUSE}\n\n{filler}": ["BSD-3-Clause"],
        templates.BSD_2_CLAUSE.lower(): ["BSD-2-Clause"],
        f"{filler}. RELEASED under the MIT Licence! {filler}": ["MIT"],
        f"{filler * 100}\nLicensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "// SPDX-License-Identifier: GPL-2.0\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "GPL-2.0",
        ],
        f"{filler} He had a license to fish under the bridge at MIT.": [],
    }
    result_df = scan_licenses(corpora.create_documents_df(spark, cases))
    assert dict(result_df.select("text", "matches.license").collect()) == cases


def test_edge_case_rows_have_no_matches(spark):
    docs = corpora.create_edge_case_df(spark, corpora.EDGE_CASE_TEXTS)
    result_df = scan_licenses(docs)
    assert_rows_equal(
        result_df.select("license", "dice", "matches"),
        [(None, None, [])] * docs.count(),
    )
    assert corpora.get_preserved_columns(result_df) == set(
        corpora.CONFLICTING_COLUMN_NAMES
    )
    assert scan_licenses(docs.limit(0)).collect() == []
    assert (
        scan_licenses(docs, [LicenseTemplate("short", "One")])
        .where("license IS NOT NULL")
        .isEmpty()
    )


def test_job_detects_notices_without_false_positives(spark, sample_dir):
    matches_pdf = to_pandas(jobs.license_matches(spark, sample_dir))
    joined_pdf = matches_pdf.merge(read_pandas(sample_dir, "documents"))
    assert joined_pdf.license.notna().any()
    assert (
        joined_pdf.license.notna()
        == joined_pdf.text.str.contains("Licens|rights reserved")
    ).all()


def test_detects_long_license_regardless_of_formatting(spark):
    filler = corpora.generate_text(Random(21), 400)
    notice = templates.GNU_NOTICE.format(name="GNU General Public License", version="3")

    def strip_formatting(text):
        return " ".join(re.findall(r"\w+", text))

    cases = {
        f"{filler} {strip_formatting(templates.BSD_3_CLAUSE)} {filler}": [
            "BSD-3-Clause"
        ],
        "\n\n".join([filler, *textwrap.wrap(templates.MIT, 30), filler]): ["MIT"],
        strip_formatting(f"{filler * 50} {notice} {templates.ISC} {filler}"): [
            "GPL-3.0",
            "ISC",
        ],
        f" {filler} ".join(textwrap.wrap(strip_formatting(templates.MIT), 200)): [],
        f"{filler}\nSPDX-License-Identifier: Zlib": [],
    }
    result_df = scan_licenses(corpora.create_documents_df(spark, cases))
    assert dict(result_df.select("text", "matches.license").collect()) == cases


def test_best_span_score_matches_brute_force(spark):
    rng = Random(22)
    vocab = [f"w{i}" for i in range(15)]
    template_words = rng.choices(vocab, k=40)
    template = " ".join(template_words)
    texts = []
    expected = []
    for doc_id in range(60):
        edited_words = [
            word if rng.random() > 0.1 else rng.choice(vocab) for word in template_words
        ]
        words = [
            *rng.choices(vocab, k=doc_id % 20),
            *edited_words,
            *rng.choices(vocab, k=15),
        ]
        spans = (
            " ".join(words[a:b]) for a, b in combinations(range(len(words) + 1), 2)
        )
        best_score = max(dice(span, template) for span in spans)
        texts.append(" ".join(words))
        expected.append((doc_id, best_score if best_score >= 0.8 else None))
    assert 10 < sum(best_score is None for _, best_score in expected) < 50
    result_df = scan_licenses(
        corpora.create_documents_df(spark, texts), [LicenseTemplate("L", template)]
    )
    assert_rows_equal(result_df.select("doc_id", "dice"), expected)


def test_short_notice_matches_mid_sentence_only_with_license_name(spark):
    # The notices, authors and copyright holders are fictional.
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Photo by Jane Doe on Flickr, licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Copyright 2020 Acme, all rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        "Code released under the ISC License, data released under CC0 1.0": [
            "CC0-1.0",
            "ISC",
        ],
        "As we said before, this work is licensed under the Zlib License.": [],
        "As we said before, this work is licensed under CC BY 3.0.": [],
        "Unlike the MIT License that so many others chose, this work is licensed under the law": [],
    }
    result_df = scan_licenses(corpora.create_documents_df(spark, cases))
    assert dict(result_df.select("text", "matches.license").collect()) == cases


def test_each_embedded_template_matches_only_its_own_license(spark):
    filler = corpora.generate_text(Random(23), 40)
    license_templates = templates.build_common_templates()
    texts = [
        " ".join([filler, *re.findall(r"\w+", text), filler])
        for _, text in license_templates
    ]
    result_df = scan_licenses(corpora.create_documents_df(spark, texts)).orderBy(
        "doc_id"
    )
    assert [row.matches for row in result_df.collect()] == [
        [(name, 1.0)] for name, _ in license_templates
    ]


def test_best_short_span_containing_license_name_matches_brute_force(spark):
    rng, template = Random(24), "a b c d e f g h i j"
    vocab = template.split()
    name_bigrams = set(pairwise("hij"))
    texts = []
    expected = []
    for doc_id in range(100):
        edited_words = [
            word if rng.random() > 0.15 else rng.choice(vocab) for word in vocab
        ]
        words = [
            *"uvwxyz",
            *rng.choices(vocab, k=3),
            *edited_words,
            *rng.choices(vocab, k=3),
        ]
        spans = (words[a:b] for a, b in combinations(range(len(words) + 1), 2))
        scores = (
            dice(" ".join(s), template)
            for s in spans
            if name_bigrams <= set(pairwise(s))
        )
        texts.append(" ".join(words))
        expected.append(
            (doc_id, max((score for score in scores if score >= 0.8), default=None))
        )
    assert 20 < sum(best_score is None for _, best_score in expected) < 80
    license_templates = [LicenseTemplate("L", template.replace("h i j", "[[h i j]]"))]
    result_df = scan_licenses(
        corpora.create_documents_df(spark, texts), license_templates
    )
    assert_rows_equal(result_df.select("doc_id", "dice"), expected)

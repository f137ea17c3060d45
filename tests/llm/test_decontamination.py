import re
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, sql
from tablewright.llm.decontamination import (
    WinnowingConfig,
    find_contamination,
    remove_contaminated,
    winnow,
)
from tablewright.llm.words import Words
from tests.llm import corpora
from tests.support import assert_rows_equal, create_df

ITEM_SCHEMA = "item_id bigint, text string"


def find_contamination_brute_force(text, items, window_words):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.lower(text))

    words, hit_positions, matched_ids = tokenize(text), set(), set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        span = min(len(item_words), window_words)
        windows = {
            tuple(item_words[i : i + span])
            for i in range(len(item_words) - span + 1)
            if span
        }
        for start in range(len(words)):
            if tuple(words[start : start + span]) in windows:
                hit_positions |= set(range(start, start + span))
                matched_ids.add(str(item_id))
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    return (
        len(words),
        len(hit_positions),
        [(run[0], run[-1] + 1) for run in runs],
        sorted(matched_ids),
        bool(hit_positions),
    )


def test_winnowing_covers_every_window_with_sparse_fingerprints():
    word_hashes = Words.split(
        pa.array([corpora.generate_text(Random(9), 3000)])
    ).hashes()
    positions = set(winnow(word_hashes, span=10, gram_words=6)[0].tolist())
    assert all(positions & set(range(start, start + 5)) for start in range(2991))
    assert len(positions) < 0.36 * 3000


@pytest.mark.parametrize(
    "settings",
    [WinnowingConfig(), WinnowingConfig(window_words=8, gram_words=2, bitmap_bits=1)],
)
def test_find_contamination_matches_brute_force(full_shuffles, spark, settings):
    rng = Random(10)

    def generate_text(n_words):
        """Generate text from a tiny vocabulary to force many hash ties and near matches."""
        return " ".join(rng.choices(["a", "B,", "é"], [5, 4, 1], k=n_words))

    items = [
        *enumerate(map(generate_text, [7, 8, 9, 10, 11, 14, 30, 30])),
        (10, "é é é"),
        (2, "a " * 12),
    ]
    texts = [generate_text(rng.randrange(60)) for _ in range(150)] + [
        text for _, text in items
    ]
    result_df = find_contamination(
        corpora.create_documents_df(spark, texts),
        create_df(spark, ITEM_SCHEMA, items),
        settings,
    )
    reference_stats = (
        find_contamination_brute_force(text, items, settings.window_words)
        for text in texts
    )
    expected = [(doc_id, *stats) for doc_id, stats in enumerate(reference_stats)]
    assert_rows_equal(result_df.drop("text"), expected)


def test_handles_edge_case_documents_and_items(spark):
    long_text = corpora.generate_text(Random(11), 100_000) + " two"
    docs = corpora.create_edge_case_df(spark, [*corpora.EDGE_CASE_TEXTS, long_text])
    items = create_df(
        spark,
        ITEM_SCHEMA,
        [(1, "TWO"), (1, "two!"), (None, "last"), (2, None), (3, "...")],
    )
    result_df = find_contamination(docs, items)
    contaminated_df = result_df.where("contaminated").select(
        "n_words", "n_hit", "items"
    )
    assert_rows_equal(
        contaminated_df, 3 * [(2, 1, ["1"]), (13, 1, []), (100_001, 1, ["1"])]
    )
    assert corpora.get_preserved_columns(result_df) == set(
        corpora.CONFLICTING_COLUMN_NAMES
    ) - {"n_words", "spans"}
    clean_df = docs.where("text IS NULL OR text NOT RLIKE 'two|last'")
    assert_rows_equal(remove_contaminated(docs, items), clean_df)


def test_handles_empty_documents_or_benchmark(spark):
    docs = corpora.create_documents_df(spark, ["one two"])
    items = create_df(spark, ITEM_SCHEMA, [(1, "two")])
    assert_rows_equal(
        find_contamination(docs, items.limit(0)), [(0, "one two", 2, 0, [], [], False)]
    )
    assert find_contamination(docs.limit(0), items).collect() == []


@pytest.mark.parametrize("tables", ["corpus_dir", "sample_dir"])
def test_job_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    overlap_df = jobs.benchmark_overlap(spark, data_dir)
    corpora.assert_matches_corpus_sql(overlap_df, data_dir, sql.BENCHMARK_OVERLAP)


def test_phrase_shared_by_all_rows_does_not_cause_join_explosion(spark):
    phrase = "which of the following statements about it is true"
    ids_df = spark.range(30_000, numPartitions=3)
    items = ids_df.selectExpr(
        "id AS item_id", f"concat('q', id, ' {phrase} a', id) AS text"
    )
    prefix_expr = "concat(IF(id % 10000 = 7, 'q', 'd'), id)"
    docs = ids_df.selectExpr(
        "id AS doc_id", f"concat({prefix_expr}, ' {phrase} of', id) AS text"
    )
    contaminated_df = find_contamination(docs, items).where("contaminated")
    expected = [(doc_id, 10, [str(doc_id)]) for doc_id in (7, 10_007, 20_007)]
    assert_rows_equal(contaminated_df.select("doc_id", "n_hit", "items"), expected)

    prefixed_text = F.concat(F.lit(f"Say {phrase}. "), "text")
    prefixed_dfs = (df.withColumn("text", prefixed_text) for df in (docs, items))
    assert remove_contaminated(*prefixed_dfs).isEmpty()

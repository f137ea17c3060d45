from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tablewright.llm import jobs, sql
from tablewright.llm.similarity import verification
from tablewright.llm.similarity.components import connected_components
from tablewright.llm.similarity.join import JaccardJoin
from tablewright.llm.similarity.sets import SimilarityConfig
from tablewright.llm.similarity.signatures import choose_size_boundary
from tests.llm import corpora
from tests.support import assert_rows_equal, create_df


def shingles(text, n):
    words = corpora.words_of(corpora.lower(text))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def find_similar_pairs_brute_force(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def generate_near_duplicate_texts():
    """Generate distinct texts with many pairs close to any similarity threshold.

    Includes very short texts, cumulative edits, edits of one original, and prefixes and
    extensions of a shared template.
    """
    rng = Random(12)
    texts = [" ".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(120)]
    texts.append(corpora.generate_text(rng, 60))
    for _ in range(40):
        texts.append(corpora.apply_random_edits(rng, texts[-1], rng.randint(1, 3)))
    original = corpora.generate_text(rng, 150)
    template = corpora.generate_words(rng, 60)
    texts += [
        corpora.apply_random_edits(rng, original, rng.randint(1, 12)) for _ in range(80)
    ]
    texts += [" ".join(template[:length]) for length in range(1, 60, 3)]
    texts += [
        " ".join(template + corpora.generate_words(rng, n % 20)) for n in range(60)
    ]
    return list(dict.fromkeys(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(2, 0.85), None),
        (SimilarityConfig(3, 0.8), 62),
        (SimilarityConfig(2, 0.5), 5),
    ],
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, similarity, boundary
):
    monkeypatch.setattr(verification, "BLOCK_SHINGLES", 4000)
    texts = generate_near_duplicate_texts()
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    pairs = find_similar_pairs_brute_force(sets, similarity.threshold)
    join = JaccardJoin(corpora.create_documents_df(spark, texts), similarity, boundary)
    assert_rows_equal(join.pairs(), pairs)
    expected = zip(
        range(len(sets)), map(len, sets), find_component_roots(len(sets), pairs)
    )
    assert_rows_equal(join.components().drop("text"), expected)


def test_near_duplicates_of_one_text_skip_pairwise_comparison(
    as_if_large, spark, monkeypatch
):
    def fail_if_called(sets):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(verification, "_intersections", fail_if_called)
    rng = Random(13)
    original = corpora.generate_text(rng, 200)
    texts = [corpora.apply_random_edits(rng, original, 1) for _ in range(300)] + [
        original
    ] * 300
    assert_rows_equal(
        JaccardJoin(corpora.create_documents_df(spark, texts)).representatives(),
        [(0, texts[0])],
    )


def test_frequent_shingles_increase_size_boundary(spark):
    def get_boundary(level):
        rows = [
            (size, [(level << 56) + n for n in range(size)]) for size in (4, 20, 100)
        ] * 3000
        sets_df = create_df(spark, "size bigint, shared array<bigint>", rows)
        return choose_size_boundary(sets_df, SimilarityConfig())

    assert (get_boundary(level=3), get_boundary(level=30)) == (4, 20)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(14).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(70, 90)), (95, 95)]
    roots = find_component_roots(100, edges)
    actual = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert_rows_equal(
        actual, [(node, root) for node, root in enumerate(roots) if node != root]
    )


def test_jaccard_join_handles_edge_case_rows(spark):
    long_text = corpora.generate_text(Random(15), 50_000)
    texts = [None, " ", "A b", "a  B", long_text, long_text + " more"]
    docs = corpora.create_edge_case_df(spark, texts)
    join = JaccardJoin(docs)
    components_df = join.components()
    deduplicated_df = join.representatives()
    sizes = [0, 0, 1, 1, 49_996, 49_997]
    roots = [0, 1, 2, 2, 4, 4]
    null_id_rows = zip([None] * 6, sizes, [None, None, *roots[2:]])
    expected = [*zip(range(6), sizes, roots)] * 2 + list(null_id_rows)
    assert_rows_equal(
        components_df.select("doc_id", "n_shingles", "component_id"), expected
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(n,) for n in (0, 0, 1, 1, None, None, 2, 4)]
    )
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        join.copies(), [(doc_id, n) for n in range(2, 6) for doc_id in (n, n, None)]
    )
    assert corpora.get_preserved_columns(components_df) == set(
        corpora.CONFLICTING_COLUMN_NAMES
    )


def test_empty_input_has_no_components(spark):
    assert (
        JaccardJoin(corpora.create_documents_df(spark, [])).components().collect() == []
    )


def test_job_matches_sql(spark, sample_dir):
    components_df = jobs.jaccard_components(spark, sample_dir)
    corpora.assert_matches_corpus_sql(components_df, sample_dir, sql.JACCARD_COMPONENTS)

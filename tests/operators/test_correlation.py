import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators.statistics import correlation, pair_sums, ranks
from tests.support import (
    NAN,
    assert_rows_equal,
    get_max_partition_fraction,
    numbers,
    get_physical_plan,
    to_pandas,
)


@pytest.fixture(scope="module")
def gappy():
    rng = np.random.default_rng(2)
    x = rng.normal(size=500)
    pdf = pd.DataFrame(
        {
            "x": x,
            "follows": x + rng.normal(size=500),
            "far": 1e9 + np.round(-x + rng.normal(size=500)),
            "tied": np.where(np.arange(500) % 3, rng.normal(250, 0.1, 500), 250),
        }
    )
    return pdf.mask(rng.random(pdf.shape) < 0.2)


def test_corr_matrix_uses_pairwise_complete_rows(spark, gappy):
    matrix = to_pandas(correlation.corr_matrix(numbers(spark, **gappy)))
    r, n = (matrix.pivot(index="col_a", columns="col_b", values=v) for v in ("r", "n"))
    expected = (gappy - gappy.min()).corr().loc[r.index, r.columns]
    assert r.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-8)
    assert (r.to_numpy() == r.to_numpy().T).all()
    assert n.loc["x", "far"] == len(gappy[["x", "far"]].dropna())


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    df = numbers(
        spark,
        a=[1e9, *[0.1] * 30],
        b=[None, *range(30)],
        twice_b=[NAN, *range(0, 60, 2)],
        two_rows=[None, 5, 3, *[None] * 28],
        empty=[None] * 31,
    )
    pairs = [("a", "b"), ("b", "twice_b"), ("b", "two_rows"), ("b", "empty")]
    expected_stats = [
        (30, None, None),
        (30, 1.0, 0.0),
        (2, -1.0, None),
        (0, None, None),
    ]
    expected = [pair + stats for pair, stats in zip(pairs, expected_stats)]
    assert_rows_equal(correlation.pearson_tests(df, pairs), expected, tolerance=0)


def test_correlation_supports_special_column_names_and_mixed_numeric_types(spark):
    df = spark.range(5).selectExpr("CAST(id AS DECIMAL(4, 1)) AS `a.b`", "-id AS `c d`")
    assert_rows_equal(
        correlation.significant_correlations(df), [("c d", "a.b", 5, -1.0, 0.0)]
    )


def test_merged_batch_sums_match_full_dataset_sums(gappy):
    values = gappy.to_numpy().T.copy()
    values[0, :100] = NAN
    merged = pair_sums.merge(*map(pair_sums.sum_pairs, np.hsplit(values, [100])))
    for actual, expected in zip(merged, pair_sums.sum_pairs(values)):
        assert actual == pytest.approx(expected)
    reverse_merged = pair_sums.merge(
        *map(pair_sums.sum_pairs, np.hsplit(values, [100])[::-1])
    )
    assert np.array(reverse_merged) == pytest.approx(np.array(merged))


def test_returns_only_significant_pairs_without_duplicates(spark, gappy):
    pairs_df = correlation.significant_correlations(numbers(spark, **gappy), alpha=1e-4)
    expected = [("follows", "x"), ("far", "x"), ("far", "follows")]
    assert_rows_equal(pairs_df.select("col_a", "col_b"), expected)


def test_target_correlations_are_ranked_by_absolute_value(spark):
    df = numbers(
        spark,
        flat=[1] * 5,
        weak=[1, 3, 2, 5, 4],
        strong=[5, 4, 3, 1, 2],
        y=[1, 2, 3, 4, 5],
    )
    ranked_df = correlation.target_correlations(df, "y").drop("n", "p_value")
    assert_rows_equal(
        ranked_df,
        [("y", 1.0, 1), ("strong", -0.9, 2), ("weak", 0.8, 3), ("flat", None, 4)],
    )


@pytest.mark.parametrize("within", [[], ["group"]])
def test_ties_get_average_rank(at_any_size, spark, gappy, within):
    pdf = gappy.assign(group=[1, 1, 1, 2, None] * 100, id=range(500)).astype(float)
    columns = ["far", "tied"]
    expected = pdf.dropna(subset=columns + within).copy()
    expected[columns] = (expected.groupby(within) if within else expected)[
        columns
    ].rank()
    assert_rows_equal(
        to_pandas(ranks.mid_ranks(numbers(spark, **pdf), columns, within)), expected
    )


def test_ranking_spreads_skewed_value_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranks, "MIN_CROWDED_SIZE", 8)
    value = F.when(F.col("id") % 3 == 0, 250.0).otherwise(250 + F.col("id") / 1e4)
    df = spark.range(0, 3000, numPartitions=8).select(value.alias("x"))
    ranked_df = ranks.mid_ranks(df, ["x"]).where("x > 0")
    assert get_physical_plan(ranked_df).count("- Exchange") == 1
    assert get_max_partition_fraction(ranked_df) < 1 / 4


def test_low_cardinality_column_is_ranked_without_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 9).alias("x"))
    assert "- Exchange" not in get_physical_plan(ranks.mid_ranks(df, ["x"]))


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        ([1, 2, 2, 4, 5, None], [1, 3, 2, 5, 4, 9], (5, 0.872081599, 0.053854218)),
        ([0.0, -0.0, 1, 1e300], [3, 3, 2, 1], (4, -1.0, 0.0)),
        ([1, 2], [1, 2], (2, 1.0, None)),
        ([1, 1, 1], [1, 2, 3], (3, None, None)),
        ([NAN], [1], (0, None, None)),
    ],
)
def test_spearman_rank_correlation(spark, x, y, expected):
    assert_rows_equal(
        correlation.spearman_test(numbers(spark, x=x, y=y), "x", "y"), [expected], 1e-7
    )

"""Pearson and Spearman correlation, with p-values."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    named,
    number,
    quote_identifiers,
)
from tablewright.functions.moments import variance
from tablewright.functions.schema import resolve_measure_columns, require_columns
from tablewright.functions.significance import ALPHA, correlation_p_value
from tablewright.operators.relational.ordering import ascending, head
from tablewright.operators.statistics.comoments import (
    PERFECT_CORRELATION_THRESHOLD,
    CoMoments,
)
from tablewright.operators.statistics.ranks import mid_ranks
from tablewright.workspace import create_small_df


def pearson_tests(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return ``n``, Pearson's ``r`` and a two-sided ``p_value`` per ``col_a``, ``col_b`` pair.

    Each pair uses the rows where both of its columns are non-null (pairwise deletion). ``r`` is
    null if either column is constant over those rows. All pairs are computed in a single pass.
    """
    pairs = list(pairs)
    moments = CoMoments.of(
        df, list(dict.fromkeys(name for pair in pairs for name in pair))
    )
    column_index = {name: index for index, name in enumerate(moments.columns)}
    rows = []
    for a, b in pairs:
        n = moments.n[column_index[a], column_index[b]]
        r = moments.r[column_index[a], column_index[b]]
        rows.append({"col_a": a, "col_b": b, "n": n, "r": None if math.isnan(r) else r})
    corr_df = create_small_df(
        df.sparkSession, rows, "col_a string, col_b string, n bigint, r double"
    )
    return corr_df.withColumn("p_value", correlation_p_value(F.col("r"), F.col("n")))


def corr_matrix(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Run :func:`pearson_tests` on every ordered pair of measure columns."""
    return pearson_tests(df, product(resolve_measure_columns(df, columns), repeat=2))


def significant_correlations(
    df: DataFrame, columns: ColumnNames | None = None, alpha: float = ALPHA
) -> DataFrame:
    """Return the pairs in the matrix's lower triangle whose p-value is below ``alpha``.

    No multiple-testing correction is applied.
    """
    pairs = [
        (later, earlier)
        for earlier, later in combinations(resolve_measure_columns(df, columns), 2)
    ]
    return pearson_tests(df, pairs).where(F.col("p_value") < alpha)


def target_correlations(
    df: DataFrame, target: str, columns: ColumnNames | None = None
) -> DataFrame:
    """Rank the measure columns, and ``target`` itself, by absolute correlation with ``target``."""
    names = dict.fromkeys([*resolve_measure_columns(df, columns), target])
    corr_df = pearson_tests(df, [(name, target) for name in names]).drop("col_b")
    corr_df = corr_df.withColumnsRenamed({"col_a": "column_name", "r": "corr_coef"})
    sort_order = [F.abs("corr_coef").desc_nulls_last(), ascending("column_name")]
    return head(corr_df, sort_order, n=len(names))


def spearman_test(df: DataFrame, x: str, y: str, by: ColumnNames = ()) -> DataFrame:
    """Return ``n``, Spearman's ``rho`` and a two-sided ``p_value``, overall or per group.

    Ties receive their average rank. ``rho`` is null if either column is constant.
    """
    require_columns(df, [x, y, *as_list(by)])
    points_df = df.select(*quote_identifiers(by), *named(_x=number(x), _y=number(y)))
    stddev_product = F.sqrt(variance(F.col("_x")) * variance(F.col("_y")))
    raw_rho = F.try_divide(F.covar_pop("_x", "_y"), stddev_product)
    rho = F.when(
        F.abs(raw_rho) > PERFECT_CORRELATION_THRESHOLD, F.signum(raw_rho)
    ).otherwise(raw_rho)
    return (
        mid_ranks(points_df, ["_x", "_y"], within=by)
        .groupBy(*quote_identifiers(by))
        .agg(*named(n=F.count("*"), rho=rho))
        .withColumn("p_value", correlation_p_value(F.col("rho"), F.col("n")))
    )

import math

import pytest

from tablewright.plans.transactions import jobs
from tablewright.sources.catalog import TRANSACTIONS
from tests import brute_force
from tests.odd_tables import HOT_PARCEL_ID
from tests.support import assert_rows_equal, read_pandas, to_pandas


@pytest.fixture(scope="module")
def sales(odd_dir):
    return read_pandas(odd_dir, TRANSACTIONS)


def test_train_test_split_samples_rows_uniformly(spark, odd_dir, sales, outputs):
    rows = to_pandas(jobs.train_test_split(spark, odd_dir, output_dir=outputs.folder))
    is_test = rows.split == "test"
    assert_rows_equal(rows.drop(columns="split"), sales)
    assert is_test.sum() == math.ceil(len(sales) * 3 / 10)
    assert is_test[rows.parcelid == HOT_PARCEL_ID].mean() == pytest.approx(
        0.3, abs=0.08
    )
    assert_rows_equal(outputs.splits(), rows)


def test_approx_distinct_counts_are_within_tolerance(spark, odd_dir, sales):
    result = to_pandas(jobs.approx_distinct_counts(spark, odd_dir)).set_index(
        "column_name"
    )
    assert result.non_null.to_dict() == sales.count().to_dict()
    assert result.approx_distinct.to_dict() == pytest.approx(
        sales.nunique().to_dict(), rel=0.02
    )


def test_approx_outlier_trim_is_consistent_with_reported_quartiles(
    spark, odd_dir, sales, outputs
):
    steps = jobs.approx_outlier_trim(spark, odd_dir, 0.02, outputs.folder).collect()
    assert [step.column_name for step in steps] == ["saleprice", "estimate", "logerror"]
    for step in steps:
        values = sales[step.column_name]
        fence_offset = 1.5 * (step.q3 - step.q1)
        assert (step.rows_in, step.n) == (len(values), values.count())
        assert brute_force.is_approx_quantile(values, step.q1, 0.25, 0.02)
        assert brute_force.is_approx_quantile(values, step.q3, 0.75, 0.02)
        assert (step.lower_fence, step.upper_fence) == (
            step.q1 - fence_offset,
            step.q3 + fence_offset,
        )
        sales = sales[
            values.between(step.lower_fence, step.upper_fence, inclusive="neither")
        ]
        assert step.rows_out == len(sales)
    assert_rows_equal(outputs.table("trimmed"), sales)

import math

import pytest

from tablewright.errors import MissingColumnError
from tablewright.plans.passengers import jobs
from tablewright.sources.catalog import PASSENGERS
from tests import brute_force
from tests.support import read_pandas, to_pandas


@pytest.fixture(scope="module")
def passengers(odd_dir):
    return read_pandas(odd_dir, PASSENGERS)


def test_sparse_column_is_null_in_result_and_dropped_from_output(
    spark, odd_dir, outputs
):
    prepared = jobs.passenger_data_prep(
        spark, odd_dir, remove=["class"], output_dir=outputs.folder
    )
    result = to_pandas(prepared)
    assert result.deck.isna().all()
    assert set(result) - set(outputs.table("clean")) == {"deck"}
    assert outputs.table("before/nulls_by_col").column_name[0] == "deck"


def test_removing_unknown_column_raises(spark, odd_dir):
    with pytest.raises(MissingColumnError, match="cabin"):
        jobs.passenger_data_prep(spark, odd_dir, remove=["cabin"])


def test_outlier_report_counts_match_output_distances(
    spark, odd_dir, passengers, outputs
):
    report = jobs.passenger_outlier_report(spark, odd_dir, outputs.folder).collect()
    distances = outputs.table("passengers").drop(columns=passengers.columns)
    expected = {f"{row.column_name}_outliers_upper": row.n_outliers for row in report}
    assert (distances > 0).sum().to_dict() == expected


def test_one_hot_columns_match_indicator_arrays(spark, odd_dir, outputs):
    indicators_by_id = dict(
        jobs.one_hot(spark, odd_dir, outputs.folder).drop("hot_names").collect()
    )
    encoded = outputs.table("encoded").set_index("passenger_id")
    assert list(encoded)[:7] == [
        "survived",
        "pclass",
        "age",
        "sibsp",
        "parch",
        "fare",
        "alone",
    ]
    assert (
        dict(zip(encoded.index, encoded.iloc[:, 7:].to_numpy().tolist()))
        == indicators_by_id
    )


def test_ranks_classifiers_by_holdout_balanced_accuracy(
    spark, odd_dir, passengers, outputs
):
    leaderboard = to_pandas(
        jobs.compare_classifiers(spark, odd_dir, output_dir=outputs.folder)
    )
    leaderboard = leaderboard.set_index("model")
    predictions = outputs.table("models/predictions")
    accuracy = (
        (predictions.prediction == predictions.survived)
        .groupby(predictions.model)
        .mean()
    )
    n_test = math.ceil(passengers.survived.count() * 3 / 10)

    assert leaderboard.position.tolist() == list(range(1, 8))
    assert leaderboard.balanced_accuracy.is_monotonic_decreasing
    assert (
        set(leaderboard.n_test)
        == set(leaderboard.tp + leaderboard.fp + leaderboard.tn + leaderboard.fn)
        == {n_test}
    )
    assert leaderboard.accuracy.to_dict() == pytest.approx(accuracy.to_dict())
    assert leaderboard.loc["baseline", ["balanced_accuracy", "roc_auc"]].tolist() == [
        0.5,
        0.5,
    ]
    assert leaderboard.roc_auc.drop("baseline").min() > 0.65
    assert leaderboard.accuracy.max() > 0.75

    labelled = passengers[passengers.survived.isin([0, 1])].set_index("passenger_id")
    is_test = labelled.index.isin(predictions.passenger_id)
    reference_accuracy = brute_force.compute_logistic_accuracy(
        labelled.drop(columns="survived"), labelled.survived, is_test
    )
    assert leaderboard.accuracy.max() >= reference_accuracy - 0.03

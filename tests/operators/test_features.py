import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array

from tablewright.operators.features.encoding import IndicatorEncoder
from tablewright.operators.features.imputation import MedianImputer
from tablewright.operators.features.scaling import RangeScaler
from tablewright.operators.features.vectors import Vectorizer
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import NAN, assert_rows_equal, create_df, numbers


def test_imputer_fills_missing_values_with_exact_training_median(spark):
    train_df = numbers(spark, x=[1, 2, 3, 10, None], empty=[None] * 5)
    imputer = MedianImputer(inputCols=["x", "empty"]).fit(train_df)
    assert imputer.medians == {"x": 2.5, "empty": None}
    imputed_df = imputer.transform(
        numbers(spark, x=[None, NAN, 0], empty=[7, NAN, None])
    )
    assert_rows_equal(imputed_df, [(2.5, 7.0), (2.5, None), (0.0, None)])


def test_scaler_uses_training_bounds_without_clipping(spark):
    train_df = numbers(spark, x=[10, 20, NAN], flat=[5, 5, 5], empty=[None] * 3)
    scaler = RangeScaler(inputCols=train_df.columns).fit(train_df)
    assert scaler.bounds == {"x": (10, 20), "flat": (5, 5)}
    scaled_df = scaler.transform(
        numbers(spark, x=[5, 30, NAN], flat=[5, 7, None], empty=[1, 2, 3])
    )
    assert_rows_equal(
        scaled_df, [(-0.5, 0.0, None), (2.0, 2.0, None), (None, None, None)]
    )


def test_fitted_pipeline_can_be_saved_and_loaded(spark, tmp_path):
    df = create_df(spark, "x double, kind string", [(0, "b"), (None, "a"), (8, None)])
    stages = [
        MedianImputer(inputCols=["x"]),
        RangeScaler(inputCols=["x"], suffix="_scaled"),
        IndicatorEncoder(),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "model"))
    transformed_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert transformed_df.columns == ["x", "x_scaled", "kind_a", "kind_b"]
    assert_rows_equal(
        transformed_df, [(0.0, 0.0, 0, 1), (4.0, 0.5, 1, 0), (8.0, 1.0, 0, 0)]
    )


def test_encoder_accepts_arbitrary_strings_as_levels(spark):
    df = create_df(
        spark, "id int, t string", enumerate([*EDGE_CASE_TEXTS, "a.b`c", None])
    )
    levels = sorted([*EDGE_CASE_TEXTS, "a.b`c"])
    encoder = IndicatorEncoder().fit(df)
    flags = {i: [int(text == level) for level in levels] for i, text in df.collect()}
    names = {i: [] if text is None else [f"t_{text}"] for i, text in df.collect()}
    assert_rows_equal(encoder.transform(df), [(i, *flags[i]) for i in flags])
    assert_rows_equal(
        encoder.as_lists(df, keep="id"), [(i, flags[i], names[i]) for i in flags]
    )


def test_indicator_names_differing_only_in_case_can_be_written_to_parquet(
    spark, tmp_path
):
    df = create_df(
        spark, "sex string, sex_male int", [("male", 7), ("Male", 7), ("MALE", 7)]
    )
    IndicatorEncoder().fit(df).transform(df).write.parquet(str(tmp_path / "wide"))
    loaded_df = spark.read.parquet(str(tmp_path / "wide"))
    assert loaded_df.columns == [
        "sex_male",
        "sex_MALE__2",
        "sex_Male__3",
        "sex_male__4",
    ]
    assert_rows_equal(loaded_df, [(7, 1, 0, 0), (7, 0, 1, 0), (7, 0, 0, 1)])


def test_drop_first_removes_first_level_in_numeric_order(spark):
    train_df = create_df(
        spark, "code int, single string", [(9, "x"), (10, "x"), (100, None)]
    )
    encoder = IndicatorEncoder(inputCols=train_df.columns, dropFirst=True).fit(train_df)
    assert encoder.levels == {"code": ["10", "100"], "single": []}
    test_df = create_df(
        spark, "code int, single string", [(9, "x"), (10, "y"), (5, "")]
    )
    assert_rows_equal(
        encoder.as_lists(test_df), [([0, 0], []), ([1, 0], ["code_10"]), ([0, 0], [])]
    )


def test_encoder_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="over 5 levels"):
        IndicatorEncoder(inputCols=["id"], maxLevels=5).fit(spark.range(6))


def test_vectorizer_keeps_rows_with_missing_values_or_unseen_levels(spark):
    schema = "x double, flat double, empty double, kind string"
    train_df = create_df(
        spark, schema, [(1, 4, None, "a"), (3, 4, None, "a"), (None, 4, None, "b")]
    )
    vectorizer = Vectorizer(inputCols=train_df.columns).fit(train_df)
    test_df = create_df(
        spark, schema, [(4, 4, 1, "a"), (NAN, None, None, "b"), (2, 6, 1, "unseen")]
    )
    vectors = (
        vectorizer.transform(test_df).select(vector_to_array("features")).collect()
    )
    assert [vector for (vector,) in vectors] == [
        [2, 0, 0, 1, 0],
        [0, 0, 0, 0, 1],
        [0, 2, 0, 0, 0],
    ]


def test_vectorizer_encodes_all_levels_sparsely_and_enforces_max_levels(spark):
    df = create_df(
        spark, "kind string", [(text,) for text in ["", *map(str, range(999)), None]]
    )
    vectorizer = Vectorizer(inputCols=["kind"])
    vectors = [row.features for row in vectorizer.fit(df).transform(df).collect()]
    indices = sorted(vector.indices.tolist() for vector in vectors)
    assert indices == [[], *([index] for index in range(1000))]
    with pytest.raises(ValueError, match="over 999 levels"):
        Vectorizer(inputCols=["kind"], maxLevels=999).fit(df)

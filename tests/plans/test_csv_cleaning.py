import pytest

from tablewright.plans.csv_cleaning import clean_csv
from tablewright.sources.catalog import PROPERTIES
from tests.support import assert_rows_equal, read_pandas


def profile_columns(stage, pdf):
    for name, values in pdf.items():
        counts = (len(pdf), int(values.isna().sum()))
        if values.dtype == object:
            yield stage, name, "text", *counts, values.nunique(), *[None] * 7
        else:
            stats = [
                None if x != x else x
                for x in values.astype(float).describe().tolist()[1:]
            ]
            yield stage, name, "number", *counts, None, *stats


def test_clean_csv_matches_pandas(spark, odd_dir, tmp_path, outputs):
    column_threshold, row_threshold = 0.6, 0.8
    source = read_pandas(odd_dir, PROPERTIES)
    source.to_csv(tmp_path / "given.csv", index=False, lineterminator="\r\n")
    raw = source.mask(source.isin(["", "NA"])).replace("\r\n", "\n", regex=True)
    cleaned = raw.dropna(axis=1, thresh=round(column_threshold * len(raw)))
    cleaned = cleaned.dropna(thresh=round(row_threshold * cleaned.shape[1]))
    stages = {"raw": raw, "cleaned": cleaned, "complete": cleaned.dropna()}

    result = clean_csv(
        spark,
        str(tmp_path / "given.csv"),
        column_threshold,
        row_threshold,
        outputs.folder,
    )
    assert_rows_equal(
        result, [row for item in stages.items() for row in profile_columns(*item)], 1e-7
    )
    assert_rows_equal(outputs.table("cleaned"), cleaned)
    assert_rows_equal(outputs.table("complete_cases"), stages["complete"])
    histogram_totals = (
        outputs.table("histograms").groupby("column_name").n.agg(["size", "sum"])
    )
    assert set(histogram_totals.itertuples(index=False)) == {
        (5, len(stages["complete"]))
    }
    assert set(outputs.table("boxes").column_name) == set(histogram_totals.index)
    assert len(outputs.table("before/nulls_by_row")) == len(raw)


@pytest.mark.parametrize(
    ("content", "kind", "n_rows"), [("a,b\n", "number", 0), ("a,b\nx,y\n", "text", 1)]
)
def test_handles_header_only_and_text_only_files(
    spark, tmp_path, outputs, content, kind, n_rows
):
    (tmp_path / "given.csv").write_text(content)
    result = clean_csv(spark, str(tmp_path / "given.csv"), output_dir=outputs.folder)
    assert_rows_equal(
        result.select("kind", "n_rows", "n_missing", "mean"),
        [(kind, n_rows, 0, None)] * 6,
    )

import pandas as pd

from tablewright.llm import __main__ as command_line
from tests.support import read_pandas


def test_job_writes_one_row_per_document(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["token_counts", corpus_dir, "--output-dir", str(tmp_path)])
    output_pdf = pd.read_parquet(tmp_path / "result")
    assert (
        sorted(output_pdf.doc_id)
        == read_pandas(corpus_dir, "documents").doc_id.tolist()
    )

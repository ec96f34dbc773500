"""Tests for running a corpus query from the command line."""

from __future__ import annotations

from contextlib import nullcontext

from tests.llm import corpus
from txflow.llm import __main__ as command_line
from txflow.llm import tables


def test_writes_query_result_as_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda: nullcontext(spark))
    data_dir = corpus.get_sample_dir()
    output_dir = str(tmp_path / "texts")
    command_line.main(["page_texts", data_dir, output_dir])
    assert (
        spark.read.parquet(output_dir).count()
        == tables.read(spark, data_dir, "pages").count()
    )

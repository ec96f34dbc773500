"""Tests for the five pipeline stages, individually and end to end."""

from __future__ import annotations

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    prose,
    to_sorted_tuples,
)
from tests.llm.test_packing import count_sequences
from tests.llm.test_tokens import expected_token_ids
from txflow.sources.scratch import materialize

BENCHMARK_ITEM = prose(900, 40)
BOILERPLATE_LINE = "This is a notice that all of the sites carry."


def write_benchmark(spark, data_dir) -> None:
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 100 + 40 * doc_id) for doc_id in range(20)}
    rows = [
        *(
            (doc_id, f"{text}\n{BOILERPLATE_LINE}", f"site {doc_id % 6}")
            for doc_id, text in clean_texts.items()
        ),
        (30, "made up spam " * 50, "site 0"),
        *((40 + site, clean_texts[3], f"site {site}") for site in range(6)),
        (50, replace_words(clean_texts[9], [7, 200], ""), "site 0"),
        (60, f"{prose(60)} {BENCHMARK_ITEM}", "site 0"),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(spark, tmp_path)

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    clean_texts[0] += f"\n{BOILERPLATE_LINE}"
    token_counts = {
        doc_id: len(expected_token_ids(text)) for doc_id, text in clean_texts.items()
    }
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts
    assert (
        count_sequences(packed_df.collect(), 1024)
        <= sum(token_counts.values()) / 1024 + 2
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    conflicting_names = [
        "kept",
        "quality",
        "n_removed",
        "n_lines",
        "contaminated",
        "length",
    ]
    input_df = docs = corpus.with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), *conflicting_names
    )
    assert to_sorted_tuples(
        corpus_pipeline.strip_boilerplate(spark, input_df, str(tmp_path))
    ) == to_sorted_tuples(input_df)

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes and set(docs.collect()) <= set(
            input_df.collect()
        )
    first_pieces_df = pack(spark, docs, str(tmp_path)).filter("piece = 0")
    assert to_sorted_tuples(first_pieces_df, "doc_id") == to_sorted_tuples(
        [(-7,), (4,), (5,), (5,), (2**62,), (None,)]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

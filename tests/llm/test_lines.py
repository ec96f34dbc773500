"""Tests for removing boilerplate lines that appear on many sites."""

from __future__ import annotations

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, to_sorted_tuples
from txflow.llm import queries
from txflow.llm.lines import remove_boilerplate


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "own\nbanner\n\npair\nbanner", "a"),
        (2, "  banner\r\npair\n", "b"),
        (3, "banner", None),
        (4, "Banner\n\nslogan", ""),
        *((doc_id, "slogan\npair", "a") for doc_id in range(5, 50)),
    ]
    cleaned_df = remove_boilerplate(make_documents(spark, rows), min_sites=3).filter(
        "doc_id <= 5"
    )
    assert to_sorted_tuples(cleaned_df, "doc_id", "text", "n_lines", "n_removed") == [
        (1, "own\n\npair", 5, 2),
        (2, "pair\n", 3, 1),
        (3, "", 1, 1),
        (4, "Banner\n\nslogan", 3, 0),
        (5, "slogan\npair", 2, 0),
    ]


def test_threshold_is_exact_despite_sketch_error(spark):
    # Line n appears on n sites. With 256 registers, sketch estimates are off by several percent.
    rows = [
        (site, "\n".join(f"line {n}" for n in range(site + 1, 401)), f"site {site}")
        for site in range(400)
    ]
    cleaned_df = remove_boilerplate(
        make_documents(spark, rows), min_sites=200, sketch_bits=8
    )
    assert cleaned_df.filter("doc_id = 0").first().text == "\n".join(
        f"line {n}" for n in range(1, 200)
    )


def test_keep_first_retains_shared_line_in_first_document(spark):
    rows = [(7, "story\nx", "a"), (3, "story\ny", "b"), (None, "story\nz", "c")]
    cleaned_df = remove_boilerplate(
        make_documents(spark, rows), min_sites=3, keep_first=True
    )
    assert to_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (3, "story\ny"),
        (7, "x"),
        (None, "z"),
    ]


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    long_text = "\n".join(f"{i}\nad" for i in range(30_000))
    rows = [*EDGE_CASE_ROWS, (9, long_text, "a"), (10, "ad", "b"), (10, "ad", "b")]
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, rows), "site", "line", "places", "N_REMOVED"
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=2)
    expected = [
        *((doc_id, text, 0, "mine") for doc_id, text in EDGE_CASE_ROWS),
        (9, long_text.replace("\nad", ""), 30_000, "mine"),
        *[(10, "", 1, "mine")] * 2,
    ]
    assert to_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_removed", "places"
    ) == to_sorted_tuples(expected)
    assert remove_boilerplate(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = corpus.get_sample_dir("sf0.01")
    cleaned_df = queries.texts_without_boilerplate(spark, data_dir)
    assert (
        cleaned_df.columns,
        to_sorted_tuples(cleaned_df),
    ) == corpus.run_reference_query("texts_without_boilerplate", data_dir)
    assert not cleaned_df.filter("n_removed > 0").isEmpty()
    assert not corpus.uses_python_udf(cleaned_df)

"""Tests for quality metrics, the label model and quality filtering."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, to_sorted_tuples
from txflow.llm import label_model, quality, queries, tables

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text: str | None) -> tuple:
    words = corpus.split_words(text, fold=False)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_python_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a", "a", "b", "A", "#<", "\n", "\n"]
    random_texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(80)
    ]
    boundary_texts = [
        f"a b c d e {prose(1, n_filler_words)} a b c d e" for n_filler_words in (39, 40)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*random_texts, *boundary_texts, "spam " * 30_000], 100),
    ]
    scored_df = quality.score_quality(make_documents(spark, rows))
    expected = [(doc_id, *expected_metrics(text)) for doc_id, text in rows]
    assert to_sorted_tuples(scored_df, "doc_id", *BASE_COLUMNS) == to_sorted_tuples(
        expected
    )
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_tolerates_one_failed_rule_but_rejects_on_multiple(spark):
    # Synthetic low-quality texts: all caps, keyword lists and symbol-heavy text.
    low_quality_texts = [
        variant
        for seed in range(8)
        for variant in (
            prose(seed).upper().replace(" ", "!! "),
            " | ".join(word for word in prose(seed).split() if len(word) > 4),
            prose(seed).replace(" ", "$$$ "),
        )
    ]
    unpunctuated = prose(999, 200).replace(".", "")
    texts = [
        unpunctuated,
        *(prose(seed) for seed in range(100, 200)),
        *low_quality_texts,
    ]
    scored_rows = (
        quality.score_quality(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert scored_rows[0].objections == ["sentences"]
    assert [row.kept for row in scored_rows] == [True] * 101 + [False] * len(
        low_quality_texts
    )


def test_high_accuracy_rules_reject_rare_low_quality_pattern(spark):
    # Synthetic low-quality texts: many that repeat a single word, and one with every word tripled.
    tripled_text = " ".join(f"{word} {word} {word}" for word in prose(0).split())
    texts = [
        tripled_text,
        *(f"spam{seed} " * 200 for seed in range(50)),
        *map(prose, range(500)),
    ]
    scored_df = quality.score_quality(make_documents(spark, enumerate(texts)))
    assert to_sorted_tuples(
        scored_df.filter("NOT kept AND NOT base_failed"), "doc_id"
    ) == [(0,)]


def test_keeps_all_documents_in_clean_corpus(spark):
    short_text = "The rooms 12, 14 and 16 are open 9:00 - 17:30 on 1.5."
    docs_df = make_documents(
        spark,
        enumerate([short_text, *(prose(seed, 10 + 7 * seed) for seed in range(60))]),
    )
    assert quality.filter_by_quality(docs_df).count() == 61


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = [0.95, 0.85, 0.75, 0.9, 0.6]

    def simulate_votes(true_label: int) -> list[int]:
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return [vote * (rng.random() < 0.8) for vote in votes]

    rows = [(simulate_votes(1 if rng.random() < 0.7 else -1),) for _ in range(20_000)]
    votes_df = spark.createDataFrame(rows, "votes array<int>")
    model = label_model.fit(
        votes_df, [col("votes")[rule_index] for rule_index in range(5)]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(accuracies, abs=0.03)
    assert model.on_bad == pytest.approx(accuracies, abs=0.03)


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "KEPT", "n_words", "document"
    )
    assert (
        to_sorted_tuples(
            quality.score_quality(docs_df).filter("doc_id = 4"),
            "kept",
            "n_words",
            "row",
        )
        == [(True, 120, "mine")] * 2
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert set(to_sorted_tuples(filtered_df, "KEPT", "document")) == {("mine", "mine")}
    assert quality.score_quality(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_and_labels(spark):
    data_dir = corpus.get_sample_dir("sf0.01")
    scored_df = queries.quality_verdicts(spark, data_dir)
    columns, expected = corpus.run_reference_query("quality_measures", data_dir)
    assert to_sorted_tuples(scored_df, *columns) == expected
    assert not corpus.uses_python_udf(scored_df)

    labels_df = tables.read(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    predictions = to_sorted_tuples(
        scored_df.filter("NOT base_failed").join(labels_df, "doc_id"), "kept", "label"
    )
    assert sum(is_kept == bool(label) for is_kept, label in predictions) > 0.98 * len(
        predictions
    )

"""Tests for the hidden Markov model against brute-force path enumeration, and for text scoring."""

from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, to_sorted_tuples
from txflow.llm import queries, tables
from txflow.llm.batches import tree_sum
from txflow.llm.hmm import HiddenMarkovModel
from txflow.llm.language_model import LanguageModelSettings, score_texts

BASE_COLUMNS = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"]


def assert_base_scores(scores: list, rows: list[tuple], is_held_out) -> None:
    tokenized_docs = [[*corpus.split_words(text), None] for _, text in rows]
    train_docs = (
        tokens
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
    )
    counts = Counter(itertools.chain.from_iterable(train_docs))
    total = counts.total()
    expected = to_sorted_tuples(
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    )
    actual = to_sorted_tuples(row[:6] for row in scores)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    assert all(-math.inf < row.score < 0 for row in scores)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel.estimated(rng.random((2 + 3 + 4, 3)) * 9, np.ones(4))
    initial, transition, emission = np.split(model.table, [2, 5])
    sequences = [[2, 0], [1, 3, 3, 2, 0], [0], [3, 1, 0]]

    likelihoods = []
    counts = np.zeros_like(model.table)
    for symbols in sequences:
        paths = [
            list(path) for path in itertools.product(range(3), repeat=len(symbols))
        ]
        path_probs = [
            np.prod(
                [
                    initial[0, path[0]],
                    *transition[path[:-1], path[1:]],
                    *emission[symbols, path],
                ]
            )
            for path in paths
        ]
        likelihoods.append(sum(path_probs))
        for path, path_prob in zip(paths, path_probs):
            rows = [
                0,
                *(2 + state for state in path[:-1]),
                *(5 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (rows, path * 2), path_prob / likelihoods[-1])

    batch = np.concatenate(sequences), np.array([0, 2, 7, 8, 11])
    assert model.log_likelihoods(*batch) == pytest.approx(
        np.log10(likelihoods), rel=1e-12
    )
    expected_counts, log_likelihood = model.expected_counts(*batch, segment=5)
    assert expected_counts == pytest.approx(counts, abs=1e-5)
    assert log_likelihood == pytest.approx(np.log10(likelihoods).sum(), rel=1e-5)
    assert model.expected_counts(*batch, segment=2)[0][5:].sum() == pytest.approx(11)


def test_tree_sum_aggregates_across_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=80)
    total = tree_sum(
        df, lambda batches: np.array([sum(map(len, batches)), 0]), (2,), np.int64
    )
    assert total.tolist() == [1_000, 0]


def test_hmm_learns_word_order(spark):
    rng = random.Random(0)
    word_classes = [
        ["cats", "dogs", "owls"],
        ["eat", "see", "hunt"],
        ["mice", "fish", "bugs"],
    ]
    texts = [" ".join(map(rng.choice, word_classes * 12)) for _ in range(200)]
    rows = [*enumerate(texts), (-1, texts[0]), (-2, " ".join(texts[0].split()[::-1]))]
    settings = LanguageModelSettings(states=6, tolerance=1e-3)
    scores_df = score_texts(make_documents(spark, rows), col("doc_id") < 0, settings)
    reversed_row, original_row = (
        scores_df.filter("held_out").orderBy("doc_id").collect()
    )
    assert reversed_row.base_score == pytest.approx(original_row.base_score)
    assert reversed_row.score + 5 < original_row.base_score < original_row.score - 5


def test_broadcast_and_join_paths_give_same_scores_on_edge_cases(spark):
    rows = [*EDGE_CASE_ROWS, *((doc_id, prose(doc_id)) for doc_id in range(10, 40))]
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, rows), "score", "held_out", "word", "symbols"
    )
    results = [
        score_texts(docs_df, col("doc_id") % 4 == 1, settings).collect()
        for broadcast_limit in (20, 100_000)
        for settings in [
            LanguageModelSettings(
                states=1, symbol_words=5, broadcast_words=broadcast_limit
            )
        ]
    ]
    for scores in results:
        assert_base_scores(
            scores,
            rows,
            lambda doc_id: doc_id is not None and doc_id > 0 and doc_id % 4 == 1,
        )
        # A single-state HMM is equivalent to the unigram model, except for out-of-vocabulary words.
        assert [row.score for row in scores] == pytest.approx(
            [row[5] for row in scores], rel=0.01
        )
    join_scores, broadcast_scores = (
        sorted(row.score for row in scores) for scores in results
    )
    assert join_scores == pytest.approx(broadcast_scores)


def test_handles_empty_training_set(spark):
    assert score_texts(make_documents(spark, [])).isEmpty()
    rows = [(1, "all held out"), (2, None)]
    scores = score_texts(make_documents(spark, rows), lit(True)).collect()
    assert_base_scores(scores, rows, lambda _: True)


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark):
    data_dir = corpus.get_sample_dir("sf0.01")
    scores_df = queries.language_model_scores(spark, data_dir)
    assert scores_df.columns == [*BASE_COLUMNS, "base_score", "score"]
    rows = to_sorted_tuples(tables.read(spark, data_dir, "documents"), "doc_id", "text")
    assert_base_scores(
        scores_df.collect(), rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    gain_per_token = F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    assert scores_df.filter("held_out").select(gain_per_token).first()[0] > 0.2

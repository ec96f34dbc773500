"""Tests for the parity-sketch similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    prose,
    to_sorted_tuples,
)
from txflow.llm import columns, queries, tables
from txflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from txflow.llm.sketches import SimilarityConfig, dense_sketch


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = corpus.split_words(text)
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_duplicate_groups(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [shingle_set(text, similarity.words) for _, text in rows]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= similarity.percent * (
            len(left) + len(right) - n_shared
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    memberships = (
        (group, row[0]) for row, group in zip(rows, groups) if row[0] is not None
    )
    min_doc_ids = dict(sorted(memberships, reverse=True))
    return to_sorted_tuples(
        (row[0], len(shingles), min_doc_ids.get(group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([50, 80, 90, 100]),
    st.integers(0, 2**32),
    st.data(),
)
def test_sets_at_threshold_share_blocking_key_in_any_order(
    n_shared, percent, seed, data
):
    similarity = SimilarityConfig(1, percent)
    rng = np.random.default_rng(seed)
    n_different = n_shared * (100 - percent) // percent
    n_left_only = data.draw(st.integers(0, n_different))
    hashes = rng.integers(0, 2**64, n_shared + n_different, np.uint64)
    left = np.sort(hashes[: n_left_only + n_shared])
    right = np.sort(hashes[n_left_only:])
    differing_bits = dense_sketch(left, 128) ^ dense_sketch(right, 128)
    assert np.bitwise_count(differing_bits).sum() <= n_different

    # In the worst case, the shared blocking keys are ordered last.
    left_blocks = {
        band: (n_spare, set(keys)) for band, n_spare, keys in similarity.blocks(left)
    }
    assert any(
        len(left_blocks[band][1] & set(keys)) > max(n_spare, left_blocks[band][0])
        for band, n_spare, keys in similarity.blocks(right)
        if band in left_blocks
    )


@pytest.mark.parametrize(
    ("similarity", "chunk_size"),
    [(SimilarityConfig(3, 90), 500), (SimilarityConfig(5, 80), 7)],
)
def test_groups_match_brute_force(
    spark, similarity, chunk_size, uncoalesced, monkeypatch
):
    if chunk_size < 500:
        monkeypatch.setattr(columns, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(3)
    near_threshold = [
        replace_words(
            prose(1, 160), rng.sample(range(0, 160, 9), rng.randint(0, 5)), variant % 9
        )
        for variant in range(150)
    ]
    edit_chain = [
        replace_words(prose(2, 200), range(0, 6 * n_edits, 6), "")
        for n_edits in range(30)
    ]
    increasing_length = [prose(3, length) for length in range(1, 120, 3)]
    shared_prefix = [
        f"{prose(4, 60)} {prose(seed, seed % 30)}" for seed in range(100, 160)
    ]
    short_texts = [
        "a b",
        "A  b",
        "a b c",
        "b a",
        "x x x x x x",
        "x x x x x x x x",
        "x x",
    ]
    rows = list(
        enumerate(
            [
                *near_threshold,
                *edit_chain,
                *increasing_length,
                *shared_prefix,
                *short_texts,
            ]
        )
    )
    groups_df = find_near_duplicate_groups(
        make_documents(spark, rows), similarity, chunk_size
    )
    assert to_sorted_tuples(groups_df.drop("copy_of")) == brute_force_duplicate_groups(
        rows, similarity
    )


def test_pairs_match_brute_force_after_exact_deduplication(spark):
    texts = [
        replace_words(prose(1, 100), range(variant % 7, 100, 99 - 2 * variant), variant)
        for variant in range(40)
    ]
    shingle_sets = enumerate(shingle_set(text, 5) for text in texts)
    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingle_sets, 2
        )
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    docs_df = make_documents(spark, enumerate([*texts, texts[3], None, ""]))
    assert 10 < len(expected) < 400
    assert to_sorted_tuples(
        find_near_duplicate_pairs(docs_df, chunk_size=7)
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs_df).filter("copy_of != doc_id"),
        "doc_id",
        "copy_of",
    ) == [(40, 3)]


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_near_duplicate = replace_words(prose(7, 60_000), range(0, 60_000, 100), "")
    rows = [
        *EDGE_CASE_ROWS,
        (20, long_near_duplicate),
        (21, prose(6)),
        (None, prose(8)),
        (None, prose(8)),
    ]
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, rows), "route", "first_id", "component_id"
    )
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs_df).drop("copy_of")
    ) == brute_force_duplicate_groups(rows, SimilarityConfig())

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped_rows = {(20, long_near_duplicate), (None, prose(6))}
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == to_sorted_tuples(
        set(rows) - dropped_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    data_dir = corpus.get_sample_dir()
    rows = to_sorted_tuples(tables.read(spark, data_dir, "documents"), "doc_id", "text")
    expected = brute_force_duplicate_groups(rows, SimilarityConfig(3, 90))
    assert to_sorted_tuples(queries.near_duplicate_groups(spark, data_dir)) == expected

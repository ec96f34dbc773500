"""Finding benchmark items in documents. The items here are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    prose,
    to_sorted_tuples,
)
from txflow.llm import latent, queries, tables
from txflow.llm.decontamination import (
    LeakCriteria,
    BenchmarkPassage,
    lcs_length,
    drop_leaks,
    flag_leaks,
)

BENCHMARK_ITEMS = [prose(1_000 + item_id, 15 + item_id % 46) for item_id in range(300)]


def make_benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def make_contaminated_text(seed: int, passage: str) -> str:
    return f"{prose(seed, seed % 97)} {passage} {prose(seed + 5_000, seed % 89)}"


@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for index, right_char in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_char == right_char
                else max(prev_row[index + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def test_latent_space_spans_leading_singular_vectors(spark):
    rng = random.Random(0)
    topics = [prose(seed, 30).split() for seed in range(4)]
    texts = [" ".join(rng.choices(rng.choice(topics), k=60)) for _ in range(400)]
    hashed_docs = [latent.hash_words(text) for text in texts]
    words_df = spark.createDataFrame(
        [(word_hashes.tobytes(),) for word_hashes in hashed_docs], "words binary"
    )
    space = latent.LatentSpace.fit([words_df], rank=4, terms=512, passes=3)

    matrix = np.zeros((len(texts), 512))
    for row, word_hashes in zip(matrix, hashed_docs):
        row[1 + word_hashes % 511] = 1
    assert space.idf[1:] == pytest.approx(
        np.log(402 / (matrix.sum(axis=0) + 1))[1:], abs=1e-5
    )
    matrix *= space.idf
    leading_vectors = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1)[:, None]
    ).Vh[:4]
    fitted_basis = np.linalg.qr(space.vectors[1:] / space.idf[1:, None]).Q
    assert np.linalg.svd(leading_vectors[:, 1:] @ fitted_basis).S == pytest.approx(
        1, abs=1e-3
    )


def test_retrieval_recall_against_brute_force_window_scan(spark):
    rng = random.Random(1)

    def replace_random_words(item: str) -> str:
        length = len(item.split())
        return replace_words(
            item, rng.sample(range(length), int(length * rng.random() / 2)), ""
        )

    texts = [
        make_contaminated_text(index, replace_random_words(item))
        for index, item in enumerate(BENCHMARK_ITEMS)
    ]
    expected = set()
    for index, (text, item) in enumerate(zip(texts, BENCHMARK_ITEMS)):
        passage = BenchmarkPassage(latent.hash_words(item).tolist(), [], LeakCriteria())
        word_hashes = latent.hash_words(text)
        if any(
            passage.match(word_hashes, center)
            for center in range(0, len(word_hashes), 8)
        ):
            expected.add((index, index))

    docs = make_documents(
        spark, enumerate([*texts, *(prose(seed) for seed in range(7_000, 7_500))])
    )
    flagged_df = flag_leaks(
        docs,
        make_benchmark(spark, enumerate(BENCHMARK_ITEMS)),
        LeakCriteria(block_passages=200),
    )
    actual = set(
        to_sorted_tuples(flagged_df.filter("contaminated"), "doc_id", "leak.item_id")
    )
    assert len(expected) > 200 and actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_detects_all_short_quotes_from_long_items(spark):
    rng = random.Random(2)
    quotes = []
    for item_id, words in enumerate(map(str.split, BENCHMARK_ITEMS)):
        for length in (13, 15, 20) if len(words) > 30 else ():
            start = rng.randint(0, len(words) - length)
            quotes.append((item_id, " ".join(words[start : start + length])))

    texts = [
        make_contaminated_text(10_000 + seed, quote)
        for seed, (_, quote) in enumerate(quotes)
    ]
    docs = make_documents(
        spark, enumerate([*texts, *(prose(seed) for seed in range(7_000, 7_500))])
    )
    flagged_df = flag_leaks(docs, make_benchmark(spark, enumerate(BENCHMARK_ITEMS)))
    actual = to_sorted_tuples(
        flagged_df.filter("contaminated"), "doc_id", "leak.item_id"
    )
    assert len(actual) == len(quotes)
    assert actual == to_sorted_tuples(enumerate(item_id for item_id, _ in quotes))


def test_detects_quotes_across_passage_boundaries(spark):
    item_words = prose(2, 150).split()
    cases = [
        (
            " ".join(["quote", *item_words[start : start + length], "unquote"]),
            length == 13,
        )
        for length in (12, 13)
        for start in range(len(item_words) - length + 1)
    ]
    rows = [(1, " ".join(item_words), "forty two")]
    benchmark_df = spark.createDataFrame(
        rows, "item_id long, text string, answer string"
    )
    texts = [
        make_contaminated_text(10_000 + seed, quote)
        for seed, (quote, _) in enumerate(cases)
    ]
    flagged_rows = flag_leaks(
        make_documents(spark, enumerate(texts)), benchmark_df
    ).collect()
    assert [
        row.doc_id for row in flagged_rows if row.contaminated != cases[row.doc_id][1]
    ] == []


def test_short_items_require_full_match_including_answer(spark):
    rows = [
        (1, "Who first climbed Mount Zorbel?", "Ida Quill"),
        (2, "Is zorbite red or blue?", "blue"),
        (3, "Zorbel lies north of Lake Quill", None),
        (4, "Zorbelium?", "A soft metal"),
        (5, "Lake Quill", None),
        (6, "", "blue"),
    ]
    cases = {
        "WHO first climbed Mount Zorbel? Answer: Ida Quill.": 1,
        "Ida Quill, who first climbed Mount Zorbel": 1,
        "Who first climbed Mount Zorbel?": None,
        "Who last climbed Mount Zorbel? Ida Quill": None,
        f"Who first climbed Mount Zorbel? {prose(1, 16)} Ida Quill": 1,
        f"Who first climbed Mount Zorbel? {prose(1, 17)} Ida Quill": None,
        "Is zorbite red or blue? Blue.": 2,
        "Is zorbite red or blue?": None,
        "Zorbel lies north of Lake Quill": 3,
        "Zorbel lies south of Lake Quill": None,
        "Zorbelium: a soft metal": 4,
    }
    benchmark_df = spark.createDataFrame(
        rows, "item_id long, text string, answer string"
    )
    texts = [
        *cases,
        *(
            make_contaminated_text(seed, case)
            for seed in range(56, 66)
            for case in cases
        ),
    ]
    flagged_rows = (
        flag_leaks(make_documents(spark, enumerate(texts)), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row.contaminated for row in flagged_rows) == 66
    assert [row.leak and row.leak.item_id for row in flagged_rows] == [
        *cases.values()
    ] * 11


def test_verifies_candidates_by_word_order_and_answer(spark):
    question, long_item = prose(1, 40), prose(2, 300)
    half_reworded = replace_words(question, range(0, 40, 2), "")
    cases = {
        question.upper().replace(" ", ",\n").replace(".", "…”"): True,
        " ".join(sorted(question.split())): False,
        half_reworded: False,
        f"{half_reworded} Answer: forty-two": True,
        f"{prose(3)} forty two": False,
        " ".join(question.split()[:8]): False,
        " ".join(question.split()[:20]): True,
        " ".join(long_item.split()[100:200]): True,
    }
    rows = [(1, question, "Forty two"), (2, long_item, None)]
    benchmark_df = spark.createDataFrame(
        rows, "item_id long, text string, answer string"
    )
    texts = [
        *(make_contaminated_text(40, case) for case in cases),
        *(prose(seed) for seed in range(100, 150)),
    ]
    flagged_rows = (
        flag_leaks(make_documents(spark, enumerate(texts)), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in flagged_rows] == [
        *cases.values(),
        *[False] * 50,
    ]
    assert (flagged_rows[0].leak.share, flagged_rows[0].leak.word) == (1, 40)


def test_detects_item_with_high_document_frequency(spark):
    texts = [
        make_contaminated_text(seed, BENCHMARK_ITEMS[0] if seed % 3 == 0 else "")
        for seed in range(900)
    ]
    clean_df = drop_leaks(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, enumerate(BENCHMARK_ITEMS)),
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        doc_id for doc_id in range(900) if doc_id % 3
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_tables(spark):
    contaminated_rows = [
        (30, prose(30, 60_000) + " " + BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        *[(31, BENCHMARK_ITEMS[1])] * 2,
    ]
    docs = corpus.with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + contaminated_rows),
        "leak",
        "item_id",
        "n_items",
    )
    edge_case_items = [
        *[(1, BENCHMARK_ITEMS[1])] * 2,
        (9, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, "one"),
    ]
    benchmark_df = corpus.with_conflicting_columns(
        make_benchmark(spark, edge_case_items), "number"
    )
    assert to_sorted_tuples(
        flag_leaks(docs, benchmark_df), "doc_id", "n_items", "leak.item_id"
    ) == to_sorted_tuples(
        [
            *((doc_id, 0, None) for doc_id, _ in EDGE_CASE_ROWS),
            (30, 2, 9),
            (None, 1, None),
        ]
        + [(31, 2, 9)] * 2
    )
    assert to_sorted_tuples(
        drop_leaks(docs, make_benchmark(spark, []))
    ) == to_sorted_tuples(docs)
    assert flag_leaks(make_documents(spark, []), make_benchmark(spark, [])).isEmpty()


def test_query_flags_exactly_the_contaminated_documents(spark):
    data_dir = corpus.get_sample_dir("sf0.01")
    hashed_docs, hashed_items = (
        {row[0]: latent.hash_words(row.text).tobytes() for row in df.collect()}
        for df in (
            tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
        )
    )
    expected = [
        (doc_id, any(item in word_hashes for item in hashed_items.values()))
        for doc_id, word_hashes in hashed_docs.items()
    ]
    flagged_df = queries.benchmark_leaks(spark, data_dir)
    assert to_sorted_tuples(flagged_df, "doc_id", "contaminated") == to_sorted_tuples(
        expected
    )

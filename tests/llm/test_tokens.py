"""Tests for tokenization, Re-Pair grammar compression and the token store."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, to_sorted_tuples
from txflow.llm import queries, tables, token_store
from txflow.llm.grammar import Grammar
from txflow.llm.tokens import Encoder, TokenizerConfig

ENCODING = TokenizerConfig.named("byte_bpe_50k.json", end_id=0)
TOKENIZER = Tokenizer.from_file(ENCODING.path)

TEXT_FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0a'é漢😀1.,<",
    "\N{EM SPACE}",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


def expected_token_ids(text: str | None, end_id: int = 0) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, end_id]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("file", "parse_special"),
    [
        ("byte_bpe_50k.json", True),
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", True),
    ],
)
def test_encoder_matches_reference_tokenizer(file, parse_special):
    tokenizer_json = Path(TokenizerConfig.named(file, 7).path).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json, 7, parse_special)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = not parse_special

    @settings(max_examples=200, deadline=None)
    @given(TEXTS)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    assert_encodings_match()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 70_000]), min_size=1, max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_grammar_decompresses_any_range(pattern, n_repeats, data):
    ids = np.array(pattern * n_repeats, np.uint32)
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_repeated_passages_compress_to_few_symbols():
    passage = np.random.default_rng(0).integers(0, 50_000, 500, np.uint32)
    grammar = Grammar.compress(np.tile(passage, 200))
    assert len(grammar.sequence) + grammar.rules.size < 1_200
    assert len(Grammar.compress(np.zeros(2**16, np.uint32)).sequence) < 8


def test_store_round_trips_edge_cases_in_doc_id_order(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, prose(doc_id)) for doc_id in range(300, 100, -1)),
    ]
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, rows), "part", "origin", "start", "ids"
    )
    store_path = str(tmp_path / "store")
    token_store.write_tokens(docs_df, store_path, ENCODING, shard_tokens=2_000)

    stored_rows = token_store.read_tokens(spark, store_path).orderBy("start").collect()
    assert to_sorted_tuples(
        (row.doc_id, bytes(row.ids)) for row in stored_rows
    ) == to_sorted_tuples(
        (doc_id, ids_to_bytes(expected_token_ids(text))) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    filtered_df = token_store.read_tokens(spark, store_path, doc_ids=[4, 177, 99])
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        row for row in stored_rows if row.doc_id in (4, 177)
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_store.write_tokens(
        make_documents(spark, []), str(tmp_path / "store"), ENCODING
    )
    assert token_store.read_tokens(spark, str(tmp_path / "store")).isEmpty()


def test_query_returns_offsets_token_counts_and_checksums(spark):
    data_dir = corpus.get_sample_dir("sf0.01")
    rows = sorted(
        to_sorted_tuples(tables.read(spark, data_dir, "documents"), "doc_id", "text")
    )
    encoded = [expected_token_ids(text) for _, text in rows]
    expected = [
        (doc_id, end - len(ids), len(ids), zlib.crc32(ids_to_bytes(ids)))
        for (doc_id, _), ids, end in zip(rows, encoded, accumulate(map(len, encoded)))
    ]
    assert to_sorted_tuples(queries.stored_tokens(spark, data_dir)) == to_sorted_tuples(
        expected
    )

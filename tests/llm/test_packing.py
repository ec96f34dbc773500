"""Tests for document chunking and best-fit sequence packing."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import defaultdict

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, to_sorted_tuples
from tests.llm.test_tokens import ENCODING, ids_to_bytes, expected_token_ids
from txflow.llm import packing, queries, tables


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths: dict[int, int] = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_chunks(text: str | None, capacity: int, end_id: int) -> list[tuple]:
    ids = expected_token_ids(text, end_id)
    bounds = [0, *range(len(ids), 0, -capacity)[::-1]]
    return [
        (chunk_index, start, stop - start, ids_to_bytes(ids[start:stop]))
        for chunk_index, (start, stop) in enumerate(zip(bounds, bounds[1:]))
    ]


def pack_lengths(spark, lengths: list[int | None], capacity: int) -> list:
    lengths_df = spark.createDataFrame([(length,) for length in lengths], "length long")
    return packing.pack(lengths_df, capacity).collect()


def test_assigns_each_chunk_to_best_fit_sequence(spark):
    sequences = defaultdict(list)
    for row in pack_lengths(spark, [90, 70, 70, 55, 42, 29, 28, 9], 100):
        sequences[row.sequence_id].append(row.length)
    assert sorted(map(sorted, sequences.values())) == [
        [9, 90],
        [28, 70],
        [29, 70],
        [42, 55],
    ]


@pytest.mark.parametrize(
    "lengths",
    [
        [600] * 100 + [4] * 10_000,
        [300] * 1_000,
        [
            int(random.Random(seed).lognormvariate(5.5, 1)) % 1024 + 1
            for seed in range(20_000)
        ],
    ],
    ids=["many tiny", "all tied", "mixed"],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(
    spark, lengths, uncoalesced
):
    packed_rows = pack_lengths(spark, lengths, 1024)
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert count_sequences(packed_rows, 1024) <= 1.003 * best_fit_decreasing(
        lengths, 1024
    )


def test_out_of_range_length_raises(spark):
    with pytest.raises(Exception, match="length must be from 1 to 10"):
        pack_lengths(spark, [5, None, 11], 10)


def test_packing_preserves_all_tokens_on_edge_cases(spark):
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "piece", "length", "ids"
    )
    chunks_df = packing.tokenize_and_chunk(docs_df, ENCODING, capacity=512)
    packed_df = packing.pack(
        corpus.with_conflicting_columns(chunks_df, "id", "size", "offset"), capacity=512
    )
    rows = packed_df.collect()
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(
        (doc_id, *chunk)
        for doc_id, text in EDGE_CASE_ROWS
        for chunk in expected_chunks(text, 512, 0)
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows, 512)
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack(queries.training_pieces(make_documents(spark, []))).isEmpty()


def test_query_packs_each_chunk_exactly_once(spark):
    data_dir = corpus.get_sample_dir()
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    assert to_sorted_tuples(row[:5] for row in packed_rows) == to_sorted_tuples(
        (row.doc_id, *chunk_metadata, zlib.crc32(ids))
        for row in tables.read(spark, data_dir, "documents").collect()
        for *chunk_metadata, ids in expected_chunks(row.text, 1024, 2)
    )
    baseline_count = best_fit_decreasing([row.length for row in packed_rows], 1024)
    assert count_sequences(packed_rows, 1024) <= baseline_count + 1

"""Tests that queries return the same results after losing shuffle output, as on executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import to_sorted_tuples
from tests.llm.test_packing import count_sequences
from txflow.llm import queries

# Queries that trigger a shuffle.
EXACT_QUERIES = [
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.stored_tokens,
    queries.texts_without_boilerplate,
]
PACKING_QUERIES = [queries.packed_pieces, corpus_pipeline.run]
SCORING_QUERY = queries.language_model_scores


@contextmanager
def losing_shuffle_output(spark) -> Iterator[set[int]]:
    """Unregister every third map output once per new shuffle, and yield the affected shuffle IDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    statuses = tracker.shuffleStatuses()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, statuses.keys().mkString(" ").split()))

    def remove_map_outputs() -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                status = statuses.get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    for map_index in range(0, status.get().numAvailableMapOutputs(), 3):
                        status.get().removeMapOutput(map_index, block_manager_id)
                    tracker.incrementEpoch()
                    affected_ids.add(shuffle_id)

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()


def results(spark) -> dict:
    all_queries = [*EXACT_QUERIES, *PACKING_QUERIES, SCORING_QUERY]
    data_dir = corpus.get_sample_dir("sf0.01")
    with ThreadPoolExecutor(len(all_queries)) as pool:
        return dict(
            zip(
                all_queries,
                pool.map(lambda query: query(spark, data_dir).collect(), all_queries),
            )
        )


def test_queries_recover_from_lost_shuffle_output(spark, uncoalesced):
    expected = results(spark)
    with losing_shuffle_output(spark) as affected_ids:
        recovered = results(spark)
    assert len(affected_ids) > len(expected)

    for query in EXACT_QUERIES:
        assert to_sorted_tuples(recovered[query]) == to_sorted_tuples(expected[query])
    for query in PACKING_QUERIES:
        recovered_chunks, expected_chunks = (
            to_sorted_tuples(
                (row.doc_id, row.piece, row.start, row.ids_crc32) for row in run[query]
            )
            for run in (recovered, expected)
        )
        recovered_count, expected_count = (
            count_sequences(run[query], 1024) for run in (recovered, expected)
        )
        assert recovered_chunks == expected_chunks and recovered_count == pytest.approx(
            expected_count, rel=0.01
        )
    expected_scores = {
        row.doc_id: pytest.approx(row.score, rel=1e-4)
        for row in expected[SCORING_QUERY]
    }
    assert {
        row.doc_id: row.score for row in recovered[SCORING_QUERY]
    } == expected_scores

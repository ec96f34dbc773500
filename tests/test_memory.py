"""Test that materializing a DataFrame releases the driver memory used for query planning."""

from __future__ import annotations

from unittest.mock import MagicMock, patch

from txflow import memory
from txflow.sources.scratch import materialize


def mock_spark_context(master: str) -> tuple[MagicMock, MagicMock]:
    context = MagicMock(master=master)
    return context, getattr(context._jvm, "java.lang.Runtime").getRuntime()


def test_materialize_on_cluster_frees_heap_and_native_memory(spark):
    jvm = spark._jvm
    collectors = jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    full_gc = max(collectors, key=lambda collector: len(collector.getMemoryPoolNames()))
    gc_count_before = full_gc.getCollectionCount()
    with (
        patch.object(memory, "_runs_tasks", return_value=False),
        patch.object(
            memory, "_trim_native_heap", wraps=memory._trim_native_heap
        ) as mock_trim,
    ):
        assert materialize(spark.range(3)).count() == 3
    assert full_gc.getCollectionCount() > gc_count_before and mock_trim.call_count == 1


def test_gc_runs_again_only_after_heap_growth():
    context, runtime = mock_spark_context("yarn")
    for heap_size, expected_gc_count in ((300, 1), (310, 1), (400, 2), (400, 2)):
        runtime.totalMemory.return_value = heap_size
        with patch.object(memory, "_trim_native_heap") as mock_trim:
            memory.release_unused(context)
        assert runtime.gc.call_count == expected_gc_count and mock_trim.call_count == 1


def test_skips_gc_in_local_mode():
    context, runtime = mock_spark_context("local[4]")
    memory.release_unused(context)
    runtime.gc.assert_not_called()


def test_trim_native_heap_reports_success(spark):
    assert memory._trim_native_heap(spark.sparkContext)

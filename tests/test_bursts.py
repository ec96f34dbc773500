"""Test the burst detector's executor-side logic against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from txflow.streaming.bursts import BurstDetector

MILLI = 1_000
RULE = BurstDetector(span=20 * MILLI, threshold=3)


class FakeGroupState:
    """In-memory fake of Spark's GroupState for a single key."""

    def __init__(self) -> None:
        self.getOption = self.timeout = None
        self.watermark = 0

    def update(self, value: tuple) -> None:
        self.getOption = value

    def remove(self) -> None:
        self.getOption = self.timeout = None

    def getCurrentWatermarkMs(self) -> int:
        return self.watermark

    def setTimeoutTimestamp(self, timestamp_ms: int) -> None:
        assert timestamp_ms >= self.watermark
        self.timeout = timestamp_ms


def run_batch(
    state: FakeGroupState, events: list[tuple[str, int]], watermark: int
) -> list[tuple]:
    """Simulate a Spark micro-batch, calling the detector only on new input or a state timeout."""
    state.watermark = watermark
    rows = [
        {"account_id": account, "transaction_id": i, "instant": time * MILLI}
        for i, (account, time) in enumerate(events)
    ]
    input_dfs = [
        aggregated.to_pandas()
        for batch in pa.Table.from_pylist(rows).to_batches(max_chunksize=25)
        for deduplicated in RULE.without_copies(iter([batch, batch]))
        for aggregated in RULE.condense(
            iter([deduplicated.drop_columns("transaction_id")])
        )
    ]
    if not input_dfs and (state.timeout is None or state.timeout >= watermark):
        return []
    alert_dfs = RULE.follow((0,), iter(input_dfs), state)
    return [
        (account, time // MILLI, size)
        for df in alert_dfs
        for account, time, size in df.values
    ]


def brute_force_alerts(events: list[tuple[str, int]]) -> list[tuple]:
    window_ms = RULE.span // MILLI
    window_counts = {
        (account, time): sum(
            a == account and time - window_ms < t <= time for a, t in events
        )
        for account, time in events
        if account
    }
    burst_events = [
        event for event in window_counts if window_counts[event] >= RULE.threshold
    ]
    return sorted(
        (account, time, window_counts[account, time])
        for account, time in burst_events
        if not any(
            a == account and time - window_ms < t < time for a, t in burst_events
        )
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(random=st.randoms(use_true_random=True), clusters=st.integers(0, 14))
def test_emits_each_alert_once_when_watermark_reaches_it(random, clusters):
    events = []
    for _ in range(clusters):
        account, start = random.choice(["a", "a", "b", ""]), random.randrange(1, 200)
        size = random.choice([1, 1, 2, 3, 30])
        events += [(account, start + random.randrange(15)) for _ in range(size)]
    watermarks = [*sorted(random.sample(range(250), 5)), 999]
    batches = [[] for _ in watermarks]
    for event in events:
        max_batch_index = next(
            n for n, watermark in enumerate(watermarks) if event[1] <= watermark
        )
        batches[random.randint(0, max_batch_index)].append(event)

    state = FakeGroupState()
    emitted = []
    expected = brute_force_alerts(events)
    for batch, watermark in zip(batches, watermarks):
        emitted += run_batch(state, batch, watermark)
        assert sorted(emitted) == [alert for alert in expected if alert[1] <= watermark]
    assert state.getOption is None


def test_hot_key_state_is_bounded_per_window():
    state = FakeGroupState()
    run_batch(state, [("hot", time) for time in range(1, 200)], watermark=0)
    entries_per_window = Counter(
        timestamp // RULE.span for timestamp in state.getOption[1]
    )
    assert max(entries_per_window.values()) == 2 * RULE.threshold

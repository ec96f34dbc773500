"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from txflow.session import session_defaults


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield

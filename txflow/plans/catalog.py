"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.ingest import queries as ingest
from txflow.plans.learning import queries as learning
from txflow.plans.live import queries as live
from txflow.plans.quality import queries as quality
from txflow.plans.recovery import queries as recovery
from txflow.plans.reports import queries as reports
from txflow.plans.risk import queries as risk
from txflow.plans.topics import queries as topics
from txflow.plans.upkeep import queries as upkeep

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in (
        ingest,
        recovery,
        topics,
        quality,
        upkeep,
        reports,
        risk,
        live,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

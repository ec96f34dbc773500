"""Per-micro-batch progress logging for monitoring a running job."""

from __future__ import annotations

import logging
from posixpath import basename

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs each query's input and state row counts, and warns when its watermark drops rows."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("%s: started as query %s", basename(event.name or ""), event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        output_name = basename(progress.name or "")
        log.info(
            "%s: batch %d read %d messages in %d ms, and keeps %d rows of state",
            output_name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
        )
        num_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if num_dropped:
            # Spark counts dropped rows after aggregation, so one row can represent many messages.
            log.warning(
                "%s: at least %d messages came too late to be counted",
                output_name,
                num_dropped,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("query %s has ended", event.id)

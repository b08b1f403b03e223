"""Progress logging for streaming jobs, with one line per micro-batch."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

_log = logging.getLogger(__name__)

_FINAL_PROGRESS_TIMEOUT_SECONDS = 10


class _ProgressListener(StreamingQueryListener):
    def __init__(self) -> None:
        self.ended: dict[UUID, Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.ended[event.runId] = Event()
        _log.info("%s: started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        _log.info(
            "%s: batch %d took %d rows in %d ms; %d updates of state, %d dropped as late",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(operator.numRowsUpdated for operator in progress.stateOperators),
            sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self.ended:
            self.ended[event.runId].set()


@contextmanager
def logging_progress(spark: SparkSession) -> Iterator[None]:
    """Log the progress of streaming queries that start and terminate within the `with` block."""
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Listener events arrive on another thread and would be lost if the process exited first.
        for termination_event in list(listener.ended.values()):
            termination_event.wait(_FINAL_PROGRESS_TIMEOUT_SECONDS)
        spark.streams.removeListener(listener)

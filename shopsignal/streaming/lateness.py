"""Log warnings when events arrive behind the watermark."""

import logging
import math
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from shopsignal.functions.times import EVENT_TIME

LOG = logging.getLogger("shopsignal")

# Event-time quantiles observed per batch, with the finest resolution for the oldest events.
QUANTILE_PROBABILITIES = [(i / 100) ** 2 for i in range(101)]


def observe_event_times(events: DataFrame) -> DataFrame:
    """Attach observed metrics for each micro-batch's event count and event-time quantiles.

    A query plan cannot access the watermark, and Spark counts dropped rows only after partial
    aggregation. The quantiles estimate how many events were late, including those that still
    count toward some of their windows.
    """
    probabilities_sql = ", ".join(f"{p}D" for p in QUANTILE_PROBABILITIES)
    quantiles = expr(
        f"percentile_approx({EVENT_TIME}, array({probabilities_sql}))"
    ).alias("times")
    return events.observe(
        f"event_times_{uuid.uuid4().hex}", count("*").alias("events"), quantiles
    )


class LateEventLogger(StreamingQueryListener):
    """Logs late events for the query called `name`. `get_previous_watermark` takes a batch ID."""

    def __init__(
        self, spark: SparkSession, get_previous_watermark: Callable[[int], int]
    ) -> None:
        self.name = f"shopsignal_{uuid.uuid4().hex}"
        self.ended = threading.Event()
        self._spark = spark
        self._watermark_before = get_previous_watermark
        self._run_id = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Record the run ID, since the termination event does not include the query name."""
        if event.name == self.name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Log a warning if any event was late. The count is exact for batches of up to 50 rows."""
        progress = event.progress
        if progress.name != self.name:
            return
        watermark = self._watermark_before(progress.batchId)
        for name, metrics in progress.observedMetrics.items():
            quantiles = metrics["times"] if name.startswith("event_times_") else None
            if late_probabilities := [
                p
                for p, time in zip(QUANTILE_PROBABILITIES, quantiles or ())
                if time < watermark
            ]:
                late_count = max(
                    1, math.ceil(late_probabilities[-1] * metrics["events"])
                )
                message = (
                    "batch %d: about %d of %d events came late, before epoch second %d"
                )
                LOG.warning(
                    message, progress.batchId, late_count, metrics["events"], watermark
                )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Unregister this listener when its query terminates."""
        if event.runId == self._run_id:
            self._spark.streams.removeListener(self)
            self.ended.set()

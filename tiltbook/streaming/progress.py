"""Micro-batch progress metrics of streaming queries, for logging and monitoring."""

from collections.abc import Iterable, Iterator

from pyspark.sql.streaming import StreamingQuery

from tiltbook.streaming.windows import EVENT_TIME_OBSERVATION, CLOCK_SHIFT_YEARS


class ProgressLog:
    """Tracks query progress. Spark retains only the last 100 batches per query, so poll at least that often."""

    def __init__(self, queries: Iterable[StreamingQuery]):
        self._queries = list(queries)
        self._last_batch: dict[str, int] = {}

    def new_batches(self) -> Iterator[dict]:
        """Yield one record for each batch completed since the last call.

        ``dropped_as_late`` is counted after partial aggregation by window. It can undercount late events, but is
        positive whenever one was dropped. ``off_the_clock`` counts events whose time is outside the supported
        timestamp range.
        """
        for query in self._queries:
            for progress in query.recentProgress:
                # An idle query reports progress under the id of its next batch, which has not run yet.
                if (
                    "addBatch" in progress.durationMs
                    and progress.batchId > self._last_batch.get(query.id, -1)
                ):
                    self._last_batch[query.id] = progress.batchId
                    event_time_metrics = progress.observedMetrics.get(
                        EVENT_TIME_OBSERVATION
                    )
                    yield {
                        "query": query.id,
                        "batch": progress.batchId,
                        "started_at": progress.timestamp,
                        "duration_ms": progress.batchDuration,
                        "watermark": _watermark_to_event_time(
                            progress.eventTime.get("watermark")
                        ),
                        "off_the_clock": (
                            event_time_metrics[0] if event_time_metrics else 0
                        ),
                        "dropped_as_late": sum(
                            state.numRowsDroppedByWatermark
                            for state in progress.stateOperators
                        ),
                    }


def _watermark_to_event_time(watermark: str | None) -> str | None:
    """Convert a shifted watermark back to event time. Return None until the first event has advanced it."""
    year, _, rest = (watermark or "1970").partition("-")
    return None if year == "1970" else f"{int(year) - CLOCK_SHIFT_YEARS:04d}-{rest}"

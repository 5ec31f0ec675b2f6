"""What a stream read, rejected and dropped as late, taken from the progress that its query reports."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

OBSERVED = "input"


def observed(stream: DataFrame, **figures: Column) -> DataFrame:
    """``stream`` with aggregates that each micro-batch's progress will hold."""
    return stream.observe(OBSERVED, *(figure.alias(name) for name, figure in figures.items()))


def micro_batches(query: StreamingQuery, names: list[str]) -> Iterator[tuple]:
    """(batch id, the observed figures, rows dropped as late) of every micro-batch with data, until the query ends.

    A query keeps the progress of its last hundred micro-batches only, so it is read while it runs. Rows that are
    combined before they reach the state count as one.
    """
    last, ended = -1, False
    while not ended:
        ended = query.awaitTermination(1)
        for progress in query.recentProgress:
            if progress.batchId > last and progress.numInputRows:
                figures = progress.observedMetrics[OBSERVED]
                dropped = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
                yield progress.batchId, *(figures[name] for name in names), dropped
                last = progress.batchId

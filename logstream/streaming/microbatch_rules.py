"""The watermark rule of a micro-batch stream, evaluated as a batch job.

A stream read one micro-batch per landing batch, with event-time windows and a
watermark delay ``d``, behaves as follows (``M(j)`` is the largest event time
among valid rows of micro-batches 1..j):

- a row of micro-batch ``j`` is dropped from a window whose end is at most
  ``M(j-2) - d``;
- when the input ends, the windows with end at most ``M(last) - d`` have been
  emitted; later windows are still open.

Given the recorded batch of every row, this module computes the same result
with joins and aggregates, for backfills and audits of the stream (which rows
a stream drops as late) without replaying every micro-batch. The table of
watermarks has one row per micro-batch and is ordered in one partition; it
grows with the number of micro-batches, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_watermarks(batches: DataFrame, valid: DataFrame, batch_col: str, ts_col: str,
                     delay_ms: int) -> DataFrame:
    """Per micro-batch: ``late_mark`` = M(j-2) - d (null when nothing can be late yet).

    ``batches`` lists every micro-batch value, including those without valid rows.
    """
    per_batch = batches.select(batch_col).distinct().join(
        valid.groupBy(batch_col).agg(F.max(ts_col).alias("_bmax")), batch_col, "left")
    order = Window.orderBy(batch_col)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_batch = per_batch.withColumn("_m", F.max("_bmax").over(upto))
    return per_batch.select(batch_col, (F.lag("_m", 2).over(order) - delay_ms).alias("late_mark"))


def assign_windows(events: DataFrame, ts_col: str, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """One row per (row, window): ``w_start``, ``w_end`` in ms, epoch-aligned."""
    slide = slide_ms or size_ms
    count = size_ms // slide
    base = F.col(ts_col) - F.pmod(F.col(ts_col), F.lit(slide))
    shifted = events.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    shifted = shifted.withColumn("w_start", base - F.col("_i") * slide)
    return shifted.withColumn("w_end", F.col("w_start") + size_ms).drop("_i")


def windows_with_late_marks(batches: DataFrame, valid: DataFrame, batch_col: str, ts_col: str,
                            delay_ms: int, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Each valid row per window, with ``kept`` = whether the stream counts it there."""
    marks = batch_watermarks(batches, valid, batch_col, ts_col, delay_ms)
    windowed = assign_windows(valid, ts_col, size_ms, slide_ms).join(marks, batch_col, "left")
    kept = F.col("late_mark").isNull() | (F.col("w_end") > F.col("late_mark"))
    return windowed.withColumn("kept", kept)

"""Time-window operators over batch or streaming DataFrames.

Fixed windows are ``[start, end)`` aligned to the epoch. Aggregates are
declared with ``groupBy(keys, window)`` so that Spark plans a partial
aggregate before the shuffle; a hot key is spread over its windows and
combined map-side. The same functions serve streams: add a watermark first
with ``with_watermark``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_watermark(df: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Declare ``time_col`` as event time with an allowed lateness of ``delay``."""
    return df.withWatermark(time_col, delay)


def _bounds(window_col: str = "window") -> list[Column]:
    return [F.col(f"{window_col}.start").alias("window_start"),
            F.col(f"{window_col}.end").alias("window_end")]


def window_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                     slide: str | None, aggs: Sequence[Column],
                     with_bounds: bool = True) -> DataFrame:
    """Aggregate per key and fixed window (tumbling, or sliding when ``slide`` is set)."""
    window = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = df.groupBy(*keys, window.alias("window")).agg(*aggs)
    names = [a for a in grouped.columns if a not in (*keys, "window")]
    bounds = _bounds() if with_bounds else []
    return grouped.select(*keys, *bounds, *names)


def first_by(value: str, order: str | Sequence[str]) -> Column:
    """``value`` of the row that is first by ``order`` (a column or a tuple of columns)."""
    if isinstance(order, str):
        return F.min_by(value, order)
    return F.min_by(value, F.struct(*order))


def keyed_window_counts(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                        slide: str | None = None, first_ts_order: str | Sequence[str] | None = None,
                        count_col: str | None = None) -> DataFrame:
    """Rows per key and window, with ``first_ts`` of the first row by ``first_ts_order``.

    ``count_col`` counts only non-null values of that column; by default every row.
    """
    cnt = F.count(count_col) if count_col else F.count(F.lit(1))
    aggs = []
    if first_ts_order is not None:
        aggs.append(first_by("ts", first_ts_order).alias("first_ts"))
    aggs.append(cnt.alias("cnt"))
    return window_aggregate(df, keys, time_col, size, slide, aggs)


def timestamp_sets(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                   ts_col: str = "ts") -> DataFrame:
    """The ascending set of distinct ``ts`` values per key and tumbling window.

    ``collect_set`` merges map-side, so repeats never reach the shuffle; the
    set's size is bounded by the distinct milliseconds in one window.
    """
    aggs = [F.array_sort(F.collect_set(ts_col)).alias("ts_set")]
    return window_aggregate(df, keys, time_col, size, None, aggs)

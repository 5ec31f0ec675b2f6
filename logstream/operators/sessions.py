"""Gap sessions per key, built from partial sessions.

A session is a maximal run of a key's rows, in time order, whose consecutive
times differ by at most ``gap`` (exactly ``gap`` still merges). Rows of a key
in the same ``gap``-wide pane of the clock always share a session, so each
pane is first combined into one partial session, before and after the shuffle.
Only those partial sessions are then put in order per key. A key has at most
one for each ``gap`` of the time it covers, however many rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logstream.functions.json_logs import MAX_EPOCH_MS


def session_counts(df: DataFrame, key: str, ts: str, gap_ms: int,
                   first_order: str | Sequence[str]) -> DataFrame:
    """One row per session: key, window_start, window_end (UTC), first_ts, cnt.

    ``ts`` is in epoch milliseconds. ``window_start`` is the smallest ts and
    ``window_end`` the largest ts plus the gap. ``first_ts`` is the ts of the
    session's first row by ``first_order``. Null is its own key. Rows whose
    ``ts`` is too far from 1970 for a timestamp belong to no session.
    """
    order = [first_order] if isinstance(first_order, str) else list(first_order)
    rows = df.where(F.col(ts).between(-MAX_EPOCH_MS, MAX_EPOCH_MS - gap_ms))
    panes = rows.groupBy(key, (F.col(ts) - F.pmod(ts, F.lit(gap_ms))).alias("_pane")).agg(
        F.min(ts).alias("_start"),
        F.max(ts).alias("_last"),
        F.min(F.struct(*order, F.col(ts).alias("_ts"))).alias("_first"),
        F.count(F.lit(1)).alias("_rows"),
    )
    in_order = Window.partitionBy(key).orderBy("_pane")
    starts = F.coalesce(F.col("_start") - F.lag("_last").over(in_order) > gap_ms, F.lit(True))
    numbered = panes.withColumn("_starts", starts.cast("long")).withColumn("_session", F.sum("_starts").over(in_order))
    sessions = numbered.groupBy(key, "_session").agg(
        F.min("_start").alias("_start"), F.max("_last").alias("_last"), F.min("_first").alias("_first"),
        F.sum("_rows").alias("cnt"))
    return sessions.select(
        key,
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_last") + gap_ms).alias("window_end"),
        F.col("_first._ts").alias("first_ts"),
        "cnt",
    )

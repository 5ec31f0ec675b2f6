"""Deterministic segments of a key's time-ordered rows.

Per-key order work (ordinals, gap sessions) must not send a whole key to one
task, because one key can hold a large share of the rows. Rows are cut into
segments ``(key, floor(time / span))``: each segment is processed in its own
window partition, and a small table with one row per segment carries the
state (counts, last times) from a key's earlier segments to later ones.
Segments are a pure function of the data, so every branch of a plan and every
task retry sees the same segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default segment span: one minute of the ordering time.
DEFAULT_SPAN_MS = 60_000


def segment_of(df: DataFrame, time_col: str, span_ms: int = DEFAULT_SPAN_MS) -> Column:
    """The segment number of each row: its ordering time floored to ``span_ms``."""
    dtype = df.schema[time_col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ms = F.unix_micros(F.col(time_col).cast("timestamp")) / 1000
    else:
        ms = F.col(time_col)
    return F.floor(ms / span_ms).cast("bigint")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read it back.

    Segment operators read their input twice (the rows, and the per-segment
    table). Reading a written table of the few columns they need runs the
    input's plan (for logs, the JSON parse) once, and cuts the lineage so a
    lost executor recomputes from the table.
    """
    from logstream.session import scratch_path

    path = scratch_path(df.sparkSession, "segment-input")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

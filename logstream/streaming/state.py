"""Keyed stream state: changelogs of totals, and count windows over weights.

Spark's ``row_number`` and row frames are not available on streams, so count
windows keep per-key state with ``applyInPandasWithState``: the ordinal so
far and the weights of the last ``size - 1`` rows. Within
a micro-batch a key's rows can arrive in several Arrow chunks and in any
order, so all chunks are concatenated and sorted by the order columns before
numbering. Order across micro-batches is the micro-batch order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logstream.streaming.jobs import beside_state

_TOTAL_STATE = T.StructType([T.StructField("total", T.LongType())])
_WINDOW_STATE = T.StructType([T.StructField("n", T.LongType()),
                              T.StructField("tail", T.ArrayType(T.LongType()))])


def _sorted_rows(chunks: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(list(order), kind="stable",
                                                              ignore_index=True)


def _combined(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, minute) of a task as (key, minute, rows), one for each key of a chunk and its first minute."""
    for chunk in chunks:
        key, minute = chunk.schema.names
        table = pa.Table.from_batches([chunk]).group_by(key).aggregate([(minute, "min"), (minute, "count")])
        yield from table.select([key, f"{minute}_min", f"{minute}_count"]).rename_columns([key, minute, "rows"]).to_batches()


def totals_changelog(stream: DataFrame, key: str, time_col: str) -> DataFrame:
    """The running totals per key of a stream as a changelog (minute, is_add, key, total).

    Each micro-batch gives an addition with the new total of every key that it holds, and a removal with the total
    before, unless the key is new. Null is a key of its own. ``minute`` is the first minute of ``time_col``, which must not
    be null, among the key's rows of the micro-batch. Tasks count their rows per key before these are dealt out, so the state
    of a key that many rows share is reached by a few numbers only.
    """
    rows = stream.select(key, F.date_trunc("minute", time_col).alias("minute"))
    counted = rows.mapInArrow(_combined, T.StructType([*rows.schema.fields, T.StructField("rows", T.LongType())]))
    schema = T.StructType([T.StructField("minute", T.TimestampType()), T.StructField("is_add", T.BooleanType()),
                           stream.schema[key], T.StructField("total", T.LongType())])

    def change(key_values: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        counts = pd.concat(chunks)
        before = state.get[0] if state.exists else None
        total = (before or 0) + int(counts["rows"].sum())
        state.update((total,))
        changes = [(True, total)] if before is None else [(False, before), (True, total)]
        yield pd.DataFrame({"minute": counts["minute"].min(), "is_add": [is_add for is_add, _ in changes], key: [key_values[0]] * len(changes),
                            "total": [total for _, total in changes]})

    return beside_state(counted).groupBy(key).applyInPandasWithState(change, schema, _TOTAL_STATE, "append", GroupStateTimeout.NoTimeout)


def count_windows_stream(stream: DataFrame, key: str, order: Sequence[str], size: int,
                         slide: int | None = None, weight: str | None = None) -> DataFrame:
    """Count windows on a stream: at each ordinal divisible by ``slide``, the last ``size`` weights."""
    slide = slide or size
    out_schema = T.StructType([stream.schema[key], T.StructField("ordinal", T.LongType()),
                               T.StructField("total", T.LongType())])
    cols = list(dict.fromkeys([key, *order] + ([weight] if weight else [])))

    def fire(key_values: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _sorted_rows(chunks, order)
        if rows.empty:
            return
        seen, tail = (state.get[0], list(state.get[1] or [])) if state.exists else (0, [])
        new = rows[weight].astype("int64").to_numpy() if weight else np.ones(len(rows), dtype="int64")
        weights = np.concatenate([np.asarray(tail, dtype="int64"), new])
        sums = np.concatenate([[0], np.cumsum(weights)])
        ordinals = np.arange(seen + 1, seen + len(new) + 1, dtype="int64")
        fired = ordinals[ordinals % slide == 0]
        # Position of ordinal n in ``weights`` (1-based) is n - seen + len(tail).
        ends = fired - seen + len(tail)
        starts = np.maximum(ends - size, 0)
        totals = sums[ends] - sums[starts]
        keep = max(size - 1, 0)
        tail_out = weights[max(len(weights) - keep, 0):] if keep else weights[:0]
        state.update((int(seen + len(new)), [int(w) for w in tail_out]))
        if len(fired):
            yield pd.DataFrame({key: [key_values[0]] * len(fired), "ordinal": fired, "total": totals})

    return stream.select(*cols).groupBy(key).applyInPandasWithState(
        fire, out_schema, _WINDOW_STATE, "append", GroupStateTimeout.NoTimeout)

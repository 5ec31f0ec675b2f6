"""Order-driven operators: per-key ordinals, running counts and count windows.

Numbering rows per key needs a total order per key, and a key (a channel) can
hold a large share of all rows. Instead of ``Window.partitionBy(key)``, which
sorts a whole key in one task, rows are numbered within time segments of the
key (see ``segments``), and each segment adds the row counts of the key's
earlier segments. Those counts come from a partial aggregate with one row per
segment and are joined back; adaptive execution broadcasts that table when
its measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logstream.operators.segments import DEFAULT_SPAN_MS, materialize, segment_of


def number_in_order(df: DataFrame, key: str, order: Sequence[str],
                    ordinal_col: str = "ordinal", span_ms: int = DEFAULT_SPAN_MS, stored: bool = False) -> DataFrame:
    """Add ``ordinal``: the 1-based position of each row among its key's rows by ``order``.

    ``order[0]`` is a time (or a number in milliseconds) that ``order`` sorts
    first. Rows are numbered within segments of ``span_ms`` of that time, and
    each segment adds the row counts of the key's earlier segments. Null is
    its own key. Rows equal in ``order`` are numbered in an arbitrary order,
    which suits identical copies of one record. The rows are read twice, and so are written to a
    table first unless they are ``stored`` already.
    """
    seg = df.withColumn("_seg", segment_of(df, order[0], span_ms))
    seg = seg if stored else materialize(seg)
    in_segment = Window.partitionBy(key, "_seg").orderBy(*order)
    local = seg.withColumn("_local", F.row_number().over(in_segment))
    runs = seg.groupBy(key, "_seg").agg(F.count(F.lit(1)).alias("_run_len"))
    earlier = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_run_len").over(earlier), F.lit(0)))
    runs = runs.select(F.col(key).alias("_rkey"), F.col("_seg").alias("_rseg"), "_offset")
    joined = local.join(runs, local[key].eqNullSafe(runs["_rkey"]) & (local["_seg"] == runs["_rseg"]))
    ordinal = (F.col("_local") + F.col("_offset")).cast("bigint")
    return joined.withColumn(ordinal_col, ordinal).drop("_seg", "_local", "_rkey", "_rseg", "_offset")


def running_counts(df: DataFrame, key: str, order: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """One row per input row: ``columns``, ``ordinal`` and the running count so far."""
    numbered = number_in_order(df, key, order)
    return numbered.select(*columns, "ordinal", F.col("ordinal").alias("running"))


def latest_totals(df: DataFrame, key: str) -> DataFrame:
    """Current total rows per key (null its own group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))


def count_windows(df: DataFrame, key: str, order: Sequence[str], size: int, slide: int | None = None,
                  weight: str | None = None) -> DataFrame:
    """Count windows per key: at every ``slide``-th row, the weight of the last ``size`` rows.

    With ``slide`` unset the windows tumble (``slide = size``). A window fires at
    each ordinal ``n`` divisible by ``slide`` over positions ``max(1, n-size+1)..n``;
    rows after a key's last firing emit nothing. Output: key, ordinal, total.
    """
    slide = slide or size
    numbered = number_in_order(df, key, order)
    if weight is None:
        fired = numbered.where(F.col("ordinal") % slide == 0)
        return fired.select(key, "ordinal", F.least(F.col("ordinal"), F.lit(size)).cast("bigint")
                            .alias("total"))
    # General weights: total(n) = S(n) - S(n - size) with S the running weight sum.
    prefix = running_weight(numbered, key, weight)
    fired = prefix.where(F.col("ordinal") % slide == 0).alias("f")
    before = prefix.select(F.col(key).alias("_bkey"), (F.col("ordinal") + size).alias("_bord"),
                           F.col("_prefix").alias("_bprefix"))
    joined = fired.join(before, F.col(f"f.{key}").eqNullSafe(F.col("_bkey"))
                        & (F.col("f.ordinal") == F.col("_bord")), "left")
    total = F.col("_prefix") - F.coalesce(F.col("_bprefix"), F.lit(0))
    return joined.select(F.col(f"f.{key}").alias(key), F.col("f.ordinal").alias("ordinal"),
                         total.cast("bigint").alias("total"))


def running_weight(numbered: DataFrame, key: str, weight: str) -> DataFrame:
    """Add ``_prefix``: the sum of ``weight`` over a key's rows with ordinal <= this row's.

    Rows are cut into blocks of consecutive ordinals; the block sums form a
    small prefix table joined back, so no key is summed in a single task.
    """
    block = 1 << 16
    blocked = numbered.withColumn("_block", F.floor((F.col("ordinal") - 1) / block))
    in_block = Window.partitionBy(key, "_block").orderBy("ordinal")
    local = blocked.withColumn("_local", F.sum(weight).over(in_block))
    sums = blocked.groupBy(key, "_block").agg(F.sum(weight).alias("_bsum"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_boff", F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)))
    sums = sums.select(F.col(key).alias("_skey"), F.col("_block").alias("_sblock"), "_boff")
    joined = local.join(sums, local[key].eqNullSafe(sums["_skey"]) & (local["_block"] == sums["_sblock"]))
    return joined.withColumn("_prefix", F.col("_local") + F.col("_boff")) \
        .drop("_block", "_local", "_skey", "_sblock", "_boff")

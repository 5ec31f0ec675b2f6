"""Running totals per key of a stream, kept in a table that every micro-batch renews.

The rows of a micro-batch are first counted per key, before and after the shuffle, so a key that holds a large share of all rows
weighs no more than others. The totals of micro-batch ``n`` are written next to those of ``n - 1``, from which they follow. A
micro-batch that runs again after a failure therefore finds what it started from and gives the same totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstream.operators.ordered import number_in_order
from logstream.streaming.jobs import write_batch_folder

#: Rows of a key in the same second are numbered by one task.
SECOND_MS = 1000


def _totals(batch: DataFrame, batch_id: int, key: str, table: str) -> DataFrame:
    """(key, previous, total, changed) of every key so far: ``previous`` is its total before this micro-batch, or null."""
    spark = batch.sparkSession
    added = batch.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("added"))
    try:
        # Two tables take turns. The one read here belongs to the micro-batch before.
        known = spark.read.parquet(f"{table}/{(batch_id + 1) % 2}").select(key, "total")
    except AnalysisException:  # the first micro-batch
        known = spark.createDataFrame([], batch.select(key, F.lit(0).cast("long").alias("total")).schema)
    joined = known.withColumn("known", F.lit(True)).join(added.withColumn("new", F.lit(True)), F.col(key).eqNullSafe(F.col("_key")), "full")
    totals = joined.select(
        F.when(F.col("known"), F.col(key)).otherwise(F.col("_key")).alias(key), F.col("total").alias("previous"),
        (F.coalesce("total", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("total"),
        F.col("new").isNotNull().alias("changed"))
    path = f"{table}/{batch_id % 2}"
    totals.write.mode("overwrite").parquet(path)
    return spark.read.schema(totals.schema).parquet(path)


def ordinals_handler(key: str, order: Sequence[str], table: str, out: str,
                     finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that numbers the rows of each key across micro-batches.

    Rows are numbered by ``order`` within the micro-batch, second by second, and the key's total before it is added.
    ``finish`` makes the rows to write from those with their ``ordinal``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            before = _totals(rows, batch_id, key, table).where("changed").select(
                F.col(key).alias("_key"), F.coalesce("previous", F.lit(0)).alias("_before"))
            numbered = number_in_order(rows, key, order, span_ms=SECOND_MS, stored=True).join(before, F.col(key).eqNullSafe(F.col("_key")))
            write_batch_folder(finish(numbered.withColumn("ordinal", F.col("ordinal") + F.col("_before"))), out, batch_id)
        finally:
            rows.unpersist()

    return handle

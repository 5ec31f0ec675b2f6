"""Key-value hash sinks: ``HSET <hash> <field> <value>`` with absolute values.

Running totals are written as absolute values, so replaying a micro-batch
leaves the same state. ``redis_handler`` writes through a client made by a
factory on each executor (one pipelined round trip per partition);
``table_handler`` records the same writes in a table, whose latest row per
field is the hash's state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.streaming.jobs import latest_by_key, write_batch_folder

HASH_COLUMNS = ["hash", "field", "value"]


def hash_rows(totals: DataFrame, hash_name: str, field_col: str, value_col: str) -> DataFrame:
    """(hash, field, value) rows; rows with a null field are not written."""
    return totals.where(F.col(field_col).isNotNull()).select(
        F.lit(hash_name).alias("hash"), F.col(field_col).alias("field"),
        F.col(value_col).cast("string").alias("value"))


def redis_handler(client_factory: Callable[[], object], hash_name: str, field_col: str,
                  value_col: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that sets the hash fields through a Redis-like client."""

    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        pipe = client.pipeline()
        for row in rows:
            pipe.hset(row["hash"], row["field"], row["value"])
        pipe.execute()

    def handle(batch: DataFrame, batch_id: int) -> None:
        hash_rows(batch, hash_name, field_col, value_col).foreachPartition(write_partition)

    return handle


def table_handler(table: str, hash_name: str, field_col: str,
                  value_col: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that records the hash writes of each batch in ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(hash_rows(batch, hash_name, field_col, value_col), table, batch_id)

    return handle


def read_hash_table(spark: SparkSession, table: str) -> DataFrame:
    """The hash state recorded by ``table_handler``: the last value per (hash, field)."""
    return latest_by_key(spark, table, ["hash", "field"], HASH_COLUMNS)

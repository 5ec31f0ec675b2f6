"""A table of start-up logs by hour whose hours can be loaded anew.

A load adds its rows in a folder of its own and then enters its hours in a list. Readers take each hour from its latest entry, so
a load that fails halfway changes nothing, and other hours are never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.operators import ingest


def load_hours(rows: DataFrame, table: str, hours: DataFrame, load_no: int) -> None:
    """Replace ``hours`` (a column ``hour``) by ``rows`` (hour and other columns). An hour without rows ends up empty."""
    load = uuid.uuid4().hex
    rows.write.partitionBy("hour").parquet(f"{table}/rows/load={load}")
    hours.select("hour", F.lit(load_no).alias("load_no"), F.lit(load).alias("load")).write.mode("append").parquet(f"{table}/loads")


def read_hours(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """(hour, the columns of ``schema``, load_no) of the latest load of each hour."""
    loads = spark.read.parquet(f"{table}/loads").groupBy("hour").agg(F.max(F.struct("load_no", "load")).alias("last"))
    rows = spark.read.schema(f"{schema}, load string, hour string").parquet(f"{table}/rows")
    latest = loads.select("hour", "last.load", "last.load_no")
    return rows.join(latest, ["hour", "load"]).select("hour", *[name for name in rows.columns if name not in ("hour", "load")], "load_no")


def repair_hours(spark: SparkSession, archive: str, table: str, hours: Sequence[str], columns: Sequence[str], load_no: int,
                 quarantine: str) -> None:
    """Load ``hours`` of ``table`` anew from the archived messages.

    ``archive`` is a Parquet table of message values by ``hour``, of which only these hours are read. Messages that don't decode go
    to ``quarantine`` with the reason. Hours that have been loaded with this number or a later one are left alone.
    """
    wanted = spark.createDataFrame([(hour,) for hour in hours], "hour string")
    done = spark.read.parquet(f"{table}/loads").where(F.col("load_no") >= load_no)
    wanted = wanted.join(done, "hour", "left_anti")
    left = [row.hour for row in wanted.collect()]
    if not left:
        return
    archived = spark.read.schema("value string, hour string").parquet(archive).where(F.col("hour").isin(left))
    classified = ingest.classify_startup(archived)
    classified.where(F.col("reason").isNotNull() & (F.col("_part") >= 0)).select("hour", "value", "reason").write.mode("append").parquet(quarantine)
    rows = classified.where(F.col("reason").isNull() & (F.col("_part") >= 0)).select("hour", *columns)
    load_hours(rows, table, wanted, load_no)

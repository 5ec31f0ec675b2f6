"""Landing folders: replay a recorded table as an ordered stream of files.

A recorded dump (a topic dump, a folder of line files) can drive a streaming
job as if it arrived live: ``land_batches`` writes the rows into one file per
micro-batch value, in a single parallel write, and stamps the files'
modification times in batch order. ``read_landing`` then reads the folder as a
stream with one file per trigger, so each micro-batch holds exactly one batch
value and batches arrive in order. Landing more batches later into the same
folder continues the stream, which is how a stopped job is resumed on new
input.
"""

from __future__ import annotations

import os
import time
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstream.functions.time_buckets import bucket_name
from logstream.session import started_with

BATCH_DIR_COL = "_landing_batch"
# A landed file has a row group for each of these bytes, so that several tasks can read a large one.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def _is_local(path: str) -> bool:
    scheme = urlparse(path).scheme
    return scheme in ("", "file")


def _local_path(path: str) -> str:
    return urlparse(path).path if path.startswith("file:") else path


def _batch_files(spark: SparkSession, landing_dir: str) -> dict[str, list[str]]:
    """Data files per batch folder (``_landing_batch=<value>``)."""
    found: dict[str, list[str]] = {}
    if _is_local(landing_dir):
        root = _local_path(landing_dir)
        for entry in os.scandir(root):
            if entry.is_dir() and entry.name.startswith(BATCH_DIR_COL + "="):
                value = entry.name.split("=", 1)[1]
                found[value] = [f.path for f in os.scandir(entry.path)
                                if f.is_file() and not f.name.startswith((".", "_"))]
        return found
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = root.getFileSystem(conf)
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BATCH_DIR_COL + "="):
            value = name.split("=", 1)[1]
            found[value] = [s.getPath().toString() for s in fs.listStatus(status.getPath())
                            if not s.getPath().getName().startswith((".", "_"))]
    return found


def _stamp(spark: SparkSession, path: str, mtime_ms: int) -> None:
    if _is_local(path):
        os.utime(_local_path(path), (mtime_ms / 1000, mtime_ms / 1000))
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).setTimes(p, mtime_ms, -1)


def land_batches(df: DataFrame, batch: Column, landing_dir: str, rank_base: int = 0,
                 mtime_base_ms: int | None = None) -> int:
    """Write ``df`` into ``landing_dir`` as one file per value of ``batch``.

    ``batch`` must sort in arrival order (a number or a zero-padded string).
    The write appends, so later calls can land later batches. Returns the
    number of batches landed; pass the running total as ``rank_base`` to a
    later call so its files sort after the earlier ones.
    """
    keyed = df.withColumn(BATCH_DIR_COL, batch.cast("string"))
    # Hash-partitioning on the batch puts each batch in one task: one file per batch. Given their number, the partitions
    # of a small table stay apart, so that not one task writes all files.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (keyed.repartition(tasks, BATCH_DIR_COL).write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES)
     .partitionBy(BATCH_DIR_COL).parquet(landing_dir))
    spark = df.sparkSession
    files = _batch_files(spark, landing_dir)
    ordered = sorted(files, key=lambda v: (len(v), v) if v.lstrip("-").isdigit() else (0, v))
    base = mtime_base_ms if mtime_base_ms is not None else int(time.time() * 1000) - 10_000_000
    landed = 0
    for rank, value in enumerate(ordered):
        if rank < rank_base:
            continue
        for path in files[value]:
            _stamp(spark, path, base + rank * 1000)
        landed += 1
    return landed


def landed_bytes(spark: SparkSession, landing_dir: str) -> int:
    """Size of everything that a landing folder holds."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_dir)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(root).getLength()


def few_listing_tasks(spark: SparkSession):
    """Let each core list many landed batches, for queries that start and read here. By default each batch's folder takes a task."""
    return started_with(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)})


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 files_per_trigger: int = 1) -> DataFrame:
    """Read a landing folder as a stream, ``files_per_trigger`` files per micro-batch."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_DIR_COL, T.StringType())])
    stream = (spark.readStream.schema(full)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    return stream.drop(BATCH_DIR_COL)


def arrival_minute(ts_col: str = "arrival_ts") -> Column:
    """A micro-batch per arrival minute (UTC): ``yyyyMMddHHmm`` of the arrival time."""
    return bucket_name(F.col(ts_col), "yyyyMMddHHmm", "UTC")

"""SequenceFile archives of (integer key, text value) records per time bucket."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.streaming.jobs import BATCH_ID_COL

# Buckets written at the same time. The rows of one often lie in a single partition and keep a single core busy.
BUCKETS_AT_ONCE = 16


def sequence_handler(root: str, key_col: str = "kafka_partition") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler writing each bucket of a batch as a SequenceFile.

    Records are (``key_col`` as IntWritable, ``value`` as Text), under
    ``root/bucket=<b>/_batch_id=<id>``; a replayed batch overwrites its own
    folders. The buckets of one micro-batch are few (the minutes it spans).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col(key_col).cast("int").alias("k"), "value", "bucket").persist()

        def write(bucket: str) -> None:
            folder = f"{root}/bucket={bucket}/{BATCH_ID_COL}={batch_id}"
            pairs = rows.where(F.col("bucket") == bucket).select("k", "value").rdd.map(tuple)
            pairs.saveAsNewAPIHadoopFile(
                folder, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
                keyClass="org.apache.hadoop.io.IntWritable", valueClass="org.apache.hadoop.io.Text",
                conf={"mapreduce.output.fileoutputformat.outputdir": folder,
                      "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})

        try:
            buckets = [row.bucket for row in rows.select("bucket").distinct().collect()]
            with ThreadPool(BUCKETS_AT_ONCE) as pool:
                # Each thread needs local properties of its own.
                tasks = [inheritable_thread_target(batch.sparkSession)(partial(write, bucket)) for bucket in buckets]
                pool.map(lambda task: task(), tasks, chunksize=1)
        finally:
            rows.unpersist()

    return handle


def read_sequence_archive(spark: SparkSession, root: str) -> DataFrame:
    """(bucket, rec_key, value) of every record under ``root``."""
    sc = spark.sparkContext
    jvm = sc._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(sc._jsc.hadoopConfiguration())
    rdds = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not name.startswith("bucket="):
            continue
        bucket = name.split("=", 1)[1]
        records = sc.sequenceFile(f"{status.getPath().toString()}/*/part-*",
                                  "org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.Text")
        rdds.append(records.map(lambda kv, b=bucket: (b, int(kv[0]), kv[1])))
    schema = "bucket STRING, rec_key INT, value STRING"
    if not rdds:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(sc.union(rdds), schema)

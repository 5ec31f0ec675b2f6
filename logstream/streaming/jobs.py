"""Checkpointed Structured Streaming jobs.

Every job takes a streaming DataFrame (from a topic or a landing folder), an
output location and a checkpoint folder, and returns the started
``StreamingQuery``. Restarting a job with the same checkpoint resumes it: file
sinks and per-batch folders are exactly-once, and state (window counts,
running totals, count-window buffers) carries over.

Sinks that a built-in format cannot express go through ``foreachBatch``. Their
per-batch output goes to a folder named after the batch id and overwrites it,
so a batch replayed after a failure replaces its earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logstream.operators import ingest, routing, text, windows
from logstream.functions.time_buckets import HOURLY_PATTERN, bucket_name
from logstream.session import started_with

BATCH_ID_COL = "_batch_id"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
# Landed bytes of a micro-batch for each partition of the state of open windows.
WINDOW_STATE_BYTES = 2 * 1024 * 1024
# Landed bytes of a micro-batch up to which generating code for it takes longer than running it without.
UNCOMPILED_BYTES = 16 * 1024
# For checkpoints on a local disk. Where Hadoop has no native library, it starts a process for each file that it renames through a
# FileContext, and for each that it creates. Without checksum files there are half as many.
LOCAL_FILES = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def stopping_after_data(spark: SparkSession):
    """Start queries that stop right after their last data micro-batch.

    At the end of its input an ``availableNow`` query runs one more, empty
    micro-batch that advances the watermark. A job that is stopped and later
    resumed must not run it, or the resumed run judges lateness against a
    watermark one batch ahead of an uninterrupted run. Queries started inside
    this block skip empty micro-batches; the final run of a job keeps them so
    that its closed windows are emitted.
    """
    return started_with(spark, {NO_DATA_BATCHES: "false"})


def with_large_state(spark: SparkSession):
    """Start queries whose state may outgrow the executors' memory.

    It lies in RocksDB on their disks, and each micro-batch adds its changes to the checkpoint instead of all state.
    A query must resume with the store that it began with.
    """
    return started_with(spark, {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"})


def with_window_state(spark: SparkSession, batch_bytes: int):
    """Start queries whose state holds no more than the open windows of a few micro-batches of ``batch_bytes``.

    Every partition of the state writes files in each micro-batch, however small that is. So there are as many as the
    micro-batches need, and not as many as a batch job over the whole input would have. A query keeps the number that it began with.

    The plan of each micro-batch holds its watermark, so code generated for it serves no other. Small ones run without.
    """
    settings = {"spark.sql.shuffle.partitions": str(1 + batch_bytes // WINDOW_STATE_BYTES)}
    if batch_bytes <= UNCOMPILED_BYTES:
        settings |= {"spark.sql.codegen.wholeStage": "false", "spark.sql.codegen.factoryMode": "NO_CODEGEN"}
    return started_with(spark, settings)


def beside_state(rows: DataFrame) -> DataFrame:
    """``rows`` of a stream, right before they reach its state: if that has one partition, the task that holds it also reads them.

    A small micro-batch then takes one task instead of two with a shuffle in between.
    """
    return rows.coalesce(1) if rows.sparkSession.conf.get("spark.sql.shuffle.partitions") == "1" else rows


def with_local_files(spark: SparkSession, checkpoint: str):
    """Start queries with ``LOCAL_FILES`` if their checkpoint lies on a local disk.

    A source takes the settings when the query first runs, so those of the session should last until then.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    return started_with(spark, LOCAL_FILES if local else {})


def _started(spark, writer, checkpoint: str, once: bool, interval: str | None) -> StreamingQuery:
    """Start a query."""
    if once:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    with with_local_files(spark, checkpoint):
        return writer.start()


def start(df: DataFrame, fmt: str, path: str | None, checkpoint: str, mode: str = "append",
          partition_by: Sequence[str] = (), options: dict[str, str] | None = None,
          once: bool = True, interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a checkpointed stream into a built-in sink."""
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if name:
        writer = writer.queryName(name)
    return _started(df.sparkSession, writer, checkpoint, once, interval)


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append", once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a checkpointed stream whose micro-batches go to ``handler(batch_df, batch_id)``."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return _started(df.sparkSession, writer, checkpoint, once, interval)


def write_batch_folder(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into ``table/_batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{table}/{BATCH_ID_COL}={batch_id}")


def land_with_quarantine(stream: DataFrame, classify: Callable[[DataFrame], DataFrame],
                         valid: Callable[[DataFrame], DataFrame], rejected: Callable[[DataFrame], DataFrame],
                         table: str, quarantine: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append valid rows to ``table`` and rejected rows to ``quarantine``, in one pass per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist()
        try:
            write_batch_folder(valid(classified), table, batch_id)
            write_batch_folder(rejected(classified), quarantine, batch_id)
        finally:
            classified.unpersist()

    return start_batches(stream, handle, checkpoint, once=once)


def land_startup_logs(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Land decoded start-up logs and quarantine the messages that do not decode."""
    return land_with_quarantine(stream, ingest.classify_startup, ingest.decoded_logs,
                                ingest.rejected_logs, table, quarantine, checkpoint, once)


def land_event_lines(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Land parsed event lines and quarantine the lines that do not parse."""
    return land_with_quarantine(stream, ingest.classify_event_lines, ingest.parsed_events,
                                ingest.rejected_events, table, quarantine, checkpoint, once)


def read_batch_folders(spark, table: str, columns: Sequence[str]) -> DataFrame:
    """Everything written by ``write_batch_folder`` under ``table``."""
    return spark.read.parquet(table).select(*columns)


def windowed_counts(stream: DataFrame, keys: Sequence[str], time_col: str, delay: str, size: str,
                    slide: str | None = None, first_ts_order: str | Sequence[str] | None = None,
                    count_col: str | None = None) -> DataFrame:
    """Counts per key and event-time window of a stream; closed windows only in append mode."""
    marked = beside_state(windows.with_watermark(stream, time_col, delay))
    return windows.keyed_window_counts(marked, keys, time_col, size, slide, first_ts_order, count_col)


def windowed_timestamp_sets(stream: DataFrame, keys: Sequence[str], time_col: str, delay: str,
                            size: str) -> DataFrame:
    """Distinct timestamps per key and tumbling window of a stream."""
    marked = beside_state(windows.with_watermark(stream, time_col, delay))
    return windows.timestamp_sets(marked, keys, time_col, size)


def session_windows(stream: DataFrame, key: str, time_col: str, delay: str, gap: str,
                    first_ts_order: str) -> DataFrame:
    """Gap sessions per key of a stream, emitted once the watermark passes their end."""
    marked = beside_state(windows.with_watermark(stream, time_col, delay))
    grouped = marked.groupBy(key, F.session_window(time_col, gap).alias("window")).agg(
        F.min_by("ts", first_ts_order).alias("first_ts"), F.count(F.lit(1)).alias("cnt"))
    return grouped.select(key, F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "first_ts", "cnt")


# The streaming channel count in SQL: a changelog of (is_add, ch, cnt) in which
# an append-mode window aggregate only ever adds rows.
CHANNEL_CHANGELOG_SQL = (
    "SELECT true AS is_add, ch, count(ch) AS cnt FROM {view} "
    "GROUP BY ch, window(event_time, '10 seconds')"
)


def channel_counts_sql(stream: DataFrame, view: str = "startup_log_stream") -> DataFrame:
    """The channel count as SQL over a watermarked view of decoded logs, additions kept."""
    beside_state(windows.with_watermark(stream, "event_time", "0 seconds")).createOrReplaceTempView(view)
    changelog = stream.sparkSession.sql(CHANNEL_CHANGELOG_SQL.format(view=view))
    return changelog.where("is_add").select("ch", "cnt")


def appstore_only(stream: DataFrame) -> DataFrame:
    """(mid, uid, ch, ts) of logs whose channel is exactly 'appstore'."""
    tagged = routing.tag_rows(stream.select("mid", "uid", "ch", "ts"))
    return routing.branch(tagged, routing.APPSTORE).select("mid", "uid", "ch", "ts")


def archive_lines(messages: DataFrame, pattern: str = HOURLY_PATTERN, zone: str = "UTC",
                  time_col: str = "arrival_ts") -> DataFrame:
    """Non-null message values with their time bucket, ready for a partitioned text sink."""
    return messages.where(F.col("value").isNotNull()).select(
        "value", bucket_name(F.col(time_col), pattern, zone).alias("bucket"))


def rolling_options(target_bytes: int, mean_row_bytes: float) -> dict[str, str]:
    """File-size cap for a text or Parquet sink, as a row cap from a mean row size."""
    rows = max(1, int(target_bytes // max(mean_row_bytes, 1.0)))
    return {"maxRecordsPerFile": str(rows)}


def running_word_counts(lines_stream: DataFrame) -> DataFrame:
    """Word totals of a stream of lines, for ``update`` output mode."""
    return text.word_count(lines_stream)


def latest_channel_totals(stream: DataFrame) -> DataFrame:
    """Totals per channel of a stream, for ``update`` output mode."""
    return stream.groupBy("ch").agg(F.count(F.lit(1)).alias("cnt"))


def latest_profiles(stream: DataFrame, key: str, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``columns`` of the last row by ``order`` of each non-null key, for ``update`` output mode."""
    last = stream.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    return last.select(key, "_last.*")


def changelog_handler(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that records each batch's updated rows under its batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, table, batch_id)

    return handle


def latest_by_key(spark, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The last recorded row per key of a changelog written by ``changelog_handler``.

    One partial aggregate: ``max_by`` keeps the values of the highest batch id.
    """
    log = spark.read.parquet(table)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_ID_COL).alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in columns])


def live_arrival_counts(stream: DataFrame, key: str = "ch", size: str = "10 seconds",
                        slide: str | None = "5 seconds", heartbeat_per_second: int = 1) -> DataFrame:
    """Rows per key in processing-time windows of the wall clock, closing while input is idle.

    Each row is stamped with the time its micro-batch runs. A ``rate`` stream of
    zero-weight heartbeat rows is merged in, so the watermark keeps advancing
    and windows close even when no log arrives. Heartbeats carry weight 0 and
    windows holding only heartbeats are removed after aggregating (a filter on
    the heartbeat key itself could be pushed below the aggregate). Keep the
    trigger interval well under ``slide``: all rows of a micro-batch share one
    timestamp.
    """
    spark = stream.sparkSession
    beats = (spark.readStream.format("rate").option("rowsPerSecond", heartbeat_per_second).load()
             .select(F.lit(None).cast(stream.schema[key].dataType).alias(key),
                     F.lit(0).cast("long").alias("_weight")))
    rows = stream.select(key, F.lit(1).cast("long").alias("_weight")).unionByName(beats)
    stamped = rows.withColumn("arrival_time", F.current_timestamp())
    counted = windows.window_aggregate(windows.with_watermark(stamped, "arrival_time", "0 seconds"),
                                       [key], "arrival_time", size, slide,
                                       [F.sum("_weight").alias("cnt")])
    return counted.where(F.col("cnt") > 0)


def heartbeat_windows(records: DataFrame, topic: str, heartbeat: str, size: str, slide: str | None = None) -> DataFrame:
    """(ch, window_start, window_end, cnt) of the start-up logs of ``topic`` in windows of arrival time.

    ``records`` holds the records of several topics. Those of ``heartbeat`` count for no channel, but their arrival moves the
    watermark, so windows also close while ``topic`` idles.
    """
    value = F.make_valid_utf8(F.col("value").cast("string"))
    rows = windows.with_watermark(records.where(F.col("topic").isin(topic, heartbeat)), "arrival_ts", "0 seconds")
    classified = ingest.classify_startup(rows.select("topic", "arrival_ts", value.alias("value")))
    is_log = (F.col("topic") == topic) & F.col("reason").isNull()
    # A filter on the logs could go below the watermark, and the heartbeats with it; their windows are dropped afterwards.
    counted = windows.window_aggregate(classified, ["ch"], "arrival_ts", size, slide, [F.count_if(is_log).alias("cnt")])
    return counted.where("cnt > 0")

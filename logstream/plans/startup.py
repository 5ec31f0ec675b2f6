"""Batch jobs over the start-up topic dump (``startup_messages``).

Every job decodes the messages once with ``classify_startup`` and works on the
valid rows; the topic position ``(kafka_partition, kafka_offset)`` and the
recorded ``arrival_ts`` come along where a job needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstream.operators import ingest, ordered, routing, sessions, windows
from logstream.operators.fields import field_types
from logstream.session import scratch_path
from logstream.sinks import files
from logstream.sources.tables import STARTUP_MESSAGES, read_table

ARRIVAL_ORDER = ["arrival_ts", "kafka_partition", "kafka_offset"]
LOAD_COLUMNS = ["mid", "uid", "ch", "ts"]
ROUTED_COLUMNS = ["kafka_partition", "kafka_offset", "mid", "uid", "ch", "ts"]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STARTUP_MESSAGES)


def valid_logs(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    extra = ["arrival_ts"] if with_arrival else []
    return ingest.decode_startup(messages(spark, data_dir), extra)


def decode_startup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded start-up logs: position, the eleven strings, ts and event_time."""
    return valid_logs(spark, data_dir)


def startup_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write the messages that do not decode, with a reason, to a quarantine table; read it back."""
    rejects = ingest.rejected_logs(ingest.classify_startup(messages(spark, data_dir)))
    return files.write_table(rejects, quarantine or scratch_path(spark, "startup-rejects"))


def startup_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic position of the landed dump; copies landed twice removed."""
    return ingest.distinct_records(messages(spark, data_dir))


def startup_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (mid, uid, ch, ts) rows the relational load writes."""
    return valid_logs(spark, data_dir).select(*LOAD_COLUMNS)


def route_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded log tagged ['appstore'] or ['other']."""
    return routing.tag_rows(valid_logs(spark, data_dir).select(*ROUTED_COLUMNS))


def appstore_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mid, uid, ch, ts) of the logs whose channel is exactly 'appstore'."""
    tagged = routing.tag_rows(valid_logs(spark, data_dir).select(*LOAD_COLUMNS))
    return routing.branch(tagged, routing.APPSTORE).select(*LOAD_COLUMNS)


def other_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs of every channel but exactly 'appstore', null channel included."""
    tagged = route_channels(spark, data_dir)
    return routing.branch(tagged, routing.OTHER).select(*ROUTED_COLUMNS)


def union_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appstore and other branches merged back, duplicates kept."""
    tagged = route_channels(spark, data_dir)
    return routing.branches(tagged, routing.APPSTORE, routing.OTHER).select(*ROUTED_COLUMNS)


def comap_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch mapped to its logs' channel by its own expression, then merged."""
    merged = routing.branches(route_channels(spark, data_dir), routing.APPSTORE, routing.OTHER)
    channel = routing.co_map({routing.APPSTORE: F.col("ch"), routing.OTHER: F.col("ch")})
    return merged.select("branch", channel.alias("ch"))


def channel_window_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null channel values per channel and 10-second event-time window, with bounds."""
    return windows.keyed_window_counts(valid_logs(spark, data_dir), ["ch"], "event_time",
                                       "10 seconds", count_col="ch")


# The channel count as SQL over a view of the decoded logs; ``window`` is the
# 10-second tumbling window of the event-time column.
CHANNEL_COUNT_SQL = (
    "SELECT ch, count(ch) AS cnt FROM {view} "
    "GROUP BY ch, window(event_time, '10 seconds')"
)


def channel_counts_sql_batch(spark: SparkSession, data_dir: str,
                             view: str = "startup_logs") -> DataFrame:
    """The channel count in SQL over a temp view of all decoded logs (no window bounds)."""
    valid_logs(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(CHANNEL_COUNT_SQL.format(view=view))


def channel_arrival_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs per channel in 10-second windows of recorded arrival time."""
    return windows.keyed_window_counts(valid_logs(spark, data_dir, with_arrival=True), ["ch"],
                                       "arrival_ts", "10 seconds")


def channel_arrival_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs per channel in 10-second windows sliding every 5 seconds of arrival time."""
    return windows.keyed_window_counts(valid_logs(spark, data_dir, with_arrival=True), ["ch"],
                                       "arrival_ts", "10 seconds", "5 seconds")


def channel_event_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs per channel in 4-second event-time windows sliding every 2 seconds."""
    return windows.keyed_window_counts(valid_logs(spark, data_dir, with_arrival=True), ["ch"],
                                       "event_time", "4 seconds", "2 seconds", ARRIVAL_ORDER)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's logs grouped into event-time sessions closed by a 4-second gap."""
    logs = valid_logs(spark, data_dir, with_arrival=True).select("mid", "ts", *ARRIVAL_ORDER)
    return sessions.session_counts(logs, "mid", "ts", 4000, ARRIVAL_ORDER)


def channel_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running count per channel for every log, in arrival order."""
    logs = valid_logs(spark, data_dir, with_arrival=True).select("ch", *ARRIVAL_ORDER)
    return ordered.running_counts(logs, "ch", ARRIVAL_ORDER,
                                  ["kafka_partition", "kafka_offset", "ch"])


def channel_count_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, the count of every complete block of ten logs in arrival order."""
    logs = valid_logs(spark, data_dir, with_arrival=True).select("ch", *ARRIVAL_ORDER)
    return ordered.count_windows(logs, "ch", ARRIVAL_ORDER, size=10)


def channel_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, at every second log, the total over its last ten logs."""
    logs = valid_logs(spark, data_dir, with_arrival=True).select("ch", *ARRIVAL_ORDER)
    return ordered.count_windows(logs, "ch", ARRIVAL_ORDER, size=10, slide=2)


def channel_latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total per channel over the whole dump."""
    return ordered.latest_totals(valid_logs(spark, data_dir), "ch")


def channel_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and arrival hour, the devices seen, and those of them never seen anywhere before.

    Logs are first combined per device, channel and hour, so a busy device weighs no more than others.
    """
    logs = valid_logs(spark, data_dir, with_arrival=True).where("mid is not null")
    seen = logs.groupBy("mid", "ch", F.date_trunc("hour", "arrival_ts").alias("hour_start")).agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
    is_new = F.col("first") == F.min("first").over(Window.partitionBy("mid"))
    return seen.withColumn("is_new", is_new).groupBy("ch", "hour_start").agg(
        F.count(F.lit(1)).alias("active_devices"), F.count_if("is_new").alias("new_devices"))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each hour's new devices come back in later hours, by the channel that brought them in.

    Logs are first combined per device and hour, so a busy device weighs no more than others.
    """
    logs = valid_logs(spark, data_dir, with_arrival=True).where("mid is not null")
    seen = logs.groupBy("mid", F.date_trunc("hour", "arrival_ts").alias("hour")).agg(
        F.min(F.struct(*ARRIVAL_ORDER, "ch")).alias("first"))
    cohorts = seen.withColumn("first", F.min("first").over(Window.partitionBy("mid"))).select(
        F.col("first.ch").alias("ch"), F.date_trunc("hour", "first.arrival_ts").alias("cohort_hour"), "hour")
    later = ((F.unix_timestamp("hour") - F.unix_timestamp("cohort_hour")) / 3600).cast("int")
    active = cohorts.groupBy("ch", "cohort_hour", later.alias("hours_later")).agg(F.count(F.lit(1)).alias("active_devices"))
    devices = F.max(F.when(F.col("hours_later") == 0, F.col("active_devices"))).over(Window.partitionBy("ch", "cohort_hour"))
    return active.select("ch", "cohort_hour", "hours_later", devices.alias("cohort_devices"), "active_devices")


def startup_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the start-up messages at any depth with its JSON types, and how many messages have them."""
    return field_types(messages(spark, data_dir))


def branch_folders(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the appstore and other branches to separate folders in one pass; read both back."""
    path = out_path or scratch_path(spark, "branch-folders")
    tagged = routing.tag_rows(valid_logs(spark, data_dir).select(*ROUTED_COLUMNS))
    rows = tagged.select(F.explode("tags").alias("branch"), *ROUTED_COLUMNS)
    files.write_partitioned(rows, path, ["branch"])
    back = spark.read.parquet(path)
    return back.select(F.col("branch").cast("string").alias("branch"), *ROUTED_COLUMNS)

"""Batch jobs over keyed event lines (``event_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logstream.operators import ingest, sessions, windows
from logstream.session import scratch_path
from logstream.sinks import files
from logstream.sources.tables import EVENT_LINES, read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENT_LINES)


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid '<key> <epoch ms>' lines as key, ts, weight 1 and event_time."""
    return ingest.parse_event_lines(lines(spark, data_dir))


def event_line_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write the lines that do not parse, with a reason, to a quarantine table; read it back."""
    rejects = ingest.rejected_events(ingest.classify_event_lines(lines(spark, data_dir)))
    return files.write_table(rejects, quarantine or scratch_path(spark, "event-rejects"))


def event_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per key in 2-second event-time windows."""
    return windows.keyed_window_counts(parse_event_lines(spark, data_dir), ["key"], "event_time",
                                       "2 seconds", first_ts_order="line_id")


def event_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per key in 4-second event-time windows sliding every 2 seconds."""
    return windows.keyed_window_counts(parse_event_lines(spark, data_dir), ["key"], "event_time",
                                       "4 seconds", "2 seconds", "line_id")


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per key grouped into sessions closed by a 4-second gap."""
    events = parse_event_lines(spark, data_dir).select("key", "ts", "line_id")
    return sessions.session_counts(events, "key", "ts", 4000, "line_id")


def window_timestamp_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event timestamps per key and 2-second window, ascending."""
    return windows.timestamp_sets(parse_event_lines(spark, data_dir), ["key"], "event_time",
                                  "2 seconds")

"""Readers for the recorded input tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder.
Column pruning and filters reach the scan, so a job reads only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STARTUP_MESSAGES = "startup_messages"
EVENT_LINES = "event_lines"
TEXT_LINES = "text_lines"
TOPIC_RECORDS = "topic_records"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one recorded table of the data folder, in as many tasks as its files and row groups allow."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text files as one row per line in ``value`` (lines end at \\n, \\r\\n or \\r)."""
    return spark.read.text(path)

"""Batch word-count jobs over plain-text note lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logstream.operators import text
from logstream.sinks import files
from logstream.session import scratch_path
from logstream.sources.tables import TEXT_LINES, read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT_LINES)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space token: line_id, pos, word."""
    return text.tokenize(lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    return text.word_count(lines(spark, data_dir))


def word_count_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The word count written as a header-less CSV directory, read back as (word, cnt)."""
    path = out_path or scratch_path(spark, "word-count-csv")
    files.write_csv_pairs(word_counts(spark, data_dir), path)
    return files.read_csv_pairs(spark, path)


def word_count_text_export(spark: SparkSession, data_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """The word count as unquoted 'word,count' text lines, read back as lines."""
    path = out_path or scratch_path(spark, "word-count-text")
    files.write_joined_lines(word_counts(spark, data_dir), ["word", "cnt"], path)
    return files.read_lines(spark, path)

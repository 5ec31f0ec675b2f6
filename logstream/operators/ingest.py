"""Ingest operators: decode start-up messages and parse event lines, with quarantine.

Each ``classify_*`` function adds the decoded columns and a ``reason`` column
(null for a valid row) in one pass, so a job can route valid and rejected rows
to two tables without decoding twice. Nothing here fails on bad input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstream.functions.json_logs import (
    LOG_STRING_FIELDS,
    epoch_ms_to_timestamp,
    integer_text_to_long,
    is_json_object,
    parse_log_value,
    parse_unusual_log,
)
from logstream.functions.lines import event_key, event_time, event_ts, space_fields

# Columns of a decoded start-up log, after its topic position.
DECODED_LOG_COLUMNS = LOG_STRING_FIELDS + ["ts", "event_time"]
POSITION_COLUMNS = ["kafka_partition", "kafka_offset"]
REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "value", "reason"]

# Reasons a start-up message is rejected.
NULL_VALUE = "null_value"
NOT_OBJECT = "not_object"
BAD_TS = "bad_ts"

# Columns of a parsed event line, and reasons a line is rejected.
EVENT_COLUMNS = ["line_id", "batch_no", "key", "ts", "weight", "event_time"]
EVENT_REJECT_COLUMNS = ["line_id", "batch_no", "value", "reason"]
TOO_FEW_FIELDS = "too_few_fields"


def classify_startup(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded log fields, ``ts``, ``event_time`` and ``reason`` to each message.

    Strings are the JSON string's text, the JSON text of another value
    (``42`` gives ``'42'`` and ``1.50`` gives ``'1.50'``), or null. ``ts`` is 0 when absent or null. Keys are
    case-sensitive and a repeated key keeps its last value. ``reason`` is null
    for a valid row, else ``null_value``, ``not_object`` or ``bad_ts``. The
    decoded columns are null on rejected rows.
    """
    value = F.col(value_col)
    # The parse stays in its own projection. Its output keeps a non-deterministic
    # column, ``_part`` (the partition id), that the valid/rejected filters
    # test; the optimizer does not push a filter through a projection with
    # a non-deterministic column, so it cannot inline (and re-run) the parse in
    # every predicate.
    parsed = messages.select("*", parse_log_value(value).alias("_parsed"),
                             parse_unusual_log(value).alias("_exact"),
                             F.spark_partition_id().alias("_part"))
    log = F.coalesce(F.col("_exact"), F.get(F.col("_parsed"), 0))
    is_object = is_json_object(value, F.col("_parsed"))
    staged = parsed.select(
        "*",
        F.when(is_object, log).alias("_log"),
        is_object.alias("_is_object"),
    )
    ts_text = F.col("_log.ts")
    ts_long = integer_text_to_long(ts_text)
    staged = staged.withColumn(
        "reason",
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.col("_is_object"), F.lit(NOT_OBJECT))
        .when(ts_text.isNotNull() & ts_long.isNull(), F.lit(BAD_TS)),
    ).withColumn("_ts", F.when(F.col("reason").isNull(), F.coalesce(ts_long, F.lit(0))))
    fields = [F.col(f"_log.{name}").alias(name) for name in LOG_STRING_FIELDS]
    keep = [c for c in messages.columns]
    return staged.select(
        *keep,
        *fields,
        F.col("_ts").alias("ts"),
        epoch_ms_to_timestamp(F.col("_ts")).alias("event_time"),
        "reason",
        "_part",
    )


def _valid(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull() & (F.col("_part") >= 0))


def _rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull() & (F.col("_part") >= 0))


def decoded_logs(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The valid rows of ``classify_startup``: topic position, log fields, ts, event_time."""
    cols = POSITION_COLUMNS + list(extra or []) + DECODED_LOG_COLUMNS
    return _valid(classified).select(*cols)


def rejected_logs(classified: DataFrame) -> DataFrame:
    """The rejected rows of ``classify_startup``: position, value as given, reason."""
    return _rejected(classified).select(*REJECT_COLUMNS)


def decode_startup(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid decoded logs of a start-up message table or stream."""
    return decoded_logs(classify_startup(messages), extra)


def classify_event_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``key``, ``ts``, ``weight``, ``event_time`` and ``reason`` to each event line.

    A line ``<key> <epoch ms> [ignored fields]`` is valid when it has at least
    two fields and field 2 is an integer that fits in 64 bits.
    """
    fields = space_fields(F.col(value_col))
    staged = lines.select("*", fields.alias("_fields"), F.spark_partition_id().alias("_part"))
    n_fields = F.size(F.col("_fields"))
    ts = event_ts(F.col("_fields"))
    staged = staged.withColumn(
        "reason",
        F.when(n_fields < 2, F.lit(TOO_FEW_FIELDS)).when(ts.isNull(), F.lit(BAD_TS)),
    )
    valid = F.col("reason").isNull()
    return staged.select(
        *lines.columns,
        F.when(valid, event_key(F.col("_fields"))).alias("key"),
        F.when(valid, ts).alias("ts"),
        F.when(valid, F.lit(1).cast("bigint")).alias("weight"),
        F.when(valid, event_time(ts)).alias("event_time"),
        "reason",
        "_part",
    )


def parsed_events(classified: DataFrame) -> DataFrame:
    """The valid rows of ``classify_event_lines``."""
    return _valid(classified).select(*EVENT_COLUMNS)


def rejected_events(classified: DataFrame) -> DataFrame:
    """The rejected rows of ``classify_event_lines``, with the line as given."""
    return _rejected(classified).select(*EVENT_REJECT_COLUMNS)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Valid keyed events of an event-line table or stream."""
    return parsed_events(classify_event_lines(lines))


def distinct_records(messages: DataFrame,
                     keys: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """One row per topic position; rows sharing a position are identical copies.

    ``dropDuplicates`` plans a partial aggregate before the shuffle, so copies
    of a record collapse map-side and a hot partition does not concentrate.
    Producer retries sit at other offsets and are kept.
    """
    return messages.dropDuplicates(list(keys))

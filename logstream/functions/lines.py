"""Column expressions for plain-text lines: event lines and word tokens.

Both split at the single ASCII space U+0020 only. Tabs, carriage returns,
no-break and zero-width spaces are ordinary characters. Leading and inner empty
fields are kept and trailing empty fields are dropped, which is the behaviour
of a JVM ``String.split(" ")``; Spark's ``split`` keeps trailing empties, so the
trailing spaces are trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstream.functions.json_logs import epoch_ms_to_timestamp, integer_text_to_long


def space_fields(value: Column) -> Column:
    """Fields of ``value`` split at single spaces, trailing empty fields dropped.

    A non-empty value of spaces only has no fields; an empty value has one
    empty field.
    """
    trimmed = F.rtrim(value)
    return F.when((F.length(value) > 0) & (F.length(trimmed) == 0),
                  F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, " ", -1))


def event_key(fields: Column) -> Column:
    """Field 1 of an event line: the key, byte-exact."""
    return F.get(fields, 0)


def event_ts(fields: Column) -> Column:
    """Field 2 of an event line as epoch milliseconds, null when it is not an integer."""
    return integer_text_to_long(F.get(fields, 1))


def event_time(ts: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return epoch_ms_to_timestamp(ts)

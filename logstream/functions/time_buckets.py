"""Time-bucket names for archive folders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder name patterns: hourly (the default) and per minute.
HOURLY_PATTERN = "yyyy-MM-dd--HH"
MINUTE_PATTERN = "yyyy-MM-dd--HHmm"


def bucket_name(ts: Column, pattern: str = HOURLY_PATTERN, zone: str = "UTC") -> Column:
    """Format an instant as a folder name in the wall-clock time of ``zone``.

    The instant is converted to a zone-free local time of ``zone`` first, so the
    name does not depend on the session time zone and follows daylight-saving
    changes of ``zone``.
    """
    local = F.convert_timezone(None, F.lit(zone), ts.cast("timestamp"))
    return F.date_format(local, pattern)


def epoch_millis(ts: Column) -> Column:
    """A timestamp as epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(ts)

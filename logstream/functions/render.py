"""Rendering of decoded start-up logs as record text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstream.functions.json_logs import LOG_FIELDS


def render_record(prefix: str = "StartUpLog") -> Column:
    """``StartUpLog(v1,...,v12)``: fields in record order joined by ',', null as ``null``.

    Strings appear verbatim, without quotes or escapes, and ``ts`` in decimal.
    ``concat_ws`` would skip nulls, so each field is replaced by the text
    ``null`` first.
    """
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in LOG_FIELDS]
    return F.concat(F.lit(prefix + "("), F.concat_ws(",", *parts), F.lit(")"))


def position_id(partition: Column, offset: Column) -> Column:
    """A record id from its topic position: ``<partition>-<offset>``."""
    return F.concat_ws("-", partition.cast("string"), offset.cast("string"))

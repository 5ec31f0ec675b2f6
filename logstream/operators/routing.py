"""Routing operators: tag rows by channel, select branches, merge branches.

A branch is a filter on a tag column, so one pass over the input can feed every
branch (``explode`` the tags and ``partitionBy`` the branch when writing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPSTORE = "appstore"
OTHER = "other"


def channel_tag(ch: Column, channel: str = APPSTORE) -> Column:
    """``channel`` when ``ch`` equals it exactly, else ``other``; null ``ch`` is ``other``."""
    return F.when(ch.eqNullSafe(F.lit(channel)), F.lit(channel)).otherwise(F.lit(OTHER))


def tag_rows(df: DataFrame, ch_col: str = "ch", channel: str = APPSTORE,
             tags_col: str = "tags") -> DataFrame:
    """Add ``tags``: a one-element array naming the row's branch."""
    return df.withColumn(tags_col, F.array(channel_tag(F.col(ch_col), channel)))


def branch(tagged: DataFrame, tag: str, tags_col: str = "tags") -> DataFrame:
    """The rows of ``tagged`` that carry ``tag``."""
    return tagged.where(F.array_contains(F.col(tags_col), tag))


def branches(tagged: DataFrame, *tags: str, tags_col: str = "tags") -> DataFrame:
    """The branches of ``tags`` merged, duplicates kept, with each row's tag in ``branch``.

    All branches come from one pass over the input.
    """
    wanted = F.array(*(F.lit(tag) for tag in tags))
    return tagged.withColumn("branch", F.explode(F.array_intersect(tags_col, wanted))).drop(tags_col)


def co_map(sides: dict[str, Column]) -> Column:
    """For rows of merged ``branches``: the value that the row's own branch maps to."""
    mapped = F.lit(None)
    for tag, value in sides.items():
        mapped = F.when(F.col("branch") == tag, value).otherwise(mapped)
    return mapped

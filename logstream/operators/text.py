"""Text operators: single-space tokens and the word count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstream.functions.lines import space_fields


def tokenize(lines: DataFrame, value_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """One row per token: ``id_col``, ``pos`` (1-based) and ``word``.

    A non-empty line of spaces has no tokens; an empty line has one empty
    token; trailing spaces are dropped; leading and doubled spaces make empty
    tokens. Tokens are byte-exact.
    """
    tokens = lines.select(id_col, F.posexplode(space_fields(F.col(value_col))).alias("pos0", "word"))
    return tokens.select(id_col, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per token occurrence, with the token in ``word``."""
    return lines.select(F.explode(space_fields(F.col(value_col))).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of each distinct token: ``word``, ``cnt``.

    A partial aggregate counts tokens map-side, so the commonest word (a tenth
    of all tokens) is combined before the shuffle.
    """
    return words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

"""File writers and their read-back readers.

Writers never overwrite: an existing output path fails the job (``errorifexists``).
Output is a directory of part files written in parallel; nothing is coalesced
to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep tokens byte-exact: no header, quotes where needed,
# no white-space trimming on write or read. Rows end at \n alone, which no token
# holds, so a token may hold \r.
# The null marker is a single space, which no space-split token can equal, so
# an empty token (written as "") reads back as an empty string, not null.
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": " ",
}


def _csv_options() -> dict[str, str]:
    return {k: v for k, v in CSV_OPTIONS.items() if v is not None}


def write_csv_pairs(df: DataFrame, path: str) -> None:
    """Write ``df`` as header-less CSV; fails if ``path`` exists."""
    df.write.mode("errorifexists").options(**_csv_options()).csv(path)


def read_csv_pairs(spark: SparkSession, path: str, schema: str = "word STRING, cnt BIGINT") -> DataFrame:
    """Read back a CSV directory written by ``write_csv_pairs``."""
    return spark.read.schema(schema).options(**_csv_options()).csv(path)


def write_joined_lines(df: DataFrame, columns: Sequence[str], path: str, sep: str = ",") -> None:
    """Write each row as one unquoted text line of ``columns`` joined by ``sep``."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Text files as lines (split at \\n, \\r\\n or \\r)."""
    return spark.read.text(path).select(F.col("value").alias(column))


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` in one pass into one folder per value of ``by``."""
    df.write.mode("errorifexists").partitionBy(*by).format(fmt).save(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_partitioned_lines(spark: SparkSession, path: str, bucket_col: str = "bucket") -> DataFrame:
    """Text archive folders ``bucket=<name>`` read back as (bucket, line)."""
    df = spark.read.option("basePath", path).text(path)
    return df.select(F.col(bucket_col).cast("string").alias(bucket_col), F.col("value").alias("line"))
